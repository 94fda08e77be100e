"""Find licence statements in whole texts.

One Aho-Corasick automaton looks for identifier tags, notice phrases and grant
wording in the text's words. Where a tag stands, the licence expression after
it is read (``MIT OR (Apache-2.0 AND GPL-3.0 WITH Classpath-exception-2.0)``)
and evaluated by a shunting-yard parser: how freely may the text be used?
``OR`` leaves the freer choice, ``AND`` the stricter one, and an exception
after ``WITH`` lifts half of a licence's restriction.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import read, struct_type

#: Notices every scan reports, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices.
MORE_PHRASES = {
    "bsd license": "bsd", "isc license": "isc", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "eclipse public license": "epl", "boost software license": "bsl", "the unlicense": "unlicense",
    "creative commons attribution": "cc-by", "cc by": "cc-by", "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0", "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
GRANTS = ("licensed under", "released under", "distributed under", "available under", "provided under")
GRANT_REACH = 8  # words between grant wording and the licence's name
#: How freely each family may be used, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0, "cc0": 1.0, "bsl": 1.0,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "proprietary": 0.0,
}
UNKNOWN_FREEDOM = 0.2
#: A-Z in lower case; digits, letters and all bytes of other scripts stay, the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))
EXPRESSION = re.compile(r"SPDX-License-Identifier\s*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}


def family(identifier: str) -> str:
    """Licence family of an identifier: ``Apache-2.0`` is ``apache``."""
    name = identifier.lower()
    fits = [f for f in FREEDOM if name == f or name.startswith(f + "-")]
    return max(fits, key=len, default=name)


def evaluate_expression(expression: str) -> tuple[set[str], float] | None:
    """Families that a licence expression names and the freedom it leaves.

    The expression ends at the first token that cannot continue it; an
    operator left without its right side is dropped. None if it names no licence.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        kind, (names, b), (others, a) = operators.pop(), values.pop(), values.pop()
        free = max(a, b) if kind == "OR" else min(a, b) if kind == "AND" else (a + 1) / 2
        values.append((others if kind == "WITH" else others | names, free))

    at, want_value = 0, True
    while token := EXPRESSION_TOKEN.match(expression, at):
        word = token[1]
        kind = word.upper()
        if want_value:
            if word == "(":
                operators.append(word)
            elif word == ")" or kind in PRECEDENCE:
                break
            else:
                name = family(word)
                values.append(({name}, FREEDOM.get(name, UNKNOWN_FREEDOM)))
                want_value = False
        elif kind in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[kind]:
                apply()
            operators.append(kind)
            want_value = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        at = token.end()
    while want_value and operators:
        want_value = operators.pop() == "("  # an operator had its left side at least
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *MORE_PHRASES, *GRANTS, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score, freedom) of a text."""
    words = (text or "").encode(errors="replace").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    base, labels, score, freedom, grant = [], set(), 0.0, [], -GRANT_REACH - 1
    base_labels = set()
    blanks, counted = 0, 0
    for end, phrase in _automaton().iter(line):  # by ascending end
        blanks, counted = blanks + line.count(" ", counted, end + 1), end + 1
        at = blanks - phrase.count(" ") - 2  # words before the phrase
        if phrase in GRANTS:
            grant = at + 2
        elif phrase == TAG:
            continue
        else:
            label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
            if phrase in BASE_PHRASES:
                base.append(at)
                base_labels.add(label)
            labels.add(label)
            freedom.append(FREEDOM[label])
            score = max(score, 0.8 if at - grant <= GRANT_REACH else 0.5)
    if f" {TAG} " in line:
        for match in EXPRESSION.finditer(text):
            if found := evaluate_expression(match[1]):
                labels |= found[0]
                freedom.append(found[1])
                score = 1.0
    return (len(words), len(base), min(base, default=None), max(base, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, min(freedom, default=None))


FIELDS = {"n_words": "Int64", "n_base": "Int64", "first_word": "Int64", "last_word": "Int64",
          "base_labels": "object", "labels": "object", "score": "float64", "freedom": "Float64"}


@F.pandas_udf(struct_type(n_words="long", n_base="long", first_word="long", last_word="long",
                          base_labels="string", labels="string", score="double", freedom="double"))
def _scan(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([scan_text(t) for t in texts], columns=list(FIELDS)).astype(FIELDS)


def license_scan(text: Column) -> Column:
    """What ``scan_text`` finds, as a struct column; a null text counts as empty.

    ``score`` is how sure the statement is: 1 for a tag with an expression, 0.8
    for a notice after grant wording, 0.5 for a mere mention, 0 for none.
    ``freedom`` is that of the strictest statement, null without any.
    """
    return _scan(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")
