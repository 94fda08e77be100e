"""Find secrets in whole texts and take them out.

Fixed patterns catch well-known shapes. Beyond these, assignments are lexed the
way source code and configuration write them: ``name = "literal"``, ``name:
literal``, with literals joined by ``+`` and constants that an earlier line
defined. A literal is a secret when the name it ends up under is a sensitive
one and the literal looks random enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import read, struct_type

KINDS = ("assign", "access", "hex", "literal")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

OPERATOR = re.compile(r":=|=>|[:=]")
NAME_BEFORE = re.compile(r"""([A-Za-z_][\w.-]*)["']?(?:\[\w*\]|\])?\s*\Z""")
#: ``name: type`` or ``var name type`` before an equals sign.
TYPED_NAME = re.compile(r"""(?:([A-Za-z_][\w.-]*)\??[ \t]*:[ \t]*[&*]?(?:'\w+[ ])?|\b(?:var|const)[ ]+([A-Za-z_]\w*)[ ]+)"""
                        r"""[A-Za-z_][\w.:]*(?:[\[<][^=\n]*[\]>])?(?:[ ]?\|[ ]?[\w.]+)*\??[ \t]*\Z""")
NAME_REACH = 80
TERM = re.compile(r"""\s*(?:[bBfFrRuU]{1,2}(?=["']))?(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z_][\w.]*))""")
#: A value without quotes goes up to a blank, or to the quote that closes a text around it.
BARE = re.compile(r"""[ \t]*((?![=:"'])(?:(?!["'](?:[\s>,;)\]}]|\Z))\S)+)""")
BARE_IN_ADDRESS = re.compile(r"""([^\s&"'<>]+)""")
#: Names, plain words, calls and the start of lists, as code and prose have them in that place.
REFERENCE = re.compile(r"""[$@&*]?([^\W\d]+(?:(?:\.|->|::)[^\W\d]+)*)(?:[(\[][\w.,="'()\[\]]*)?[.,;:!?)\]}]*|[\[({]+(?:["'].*)?""")
PLUS = re.compile(r"[ \t]*\+")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: How much a part of a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "key": 0.6, "auth": 0.6, "signature": 0.5}
KEY_OWNERS = {"api", "private", "access", "encryption", "signing", "client"}
PLACEHOLDERS = re.compile(r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|\*\*\*")
#: Values made of nothing but ``${NAME}``, ``$(command)``, ``$NAME``, ``<name>``, ``{{name}}`` or ``{name}``.
TEMPLATE = re.compile(r"(?:(?:\$\{[^{}]*\}|\$\([^()]*\)|\$(?:[A-Z_][A-Z0-9_]*|[a-z_]+)(?!\w)|<[\w .:/-]+>|\{\{[^{}]*\}\}"
                      r"|\{[A-Za-z_][\w.]*\})[:@/._-]*)+")
PHRASE = 0.8  # values with blanks count under clearly sensitive names only
MIN_SCORE = 0.5
SCORED = 256  # characters that tell how random a long value is
LONGEST_CALL = 4096  # no name, word or call without a blank is longer


def name_sensitivity(name: str) -> float:
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    best = max((SENSITIVE.get(p, 0.0) for p in parts), default=0.0)
    return 1.0 if "key" in parts and KEY_OWNERS & {*parts} else best


def literal_strength(value: str) -> float:
    """From 0 (a placeholder, a short or plain word) to 1 (random characters)."""
    if len(value) < 8 or PLACEHOLDERS.search(value) or TEMPLATE.fullmatch(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = sum(any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit)) + (not value.isalnum())
    return min(1.0, entropy / 4) * (0.5 if kinds < 2 else PHRASE if " " in value else 1.0)


def is_reference(value: str) -> bool:
    """Whether a value without quotes reads as a name, a word or a call; random letters do not."""
    found = REFERENCE.fullmatch(value)
    return bool(found) and len(found[1] or "") >= 3 * len(NAME_PARTS.findall(found[1] or ""))


def names_before(before: str, operator: str) -> list[str]:
    """The names that may be assigned to: the last word, and the one before if that word may be its type."""
    name = NAME_BEFORE.search(before)
    typed = TYPED_NAME.search(before) if operator == "=" else None
    return [m[m.lastindex] for m in (name, typed) if m]


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of every literal assigned to a name, directly or through constants.

    Long values without quotes and those joined from constants are scored by their first
    ``SCORED`` characters, but all of their text and literals take part. Time grows with the text's length, however often constants are
    joined or assignments follow one another without a blank.
    """
    # literals and assigned values in order of appearance; ``parts`` are earlier entries that a value is made of
    spans: list[tuple[int, int] | None] = []
    parts: list[list[int]] = []
    scores: list[float] = []

    def enter(span: tuple[int, int] | None, made_of: list[int], score: float = 0.0) -> int:
        spans.append(span)
        parts.append(made_of)
        scores.append(score)
        return len(spans) - 1

    constants: dict[str, tuple[str, int]] = {}
    after = 0
    bare_ends = dict.fromkeys((BARE, BARE_IN_ADDRESS), 0)  # where the last value without quotes ended
    for operator in OPERATOR.finditer(text):
        if operator.start() < after:
            continue  # inside the value just read
        start = max(after, operator.start() - NAME_REACH)
        names = names_before(text[start:operator.start()], operator[0])
        if not names:
            continue
        sensitivity = max(map(name_sensitivity, names))
        value, made_of, at = "", [], operator.end()
        while term := TERM.match(text, at):
            if term[3] is None:
                quoted = 1 if term[1] is not None else 2
                value += term[quoted]
                made_of.append(enter(term.span(quoted), []))
            elif term[3] in constants:
                known, entry = constants[term[3]]
                value += known
                made_of.append(entry)
            else:
                break
            at = term.end()
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        if made_of:
            after = at
            entry = enter(None, made_of, sensitivity * literal_strength(value) if sensitivity else 0.0)
            constants.update(dict.fromkeys(names, (value[:SCORED], entry)))
        elif sensitivity >= MIN_SCORE:
            in_address = text[max(0, operator.start() - len(names[0]) - 1)] in "?&"
            pattern = BARE_IN_ADDRESS if in_address else BARE
            first, end = operator.end(), bare_ends[pattern]
            if first < end and text[first] not in "=:\"'":  # within a value read before, which ends where this one does
                span = (first, end)
            elif bare := pattern.match(text, first):
                span = bare.span(1)
                bare_ends[pattern] = span[1]
            else:
                continue
            if span[1] - span[0] > LONGEST_CALL or not is_reference(text[span[0]:span[1]]):
                score = sensitivity * literal_strength(text[span[0]:min(span[1], span[0] + SCORED)])
                enter(span, [], score)
                if score >= MIN_SCORE:
                    after = span[1]
                # else it may hold further assignments
    for entry in range(len(spans) - 1, -1, -1):
        for part in parts[entry]:
            scores[part] = max(scores[part], scores[entry])
    best: dict[tuple[int, int], float] = {}
    for span, score in zip(spans, scores):
        if span and span[1] > span[0]:
            best[span] = max(score, best.get(span, 0.0))
    return [(a, b, score) for (a, b), score in best.items()]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns' matches, kind as index into ``KINDS``."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def find_secrets(text: str) -> tuple[list, list]:
    """The fixed patterns' spans, and these with the assigned literals that are secret."""
    base = base_spans(text)
    more = [(a, 3, b) for a, b, score in assigned_literals(text) if score >= MIN_SCORE]
    return base, sorted(base + more)


def _listed(spans: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@F.pandas_udf(struct_type(n_assign="long", n_access="long", n_hex="long", base_sha256="string",
                          spans="string"))
def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        base, every = find_secrets(text or "")
        n = Counter(kind for _, kind, _ in base)
        rows.append((n[0], n[1], n[2], hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(every)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def redact_text(text: str, mark: str) -> str:
    """``text`` with ``mark`` in place of every secret; overlapping ones count as one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text)[1]:
        if end > at:
            if start >= at:
                parts += [text[at:start], mark]
            at = end
    return "".join([*parts, text[at:]])


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """The text without its secrets; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else redact_text(t, mark))

    return redact(text)


def secret_scan(text: Column) -> Column:
    """Counts per fixed pattern, their fingerprint and all spans, as a struct column.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and
    kind. A null text counts as empty.
    """
    return _scan(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", secret_scan(F.col("text")).alias("found")).select("doc_id", "found.*")
