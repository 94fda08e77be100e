"""Tell the language of a text from the pieces its words can be spelled with.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability is the sum over all ways to cut it into pieces,
which a forward pass adds up without listing them. Pieces do not reach across words,
so a text's probability is the product of its words'. Each distinct word is thus
worked out once per task and then looked up.

The probabilities come from labelled documents by expectation-maximisation: tasks
share each word out over its possible pieces, and Spark adds up what every
piece got.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import vocabulary
from ledgerloom.llm.words import read, struct_type
from ledgerloom.session import ensure_checkpoint_dir

PIECES = "piece_bpe_32k.model"
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"  # how the vocabulary marks the beginning of a word
UNKNOWN = "und"
UNICODE = 1 << 21  # above every code point
SMOOTHING = 0.1  # added to every piece's count
MAX_WORDS = 300_000  # remembered per task; beyond, it starts anew
MAX_LETTERS = 1 << 20  # of the texts read at once
WORDS_AT_ONCE = 5000  # shared out over their pieces
ROUNDS = 3


class PieceTable:
    """The vocabulary's lower-case pieces of letters, and bytes for letters without one.

    The pieces form a tree of letters, kept as sorted (node, letter) keys, so that all
    places of many words walk down it together.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.size = len(names)
        tree: dict[tuple[int, int], int] = {}
        piece = [-1]
        for i, name in enumerate(names):
            if name == name.lower() and LETTERS.fullmatch(name.removeprefix(START) or "a"):
                node = 0
                for letter in name:
                    node = tree.setdefault((node, ord(letter)), len(piece))
                    if node == len(piece):
                        piece.append(-1)
                piece[node] = i
        ways = sorted((node * UNICODE + letter, child) for (node, letter), child in tree.items())
        self.keys, self.children = np.array(ways, dtype=np.int64).T
        self.piece = np.array(piece, dtype=np.int64)
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in ``words``, each word written after a start mark: arrays (end, from, to, piece).

        ``from`` and ``to`` count the gaps between letters over all words, ``end`` those of the
        word itself. For a letter without a piece, ``piece`` is its code point, negated.
        """
        letters = np.frombuffer("".join(START + w for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) + 1 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        stop = np.cumsum(sizes)
        begin, stop = (stop - sizes)[word], stop[word]
        at, node, depth = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64), 0
        found = []
        while len(at):
            key = node * UNICODE + letters[at + depth]
            way = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[way] == key
            piece = np.where(known, self.piece[self.children[way]], -1)
            if depth == 0:
                piece = np.where(piece < 0, -letters, piece)
            depth += 1
            ends = piece != -1
            found.append((at[ends], at[ends] + depth, piece[ends]))
            known &= at + depth < stop[at]
            at, node = at[known], self.children[way[known]]
        at, to, piece = map(np.concatenate, zip(*found))
        end = to - begin[at]
        order = np.argsort(end * (len(letters) + 1) + to)
        at, to, piece, end = at[order], to[order], piece[order], end[order]
        return end, at + word[at], to + word[at], piece

    def spelled(self, values: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Rows of ``values`` for ``pieces``; for letters without a piece the sum over their bytes."""
        out = values[np.maximum(pieces, 0)]
        for at in np.flatnonzero(pieces < 0):
            out[at] = values[[self.byte[b] for b in chr(-pieces[at]).encode(errors="replace")]].sum(axis=0)
        return out


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def _groups(keys: np.ndarray) -> np.ndarray:
    """Where each stretch of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def forward(table: PieceTable, logs: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Log-probability of every word per language, summed over all its segmentations.

    ``logs`` has a row per piece and a column per language. Also returns the sums up to every gap
    and the pieces with their own values, for ``shares``.
    """
    sizes = np.array([len(w) + 2 for w in words])
    last = np.cumsum(sizes) - 1
    sums = np.full((int(last[-1]) + 1, logs.shape[1]), -np.inf)
    sums[last - sizes + 1] = 0
    end, begin, to, piece = edges = table.edges(words)
    own = table.spelled(logs, piece)
    steps = np.append(_groups(end), len(end))
    for a, b in zip(steps[:-1], steps[1:]):  # gap by gap, all words at once
        first = _groups(to[a:b])
        sums[to[a:b][first]] = np.logaddexp.reduceat(sums[begin[a:b]] + own[a:b], first, axis=0)
    return sums[last], sums, (edges, own, last)


def shares(table: PieceTable, logs: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``words`` on average over their segmentations.

    ``counts`` says how often a word occurs per language.
    """
    total, sums, (edges, own, last) = forward(table, logs, words)
    _, begin, to, piece = edges
    later = np.full(sums.shape, -np.inf)  # the same sums from every gap to the word's end
    later[last] = 0
    owner = np.searchsorted(last, np.arange(len(sums)))
    rest = last[owner] - np.arange(len(sums))
    order = np.lexsort((begin, rest[begin]))
    steps = np.append(_groups(rest[begin][order]), len(order))
    for a, b in zip(steps[:-1], steps[1:]):
        at = order[a:b]
        first = _groups(begin[at])
        later[begin[at][first]] = np.logaddexp.reduceat(later[to[at]] + own[at], first, axis=0)
    used = np.exp(sums[begin] + own + later[to] - total[owner[begin]]) * counts[owner[begin]]
    out = np.zeros((table.size, logs.shape[1]))
    np.add.at(out, piece[piece >= 0], used[piece >= 0])
    for at in np.flatnonzero(piece < 0):
        np.add.at(out, [table.byte[b] for b in chr(-piece[at]).encode(errors="replace")], used[at])
    return out


@dataclass
class LanguageModel:
    path: str  # of the vocabulary
    languages: list[str]
    logs: np.ndarray  # per piece and language
    priors: np.ndarray  # log share of each language
    words: dict[str, int] = field(default_factory=dict)  # remembered words and where their values stand
    values: np.ndarray | None = None

    def scores(self, texts: list[str]) -> np.ndarray:
        """Log-probability of every text per language."""
        out = np.tile(self.priors, (len(texts), 1))
        sizes = np.cumsum([len(t) for t in texts])
        start = 0
        while start < len(texts):  # as many texts as hold about MAX_LETTERS, one at least
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + MAX_LETTERS, "right")))
            found = [LETTERS.findall(text.lower()) for text in texts[start:end]]
            words = [word for each in found for word in each]
            self._learn_words(words)
            values = np.concatenate([self.values[np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))],
                                     np.zeros((1, len(self.languages)))])
            counts = np.array([len(each) for each in found])
            sums = np.add.reduceat(values, np.cumsum(counts) - counts, axis=0)
            out[start:end] += np.where(counts[:, None] > 0, sums, 0)
            start = end
        return out

    def _learn_words(self, words: list[str]) -> None:
        """Work out those of ``words`` that are not remembered yet."""
        if self.values is None or len(self.words) > MAX_WORDS:
            self.words, self.values = {}, np.zeros((0, len(self.languages)))
        new = sorted({word for word in words if word not in self.words}, key=len)
        parts, at = [self.values], 0
        while at < len(new):
            end, letters = at + 1, len(new[at])
            while end < len(new) and letters + len(new[end]) <= MAX_LETTERS // 8:
                letters += len(new[end])
                end += 1
            parts.append(forward(piece_table(self.path), self.logs, new[at:end])[0])
            at = end
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.values = np.concatenate(parts)


def learn_languages(docs: DataFrame, path: str, max_documents: int = 500, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities per language from rows (doc_id, text, lang).

    About ``max_documents`` documents of each language are read, picked by a hash of their id. Rows without
    id, text or language teach nothing.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = docs.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(path, [], np.zeros((0, 0)), np.zeros(0))
    limits = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, max_documents / sizes[lang]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}]+)"), F.lit(1))
    counted = (known.where(draw < limits[F.col("lang")])
               .select(F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).alias("lang"),
                       F.explode(letters).alias("word"))
               .groupBy("word", "lang").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    kinds = struct_type(piece="long", lang="long", used="double")
    size = piece_table(path).size
    logs = np.full((size, len(languages)), -math.log(size))
    for _ in range(rounds):

        def share(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs) -> Iterator[pa.RecordBatch]:
            used = np.zeros(logs.shape)
            for batch in batches:
                word, lang, n = (column.to_pylist() for column in batch.columns)
                place = {w: i for i, w in enumerate(dict.fromkeys(word))}
                counts = np.zeros((len(place), logs.shape[1]))
                np.add.at(counts, ([place[w] for w in word], np.array(lang, dtype=np.int64) - 1), n)
                names = list(place)
                for at in range(0, len(names), WORDS_AT_ONCE):
                    part = slice(at, at + WORDS_AT_ONCE)
                    used += shares(piece_table(path), logs, names[part], counts[part])
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])],
                                             names=kinds.names)

        totals = counted.mapInArrow(share, kinds).groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        used = np.full(logs.shape, SMOOTHING)  # at most one row per piece and language came back
        used[totals["piece"], totals["lang"]] += totals["used"]
        logs = np.log(used / used.sum(axis=0))
    seen = np.array([sizes[lang] for lang in languages], dtype=float)
    return LanguageModel(path, languages, logs, np.log(seen / seen.sum()))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score) of a text: its likeliest language and the chance of that.

    Texts that are null or hold no letter get ``und`` with score 0, and so do all where ``model``
    has learned no language.
    """

    @F.pandas_udf(struct_type(lang_pred="string", score="double"))
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
            told = texts.map(lambda t: bool(t and model.languages and LETTERS.search(t))).to_numpy(dtype=bool)
            if told.any():
                scores = model.scores(texts[told].tolist())
                best = scores.argmax(axis=1)
                out.loc[told, "lang_pred"] = np.array(model.languages, dtype=object)[best]
                out.loc[told, "score"] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            yield out

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    Documents whose id hashes to the remaining fifth are marked ``held_out`` and teach nothing.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.where(~held_out), vocabulary(tokenizer_dir, PIECES))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", "l.lang_pred", "l.score")
