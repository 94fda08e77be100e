"""Token ids of whole texts, as binary columns of little-endian 32-bit numbers.

A text's ids are those of its pieces (words, numbers, punctuation) one after
another, so every distinct piece goes through the tokenizer's merges once per
worker and is then looked up. Texts with rare characters on which the split
could differ are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: How byte-level vocabularies split text when their file names no pattern.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")
#: Separators and recent letters that libraries class differently, and letters with special lower case.
UNSURE = re.compile("[\x1c-\x1f\x85İΣ\u088f\u0c5c\u0cdc\u1c89\u208f\u209d-\u209f]")
#: These, and characters on whose class Python's own patterns may differ.
RARE = re.compile("[\x1c-\x1f\x85²³¹¼-¾İΣ\u0600-\U0010ffff]")
MAX_PIECES = 1_000_000  # remembered per worker; beyond, it starts anew
ROWS_AT_ONCE = 256


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Piece -> its ids as bytes, encoded when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        if len(self) >= MAX_PIECES:
            self.clear()
        self[piece] = ids
        return ids


def _own_pattern(pattern: str) -> str:
    """The pattern in the terms of Python's own, faster engine; right for texts
    without ``RARE`` characters."""
    for theirs, ours in ((r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)"), (r"[\p{L}]", r"[^\W\d_]"), (r"[\p{N}]", r"\d"),
                         (r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d")):
        pattern = pattern.replace(theirs, ours)
    return pattern


class TextEncoder:
    """Encodes whole texts with a tokenizer file, without adding special tokens.

    Strings of special tokens inside a text get the ids of these tokens, as the
    tokenizers library gives them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.has_special = re.compile("|".join(special) or r"(?!)").search
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_SPLIT)
        self.split = regex.compile(pattern).findall
        own = _own_pattern(pattern)
        self.split_plain = self.split if r"\p" in own else re.compile(own).findall
        self.lowers = spec.get("normalizer") is not None
        self.pieces = _Pieces(self.tokenizer.model)

    def encode(self, text: str) -> bytes:
        rare = RARE.search(text)
        if rare and UNSURE.search(text) or self.has_special(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.lowers:
            text = unicodedata.normalize("NFC", text).lower()
        split = self.split if rare else self.split_plain
        return b"".join(map(self.pieces.__getitem__, split(text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker and file, so that later tasks find its pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def map_texts(docs: DataFrame, key: str, text: str, fields: list[T.StructField],
              rows: Callable[[object, str], Iterator[tuple]]) -> DataFrame:
    """``rows(key, text)`` of every document as a table; a null text counts as empty.

    Rows stream through in small batches, whatever the size of the partition.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        for batch in batches:
            kinds = kinds or [batch.schema.field(0).type, *map(_arrow_type, fields)]
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [(k, *r) for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                         for r in rows(k, t or "")]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema).withColumnRenamed("key", key)


def _arrow_type(field: T.StructField) -> pa.DataType:
    return {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.BinaryType(): pa.binary(),
            T.ArrayType(T.IntegerType()): pa.list_(pa.int32())}[field.dataType]


def vocabulary(folder: str | None, name: str) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
