"""Compact files of token ids, entropy-coded by how often each id occurs.

A token file is a folder of two Parquet tables, so it is written and read like
any other table, also after a lost task:

``code``      id, length: the code length of every id that occurs. Codes are
              canonical: in order of length, then id, they count upwards.
``documents`` one row per document in ascending key order: key, n_ids, bits,
              checkpoints (bit offset of every 128th id after the first) and
              part, first (range of keys it lies in, ids before it there).

Code lengths follow the counts over all documents and are limited, so that one
table lookup decodes an id. Documents and the stretches between checkpoints are
independent of each other; a reader decodes all stretches of a batch side by
side.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.tokens import encoder, map_texts, vocabulary
from ledgerloom.llm.words import read, struct_type
from ledgerloom.session import new_run_dir

STRETCH = 128
MAX_BITS = 18


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Length of each symbol's code, at most ``limit``, for the least total length
    (package-merge). Symbols that do not occur get 0."""
    used = np.flatnonzero(counts)
    if used.size > 1 << limit:
        raise ValueError(f"{used.size} symbols do not fit codes of {limit} bits")
    lengths = np.zeros(len(counts), dtype=np.int64)
    if used.size < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    single = counts[order].astype(np.int64)
    row, is_single = single, [np.ones(single.size, dtype=bool)]
    for _ in range(limit - 1):
        pairs = row[: row.size // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        at = np.argsort(both, kind="stable")
        row = both[at]
        is_single.append(at < single.size)
    take = 2 * single.size - 2
    for level in reversed(is_single):
        n = int(level[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that go with ``lengths``: counted upwards by length, then symbol."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    top = MAX_BITS + 1  # codes side by side as fractions of one
    steps = np.int64(1) << (top - lengths[order])
    starts = np.cumsum(steps) - steps
    codes[order] = (starts >> (top - lengths[order])).astype(np.uint64)
    return codes


def encode_ids(docs: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list]:
    """Bits and checkpoints of each document; every document starts a new byte."""
    sizes = np.array([len(d) for d in docs])
    ids = np.concatenate(docs) if len(docs) else np.zeros(0, dtype=np.uint32)
    n = lengths[ids]
    ends = np.concatenate([[0], np.cumsum(n)])
    first = np.concatenate([[0], np.cumsum(sizes)])
    starts = ends[first[:-1]]
    n_bytes = (ends[first[1:]] - starts + 7) // 8
    base = np.concatenate([[0], np.cumsum(n_bytes)])
    at = ends[:-1] - np.repeat(starts - 8 * base[:-1], sizes)
    # each code fills bits of one or two 32-bit words; no two codes share a bit
    spread = codes[ids] << (64 - (at & 31) - n).astype(np.uint64)
    words = int(base[-1]) // 4 + 2
    filled = (np.bincount(at >> 5, (spread >> np.uint64(32)).astype(float), words)
              + np.bincount((at >> 5) + 1, (spread & np.uint64(0xFFFFFFFF)).astype(float), words))
    data = filled.astype(">u4").tobytes()
    bits = [data[a:b] for a, b in zip(base[:-1], base[1:])]
    marks = [(at[a + STRETCH:b:STRETCH] - 8 * o).tolist() for a, b, o in zip(first[:-1], first[1:], base[:-1])]
    return bits, marks


class Decoder:
    """Looks up ids by the next bits of the stream."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        times = 1 << (self.bits - lengths[order])
        self.ids = np.zeros(1 << self.bits, dtype=np.uint32)
        self.ids[: times.sum()] = np.repeat(order, times)
        self.lengths = np.zeros(1 << self.bits, dtype=np.int64)
        self.lengths[: times.sum()] = np.repeat(lengths[order], times)

    def decode(self, bits: list[bytes], marks: list, sizes: np.ndarray) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(bits) + bytes(8), dtype=np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        base = 8 * np.cumsum([0, *map(len, bits)])[:-1]
        first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        per_doc = np.array([len(m) + 1 for m in marks])
        begins = np.array([b for m in marks for b in (0, *m)], dtype=np.int64)
        at = begins + np.repeat(base, per_doc)
        nth = np.arange(at.size) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
        to = np.repeat(first[:-1], per_doc) + nth * STRETCH
        left = np.minimum(STRETCH, np.repeat(first[1:], per_doc) - to)
        order = np.argsort(-left, kind="stable")  # stretches that end early stand last
        at, to, left = at[order], to[order], left[order]
        out = np.zeros(int(first[-1]), dtype=np.uint32)
        for step in range(int(left.max(initial=0))):
            n = np.searchsorted(-left, -step)
            at, to = at[:n], to[:n]
            look = ahead[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32) & ((1 << self.bits) - 1)
            out[to + step] = self.ids[look]
            at = at + self.lengths[look]
        return [out[a:b] for a, b in zip(first[:-1], first[1:])]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """(key, ids): ids of the whole text and ``end_id``, as little-endian 32-bit numbers."""
    end = end_id.to_bytes(4, "little")
    return map_texts(docs, key, text, [T.StructField("ids", T.BinaryType())],
                     lambda _, body: [(encoder(tokenizer).encode(body) + end,)])


def _count_ids(ids: DataFrame) -> DataFrame:
    """(id, n) over all documents; each task sends one row per id it met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"))
            total, found = (total, found) if total.size > found.size else (found.copy(), total)
            total[: found.size] += found
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["id", "n"])

    return ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_file(ids: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write (key, ids) as a token file. Every document needs one id at least.

    Repeated keys are kept; among themselves they lie in any order.
    """
    spark = ids.sparkSession
    counted = _count_ids(ids).collect()  # a row per id of the vocabulary
    counts = np.zeros(max((r["id"] for r in counted), default=0) + 1, dtype=np.int64)
    for r in counted:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "length": lengths[used]}),
                          "id long, length long").coalesce(1).write.parquet(os.path.join(path, "code"))
    kinds = T.StructType([ids.schema[key], *struct_type(
        n_ids="long", bits="binary", checkpoints="longs").fields])
    # ranges of keys come from the keys alone, so that ids are coded only once
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = ids.select(key).repartitionByRange(parts, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("low"))
    bounds = sorted(r["low"] for r in ranges.collect() if r["low"] is not None)[1:]  # a row per range

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                docs = [np.frombuffer(b, dtype="<u4") for b in part.column(1).to_pylist()]
                bits, marks = encode_ids(docs, lengths, codes)
                place = [0 if k is None else bisect_right(bounds, k) for k in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(d) for d in docs], pa.int64()), pa.array(bits, pa.binary()),
                     pa.array(marks, pa.list_(pa.int64())), pa.array(place, pa.int32())], names=[*kinds.names, "place"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = batch.column(1).to_numpy()
            first = before + np.cumsum(n) - n
            before += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(n), part), pa.int32()), pa.array(first, pa.int64())],
                names=[*kinds.names, "part", "first"])

    coded = ids.select(key, "ids").mapInArrow(encode, T.StructType([*kinds.fields, T.StructField("place", T.IntegerType())]))
    ordered = coded.repartitionById(len(bounds) + 1, "place").drop("place").sortWithinPartitions(key)
    placed = T.StructType([*kinds.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("first", T.LongType())])
    ordered.mapInArrow(number, placed).write.parquet(os.path.join(path, "documents"))


def read_token_file(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    code = spark.read.parquet(os.path.join(path, "code")).collect()  # a row per id of the vocabulary
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, dtype=np.int64)
    for r in code:
        lengths[r["id"]] = r["length"]
    decoder = Decoder(lengths)
    docs = spark.read.parquet(os.path.join(path, "documents"))
    sizes = docs.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()  # a row per written file
    before, total = {}, 0
    for r in sorted(sizes):
        before[r["part"]], total = total, total + r["n"]
    kinds = T.StructType([docs.schema[key], *struct_type(start="long", ids="binary").fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                keys, n, bits, marks, part, first = batch.slice(at, 256).columns
                found = decoder.decode(bits.to_pylist(), marks.to_pylist(), n.to_numpy())
                start = first.to_numpy() + np.array([before[p] for p in part.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(start, pa.int64()), pa.array([d.astype("<u4").tobytes() for d in found],
                                                                 pa.binary())], names=kinds.names)

    return docs.select(key, "n_ids", "bits", "checkpoints", "part", "first").mapInArrow(decode, kinds)


def document_token_file(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as one token file, read it back and report each document's ids."""
    folder = new_run_dir(spark, "document_token_file")
    ids = token_ids(read(spark, tables_dir, "documents"), vocabulary(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    # kept once, as both the counts and the codes need them
    ids.write.option("compression", "zstd").parquet(os.path.join(folder, "ids"))
    write_token_file(spark.read.parquet(os.path.join(folder, "ids")), os.path.join(folder, "tokens"))
    back = read_token_file(spark, os.path.join(folder, "tokens"))
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
