"""Group documents that are near copies of each other.

Documents are compared by their shingles (five words in a row), each weighted
by how often it occurs in the text and, mildly, by how rare it is in the corpus.
Two texts are near copies when the weighted Jaccard similarity of their shingles
is 0.8 or more.

1. Equal texts form a class at once; one of them stands for it from here on.
2. Consistent weighted sampling draws a signature from every text such that two
   texts agree in a place with the probability of their similarity. Every place
   samples over all shingles; one that occurs n times counts as n numbered parts.
3. The signature's first places are cut into bands. Texts that share a band meet the
   most central text of that bucket first, which joins most of a large class at once.
   Pairs whose signatures agree well enough are verified on the whole texts.
4. What is left of a bucket, if it is of several classes, is cut into blocks of bounded
   size. Every two blocks meet in a task of their own, which compares the signatures of
   all texts of different classes, then the whole texts where these agree, each pair in
   the first bucket that it shares. Only links that join classes leave the task. No link
   between texts of a bucket is lost, and the classes are those that the links form.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.url_filter import bloom_filter, may_be_listed
from ledgerloom.llm.words import free_name, read, struct_type
from ledgerloom.operators.graph import connected_components
from ledgerloom.session import ensure_checkpoint_dir

SHINGLE = 5
BANDS, ROWS = 24, 5
PLACES = 480  # the bands take the first of them, the estimate of similarity all
RARITY_BUCKETS = 1 << 16
#: Texts and characters in one of the two blocks that a task compares.
BLOCK_ROWS, BLOCK_CHARS = 1024, 1 << 22
TEXTS_AT_ONCE = 128  # signed together
SALTS = 16  # parts into which the copies of one text are dealt
#: How far below the threshold the signatures' agreement may lie before a pair is
#: ruled out unread: four standard errors of the estimate.
MARGIN = 0.087
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly (multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _nth(n: int) -> np.uint64:
    """Far-apart offsets that make independent hashes of one."""
    return np.uint64(n * 0x9E3779B97F4A7C15 % 2**64)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the text's distinct shingles. A text of fewer than
    five words is one shingle; a text without words has none."""
    if "PYTHONHASHSEED" not in os.environ:
        raise RuntimeError("workers need one PYTHONHASHSEED so that equal words have equal hashes")
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total += _mix(hashes[k:k + n] + np.uint64(k)) * _ODD[k]
    return np.unique(_mix(total), return_counts=True)


def weigh(found: tuple[np.ndarray, np.ndarray], rarity: np.ndarray) -> np.ndarray:
    return found[1] * rarity[found[0] & np.uint64(RARITY_BUCKETS - 1)]


def weighted(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's distinct shingles, in order, and their weights."""
    found = shingles(text)
    return found[0], weigh(found, rarity)


def shared_weight(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts' shingles; 0 if either has none."""
    (x, u), (y, v) = a, b
    if not len(u) or not len(v):
        return 0.0
    at = np.minimum(np.searchsorted(y, x), len(v) - 1)
    common = np.minimum(u, v[at])[y[at] == x].sum()
    return float(common / (u.sum() + v.sum() - common))


def similarity(a: str | None, b: str | None, rarity: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts; 0 if either has no words."""
    return shared_weight(weighted(a, rarity), weighted(b, rarity))


def signatures(texts: list[str | None], rarity: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """One hash per band of every text's signature, and its sketch; nothing for
    a text without words."""
    found = [shingles(t) for t in texts]
    full = [i for i, f in enumerate(found) if len(f[0])]
    keys: list[tuple[list[int], list[int]]] = [([], []) for _ in texts]
    if not full:
        return keys
    counts = np.concatenate([found[i][1] for i in full])
    s = np.repeat(np.concatenate([found[i][0] for i in full]), counts)
    number = np.arange(len(s)) - np.repeat(np.cumsum(counts) - counts, counts)
    part = _mix(s + number.astype(np.uint64) * _ODD[2])  # each occurrence of a shingle is a part of its own
    weight = rarity[s & np.uint64(RARITY_BUCKETS - 1)]
    owner = np.repeat(np.arange(len(full)), [found[i][1].sum() for i in full])
    # every part comes up again and again, the heavier the sooner, each time in a
    # place drawn anew; a place keeps the part that came first
    first = np.full(len(full) * PLACES, np.inf)
    drawn = np.zeros(len(full) * PLACES, dtype=np.uint64)
    time, turn, turns = np.zeros(len(part)), 0, 1
    while len(part):
        h = _mix(part[:, None] + np.array([_nth(n + 1) for n in range(turn, turn + turns)]))
        wait = -np.log(((h >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / weight[:, None]
        wait[:, 0] += time
        when = np.cumsum(wait, axis=1)
        place = ((h & np.uint64(4095)) * np.uint64(PLACES) >> np.uint64(12)).astype(np.int64)
        place += owner[:, None] * PLACES
        np.minimum.at(first, place.ravel(), when.ravel())
        row, column = np.nonzero(when == first[place])
        drawn[place[row, column]] = part[row]
        # parts that are later than all places of their text cannot change it any more
        time = when[:, -1]
        on = time < first.reshape(-1, PLACES).max(axis=1)[owner]
        part, weight, owner, time = part[on], weight[on], owner[on], time[on]
        turn, turns = turn + turns, 2 * turns
    drawn = _mix(drawn.reshape(-1, PLACES) + np.arange(PLACES, dtype=np.uint64))
    rows = drawn[:, :BANDS * ROWS].reshape(len(full), BANDS, ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
    for k in range(ROWS):
        bands = _mix(bands * _ODD[3] + rows[:, :, k])
    bits = drawn & np.uint64(3)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    sketches = np.bitwise_or.reduce(bits.reshape(len(full), PLACES // 32, 32) << shifts, axis=2)
    for i, row, sketch in zip(full, bands.view(np.int64).tolist(), sketches.view(np.int64).tolist()):
        keys[i] = (row, sketch)
    return keys


def shingle_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """Weight from 1 (in every text) to 2 per hash bucket of shingles, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(RARITY_BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for t in batch.column(0):
                at = (shingles(t.as_py())[0] & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)
                total[np.unique(at)] += 1
                n += 1
        total[-1] = n  # the last entry counts the texts
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    counts = np.zeros(RARITY_BUCKETS + 1)
    for r in (docs.select(text).mapInArrow(run, struct_type(bucket="long", n="long"))
                  .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # a row per bucket
        counts[r["bucket"]] = r["n"]
    n = counts[-1] + 2
    return 1 + np.log(n / (counts[:-1] + 1)) / np.log(n)


def signed_texts(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(id, digest, bands, sketch) of every (id, text).

    Texts are taken up and their signatures handed on a few at a time, so a worker
    never holds those of a whole batch.
    """
    schema = T.StructType([docs.schema["id"], *struct_type(digest="binary", bands="longs", sketch="longs")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, digests, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                bands, sketches = zip(*signatures(texts.to_pylist(), rarity))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [ids, digests, pa.array(bands, longs), pa.array(sketches, longs)], names=schema.names)

    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    return docs.select("id", digest, "text").mapInArrow(run, schema)


def _agreement() -> Column:
    """Estimated similarity of the texts sketched in the arrays ``sa`` and ``sb``."""
    differ = F.lit(0)
    for i in range(PLACES // 32):
        x = F.col("sa")[i].bitwiseXOR(F.col("sb")[i])
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differ = differ + F.bit_count(either)
    # places that differ in truth look alike in one of four cases
    return 1 - differ / PLACES / 0.75


def agreements(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The same estimate for one text's sketch and each row of ``others``."""
    x = sketch ^ others
    return 1 - np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=1) / PLACES / 0.75


def joining_links(block: pa.Table, rarity: np.ndarray, threshold: float) -> pa.Table:
    """Links (a, b) between classes that two blocks of a bucket, or one with itself, bring together.

    Texts of one class are not compared any more, whether they were of one
    before or became so here, so there are fewer links than texts.
    """
    bucket, x, y = (block.column(c)[0].as_py() for c in ("bucket", "x", "y"))
    classes, part = block.column("class").to_numpy(), block.column("part").to_numpy()
    names, current = np.unique(classes, return_inverse=True)
    bands, sketches = (np.array(block.column(c).combine_chunks().flatten()).view(np.uint64).reshape(len(part), -1)
                       for c in ("bands", "sketch"))
    texts, known = block.column("text"), {}

    def content(i: int) -> tuple[np.ndarray, np.ndarray]:
        if i not in known:
            known[i] = weighted(texts[i].as_py(), rarity)
        return known[i]

    links = []
    right = np.flatnonzero(part == y)
    for i in np.flatnonzero(part == x):
        others = right[current[right] != current[i]]
        if x == y:
            others = others[others > i]
        estimate = agreements(sketches[i], sketches[others])
        near = estimate >= threshold - MARGIN
        others = others[near][np.argsort(-estimate[near])]
        first = (bands[others] == bands[i]).argmax(axis=1)
        for j in others[bands[i][first].view(np.int64) == bucket]:
            if current[i] != current[j] and shared_weight(content(i), content(j)) >= threshold:
                links.append((names[current[i]], names[current[j]]))
                current[current == current[j]] = current[i]
    a, b = zip(*links) if links else ((), ())
    kind = block.column("class").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _verified(pairs: DataFrame, docs: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough; ``docs`` has (id, text)."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("i")).distinct()
    table = bloom_filter(involved, "i")  # leaves texts that no pair needs where they are
    texts = docs.where(may_be_listed(F.col("id"), table))

    @F.pandas_udf(T.DoubleType())
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y, rarity) for x, y in zip(left, right)], dtype=float)

    left, right = texts.toDF("a", "ta"), texts.toDF("b", "tb")
    return (pairs.join(left, "a").join(right, "b").withColumn("s", compare("ta", "tb"))
                 .where(F.col("s") >= threshold).select("a", "b"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """(key, class_id): the smallest key of each document's class.

    Documents alone in their class name themselves. Null texts and texts without
    words are only equal to texts with the same characters; null counts as
    empty. Rows without a key are left out, repeated keys count once (with the
    smallest text hash).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("id is not null")
    rarity = shingle_rarity(body, "text")

    signed = signed_texts(body, rarity).checkpoint()
    first = signed.groupBy("id").agg(F.min("digest").alias("digest"))
    equal = first.groupBy("digest").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n"))
    copied = equal.where("n > 1").select("digest", "rep", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    members = (first.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
                    .join(copied, ["digest", "salt"], "left")
                    .select("id", "digest", F.coalesce("rep", "id").alias("rep")).checkpoint())
    # only one text per class is looked at further
    single = signed.join(members.where("id = rep").select("id", "digest"), ["id", "digest"], "left_semi")
    single = single.where(F.size("bands") > 0).dropDuplicates(["id", "digest"]).checkpoint()
    rows = single.select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(shared, "bucket").checkpoint()
    rows = rows.join(rows.groupBy("id").agg(F.sum("n").alias("degree")), "id")
    # the most central text of a bucket meets all others of it
    chosen = rows.groupBy("bucket").agg(F.min(F.struct(-F.col("degree"), "id"))["id"].alias("pivot"))
    rows = rows.select("bucket", "id").join(chosen, "bucket").where("id <> pivot").checkpoint()
    sketches = single.select("id", "sketch")
    pairs = (rows.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
                 .join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b")
                 .where(_agreement() >= threshold - MARGIN).select("a", "b").checkpoint())
    classes = connected_components(_verified(pairs, body, rarity, threshold), "a", "b").toDF("id", "class")
    # then all others of the bucket meet, unless they are of one class by now
    left = rows.select("bucket", "id").join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    mixed = left.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    left = left.join(mixed.select("bucket"), "bucket", "left_semi").checkpoint()
    involved = bloom_filter(left.select("id").distinct(), "id")
    texts = body.where(may_be_listed(F.col("id"), involved)).withColumn("digest", F.unhex(F.md5("text")))
    texts = texts.join(single, ["id", "digest"]).dropDuplicates(["id"])
    sizes = (left.join(texts.select("id", F.length("text").alias("chars")), "id").groupBy("bucket")
                 .agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("chars") / BLOCK_CHARS)).alias("blocks")))
    part = F.pmod(F.xxhash64("id"), F.col("blocks"))
    blocks = (left.join(sizes, "bucket").withColumn("part", part)
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .select("bucket", "id", "class", "part", F.least("part", "other").alias("x"),
                          F.greatest("part", "other").alias("y"))
                  .join(texts.select("id", "text", "bands", "sketch"), "id"))
    kind = T.StructType([T.StructField(c, body.schema["id"].dataType) for c in ("a", "b")])
    links = blocks.groupBy("bucket", "x", "y").applyInArrow(lambda block: joining_links(block, rarity, threshold), kind)
    joined = connected_components(links.checkpoint(), "a", "b").toDF("class", "joined")
    return (members.join(classes, members["rep"] == classes["id"], "left")
                   .select(members["id"].alias(key), F.coalesce("class", "rep").alias("class"))
                   .join(joined, "class", "left").select(key, F.coalesce("joined", "class").alias("class_id")))


def one_per_class(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near copies: of each class the document with the smallest key stays.

    Rows without a key stay.
    """
    (name,) = free_name(docs, "copy")
    copies = (near_duplicate_classes(docs, threshold, key, text).where(F.col(key) != F.col("class_id"))
              .select(F.col(key).alias(name)))
    return docs.join(copies, docs[key] == copies[name], "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicate_classes(read(spark, tables_dir, "documents").select("doc_id", "text"))
