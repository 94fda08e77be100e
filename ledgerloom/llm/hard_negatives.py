"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors and have to be exact, since
windows and ties depend on them. Each product is therefore computed modulo a few
small primes. The remainders are small enough for single-precision matrix
multiplication to be exact, and Chinese remaindering puts the signed scores
together again. As many primes are taken as the largest possible score needs.

Vectors are packed into chunks and anchors into blocks, and every chunk meets every
block as one row. A task keeps only the best few rows per anchor of all chunks it
reads, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vector_search import whole_vector
from ledgerloom.llm.words import struct_type
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.session import ensure_checkpoint_dir

CHUNK = 4096
ANCHOR_BLOCK = 512
VECTORS_A_TASK = 1 << 20
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
COLUMNS = 256  # products of so many remainders of up to 254 add up exactly in single precision
MAX_SQUARE = 2.0**61  # largest squared length of a vector, so that scores fit into a long


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of every row of ``a`` with every row of ``b``, whole numbers below 2**62 in size."""
    limit = np.sqrt((a.astype(float)**2).sum(axis=1).max(initial=0) * (b.astype(float)**2).sum(axis=1).max(initial=0))
    digits: list[np.ndarray] = []
    weights = [1]  # products of the primes so far
    total = np.zeros((len(a), len(b)), dtype=np.uint64)  # wraps around, as the signed result fits again
    rough = np.zeros(total.shape)
    for prime in PRIMES:
        left, right = ((m + prime // 2) % prime - prime // 2 for m in (a, b))
        rest = np.zeros(total.shape, dtype=np.int64)
        for at in range(0, a.shape[1], COLUMNS):
            part = left[:, at:at + COLUMNS].astype(np.float32) @ right[:, at:at + COLUMNS].astype(np.float32).T
            rest += part.astype(np.int64)
        # the next digit makes the number right modulo this prime as well
        for digit, weight in zip(digits, weights):
            rest -= digit * (weight % prime)
        digit = rest % prime * pow(weights[-1], -1, prime) % prime
        digits.append(digit)
        total += digit.astype(np.uint64) * np.uint64(weights[-1] % 2**64)
        rough += digit * float(weights[-1])
        weights.append(weights[-1] * prime)
        if weights[-1] > 4 * limit + 4:
            break
    total -= (rough > weights[-1] / 2) * np.uint64(weights[-1] % 2**64)
    return total.view(np.int64)


def _packed(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack rows (id, label, v[, known]) into chunks of up to ``size`` vectors of equal length."""
    names = [f"{prefix}_{n}" for n in ("dim", "kind", "ids", "labels", "data", "known")]
    kinds = struct_type(**dict(zip(names, ("long", "string", "binary", "binary", "binary", "binary"))))

    def chunk(dim: int, found: list[tuple]) -> pa.RecordBatch:
        data = np.stack([r[2] for r in found])
        kind = next(k for k in ("i2", "i4", "i8") if abs(data).max() <= np.iinfo(k).max)
        values = [dim, kind, np.array([r[0] for r in found]).tobytes(), np.array([r[1] for r in found]).tobytes(),
                  data.astype(kind).tobytes(), np.array([r[3] for r in found], dtype=np.int64).tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else None)
                                           for v in values], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}
        for batch in batches:
            vectors = batch.column(2)
            flat, ends = vectors.values.to_numpy(), vectors.offsets.to_numpy()
            for key, label, known, a, b in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), ends[:-1], ends[1:]):
                vector = flat[a:b]
                if (vector.astype(float)**2).sum() <= MAX_SQUARE:
                    found = waiting.setdefault(int(b - a), [])
                    found.append((key, label, vector, known))
                    if len(found) == size:
                        yield chunk(int(b - a), waiting.pop(int(b - a)))
        for dim, found in waiting.items():
            yield chunk(dim, found)

    known = F.col("known") if "known" in rows.columns else F.array().cast("array<long>").alias("known")
    return rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "v", known).mapInArrow(run, kinds)


def _best(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` best rows of every group stand: highest scores, then smallest ids."""
    order = np.lexsort((ids, -scores, group))
    group = group[order]
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return order[rank < count]


def _highest(scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest wanted scores, ties to smaller ids."""
    at = np.flatnonzero(wanted)
    if len(at) > count:
        mark = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= mark]
        at = at[np.lexsort((ids[at], -scores[at]))[:count]]
    return at


#: Picks from one chunk: (anchor's row, its known values, scores, ids, labels) -> (group, places) lists.
Pick = Callable[[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _meet(blocks: DataFrame, chunks: DataFrame, width: int, count: int, pick: Pick) -> DataFrame:
    """(anchor_id, slot, id, score): the ``count`` best picks of every anchor and slot that each task saw.

    ``pick`` names the slots of an anchor, at most ``width``, and the rows of a chunk that may fill them.
    """
    kinds = struct_type(anchor_id="long", slot="long", id="long", score="long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept = None, None

        def result() -> pa.RecordBatch:
            group, ids, scores = kept
            anchors = np.frombuffer(block, dtype=np.int64)
            columns = (anchors[group // width], group % width, ids, scores)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=kinds.names)

        for batch in batches:
            for row in range(batch.num_rows):
                a, x = ({n.split("_")[1]: batch.column(n)[row].as_py() for n in batch.schema.names if n.startswith(p)}
                        for p in ("a_", "x_"))
                if a["dim"] != x["dim"]:
                    continue
                if a["ids"] != block:  # all chunks of a block follow one another
                    if block is not None:
                        yield result()
                    block, kept = a["ids"], tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
                vectors = [np.frombuffer(m["data"], m["kind"]).reshape(-1, m["dim"]).astype(np.int64) for m in (a, x)]
                a_ids, a_labels, ids, labels = (np.frombuffer(m[n], np.int64) for m in (a, x) for n in ("ids", "labels"))
                known = np.frombuffer(a["known"], np.int64).reshape(len(a_ids), -1)
                scores = exact_products(*vectors)
                new = [(i * width + slot, at) for i in range(len(a_ids))
                       for slot, at in pick(a_ids[i], a_labels[i], known[i], scores[i], ids, labels)]
                if new:
                    group = np.repeat([g for g, _ in new], [len(at) for _, at in new])
                    at = np.concatenate([at for _, at in new])
                    both = [np.concatenate(pair) for pair in zip(kept, (group, ids[at], scores[group // width, at]))]
                    best = _best(*both, count)
                    kept = tuple(column[best] for column in both)
        if block is not None:
            yield result()

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    met = blocks.crossJoin(chunks).mapInArrow(run, kinds)
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has rows (id, label, v) with whole numbers in ``v``. An anchor's positives are the
    ``positives`` rows of its label with the highest scores. For each of them come the ``negatives`` best
    rows of other labels whose score lies within ``window`` percent of the positive's. Ties go to smaller ids.

    Rows without id, label or ``v`` take no part, nor do vectors whose squared length passes 2**61, as
    their scores might not fit. Of rows that repeat an id only the smallest (by label, then ``v``) counts. Vectors of different
    lengths never meet.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows, asking = vectors.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    # enough chunks a task to hand on few rows, yet work for all cores
    tasks = max(-(-rows // VECTORS_A_TASK), min(-(-rows // CHUNK), spark.sparkContext.defaultParallelism), 1)
    blocks = max(-(-asking // ANCHOR_BLOCK), 1)
    sound = vectors.select("id", "label", "v").dropna()
    sound = pick_per_key(sound, ["id"], ["label", "v"], ["label", "v"], largest=False)
    chunks = _packed(sound.coalesce(tasks), CHUNK, "x").checkpoint()
    anchors = sound.where(is_anchor)

    def same_label(key, label, known, scores, ids, labels):
        yield 0, _highest(scores, (labels == label) & (ids != key), ids, positives)

    def in_window(key, label, known, scores, ids, labels):
        other = labels != label
        for slot in range(len(known) // 2):
            low, high = (int(known[2 * slot + 1]) * percent for percent in window)
            low, high = -(-low // 100), high // 100
            if known[2 * slot] and low <= high:
                yield slot, _highest(scores, other & (scores >= low) & (scores <= high), ids, negatives)

    known = _meet(_packed(anchors.coalesce(blocks), ANCHOR_BLOCK, "a"), chunks, 1, positives, same_label).checkpoint()
    # per anchor a flag and a score for each of its positives, as many for every anchor
    at = [F.max(F.when(F.col("rank") == rank, F.col("score"))) for rank in range(1, positives + 1)]
    flags = F.array(*[value for score in at for value in (
        score.isNotNull().cast("long"), F.coalesce(score, F.lit(0)))])
    asked = anchors.join(known.groupBy(F.col("anchor_id").alias("id")).agg(flags.alias("known")), "id")
    found = _meet(_packed(asked.coalesce(blocks), ANCHOR_BLOCK, "a"), chunks, positives, negatives, in_window)
    named = known.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings`` (vec_id, embedding, label), with
    components in steps of 1/256."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", whole_vector(F.col("embedding"), 256).alias("v"))
    return mine_negatives(rows, F.col("id") % 100 == 0)
