"""Exact search for the vectors with the largest inner products.

Most candidates are ruled out without a full product. Each vector is cut into
segments, of which only mean and deviation are kept. The product of two
segments is the product of the means plus that of the deviations, the latter
at most (Cauchy-Schwarz) the product of their norms, which bounds the score from
above, or the distance from below. Coarse segments are tried first, finer ones for
what is left, and only survivors are multiplied in full.

Vectors are packed into chunks and queries into blocks, and every chunk meets
every block as one row. A task thus works on bounded matrices, and hands on its
best few per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import read, struct_type

CHUNK = 4096
QUERY_BLOCK = 1024
RESOLUTIONS = (4, 16)  # segments per vector, coarse to fine
EXACT = 2.0**53  # whole numbers below this are exact as doubles


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null unless all of them are finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Pack rows (id, v) into chunks of up to ``size`` vectors of equal length."""
    kinds = struct_type(**{f"{prefix}_dim": "long", f"{prefix}_ids": "binary", f"{prefix}_data": "binary"})

    def chunk(dim: int, rows: list) -> pa.RecordBatch:
        ids = np.array([r[0] for r in rows], dtype=np.int64)
        data = np.stack([r[1] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array([dim]), pa.array([ids.tobytes()]), pa.array([data.tobytes()])],
                                          names=kinds.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for key, a, b in zip(batch.column(0).to_pylist(), ends[:-1], ends[1:]):
                rows = waiting.setdefault(int(b - a), [])
                rows.append((key, flat[a:b]))
                if len(rows) == size:
                    yield chunk(int(b - a), waiting.pop(int(b - a)))
        for dim, rows in waiting.items():
            yield chunk(dim, rows)

    return vectors.select("id", "v").mapInArrow(run, kinds)


def _segments(data: np.ndarray, parts: int) -> np.ndarray:
    """Per vector the means and deviations of its segments, weighted so that the
    inner product of two such rows is at least that of the vectors."""
    stats = []
    for piece in np.array_split(data, min(parts, data.shape[1]), axis=1):
        mean, n = piece.mean(axis=1), piece.shape[1]
        stats += [mean * np.sqrt(n), np.sqrt(np.maximum((piece**2).sum(axis=1) - n * mean**2, 0))]
    return np.column_stack(stats)


def best_in_chunk(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, data: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, score) of each query's ``k`` best vectors of the chunk, itself left out.

    ``data`` must be in ascending order of ``ids``, so ties go to smaller ids.
    """
    q, x = queries.astype(float), data.astype(float)
    room = 1e-9 * (np.linalg.norm(q, axis=1).max() * np.linalg.norm(x, axis=1).max() + 1)  # for rounding
    exact = np.abs(q).max() * np.abs(x).max() * x.shape[1] < EXACT
    bounds = [(_segments(q, parts), _segments(x, parts)) for parts in RESOLUTIONS]
    coarse = bounds[0][0] @ bounds[0][1].T
    out = []
    for i, key in enumerate(q_ids):
        def score(rows: np.ndarray, i: int = i) -> np.ndarray:
            return (x[rows] @ q[i]).astype(np.int64) if exact else data[rows] @ queries[i]

        others = ids != key
        # the scores of the most promising vectors set the mark for the others
        first = np.argpartition(-np.where(others, coarse[i], -np.inf), min(2 * k, len(ids) - 1))[: 2 * k]
        first = first[others[first]]
        mark = np.sort(score(first))[-k] if len(first) >= k else -np.inf
        left = np.flatnonzero(others & (coarse[i] >= mark - room))
        for of_q, of_x in bounds[1:]:
            left = left[of_x[left] @ of_q[i] >= mark - room]
        scores = score(left)
        top = np.lexsort((ids[left], -scores))[:k]
        out.append((np.full(len(top), key), ids[left][top], scores[top]))
    return tuple(map(np.concatenate, zip(*out)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products
    with all other vectors of its length, ties to the smaller id.

    ``vectors`` has rows (id, v) with whole numbers in ``v``; rows without ``v``
    take no part. ``is_query`` marks the rows that are queries as well.
    """
    sound = vectors.where(F.col("v").isNotNull() & F.col("id").isNotNull())
    queries = sound.where(is_query)
    blocks = _packed(queries.repartition(-(-max(1, queries.count()) // QUERY_BLOCK)), QUERY_BLOCK, "q")
    kinds = struct_type(query_id="long", vec_id="long", score="long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_dim, q_ids, q_data, dim, ids, data = (c[row].as_py() for c in batch.columns)
                if q_dim == dim:
                    found = best_in_chunk(*(np.frombuffer(b, dtype=np.int64) if n is None else
                                            np.frombuffer(b, dtype=np.int64).reshape(-1, n)
                                            for b, n in ((q_ids, None), (q_data, dim), (ids, None), (data, dim))), k)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=kinds.names)

    # queries in blocks against all rows in chunks: few rows, each a bounded piece of work
    best = blocks.crossJoin(_packed(sound, CHUNK, "x")).mapInArrow(run, kinds)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    rows = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_vector(F.col("embedding"), 1024).alias("v"))
    return top_products(rows, F.col("id") % 100 == 0)
