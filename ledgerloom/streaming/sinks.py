"""Streaming sinks that stay exact when a micro-batch is replayed."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.session import new_run_dir

EPOCH = "_epoch"


class StreamRun:
    """Folders of one streaming job: its sink tables and its checkpoint.

    With an ``output_dir`` the folders are stable (``<output_dir>/<job>``), so
    a later run resumes from the checkpoint where the previous one stopped.
    Without one, a fresh folder under the shared output root is used.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.root = (os.path.join(output_dir, job) if output_dir
                     else new_run_dir(spark, job))

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.root, "_checkpoints", name)


class UpsertLog:
    """A keyed table maintained as an append-only log of changed rows.

    Each micro-batch of an ``update``-mode aggregation appends its changed
    rows into a partition named by its batch id; the current table is the
    row of the highest batch id per key. A replayed batch appends the same
    rows with the same batch id again, which changes nothing when read, and
    Spark's file commit protocol never exposes a half-written batch.

    ``compact`` writes the current state as a new base snapshot; reads then
    start from the newest base and scan only the log partitions written
    after it, so reading cost stays bounded as the log grows. Nothing is
    ever deleted.
    """

    def __init__(self, path: str, key: Sequence[str], schema=None):
        self.log_path = os.path.join(path, "log")
        self.base_path = os.path.join(path, "base")
        self.key = list(key)
        self.schema = schema

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
              .write.mode("append").partitionBy(EPOCH).parquet(self.log_path))

    def _read_or_none(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:  # nothing written there yet
            return None

    def _rows_since_base(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        base = self._read_or_none(spark, self.base_path)
        since = -1
        parts = []
        if base is not None:
            since = base.agg(F.max("upto")).first()[0]
            parts.append(base.where(F.col("upto") == since).drop("upto")
                         .withColumn(EPOCH, F.lit(since).cast("bigint")))
        log = self._read_or_none(spark, self.log_path)
        if log is not None:
            recent = log.where(F.col(EPOCH) > since)
            if upto is not None:
                recent = recent.where(F.col(EPOCH) <= upto)
            parts.append(recent.withColumn(EPOCH, F.col(EPOCH).cast("bigint")))
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.key and c != EPOCH]
        return pick_per_key(rows, self.key, [F.col(EPOCH)], values)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = self._rows_since_base(spark)
        if rows is None:
            if self.schema is None:
                raise ValueError(f"nothing has been written to {self.log_path}")
            return spark.createDataFrame([], self.schema)
        return self._latest(rows)

    def batches_since_base(self, spark: SparkSession) -> int:
        """Number of batch partitions a read has to scan past the newest base."""
        base = self._read_or_none(spark, self.base_path)
        since = base.agg(F.max("upto")).first()[0] if base is not None else -1
        log = self._read_or_none(spark, self.log_path)
        if log is None:
            return 0
        return log.where(F.col(EPOCH) > since).select(EPOCH).distinct().count()

    def compact_if_needed(self, spark: SparkSession, after: int | None) -> int | None:
        """Compact when at least ``after`` batches were written since the last base."""
        if after is not None and self.batches_since_base(spark) >= after:
            return self.compact(spark)
        return None

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current state as a new base; returns the batch id it covers."""
        log = self._read_or_none(spark, self.log_path)
        if log is None:
            return None
        upto = log.agg(F.max(EPOCH)).first()[0]
        state = self._latest(self._rows_since_base(spark, upto)).drop(EPOCH)
        (state.withColumn("upto", F.lit(upto).cast("bigint"))
              .write.mode("append").partitionBy("upto").parquet(self.base_path))
        return upto


class SumLog(UpsertLog):
    """A keyed table of sums maintained as an append-only log of changes.

    Each micro-batch appends what it adds to (or takes back from) every key; the
    current table is the sum over all batches. A replayed batch appends the same
    rows with the same batch id again, of which one counts.
    """

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.key and c != EPOCH]
        once = rows.dropDuplicates([*self.key, EPOCH])
        return once.groupBy(*self.key).agg(*[F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values])


def run_available(query_builder, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Start a configured ``DataStreamWriter`` and, for an available-now
    trigger, wait until everything that has arrived is processed."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
