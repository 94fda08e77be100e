"""Table sinks: where jobs write their tables.

Every job run writes below a fresh folder (see ``session.new_run_dir``) with
``errorifexists``; nothing is overwritten or deleted. A written table is read
back, so the caller's DataFrame starts from the stored files and carries no
lineage from the job that produced it.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_run_dir


class TableSink:
    """Writes the named tables of one job run under one run folder."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.root = new_run_dir(spark, job, output_dir)
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` and return it read back."""
        path = self.path(name)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written[name] = path
        if partition_by:
            return self.spark.read.parquet(path)
        # the schema is known: reading with it skips footer inference
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables of this run at once.

        Each write is its own Spark job, submitted from its own thread, so
        the scheduler overlaps them instead of running them back to back.
        Returns the tables read back, by name.
        """
        if len(tables) == 1:
            (name, df), = tables.items()
            return {name: self.write(name, df)}
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {name: pool.submit(self.write, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.written[name])
