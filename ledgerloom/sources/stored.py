"""Tables that grow over many runs.

A run adds its rows to one or more tables at once: it first writes them to new folders
and then one line to the list of finished additions. Only rows on that list are read,
so a run that fails half-way adds nothing to any table. Nothing is ever changed or
deleted. Runs that add to the same folder must follow one another, as each takes the
next free ids from what it finds.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import new_run_dir, output_root

ADDITION = "addition"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class StoredTables:
    """The growing tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, output_dir: str | None) -> StoredTables:
        """The tables in ``output_dir``, or new ones for this run alone."""
        return cls(spark, output_dir or new_run_dir(spark, job))

    @classmethod
    def beside(cls, spark: SparkSession, tables_dir: str, output_dir: str | None) -> StoredTables:
        """The tables in ``output_dir``, or else the ones that all runs on ``tables_dir`` share."""
        name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, output_dir or os.path.join(output_root(spark), "recorded", name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """All rows added to table ``name`` so far; none, under ``schema``, where there is no such table."""
        rows = read_if_there(self.spark, os.path.join(self.folder, name))
        finished = read_if_there(self.spark, os.path.join(self.folder, "additions"))
        if rows is None or finished is None:
            return self.spark.createDataFrame([], schema)
        # one short line for every run
        return rows.join(F.broadcast(finished), ADDITION, "left_semi").select(*schema.names)

    def append(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Add rows to several tables, all or none, and return the added rows read back."""
        addition = f"run-{uuid.uuid4().hex}"
        added = {}
        for name, rows in tables.items():
            path = os.path.join(self.folder, name, f"{ADDITION}={addition}")
            rows.write.mode("errorifexists").parquet(path)
            added[name] = self.spark.read.schema(rows.schema).parquet(path)
        done = self.spark.range(1).select(F.lit(addition).alias(ADDITION))
        done.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "additions"))
        return added
