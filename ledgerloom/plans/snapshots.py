"""Full table snapshots: whole copies of a set of tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import Tables, TableSink

SNAPSHOT_TABLES = ("persons", "accounts", "payments", "transfers")


def table_snapshot_full(spark: SparkSession, tables_dir: str,
                        tables: Sequence[str] = SNAPSHOT_TABLES,
                        output_dir: str | None = None) -> DataFrame:
    """Export a full copy of each table (every row and column, repeats
    included, types unchanged) and report the row count of each copy."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "table_snapshot_full", output_dir)
    copies = sink.write_all({name: t.get(name) for name in tables})
    counts = [copies[name].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, counts)


TABLE_SNAPSHOT_FULL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SNAPSHOT_TABLES)
