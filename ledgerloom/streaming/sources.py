"""Streaming readers over table folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import RAW_SCHEMAS, table_path


def stream_path(tables_dir: str, name: str) -> str:
    """Path the file source should watch for table ``name``.

    A table delivered as a folder of files is watched as that folder. A
    table delivered as one file is addressed by a glob that matches exactly
    that file name: the file source uses a non-glob path as its base
    directory, which a single file cannot be.
    """
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    folder, file_name = os.path.split(path)
    return os.path.join(folder, f"[{file_name[0]}]{file_name[1:]}")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream under its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(tables_dir, name))
