"""Word expressions shared by the text operators, as built-in Spark functions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that part words: blank and the ASCII controls tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def words(text: Column) -> Column:
    """The maximal runs of non-blank characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def free_name(df: DataFrame, *wanted: str) -> list[str]:
    """Working column names like ``wanted`` that ``df`` does not use yet (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        name = f"_{name}"
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def struct_type(**fields: str) -> T.StructType:
    """Struct type of named simple types, also where no session runs (in workers)."""
    kinds = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
             "string": T.StringType(), "binary": T.BinaryType(), "longs": T.ArrayType(T.LongType())}
    return T.StructType([T.StructField(name, kinds[kind]) for name, kind in fields.items()])
