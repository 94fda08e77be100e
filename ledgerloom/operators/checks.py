"""Integrity checks that return violations instead of raising.

Declared constraints (required values, widths, primary keys, unique columns,
foreign keys) are evaluated as aggregates and anti joins over whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(df_one_row: DataFrame, table: str, pairs: Sequence[tuple[str, str]],
           value_names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per (table, column) with ``stack``."""
    n = len(pairs)
    args = []
    for column, prefix in pairs:
        args.append(F.lit(column))
        args.extend(F.col(f"{prefix}_{v}") for v in value_names)
    return df_one_row.select(
        F.lit(table).alias("table_name"),
        F.stack(F.lit(n), *args).alias("column_name", *value_names))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows (repeats included) whose value is NULL, per required column.

    One aggregate scans the table once for all columns.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"c{i}_null_count")
            for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    return _stack(wide, table, [(c, f"c{i}") for i, c in enumerate(columns)],
                  ["null_count"])


def over_length(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Values longer than the declared width (trailing spaces dropped).

    Returns over_count and the largest length seen over non-NULL values.
    """
    aggs = []
    for i, (c, width) in enumerate(widths.items()):
        length = F.char_length(F.rtrim(F.col(c)))
        aggs.append(F.count_if(length > width).alias(f"c{i}_over_count"))
        aggs.append(F.max(length).alias(f"c{i}_max_length"))
    wide = df.agg(*aggs)
    return _stack(wide, table, [(c, f"c{i}") for i, c in enumerate(widths)],
                  ["over_count", "max_length"])


def key_text(columns: Sequence[str]) -> Column:
    """Key values as decimal text joined by '|', a NULL part written 'NULL'."""
    parts = [F.coalesce(F.col(c).cast(T.StringType()), F.lit("NULL")) for c in columns]
    return F.concat_ws("|", *parts)


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Primary key values that repeat or have a NULL part, with their row count."""
    has_null = F.lit(False)
    for c in key:
        has_null = has_null | F.col(c).isNull()
    grouped = (df.groupBy(*key)
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .where((F.col("row_count") > 1) | has_null))
    return grouped.select(F.lit(table).alias("table_name"),
                          key_text(key).alias("key_text"), "row_count")


def clashes(df: DataFrame, id_col: str, value_col: str, key: Column,
            key_name: str) -> DataFrame:
    """Rows whose normalised ``key`` is shared with another row.

    The per-key count is an aggregate joined back on the key, so a hot key is
    pre-aggregated on the map side rather than gathered into one window task.
    A NULL key is one key of its own (joined null-safely).
    """
    keyed = df.select(id_col, value_col, key.alias(key_name))
    sizes = (keyed.groupBy(F.col(key_name).alias("_size_key"))
                  .agg(F.count(F.lit(1)).alias("clash_size"))
                  .where(F.col("clash_size") > 1))
    joined = keyed.join(sizes, F.col(key_name).eqNullSafe(F.col("_size_key")), "inner")
    return joined.select(id_col, key_name, value_col, "clash_size")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """Child rows whose non-NULL key names no parent, counted per missing key."""
    keys = child.select(F.col(column).alias("missing_key")).where(F.col("missing_key").isNotNull())
    counted = keys.groupBy("missing_key").agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_col).alias("missing_key"))
    return (counted.join(parents, "missing_key", "left_anti")
                   .select(F.lit(relation).alias("relation"),
                           F.col("missing_key").cast("bigint").alias("missing_key"),
                           "child_rows"))
