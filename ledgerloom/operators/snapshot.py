"""Full snapshots and differences between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_states(base: DataFrame, current: DataFrame, key: Sequence[str],
                value: str) -> DataFrame:
    """Rows added, removed or changed between two keyed states.

    One full outer join on the key; values compare null-safely, so NULL to
    NULL is no change. ``op`` is 'insert', 'delete' or 'update'.
    """
    b = base.select(*key, F.col(value).alias("base_value"), F.lit(True).alias("_in_base"))
    c = current.select(*key, F.col(value).alias("value"), F.lit(True).alias("_in_current"))
    joined = b.join(c, list(key), "full_outer")
    op = (F.when(F.col("_in_base").isNull(), F.lit("insert"))
           .when(F.col("_in_current").isNull(), F.lit("delete"))
           .when(~F.col("base_value").eqNullSafe(F.col("value")), F.lit("update")))
    return (joined.withColumn("op", op).where(F.col("op").isNotNull())
                  .select(*key, "op", "base_value", "value"))


def apply_diff(base: DataFrame, diff: DataFrame, key: Sequence[str],
               value: str) -> DataFrame:
    """Base plus diff: drop deleted and updated keys, add inserted and updated rows."""
    kept = base.join(diff.select(*key), list(key), "left_anti").select(*key, value)
    added = (diff.where(F.col("op") != "delete")
                 .select(*key, F.col("value").alias(value)))
    return kept.unionByName(added)


def backup_changes(full: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """What a differential backup keeps: rows of ``later`` that ``full`` lacks or holds otherwise,
    and the keys of rows that are gone, marked ``deleted``."""
    values = [c for c in later.columns if c not in key]
    old = full.select(*key, F.struct(*values).alias("_old"))
    new = later.select(*key, F.struct(*values).alias("_new"))
    both = old.join(new, list(key), "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select(*key, *[F.col(f"_new.{v}").alias(v) for v in values],
                       F.col("_new").isNull().alias("deleted"))


def restore(full: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """The later state: unchanged rows of the full backup and the changed rows that were not deleted."""
    kept = full.join(changes.select(*key), list(key), "left_anti")
    return kept.unionByName(changes.where(~F.col("deleted")).select(*full.columns))
