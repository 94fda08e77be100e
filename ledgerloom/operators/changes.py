"""Set-based table changes as transformations that return the next state.

Parquet tables have no UPDATE or DELETE, so a change is a projection or a
filter over the old state; only rows where the predicate is TRUE change. A
NULL predicate leaves the row alone, unlike ``filter(~p)`` which would drop it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_true(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def update_where(df: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on rows where ``where`` is TRUE; the column types are kept.

    All expressions see the old row, as in one SQL UPDATE statement.
    """
    hit = is_true(where)
    new_cols = {}
    for name, expr in values.items():
        dtype = df.schema[name].dataType
        new_cols[name] = F.when(hit, expr.cast(dtype)).otherwise(F.col(name))
    return df.withColumns(new_cols)


def delete_where(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows that survive ``DELETE ... WHERE where``; no predicate deletes all."""
    if where is None:
        return df.limit(0)
    return df.where(~is_true(where))


def survivors(child: DataFrame, child_keys: Sequence[str], doomed: DataFrame,
              doomed_keys: Sequence[str]) -> DataFrame:
    """Child rows not referencing a doomed parent; NULL references survive."""
    cond = [child[c] == doomed[d] for c, d in zip(child_keys, doomed_keys)]
    return child.join(doomed, cond, "left_anti")


def referenced(child: DataFrame, child_keys: Sequence[str], doomed: DataFrame,
               doomed_keys: Sequence[str]) -> DataFrame:
    """Child rows that reference a doomed parent (they are doomed in turn)."""
    cond = [child[c] == doomed[d] for c, d in zip(child_keys, doomed_keys)]
    return child.join(doomed, cond, "left_semi")


def append_new(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (one per key).

    Appending the result and running again on the grown target yields
    nothing, so the load is idempotent.
    """
    return batch.dropDuplicates(list(key)).join(target.select(*key), list(key), "left_anti")
