"""Pick one row per key by an ordering, without a window sort.

``max(struct(order..., values...))`` is an ordinary aggregate: Spark computes
it partially on the map side before the shuffle (after sorting each input
partition by key), so a key that holds a third
of all rows is reduced to one row per input partition before it is
exchanged. A ``row_number()`` window would instead ship and sort every row of
the hot key in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 values: Sequence[str], largest: bool = True) -> DataFrame:
    """One row per ``keys``: the one whose ``order`` tuple is largest (or smallest).

    Struct comparison is field by field with NULL lowest, so a NULL in an
    order field loses under ``largest=True`` and wins under ``largest=False``;
    callers encode other NULL rules into the order expressions. An order
    field given as a column name is also returned as a value without being
    carried twice through the shuffle.
    """
    named = {o for o in order if isinstance(o, str)}
    order_fields = [F.col(o).alias(o) if isinstance(o, str) else o.alias(f"_o{i}")
                    for i, o in enumerate(order)]
    carried = [F.col(v) for v in values if v not in named]
    packed = F.struct(*order_fields, *carried)
    agg = F.max(packed) if largest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_pick"))
              .select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values]))
