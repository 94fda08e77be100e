"""The previous row's value, and running numbers and totals, within a key in order,
without putting a whole key into one task.

``lag(value) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task, so a key holding a third of the rows makes one task do a third
of the work. Here the rows are range-partitioned on (key, order) instead,
so a hot key is cut into slices on consecutive partitions. Each slice takes
``lag`` locally; the first row of a slice takes the last value of the
previous slice of the same key, found from one row per slice. Running totals work
alike: each slice counts from its own start and adds what earlier slices hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.session import ensure_checkpoint_dir


def _sliced(df: DataFrame, key: str, order: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned on (key, order), with each row's partition as ``_slice``.

    The checkpoint fixes who is where: later steps must see the same partition of every row.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, key, *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))


def running_sums(df: DataFrame, key: str, order: Sequence[str], sums: dict[str, str],
                 partitions: int | None = None) -> DataFrame:
    """Add up values within every ``key`` in ``order`` (which must be total within a key).

    ``sums`` names a column for each value; it gets the sum so far, this row included, and is null as long
    as no value was there. At most one key reaches into a slice from the one before, so what is carried over
    is one row a slice and is broadcast.
    """
    sliced = _sliced(df, key, order, partitions)
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumns({out: F.sum(value).over(within) for out, value in sums.items()})
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = {out: f"_{i}" for i, out in enumerate(sums)}
    carried = (sliced.groupBy("_slice", key).agg(*[F.sum(sums[out]).alias(name) for out, name in before.items()])
               .select("_slice", key, F.count(F.lit(1)).over(earlier).alias("_n"),
                       *[F.sum(name).over(earlier).alias(name) for name in before.values()])
               .where(F.col("_n") > 0).drop("_n"))
    joined = local.join(F.broadcast(carried), ["_slice", key], "left")
    both = {out: F.when(F.col(out).isNotNull() | F.col(name).isNotNull(),
                        F.coalesce(out, F.lit(0)) + F.coalesce(name, F.lit(0))) for out, name in before.items()}
    return joined.withColumns(both).drop("_slice", *before.values())


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str, number: str,
                   total: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of every ``key`` 1, 2, 3 ... in ``order`` and add up ``value`` so far."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    return running_sums(counted, key, order, {number: "_one", total: value}, partitions).drop("_one")


def latest_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add column ``out``: the last ``value`` that is not null up to each row of its ``key``, this row
    included, in ``order`` (which must be total within a key)."""
    sliced = _sliced(df, key, order, partitions)
    within = Window.partitionBy("_slice", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn(out, F.last(value, ignorenulls=True).over(within))
    last = pick_per_key(sliced.withColumn("_known", F.col(value).isNotNull()), ["_slice", key],
                        ["_known", *order], [value])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select("_slice", key, F.last(value, ignorenulls=True).over(earlier).alias("_carried"))
               .where(F.col("_carried").isNotNull()))  # one key a slice at most
    return (local.join(F.broadcast(carried), ["_slice", key], "left")
                 .withColumn(out, F.coalesce(out, "_carried")).drop("_slice", "_carried"))


def previous_value(df: DataFrame, key: str, order: Sequence[str], value: str,
                   out: str, partitions: int | None = None) -> DataFrame:
    """Add column ``out``: ``value`` of the previous row of the same ``key``
    in ``order`` (which must be total within a key), NULL for the first."""
    sliced = _sliced(df, key, order, partitions)
    within = Window.partitionBy("_slice", key).orderBy(*order)
    local = sliced.withColumns({out: F.lag(value).over(within),
                                "_first": F.row_number().over(within) == 1})
    # one row per slice: its last value, then the previous slice's last value per key
    last = pick_per_key(sliced, ["_slice", key], list(order), [value])
    carried = last.select("_slice", key, F.lag(value).over(
        Window.partitionBy(key).orderBy("_slice")).alias("_carried"))
    joined = local.join(carried, ["_slice", key], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col(out)))
                  .drop("_slice", "_first", "_carried"))
