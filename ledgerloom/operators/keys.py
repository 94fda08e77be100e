"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` over the whole table moves every row into one task.
Instead the rows are range-partitioned on the order, sorted within each
partition and checkpointed (so partition contents stay fixed), then each row
gets ``after + rows in earlier partitions + its position in its partition``.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def unused_names(df: DataFrame, *wanted: str) -> list[str]:
    """Names for working columns that ``df`` does not have (case does not matter)."""
    longest = max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0)
    return ["_" * (longest + 1) + name for name in wanted]


def assign_dense_keys(df: DataFrame, order: Sequence[str], key_name: str = "seq",
                      after: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` = after + 1, after + 2, ... in ``order`` (must be total).

    The result does not depend on the input's partitioning: range boundaries
    only decide which task numbers a row, not its number.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True)
    mid, part, pos, offset = unused_names(df, "mid", "part", "pos", "offset")
    with_pos = fixed.withColumn(mid, F.monotonically_increasing_id())
    with_pos = with_pos.withColumns({
        part: F.shiftright(F.col(mid), _PARTITION_SHIFT),
        pos: F.col(mid).bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1)),
    })
    counts = (fixed.groupBy(F.spark_partition_id().alias("part"))
                   .agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["part"]):
        offsets.append((int(row["part"]), running))
        running += int(row["n"])
    if not offsets:
        return fixed.withColumn(key_name, F.lit(None).cast("bigint"))
    offset_df = spark.createDataFrame(offsets, f"{part} long, {offset} long")
    numbered = with_pos.join(F.broadcast(offset_df), part)
    return numbered.withColumn(
        key_name, F.lit(after) + F.col(offset) + F.col(pos) + F.lit(1)
    ).drop(mid, part, pos, offset)
