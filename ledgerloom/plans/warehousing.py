"""Stock against sales: expected stock, turnover, adjustments and backups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.snapshot import backup_changes, restore
from ledgerloom.plans.common import CURRENT_STOCK_CTE, DISTINCT_LINES_CTE, current_stock, stock_at
from ledgerloom.sources import Tables, TableSink

PAIR = ["warehouse_id", "product_id"]


def shipped_lines(t: Tables) -> DataFrame:
    """Distinct order lines with the warehouse that ships them and the time of their order.

    A line belongs to the warehouse row of its order with the largest ``first_line`` not above its
    number. Lines meet the few rows of their own order, and the largest is picked by an aggregate
    that also folds repeated lines and repeated warehouse rows. All of it is keyed by the
    order, so lines, warehouse rows and headers are each shuffled once. Lines without warehouse are left out.
    """
    lines = t.order_lines.select("order_id", "line_no", "product_id", "quantity")
    parts = t.order_warehouses.select("order_id", "first_line", "warehouse_id")
    met = lines.join(parts, "order_id").where(F.col("first_line") <= F.col("line_no"))
    placed = met.groupBy("order_id", "line_no").agg(
        F.max(F.struct("first_line", "warehouse_id", "product_id", "quantity")).alias("p"))
    placed = placed.select("order_id", "p.warehouse_id", "p.product_id", "p.quantity").where(
        F.col("warehouse_id").isNotNull())
    return placed.join(t.order_headers.select("order_id", "ordered_at"), "order_id")


SHIPPED_LINES_CTE = DISTINCT_LINES_CTE + """,
parts AS (SELECT DISTINCT * FROM order_warehouses),
shipped AS (
  SELECT p.warehouse_id, l.product_id, l.quantity, o.ordered_at
  FROM lines l JOIN order_headers o USING (order_id) JOIN parts p ON p.order_id = l.order_id
  WHERE p.first_line = (SELECT max(first_line) FROM parts q
                        WHERE q.order_id = l.order_id AND q.first_line <= l.line_no))
"""


def stock_after_sales(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expected stock today: the latest count of every pair less what its warehouse sold since.

    Sales are summed per pair and day first, so a pair that sells very often comes down to one row
    a day before it meets its count. Only lines of the very day of the count are compared by time.
    """
    t = Tables(spark, tables_dir)
    stock = current_stock(t).select(
        *PAIR, "counted_at", F.col("quantity").alias("counted_quantity"), F.to_date("counted_at").alias("day"))
    sold = shipped_lines(t).select(*PAIR, "quantity", "ordered_at", F.to_date("ordered_at").alias("day"))
    counted = stock.select(*PAIR, "counted_at", "day")
    same_day = (sold.join(counted, [*PAIR, "day"]).where(F.col("ordered_at") > F.col("counted_at"))
                .groupBy(*PAIR).agg(F.sum("quantity").alias("sold")))
    per_day = sold.groupBy(*PAIR, "day").agg(F.sum("quantity").alias("sold"))
    later = (per_day.join(counted.select(*PAIR, F.col("day").alias("counted_day")), PAIR)
             .where(F.col("day") > F.col("counted_day")).select(*PAIR, "sold"))
    since = later.unionByName(same_day).groupBy(*PAIR).agg(F.sum("sold").alias("sold"))
    sold_since = F.coalesce("sold", F.lit(0)).cast("bigint")
    rows = stock.join(since, PAIR, "left").select(
        *PAIR, "counted_at", "counted_quantity", sold_since.alias("sold_since"),
        (F.col("counted_quantity") - sold_since).cast("decimal(28,2)").alias("expected_quantity"))
    return TableSink(spark, "stock_after_sales", output_dir).write("stock", rows)


STOCK_AFTER_SALES_SQL = "WITH " + CURRENT_STOCK_CTE + ", " + SHIPPED_LINES_CTE + """
SELECT c.warehouse_id, c.product_id, c.counted_at, c.quantity AS counted_quantity,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS sold_since,
       CAST(c.quantity - coalesce(sum(s.quantity), 0) AS DECIMAL(28,2)) AS expected_quantity
FROM current_stock c LEFT JOIN shipped s
  ON s.warehouse_id = c.warehouse_id AND s.product_id = c.product_id AND s.ordered_at > c.counted_at
GROUP BY c.warehouse_id, c.product_id, c.counted_at, c.quantity
"""


def warehouse_stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units counted in stock against units sold, per warehouse and month.

    Of a product's counts in one warehouse and month the latest holds. Counts and sales are each reduced to
    a row per warehouse, product and month, then stacked and summed under one key, so months with
    only one of both appear without joining the two large tables.
    """
    t = Tables(spark, tables_dir)
    warehouses = F.broadcast(t.warehouses.select("warehouse_id"))  # a fixed list of 60

    def month(ts: str):
        return F.trunc(F.to_date(ts), "month").alias("month")

    counts = (t.stock_levels.join(warehouses, "warehouse_id", "left_semi")
              .groupBy(*PAIR, month("counted_at"))
              .agg(F.max(F.struct("counted_at", "quantity"))["quantity"].alias("counted"))
              .withColumn("sold", F.lit(None).cast("bigint")))
    sales = (shipped_lines(t).join(warehouses, "warehouse_id", "left_semi")
             .groupBy(*PAIR, month("ordered_at")).agg(F.sum("quantity").alias("sold"))
             .withColumn("counted", F.lit(None).cast("decimal(18,2)")))
    both = counts.unionByName(sales).join(t.products.select("product_id"), "product_id", "left_semi")
    counted = F.coalesce(F.sum("counted"), F.lit(0)).cast("decimal(28,2)")
    sold = F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint")
    totals = both.groupBy("warehouse_id", "month").agg(counted.alias("counted_units"), sold.alias("sold_units"))
    return totals.withColumn("turnover", F.when(
        F.col("counted_units") > 0, F.col("sold_units").cast("double") / F.col("counted_units").cast("double")))


WAREHOUSE_STOCK_TURNOVER_SQL = "WITH " + SHIPPED_LINES_CTE + """,
counts AS (
  SELECT warehouse_id, date_trunc('month', counted_at) AS month, quantity AS counted, NULL AS sold
  FROM stock_levels
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id, date_trunc('month', counted_at)
                             ORDER BY counted_at DESC, quantity DESC NULLS LAST) = 1
     AND product_id IN (SELECT product_id FROM products)),
both_kinds AS (
  SELECT * FROM counts UNION ALL
  SELECT warehouse_id, date_trunc('month', ordered_at), NULL, quantity FROM shipped
  WHERE product_id IN (SELECT product_id FROM products)),
totals AS (
  SELECT warehouse_id, CAST(month AS DATE) AS month, CAST(coalesce(sum(counted), 0) AS DECIMAL(28,2)) AS counted_units,
         CAST(coalesce(sum(sold), 0) AS BIGINT) AS sold_units
  FROM both_kinds WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses) GROUP BY 1, 2)
SELECT *, CASE WHEN counted_units > 0 THEN sold_units / CAST(counted_units AS DOUBLE) END AS turnover FROM totals
"""

#: (warehouse_id, product_id, 'set' or 'add', quantity)
Adjustment = tuple[int, int, str, str]
ADJUSTMENT = "warehouse_id smallint, product_id bigint, action string, quantity string, step bigint"


def folded(adjustments: DataFrame) -> DataFrame:
    """What a list of adjustments does to each pair: (base, added).

    The last 'set' gives ``base`` and later additions add up to ``added``; without a 'set' ``base`` is null
    and ``resets`` false. Two aggregates do it, whatever the order of rows or the length of the list.
    """
    last = adjustments.where("action = 'set'").groupBy(*PAIR).agg(
        F.max(F.struct("step", "quantity")).alias("last"))
    joined = adjustments.join(last, PAIR, "left")
    after = F.col("last").isNull() | (F.col("step") > F.col("last.step"))
    added = F.sum(F.when((F.col("action") == "add") & after, F.col("quantity")))
    empty = F.count_if((F.col("action") == "add") & after & F.col("quantity").isNull()) > 0
    return joined.groupBy(*PAIR).agg(
        F.max("last.step").isNotNull().alias("resets"), F.max("last.quantity").alias("base"),
        F.when(~empty, F.coalesce(added, F.lit(0))).alias("added"))


def stock_adjustments_apply(spark: SparkSession, tables_dir: str, adjustments: Sequence[Adjustment] | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Current stock after a list of adjustments, applied in order.

    'set' replaces the quantity of one product in one warehouse, 'add' increases it; NULL plus anything
    stays NULL. Pairs without stock are ignored. The default list adds 10.52 to the first pair
    and sets the last one to 120, then adds 10.52.
    """
    stock = current_stock(Tables(spark, tables_dir)).select(F.col("warehouse_id").cast("smallint"), "product_id", "quantity")
    if adjustments is None:
        ends = stock.agg(F.min(F.struct(*PAIR)).alias("first"), F.max(F.struct(*PAIR)).alias("last")).first()
        adjustments = [] if ends["first"] is None else [
            (*ends["first"], "add", "10.52"), (*ends["last"], "set", "120"), (*ends["last"], "add", "10.52")]
    unknown = {a[2] for a in adjustments} - {"set", "add"}
    if unknown:
        raise ValueError(f"unknown kinds of adjustment: {sorted(unknown)}")
    listed = spark.createDataFrame([(*a, step) for step, a in enumerate(adjustments)], ADJUSTMENT)
    changes = folded(listed.withColumn("quantity", F.col("quantity").cast("decimal(18,2)")))
    changed = F.when(F.col("resets"), F.col("base")).otherwise(F.col("quantity")) + F.col("added")
    rows = stock.join(changes, PAIR, "left").select(*PAIR, F.when(
        F.col("resets").isNull(), F.col("quantity")).otherwise(changed).cast("decimal(18,2)").alias("quantity"))
    return TableSink(spark, "stock_adjustments_apply", output_dir).write("stock", rows)


STOCK_ADJUSTMENTS_APPLY_SQL = "WITH " + CURRENT_STOCK_CTE + """,
ends AS (SELECT min((warehouse_id, product_id)) AS p, max((warehouse_id, product_id)) AS q FROM current_stock)
SELECT warehouse_id, product_id, CAST(CASE
         WHEN (warehouse_id, product_id) = q THEN 130.52
         WHEN (warehouse_id, product_id) = p THEN quantity + 10.52 ELSE quantity END AS DECIMAL(18,2)) AS quantity
FROM current_stock, ends
"""

FULL_BACKUP = dt.datetime(2016, 12, 31, 23, 59, 59, 999999)
LATER_BACKUP = dt.datetime(2017, 12, 31, 23, 59, 59, 999999)


def stock_backup_restore(spark: SparkSession, tables_dir: str, full_at: dt.datetime = FULL_BACKUP,
                         later_at: dt.datetime = LATER_BACKUP, output_dir: str | None = None) -> DataFrame:
    """Back up stock in full, then only what changed, and restore the later state from both backups.

    The second backup holds changed and new pairs, and marks those that are gone. The restore
    reads nothing but the two backup folders.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "stock_backup_restore", output_dir)
    # one pass over the counts; both backups are taken from this table
    states = sink.write("states", stock_at(t, {"full": full_at, "later": later_at}))
    full, later = (states.where(F.col(state).isNotNull()).select(
        *PAIR, F.col(f"{state}.quantity").alias("quantity"), F.col(f"{state}.counted_at").alias("counted_at"))
        for state in ("full", "later"))
    backup = sink.write("full_backup", full)
    changes = sink.write("differential_backup", backup_changes(backup, later, PAIR))
    return sink.write("restored", restore(backup, changes, PAIR))


STOCK_BACKUP_RESTORE_SQL = """
SELECT warehouse_id, product_id, quantity, counted_at FROM stock_levels
WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses)
  AND product_id IN (SELECT product_id FROM products) AND counted_at < TIMESTAMP '2018-01-01'
QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY counted_at DESC, quantity DESC NULLS LAST) = 1
"""
