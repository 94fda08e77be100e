"""Warehouse stock: the current-stock table, its reports and its loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerloom.functions import hash_rank, like_ci, ntz_literal, text_key
from ledgerloom.operators.changes import append_new, delete_where, survivors, update_where
from ledgerloom.operators.snapshot import diff_states
from ledgerloom.plans.common import (
    CURRENT_STOCK_CTE, DISTINCT_LINES_CTE, NOW, STOCK_DETAIL_CTE,
    current_stock, distinct_lines, stock_at, stock_detail_rows)
from ledgerloom.sources import StoredTables, Tables, TableSink


def current_stock_build(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Build the typed current-stock table from raw counts.

    Counts naming an unknown warehouse or product are written to a
    quarantine table; the stock table holds the latest count per pair.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "current_stock_build", output_dir)
    known_wh = F.broadcast(t.warehouses.select("warehouse_id", F.lit(True).alias("_wh")))
    known_pr = t.products.select("product_id", F.lit(True).alias("_pr"))
    flagged = (t.stock_levels.join(known_wh, "warehouse_id", "left")
                             .join(known_pr, "product_id", "left"))
    quarantine = flagged.where(F.col("_wh").isNull() | F.col("_pr").isNull()).select(
        *t.stock_levels.columns,
        F.when(F.col("_wh").isNull(), "unknown warehouse")
         .otherwise("unknown product").alias("reason"))
    stock = current_stock(t).select(
        F.col("warehouse_id").cast(T.ShortType()), "product_id", "quantity", "counted_at")
    return sink.write_all({"stock_quarantine": quarantine, "stock": stock})["stock"]


CURRENT_STOCK_BUILD_SQL = "WITH " + CURRENT_STOCK_CTE + " SELECT * FROM current_stock"


def stock_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock per warehouse and product with product and warehouse details."""
    return stock_detail_rows(Tables(spark, tables_dir))


STOCK_DETAIL_SQL = "WITH " + STOCK_DETAIL_CTE + " SELECT * FROM stock_detail"


def stock_total(spark: SparkSession, tables_dir: str,
                code: str = "P00-000001") -> DataFrame:
    """Total current stock of the products whose code matches ``code``
    (ignoring case and trailing spaces), summed over warehouses."""
    t = Tables(spark, tables_dir)
    matching = t.products.where(text_key("code") == text_key(F.lit(code))).select("product_id", "code")
    stock = current_stock(t, products=matching).select("product_id", "quantity")
    return (matching.join(stock, "product_id", "left")
                    .groupBy("product_id", "code")
                    .agg(F.sum("quantity").alias("total_quantity")))


STOCK_TOTAL_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT p.product_id, p.code, sum(s.quantity) AS total_quantity
FROM products p LEFT JOIN current_stock s USING (product_id)
WHERE lower(rtrim(p.code)) = lower(rtrim('P00-000001'))
GROUP BY p.product_id, p.code
"""


def stock_search(spark: SparkSession, tables_dir: str, product_code: str | None = None,
                 warehouse_code: str | None = "WH-003",
                 location: str | None = None) -> DataFrame:
    """Stock detail filtered by every parameter given (case and trailing
    spaces ignored); no parameter returns everything. Parameters left out add
    no predicate at all, so the plan has nothing to evaluate for them. Only
    counts of the matching warehouses and products are aggregated."""
    t = Tables(spark, tables_dir)
    warehouses = t.warehouses
    for column, value in (("code", warehouse_code), ("location", location)):
        if value is not None:
            warehouses = warehouses.where(text_key(column) == text_key(F.lit(value)))
    products = None
    if product_code is not None:
        products = t.products.where(text_key("code") == text_key(F.lit(product_code)))
    return stock_detail_rows(t, warehouses, products)


STOCK_SEARCH_SQL = "WITH " + STOCK_DETAIL_CTE + """
SELECT * FROM stock_detail WHERE lower(rtrim(warehouse_code)) = lower(rtrim('WH-003'))
"""


def stock_quantity_set(spark: SparkSession, tables_dir: str, warehouse_id: int = 1,
                       quantity: str = "120.00", output_dir: str | None = None) -> DataFrame:
    """Set the current quantity of every product in one warehouse; other rows
    are unchanged and no pair is added or removed."""
    t = Tables(spark, tables_dir)
    stock = current_stock(t).select("warehouse_id", "product_id", "quantity")
    changed = update_where(stock, F.col("warehouse_id") == warehouse_id,
                           {"quantity": F.lit(quantity).cast("decimal(18,2)")})
    return TableSink(spark, "stock_quantity_set", output_dir).write("stock", changed)


STOCK_QUANTITY_SET_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT warehouse_id, product_id,
       CASE WHEN warehouse_id = 1 THEN CAST(120.00 AS DECIMAL(18,2)) ELSE quantity END AS quantity
FROM current_stock
"""


def sampled_warehouse_stock_load(spark: SparkSession, tables_dir: str, n: int = 3,
                                 seed: int = 7, output_dir: str | None = None) -> DataFrame:
    """Pick ``n`` warehouses pseudo-randomly (seeded MD5 order) and create a
    zero-quantity stock row for every known product already counted there."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "sampled_warehouse_stock_load", output_dir)
    # the order is total (hash, then id), so both outputs see the same choice
    chosen = (t.warehouses.orderBy(hash_rank(seed, "warehouse_id"), "warehouse_id")
                          .limit(n))
    pairs = (t.stock_levels.select("warehouse_id", "product_id")
             .join(F.broadcast(chosen.select("warehouse_id")), "warehouse_id", "left_semi")
             .join(t.products.select("product_id"), "product_id", "left_semi")
             .distinct()
             .select(F.col("warehouse_id").cast(T.ShortType()), "product_id",
                     F.lit(0).alias("quantity")))
    return sink.write_all({"warehouses": chosen, "stock": pairs})["stock"]


SAMPLED_WAREHOUSE_STOCK_LOAD_SQL = """
WITH chosen AS (
  SELECT warehouse_id FROM warehouses
  ORDER BY md5('7:' || CAST(warehouse_id AS VARCHAR)), warehouse_id LIMIT 3)
SELECT DISTINCT warehouse_id, product_id, 0 AS quantity
FROM stock_levels
WHERE warehouse_id IN (SELECT warehouse_id FROM chosen)
  AND product_id IN (SELECT product_id FROM products)
"""


def stock_snapshot_diff(spark: SparkSession, tables_dir: str,
                        base_as_of: dt.datetime = dt.datetime(2017, 12, 31, 23, 59, 59, 999999),
                        output_dir: str | None = None) -> DataFrame:
    """Differences between current stock and stock as of ``base_as_of``.

    The base snapshot and the diff are written side by side; applying the
    diff to the base gives the current state.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "stock_snapshot_diff", output_dir)
    key = ["warehouse_id", "product_id"]
    # one pass over the counts; base and difference are taken from this table
    states = sink.write("states", stock_at(t, {"base": base_as_of, "current": None}))
    base, current = (states.where(F.col(state).isNotNull()).select(*key, F.col(f"{state}.quantity").alias("quantity"))
                     for state in ("base", "current"))
    diff = diff_states(base, current, key, "quantity").select(
        *key, "op", F.col("base_value").alias("base_quantity"),
        F.col("value").alias("quantity"))
    return sink.write_all({"base": base, "diff": diff})["diff"]


STOCK_SNAPSHOT_DIFF_SQL = """
WITH base AS (
  SELECT warehouse_id, product_id, quantity FROM (
    SELECT s.*, row_number() OVER (PARTITION BY warehouse_id, product_id
        ORDER BY counted_at DESC, quantity DESC NULLS LAST) rn
    FROM stock_levels s
    WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses)
      AND product_id IN (SELECT product_id FROM products)
      AND counted_at <= TIMESTAMP '2017-12-31 23:59:59.999999') WHERE rn = 1),
""" + CURRENT_STOCK_CTE + """
SELECT coalesce(b.warehouse_id, c.warehouse_id) AS warehouse_id,
       coalesce(b.product_id, c.product_id) AS product_id,
       CASE WHEN b.product_id IS NULL THEN 'insert'
            WHEN c.product_id IS NULL THEN 'delete' ELSE 'update' END AS op,
       b.quantity AS base_quantity, c.quantity AS quantity
FROM base b FULL OUTER JOIN current_stock c
  ON b.warehouse_id = c.warehouse_id AND b.product_id = c.product_id
WHERE b.product_id IS NULL OR c.product_id IS NULL
   OR b.quantity IS DISTINCT FROM c.quantity
"""


def stock_cover_days(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW,
                     days: int = 90) -> DataFrame:
    """Days of demand each product's current stock covers, from the ordered
    quantity of the last ``days`` days."""
    t = Tables(spark, tables_dir)
    stock = (current_stock(t).groupBy("product_id")
             .agg(F.sum("quantity").alias("stock")))
    since = now - dt.timedelta(days=days)
    orders = (t.order_headers.select("order_id", "ordered_at")
              .where((F.col("ordered_at") >= ntz_literal(since)) & (F.col("ordered_at") < ntz_literal(now))))
    demand = (distinct_lines(t, "product_id", "quantity", orders=orders)
              .groupBy("product_id")
              .agg((F.sum("quantity") / F.lit(float(days))).alias("daily_demand")))
    joined = stock.join(demand, "product_id", "left")
    daily = F.coalesce(F.col("daily_demand"), F.lit(0.0)).cast("double")
    return joined.select(
        "product_id", "stock", daily.alias("daily_demand"),
        F.when((daily > 0) & F.col("stock").isNotNull(),
               F.col("stock").cast("double") / daily).alias("cover_days"))


STOCK_COVER_DAYS_SQL = "WITH " + CURRENT_STOCK_CTE + ", " + DISTINCT_LINES_CTE + """,
stock AS (SELECT product_id, sum(quantity) AS stock FROM current_stock GROUP BY product_id),
demand AS (
  SELECT l.product_id, sum(l.quantity) / 90.0 AS daily_demand
  FROM lines l JOIN order_headers o USING (order_id)
  WHERE o.ordered_at >= TIMESTAMP '2018-07-05 12:00:00' - INTERVAL 90 DAY
    AND o.ordered_at < TIMESTAMP '2018-07-05 12:00:00'
  GROUP BY l.product_id)
SELECT s.product_id, s.stock, CAST(coalesce(d.daily_demand, 0) AS DOUBLE) AS daily_demand,
       CASE WHEN coalesce(d.daily_demand, 0) > 0 AND s.stock IS NOT NULL
            THEN CAST(s.stock AS DOUBLE) / d.daily_demand END AS cover_days
FROM stock s LEFT JOIN demand d USING (product_id)
"""


def best_seller_stock_load(spark: SparkSession, tables_dir: str,
                           category_pattern: str = "%fruit%", n: int = 10,
                           warehouse_id: int = 3, quantity: int = 100,
                           output_dir: str | None = None) -> DataFrame:
    """Load the ``n`` products with the most order lines among categories
    matching a LIKE pattern into a warehouse with ``quantity`` units each.

    Catalogue copy and stock in ``output_dir`` are shared by all runs, which add what
    is not there yet."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "best_seller_stock_load", output_dir)
    candidates = (t.products.where(like_ci("category", category_pattern))
                  .select("product_id", "code", "name", "list_price"))
    counts = (distinct_lines(t, "product_id", products=candidates)
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count")))
    chosen = (candidates.join(counts, "product_id", "left")
              .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
              .orderBy(F.desc("line_count"), "product_id").limit(n)
              .withColumns({"warehouse_id": F.lit(warehouse_id).cast(T.ShortType()),
                            "quantity": F.lit(quantity).cast("int")}))
    chosen = sink.write("chosen", chosen)
    stored = StoredTables(spark, output_dir or sink.root)
    new = {"products": (chosen.select("product_id", "code", "name", "list_price"), ["product_id"]),
           "stock": (chosen.select("warehouse_id", "product_id", "quantity"), ["warehouse_id", "product_id"])}
    stored.append({name: append_new(stored.read(name, rows.schema), rows, key) for name, (rows, key) in new.items()})
    return chosen


BEST_SELLER_STOCK_LOAD_SQL = "WITH " + DISTINCT_LINES_CTE + """,
counts AS (SELECT product_id, count(*) AS line_count FROM lines GROUP BY product_id)
SELECT p.product_id, p.code, p.name, p.list_price,
       CAST(coalesce(c.line_count, 0) AS BIGINT) AS line_count,
       CAST(3 AS SMALLINT) AS warehouse_id, 100 AS quantity
FROM products p LEFT JOIN counts c USING (product_id)
WHERE p.category ILIKE '%fruit%'
ORDER BY line_count DESC, p.product_id LIMIT 10
"""


class RejectedBatch(ValueError):
    """A batch failed a check; nothing was written."""


def product_fanout_insert(spark: SparkSession, tables_dir: str,
                          new_products: list[tuple[str, str, str]] | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Add new products and a zero-stock row for each in every warehouse.

    New ids continue after the largest existing product_id, in code order. A
    new code that clashes with an existing one (ignoring case and trailing
    spaces) is rejected together with its stock rows. Two new products with
    the same code fail the whole batch. Every output is built and checked
    before anything is written. Products that earlier runs added to ``output_dir``
    count as existing. The warehouse list is fixed and small, and
    the batch is the caller's, so the fan-out is an explode of the batch over
    the warehouse rows.
    """
    if new_products is None:
        new_products = [("NEW-0001", "Quince jam", "12.50"), ("NEW-0002", "Fig spread", "7.00")]
    keys = [code.rstrip(" ").lower() for code, _, _ in new_products]
    if len(set(keys)) != len(keys):
        raise RejectedBatch("the batch holds the same product code twice")
    t = Tables(spark, tables_dir)
    batch = spark.createDataFrame(new_products, "code string, name string, price string")
    batch = batch.withColumn("list_price", F.col("price").cast("decimal(18,2)")).drop("price")
    stored = StoredTables.of_job(spark, "product_fanout_insert", output_dir)
    known = t.products.select("product_id", "code")
    known = known.unionByName(stored.read("products", known.schema))
    top = known.agg(F.coalesce(F.max("product_id"), F.lit(0)).alias("m"))
    # the batch is a handful of caller-supplied rows: a global window is fine here
    numbered = batch.withColumn(
        "product_id", top.scalar() + F.row_number().over(Window.orderBy("code")))
    existing = known.select(text_key("code").alias("_k")).distinct()
    accepted = (numbered.join(existing, text_key(numbered["code"]) == existing["_k"], "left_anti")
                .select("product_id", "code", "name", "list_price"))
    accepted_rows = accepted.collect()  # at most the caller's batch
    products = spark.createDataFrame(accepted_rows, accepted.schema)
    stock_schema = "product_id bigint, code string, warehouse_id smallint, quantity decimal(18,2)"
    if accepted_rows:
        new_rows = [F.struct(F.lit(r["product_id"]).cast("bigint").alias("product_id"),
                             F.lit(r["code"]).alias("code")) for r in accepted_rows]
        stock = (t.warehouses.select("warehouse_id", F.explode(F.array(*new_rows)).alias("p"))
                 .select("p.product_id", "p.code", "warehouse_id",
                         F.lit(0).cast("decimal(18,2)").alias("quantity")))
    else:
        stock = spark.createDataFrame([], stock_schema)
    return stored.append({"products": products, "stock": stock})["stock"]


PRODUCT_FANOUT_INSERT_SQL = """
WITH batch AS (
  SELECT * FROM (VALUES ('NEW-0001', 'Quince jam', 12.50), ('NEW-0002', 'Fig spread', 7.00)) v(code, name, price)),
numbered AS (
  SELECT b.*, (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY code) AS product_id
  FROM batch b),
accepted AS (
  SELECT * FROM numbered n
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE lower(rtrim(p.code)) = lower(rtrim(n.code))))
SELECT a.product_id, a.code, w.warehouse_id, CAST(0 AS DECIMAL(18,2)) AS quantity
FROM accepted a, warehouses w
"""


def stock_value_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock valued at list price per warehouse and product category.

    Products without a price add quantity but no value; a category-less
    product is its own (NULL) category.
    """
    t = Tables(spark, tables_dir)
    products = t.products.select("product_id", "category", "list_price")
    warehouses = F.broadcast(t.warehouses.select("warehouse_id", F.col("code").alias("warehouse_code")))
    return (current_stock(t).join(products, "product_id").join(warehouses, "warehouse_id")
            .groupBy("warehouse_id", "warehouse_code", "category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("quantity").alias("quantity"),
                 F.sum(F.col("quantity") * F.col("list_price")).cast("decimal(38,2)").alias("stock_value")))


STOCK_VALUE_BY_WAREHOUSE_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT s.warehouse_id, w.code AS warehouse_code, p.category, count(*) AS product_count,
       sum(s.quantity) AS quantity, CAST(sum(s.quantity * p.list_price) AS DECIMAL(38,2)) AS stock_value
FROM current_stock s JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
GROUP BY 1, 2, 3
"""


def stale_stock_counts(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW,
                       max_age_days: int = 365) -> DataFrame:
    """Current stock rows whose latest count is more than ``max_age_days``
    old at ``now``, oldest first per warehouse: candidates for a recount."""
    t = Tables(spark, tables_dir)
    age = F.datediff(F.lit(now.date()), F.to_date("counted_at"))
    return (current_stock(t).withColumn("age_days", age)
            .where(F.col("age_days") > max_age_days)
            .select("warehouse_id", "product_id", "quantity", "counted_at", "age_days"))


STALE_STOCK_COUNTS_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT warehouse_id, product_id, quantity, counted_at,
       CAST(datediff('day', CAST(counted_at AS DATE), DATE '2018-07-05') AS INTEGER) AS age_days
FROM current_stock
WHERE datediff('day', CAST(counted_at AS DATE), DATE '2018-07-05') > 365
"""


def product_delete_by_code(spark: SparkSession, tables_dir: str, code: str | None = None,
                           output_dir: str | None = None) -> DataFrame:
    """Delete the products with a given code together with their stock everywhere.

    Case and trailing spaces of codes do not matter. By default the code of the
    product with the smallest id.
    """
    t = Tables(spark, tables_dir)
    if code is None:
        first = t.products.orderBy("product_id").select("code").first()
        code = first["code"] if first else ""
    hit = text_key("code") == text_key(F.lit(code))
    doomed = t.products.where(hit).select("product_id")
    written = TableSink(spark, "product_delete_by_code", output_dir).write_all({
        "products": delete_where(t.products, hit),
        "stock": survivors(current_stock(t), ["product_id"], doomed, ["product_id"])})
    return written["stock"].select("warehouse_id", "product_id", "quantity")


PRODUCT_DELETE_BY_CODE_SQL = "WITH " + CURRENT_STOCK_CTE + """
SELECT warehouse_id, product_id, quantity FROM current_stock
WHERE product_id NOT IN (SELECT product_id FROM products WHERE lower(rtrim(code)) = (
  SELECT lower(rtrim(code)) FROM products ORDER BY product_id LIMIT 1))
"""
