"""Shop orders: year copies, validated line ingest, revenue reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerloom.functions import digit_mask, text_key, to_scale0
from ledgerloom.operators.checks import clashes
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.plans.common import DISTINCT_LINES_CTE, distinct_lines, in_day_range, in_year
from ledgerloom.sources import RAW_SCHEMAS, StoredTables, Tables, TableSink

LINE_COLUMNS = ["order_id", "line_no", "product_id", "quantity", "unit_price",
                "discount", "line_total"]


def order_year_load(spark: SparkSession, tables_dir: str, year: int = 2016,
                    output_dir: str | None = None) -> DataFrame:
    """Copy one calendar year's orders, their lines and the products sold,
    with money at scale 0. Lines naming an unknown product are rejected."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "order_year_load", output_dir)
    orders = sink.write("orders", t.order_headers.where(in_year("ordered_at", year)).select(
        "order_id", "number", F.to_date("ordered_at").alias("day"),
        to_scale0("total").alias("order_total")))
    products = t.products.select("product_id", F.lit(True).alias("_known"))
    lines = (distinct_lines(t, *LINE_COLUMNS, orders=orders)
             .join(products, "product_id", "left"))
    # the year's lines are read from the whole table once; all outputs start from this copy
    lines = sink.write("checked_lines", lines)
    rejects = lines.where(F.col("_known").isNull()).select(
        *LINE_COLUMNS, F.lit("unknown product").alias("reason"))
    kept = lines.where(F.col("_known")).select(
        "order_id", "line_no", "product_id", "quantity",
        to_scale0("unit_price").alias("unit_price"), to_scale0("discount").alias("discount"),
        to_scale0("line_total").alias("line_total"))
    sold = (t.products.join(kept.select("product_id").distinct(), "product_id", "left_semi")
            .select("product_id", "code", "name", "category", to_scale0("list_price").alias("price")))
    kept = sink.write_all({"line_rejects": rejects, "lines": kept, "products": sold})["lines"]
    return (kept.join(orders, "order_id")
            .select("order_id", "number", "day", "order_total", "line_no", "product_id",
                    "quantity", "unit_price", "discount", "line_total"))


ORDER_YEAR_LOAD_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT o.order_id, o.number, CAST(o.ordered_at AS DATE) AS day,
       CAST(round(o.total, 0) AS DECIMAL(18,0)) AS order_total, l.line_no, l.product_id,
       l.quantity, CAST(round(l.unit_price, 0) AS DECIMAL(18,0)) AS unit_price,
       CAST(round(l.discount, 0) AS DECIMAL(18,0)) AS discount,
       CAST(round(l.line_total, 0) AS DECIMAL(18,0)) AS line_total
FROM order_headers o JOIN lines l USING (order_id)
WHERE year(o.ordered_at) = 2016 AND l.product_id IN (SELECT product_id FROM products)
"""


def order_ingest_validated(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Ingest raw order lines into a clean line table.

    Exact repeats collapse; a line needs an existing order and product and a
    quantity and unit price. Invalid lines are quarantined with the first
    rule they break, so clean plus quarantined rows cover every distinct row.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "order_ingest_validated", output_dir)
    lines = (distinct_lines(t, *LINE_COLUMNS)
             .join(t.order_headers.select("order_id", F.lit(True).alias("_order")), "order_id", "left")
             .join(t.products.select("product_id", F.lit(True).alias("_product")), "product_id", "left"))
    rule = (F.when(F.col("_order").isNull(), "unknown order")
             .when(F.col("_product").isNull(), "unknown product")
             .when(F.col("quantity").isNull(), "missing quantity")
             .when(F.col("unit_price").isNull(), "missing unit price"))
    quarantine = lines.where(rule.isNotNull()).select(*LINE_COLUMNS, rule.alias("rule"))
    clean = lines.where(rule.isNull()).select(
        "order_id", "line_no", "product_id", "quantity", "unit_price",
        F.coalesce("discount", F.lit(0).cast("decimal(5,2)")).alias("discount"), "line_total")
    return sink.write_all({"line_quarantine": quarantine, "lines": clean})["lines"]


ORDER_INGEST_VALIDATED_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT order_id, line_no, product_id, quantity, unit_price,
       coalesce(discount, CAST(0 AS DECIMAL(5,2))) AS discount, line_total
FROM lines
WHERE order_id IN (SELECT order_id FROM order_headers)
  AND product_id IN (SELECT product_id FROM products)
  AND quantity IS NOT NULL AND unit_price IS NOT NULL
"""


def active_client_name_split(spark: SparkSession, tables_dir: str, year: int = 2016,
                             output_dir: str | None = None) -> DataFrame:
    """Customers who ordered in ``year``, named from the shipping contact of
    their first order that year: first name before the first space, the
    rest (trimmed) as surname, and an e-mail from the dotted name.

    Client ids continue after those that earlier runs loaded into ``output_dir``."""
    t = Tables(spark, tables_dir)
    stored = StoredTables.of_job(spark, "active_client_name_split", output_dir)
    orders = t.order_headers.where(in_year("ordered_at", year))
    first = pick_per_key(orders, ["customer_id"], ["ordered_at", "order_id"],
                         ["ship_name", "ship_city"], largest=False)
    s = F.trim("ship_name")
    pos = F.instr(s, " ")
    rows = first.select(
        "customer_id",
        F.when(pos > 0, F.expr("substring(trim(ship_name), 1, instr(trim(ship_name), ' ') - 1)"))
         .otherwise(F.lit("")).alias("first_name"),
        F.trim(F.expr("substring(trim(ship_name), instr(trim(ship_name), ' ') + 1)")).alias("last_name"),
        F.col("ship_city").alias("city"),
        F.concat(F.lower(F.replace(s, F.lit(" "), F.lit("."))), F.lit("@mail.example.org")).alias("email"))
    last = stored.read("clients", T.StructType([T.StructField("client_id", T.LongType())]))
    last_id = last.agg(F.coalesce(F.max("client_id"), F.lit(0))).first()[0]
    keyed = assign_dense_keys(rows, ["customer_id"], "client_id", after=last_id)
    written = stored.append({"clients": keyed})["clients"]
    return written.select("customer_id", "first_name", "last_name", "city", "email")


ACTIVE_CLIENT_NAME_SPLIT_SQL = """
WITH firsts AS (
  SELECT customer_id, arg_min(trim(ship_name), (ordered_at, order_id)) AS s,
         arg_min(ship_city, (ordered_at, order_id)) AS city
  FROM order_headers WHERE year(ordered_at) = 2016 GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN strpos(s, ' ') > 0 THEN substr(s, 1, strpos(s, ' ') - 1) ELSE '' END AS first_name,
       trim(substr(s, strpos(s, ' ') + 1)) AS last_name,
       city, lower(replace(s, ' ', '.')) || '@mail.example.org' AS email
FROM firsts
"""


def revenue_by_price_rows(t: Tables, code: str | None = None) -> DataFrame:
    products = t.products.select("product_id", "code", "name")
    if code is not None:
        products = products.where(text_key("code") == text_key(F.lit(code)))
    lines = (distinct_lines(t, "product_id", "quantity", "unit_price", "line_total",
                            products=products if code is not None else None)
             .where(F.col("unit_price").isNotNull()))
    return (lines.join(products, "product_id")
            .groupBy("code", "name", "unit_price")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("line_total").alias("revenue")))


def product_revenue_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue per product code, name and line unit price."""
    return revenue_by_price_rows(Tables(spark, tables_dir))


PRODUCT_REVENUE_BY_PRICE_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT p.code, p.name, l.unit_price, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       sum(l.line_total) AS revenue
FROM lines l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL
GROUP BY p.code, p.name, l.unit_price
"""


def product_revenue_report(spark: SparkSession, tables_dir: str,
                           code: str | None = "P00-000001") -> DataFrame:
    """Product revenue by unit price for one code, or all when ``code`` is None."""
    return revenue_by_price_rows(Tables(spark, tables_dir), code)


PRODUCT_REVENUE_REPORT_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT p.code, p.name, l.unit_price, CAST(sum(l.quantity) AS BIGINT) AS quantity,
       sum(l.line_total) AS revenue
FROM lines l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL AND lower(rtrim(p.code)) = lower(rtrim('P00-000001'))
GROUP BY p.code, p.name, l.unit_price
"""


def order_id_digit_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order id rendered in the digit mask ###-##-####."""
    t = Tables(spark, tables_dir)
    return t.order_headers.select("order_id", digit_mask("order_id").alias("masked"))


ORDER_ID_DIGIT_MASK_SQL = """
WITH d AS (SELECT order_id, CAST(order_id AS VARCHAR) AS s FROM order_headers),
p AS (SELECT order_id, lpad(s, CAST(greatest(length(s), 9) AS INTEGER), '0') AS s FROM d)
SELECT order_id, substr(s, 1, length(s) - 6) || '-' || substr(s, length(s) - 5, 2) || '-'
       || substr(s, length(s) - 3, 4) AS masked
FROM p
"""


def order_line_totals(t: Tables) -> DataFrame:
    """Per order: the sum of line_total over its distinct lines."""
    return (distinct_lines(t, "line_total").groupBy("order_id")
            .agg(F.sum("line_total").alias("line_revenue")))


def monthly_revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and line revenue per customer country and calendar month.

    Lines are summed per order first, so the join to orders and the final
    grouping see one row per order instead of one per line.
    """
    t = Tables(spark, tables_dir)
    orders = (t.order_headers.select("order_id", "customer_id", "ordered_at")
              .join(t.persons.select(F.col("person_id").alias("customer_id"), "country"),
                    "customer_id"))
    per_order = orders.join(order_line_totals(t), "order_id", "left")
    return (per_order.groupBy("country", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("line_revenue").cast("decimal(38,2)").alias("revenue")))


MONTHLY_REVENUE_BY_COUNTRY_SQL = "WITH " + DISTINCT_LINES_CTE + """,
per_order AS (SELECT order_id, sum(line_total) AS r FROM lines GROUP BY order_id)
SELECT p.country, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
       count(*) AS order_count, CAST(sum(r) AS DECIMAL(38,2)) AS revenue
FROM order_headers o JOIN persons p ON p.person_id = o.customer_id
LEFT JOIN per_order USING (order_id)
GROUP BY 1, 2
"""


def product_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often order lines are sold at a price other than the catalogue
    price, per product with a price: line count, drifted lines and the range
    of unit prices seen."""
    t = Tables(spark, tables_dir)
    products = t.products.where(F.col("list_price").isNotNull()).select("product_id", "code", "list_price")
    lines = (distinct_lines(t, "product_id", "unit_price", products=products)
             .where(F.col("unit_price").isNotNull()))
    return (lines.join(products, "product_id")
            .groupBy("product_id", "code", "list_price")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("unit_price") != F.col("list_price")).alias("drifted_lines"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price")))


PRODUCT_PRICE_DRIFT_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT p.product_id, p.code, p.list_price, count(*) AS line_count,
       count(*) FILTER (WHERE l.unit_price <> p.list_price) AS drifted_lines,
       min(l.unit_price) AS min_unit_price, max(l.unit_price) AS max_unit_price
FROM lines l JOIN products p USING (product_id)
WHERE l.unit_price IS NOT NULL AND p.list_price IS NOT NULL
GROUP BY 1, 2, 3
"""


def order_total_reconciliation(spark: SparkSession, tables_dir: str,
                               tolerance: str = "0.01") -> DataFrame:
    """Recorded order totals against the sum of their distinct lines, per
    order source and calendar month: order count, both totals, and the
    orders that disagree by more than ``tolerance`` or miss either side.

    Lines are summed per order first, so the final grouping sees one row
    per order.
    """
    t = Tables(spark, tables_dir)
    rows = (t.order_headers.select("order_id", "source", "ordered_at", "total")
            .join(order_line_totals(t), "order_id", "left"))
    gap = F.col("total") - F.col("line_revenue")
    disagrees = gap.isNull() | (F.abs(gap) > F.lit(tolerance).cast("decimal(18,2)"))
    return (rows.groupBy("source", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total").cast("decimal(38,2)").alias("recorded_total"),
                 F.sum("line_revenue").cast("decimal(38,2)").alias("line_total"),
                 F.count_if(disagrees).alias("mismatched_orders")))


ORDER_TOTAL_RECONCILIATION_SQL = "WITH " + DISTINCT_LINES_CTE + """,
per_order AS (SELECT order_id, sum(line_total) AS s FROM lines GROUP BY order_id)
SELECT o.source, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month, count(*) AS order_count,
       CAST(sum(o.total) AS DECIMAL(38,2)) AS recorded_total, CAST(sum(p.s) AS DECIMAL(38,2)) AS line_total,
       count(*) FILTER (WHERE o.total - p.s IS NULL OR abs(o.total - p.s) > 0.01) AS mismatched_orders
FROM order_headers o LEFT JOIN per_order p USING (order_id)
GROUP BY 1, 2
"""


def order_number_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose number is also another order's number (case and
    trailing spaces ignored)."""
    t = Tables(spark, tables_dir)
    return clashes(t.order_headers, "order_id", "number", text_key("number"), "number_key")


ORDER_NUMBER_CLASHES_SQL = """
SELECT order_id, number_key, number, clash_size FROM (
  SELECT order_id, lower(rtrim(number)) AS number_key, number,
         count(*) OVER (PARTITION BY lower(rtrim(number))) AS clash_size
  FROM order_headers) WHERE clash_size > 1
"""


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each
    later month, and their share of the cohort."""
    month = F.trunc(F.to_date("ordered_at"), "month")
    active = Tables(spark, tables_dir).order_headers.select("customer_id", month.alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    counts = (active.join(first, "customer_id").groupBy("cohort", since.alias("months_since"))
                    .agg(F.count(F.lit(1)).alias("customers")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM order_headers),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""


def product_companions(spark: SparkSession, tables_dir: str, best: int = 5) -> DataFrame:
    """For each product the ``best`` other products most often found on the same orders.

    Each order gives every two of its products once, and the counts of each pair are added up before
    they are shuffled. The best companions are then picked in every task first, so a product that is
    on very many orders hands on only a few rows a task.
    """
    t = Tables(spark, tables_dir)
    products = (t.order_lines.select("order_id", "product_id")
                .join(t.products.select("product_id"), "product_id", "left_semi")
                .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("p"))
                .where(F.size("p") > 1))
    pairs = (products.select("p", F.posexplode("p").alias("i", "a"))
             .select("a", F.explode(F.expr("slice(p, i + 2, size(p))")).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("order_count")))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("c"), "order_count")
    order = Window.partitionBy("product_id").orderBy(F.desc("order_count"), "companion_id")
    return (both.select("c.*", "order_count").withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= best)
            .select("product_id", "position", "companion_id", "order_count"))


PRODUCT_COMPANIONS_SQL = """
WITH on_order AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IN (SELECT product_id FROM products)),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS order_count
  FROM on_order a JOIN on_order b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER w AS position, companion_id, order_count FROM pairs
WINDOW w AS (PARTITION BY product_id ORDER BY order_count DESC, companion_id)
QUALIFY position <= 5
"""


def _order_tables(folder: str, spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(os.path.join(folder, name))
            for name in ("order_headers", "order_lines", "order_warehouses")}


def order_archive_move(spark: SparkSession, tables_dir: str, before: dt.date = dt.date(2017, 1, 1),
                       output_dir: str | None = None) -> DataFrame:
    """Move orders placed before a date, with their lines and warehouse rows, to an archive folder,
    and total each customer's orders from both folders.

    The other folder gets all the rest, also rows that name no order. Orders and lines of each
    folder are reduced to a row per customer before the folders meet.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "order_archive_move", output_dir)
    old = F.col("ordered_at") < F.lit(before).cast("timestamp_ntz")
    archived = t.order_headers.where(old).select("order_id")
    moved = {"archive/order_headers": t.order_headers.where(old), "current/order_headers": t.order_headers.where(~old)}
    for name in ("order_lines", "order_warehouses"):
        moved[f"archive/{name}"] = t.get(name).join(archived, "order_id", "left_semi").select(*t.get(name).columns)
        moved[f"current/{name}"] = t.get(name).join(archived, "order_id", "left_anti").select(*t.get(name).columns)
    sink.write_all(moved)

    def totals(folder: str) -> DataFrame:
        tables = _order_tables(sink.path(folder), spark)
        lines = tables["order_lines"].select("order_id", "line_no", "line_total").dropDuplicates(["order_id", "line_no"])
        sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("total"))
        return (tables["order_headers"].select("order_id", "customer_id").join(sums, "order_id", "left")
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias(f"{folder}_orders"), F.sum("total").alias(f"{folder}_total")))

    both = totals("archive").join(totals("current"), "customer_id", "full_outer")
    return both.select(
        "customer_id", *[F.coalesce(f"{folder}_orders", F.lit(0)).alias(name) for folder, name in
                         (("archive", "archived_orders"), ("current", "current_orders"))],
        *[F.coalesce(f"{folder}_total", F.lit(0)).cast("decimal(38,2)").alias(name) for folder, name in
          (("archive", "archived_total"), ("current", "current_total"))])


ORDER_ARCHIVE_MOVE_SQL = "WITH " + DISTINCT_LINES_CTE + """,
totals AS (SELECT order_id, sum(line_total) AS line_sum FROM lines GROUP BY order_id)
SELECT customer_id, count(*) FILTER (WHERE ordered_at < DATE '2017-01-01') AS archived_orders,
       count(*) FILTER (WHERE ordered_at >= DATE '2017-01-01') AS current_orders,
       CAST(coalesce(sum(line_sum) FILTER (WHERE ordered_at < DATE '2017-01-01'), 0) AS DECIMAL(38,2)) AS archived_total,
       CAST(coalesce(sum(line_sum) FILTER (WHERE ordered_at >= DATE '2017-01-01'), 0) AS DECIMAL(38,2)) AS current_total
FROM order_headers LEFT JOIN totals USING (order_id) GROUP BY customer_id
"""


def product_purchase_forecast(spark: SparkSession, tables_dir: str,
                              start: dt.date = dt.date(2018, 6, 7)) -> DataFrame:
    """Units of each product expected in the four weeks from ``start``, and how many to buy beyond the stock on hand.

    The forecast is the average over the thirteen four-week periods before ``start``; returns subtract, and
    it is never negative. Products without stock figure have no amount to buy.
    """
    t = Tables(spark, tables_dir)
    year = in_day_range("ordered_at", start - dt.timedelta(weeks=52), start - dt.timedelta(days=1))
    sold = (distinct_lines(t, "product_id", "quantity", orders=t.order_headers.where(year))
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    forecast = F.greatest(F.coalesce("units", F.lit(0)) / F.lit(13.0), F.lit(0.0))
    missing = F.greatest(F.ceil(F.col("forecast") - F.col("on_hand")), F.lit(0).cast("long"))
    return (t.products.select("product_id", "on_hand").join(sold, "product_id", "left")
            .select("product_id", forecast.alias("forecast"), "on_hand")
            .withColumn("to_buy", F.when(F.col("on_hand").isNotNull(), missing)))


PRODUCT_PURCHASE_FORECAST_SQL = "WITH " + DISTINCT_LINES_CTE + """,
sold AS (
  SELECT product_id, sum(quantity) AS units FROM lines JOIN order_headers USING (order_id)
  WHERE ordered_at >= DATE '2017-06-08' AND ordered_at < DATE '2018-06-07' GROUP BY product_id),
expected AS (
  SELECT p.product_id, greatest(coalesce(units, 0) / 13.0, 0) AS forecast, p.on_hand
  FROM products p LEFT JOIN sold USING (product_id))
SELECT *, CASE WHEN on_hand IS NOT NULL THEN greatest(CAST(ceil(forecast - on_hand) AS BIGINT), 0) END AS to_buy FROM expected
"""
