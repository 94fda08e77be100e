"""Produce purchasing: buyers, incremental purchase loads and their reports.

Purchases are derived from orders sold by staff: per (buyer, product, day)
the crates are the summed line quantity and the quantity is 8 per crate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import currency_text, full_name, like_ci, sex_code
from ledgerloom.operators.changes import append_new
from ledgerloom.plans.common import PURCHASE_LINES_CTE, purchase_lines, purchases, spread_lines
from ledgerloom.sources import StoredTables, Tables, TableSink

PURCHASE_KEY = ["buyer_id", "product_id", "day"]
LOADED_BEFORE = dt.date(2017, 1, 1)


def new_purchases(t: Tables, loaded: DataFrame | None = None) -> DataFrame:
    """Purchase keys not yet in ``loaded``.

    Without a stored target, the loaded purchases are by definition the keys
    dated before 2017; since the day is part of the key, the anti join
    against them reduces to keeping the later days, which Spark then pushes
    into the order scan as a date range.
    """
    if loaded is None:
        return purchases(t, start=LOADED_BEFORE)
    return append_new(loaded, purchases(t), PURCHASE_KEY)


def _append_purchases(new: DataFrame, job: str, output_dir: str | None,
                      limit: int | None = None) -> DataFrame:
    """Append those of ``new`` that the stored target does not hold; return them.

    Every run given the same ``output_dir`` reads what is there and adds to it.
    """
    stored = StoredTables.of_job(new.sparkSession, job, output_dir)
    new = append_new(stored.read("purchases", new.schema), new, PURCHASE_KEY)
    return stored.append({"purchases": new if limit is None else new.limit(limit)})["purchases"]


def purchase_incremental_load(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Append purchases whose (buyer, product, day) key is not yet loaded."""
    return _append_purchases(new_purchases(Tables(spark, tables_dir)), "purchase_incremental_load", output_dir)


PURCHASE_INCREMENTAL_LOAD_SQL = "WITH " + PURCHASE_LINES_CTE + """
SELECT * FROM purchases WHERE day >= DATE '2017-01-01'
"""


def purchase_batch_limited(spark: SparkSession, tables_dir: str, limit: int = 100,
                           output_dir: str | None = None) -> DataFrame:
    """Append at most ``limit`` not-yet-loaded purchase keys as one bounded
    batch; which keys is left to the engine."""
    return _append_purchases(new_purchases(Tables(spark, tables_dir)), "purchase_batch_limited",
                             output_dir, limit)


def repeated_purchase_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase source lines whose (buyer, product, day) key occurs on more
    than one line."""
    t = Tables(spark, tables_dir)
    lines = spread_lines(t, purchase_lines(t), *PURCHASE_KEY)
    repeated = (lines.groupBy(*PURCHASE_KEY).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*PURCHASE_KEY))
    return (lines.join(repeated, PURCHASE_KEY, "left_semi")
            .select("order_id", "line_no", *PURCHASE_KEY, "quantity"))


REPEATED_PURCHASE_KEYS_SQL = "WITH " + PURCHASE_LINES_CTE + """
SELECT order_id, line_no, buyer_id, product_id, day, quantity FROM (
  SELECT *, count(*) OVER (PARTITION BY buyer_id, product_id, day) AS n FROM purchase_lines)
WHERE n > 1
"""


def buyer_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchased quantity and crates per buyer name and product name, by
    product name, then quantity descending. Namesakes merge."""
    t = Tables(spark, tables_dir)
    buyers = t.persons.select(F.col("person_id").alias("buyer_id"),
                              full_name("first_name", "last_name").alias("buyer_name"))
    products = t.products.select("product_id", F.col("name").alias("product_name"))
    return (purchases(t).join(buyers, "buyer_id").join(products, "product_id")
            .groupBy("buyer_name", "product_name")
            .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                 F.sum("crates").cast("bigint").alias("crates"))
            .orderBy(F.asc("product_name"), F.desc("quantity")))


BUYER_PRODUCT_TOTALS_SQL = "WITH " + PURCHASE_LINES_CTE + """
SELECT b.first_name || ' ' || b.last_name AS buyer_name, p.name AS product_name,
       CAST(sum(u.quantity) AS BIGINT) AS quantity, CAST(sum(u.crates) AS BIGINT) AS crates
FROM purchases u JOIN persons b ON b.person_id = u.buyer_id
JOIN products p ON p.product_id = u.product_id
GROUP BY 1, 2
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str,
                            start: dt.date = dt.date(2016, 12, 24),
                            end: dt.date = dt.date(2017, 8, 16),
                            min_qty: int = 1000, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest purchase revenue in a date
    range, among those with total quantity over ``min_qty``; revenue is also
    rendered as currency text."""
    t = Tables(spark, tables_dir)
    in_range = purchases(t, start, end).select("product_id", "quantity")
    products = t.products.select("product_id", "name", "list_price")
    grouped = (in_range.join(products, "product_id")
               .groupBy("name")
               .agg(F.sum("quantity").cast("bigint").alias("quantity"),
                    F.sum(F.col("quantity") * F.col("list_price")).cast("decimal(38,2)").alias("revenue")))
    top = (grouped.where(F.col("quantity") > min_qty)
           .orderBy(F.desc("revenue"), F.asc("name")).limit(n))
    return top.select("name", "revenue", currency_text("revenue").alias("revenue_text"), "quantity")


TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + PURCHASE_LINES_CTE + """,
g AS (
  SELECT p.name, CAST(sum(u.quantity) AS BIGINT) AS quantity,
         CAST(sum(u.quantity * p.list_price) AS DECIMAL(38,2)) AS revenue
  FROM purchases u JOIN products p USING (product_id)
  WHERE u.day BETWEEN DATE '2016-12-24' AND DATE '2017-08-16'
  GROUP BY p.name HAVING sum(u.quantity) > 1000
  ORDER BY revenue DESC NULLS LAST, name LIMIT 10)
SELECT name, revenue,
       replace(replace(replace(format('{:,.2f}', round(revenue, 2)), ',', '#'), '.', ','), '#', '.') || ' KM'
         AS revenue_text,
       quantity
FROM g
"""


def buyers(t: Tables) -> DataFrame:
    return t.persons.where(F.col("kind") == "buyer")


def youngest_buyer_load(spark: SparkSession, tables_dir: str, n: int = 5, exclude: int = 10,
                        output_dir: str | None = None) -> DataFrame:
    """Load the ``n`` youngest staff members (one id excluded) as produce
    buyers with a date-based personal number, sex code and e-mail."""
    t = Tables(spark, tables_dir)
    staff = (t.persons.where((F.col("kind") == "employee") & (F.col("person_id") != exclude))
             .orderBy(F.desc("born"), "person_id").limit(n))
    rows = staff.select(
        "person_id", "first_name", "last_name",
        F.concat(F.reverse(F.date_format("born", "yyyy")), F.dayofmonth("born").cast("string"),
                 F.month("born").cast("string"), F.right("phone", F.lit(4))).alias("personal_no"),
        sex_code("title", "Z", "M").alias("sex"), "city",
        F.replace("address", F.lit(" "), F.lit("_")).alias("address"),
        F.concat("first_name", F.lit("_"), "last_name", F.lit("@edu.example.org")).alias("email"),
        F.lit(True).alias("active"))
    return TableSink(spark, "youngest_buyer_load", output_dir).write("buyers", rows)


YOUNGEST_BUYER_LOAD_SQL = """
WITH s AS (
  SELECT * FROM persons WHERE kind = 'employee' AND person_id <> 10
  ORDER BY born DESC, person_id LIMIT 5)
SELECT person_id, first_name, last_name,
       reverse(strftime(born, '%Y')) || CAST(day(born) AS VARCHAR) || CAST(month(born) AS VARCHAR)
         || right(phone, 4) AS personal_no,
       CASE WHEN lower(title) IN ('ms.', 'mrs.') THEN 'Z' ELSE 'M' END AS sex, city,
       replace(address, ' ', '_') AS address,
       first_name || '_' || last_name || '@edu.example.org' AS email, true AS active
FROM s
"""


# The clock's date fills a buyer's birth date when a load names no value.
DEFAULT_BORN = dt.date(2018, 7, 5)
BUYER_REQUIRED = ("first_name", "last_name", "email")


def buyer_default_insert(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Insert buyers naming only some columns: omitted ones (born, active)
    take their defaults, while an explicit NULL in a required column rejects
    the row instead of being defaulted."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "buyer_default_insert", output_dir)
    src = buyers(t).select("person_id", "first_name", "last_name", "city", "email")
    missing = None
    for c in reversed(BUYER_REQUIRED):
        missing = F.when(F.col(c).isNull(), F.lit(c)).otherwise(missing) if missing is not None \
            else F.when(F.col(c).isNull(), F.lit(c))
    quarantine = src.where(missing.isNotNull()).select("*", missing.alias("null_column"))
    accepted = src.where(missing.isNull()).withColumns(
        {"born": F.lit(DEFAULT_BORN), "active": F.lit(True)})
    return sink.write_all({"buyer_quarantine": quarantine, "buyers": accepted})["buyers"]


BUYER_DEFAULT_INSERT_SQL = """
SELECT person_id, first_name, last_name, city, email, DATE '2018-07-05' AS born, true AS active
FROM persons
WHERE kind = 'buyer' AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
"""


def buyer_deactivate(spark: SparkSession, tables_dir: str, city: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Mark buyers inactive when their city does not match ``city`` (a LIKE
    pattern; default the city of person 1) and they were born in 1960 or later."""
    t = Tables(spark, tables_dir)
    pattern = (F.lit(city) if city is not None
               else t.persons.where(F.col("person_id") == 1).select("city").scalar())
    inactive = F.coalesce(~like_ci("city", pattern) & (F.year("born") >= 1960), F.lit(False))
    rows = buyers(t).select("person_id", "first_name", "last_name", "city", "born",
                            (~inactive).alias("active"))
    written = TableSink(spark, "buyer_deactivate", output_dir).write("buyers", rows)
    return written.select("person_id", "active")


BUYER_DEACTIVATE_SQL = """
SELECT person_id,
       NOT coalesce(NOT (city ILIKE (SELECT city FROM persons WHERE person_id = 1))
                    AND year(born) >= 1960, false) AS active
FROM persons WHERE kind = 'buyer'
"""
