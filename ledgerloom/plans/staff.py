"""Staff registers and the retail sales reports of senior staff."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import (
    currency_text, date_text, full_name, is_female_title, like_ci, sex_code)
from ledgerloom.operators.changes import referenced, survivors
from ledgerloom.operators.keys import assign_dense_keys
from ledgerloom.plans.common import (
    NOW, SALES_END, SALES_START, SENIOR_SALES_CTE, in_day_range,
    senior_sales)
from ledgerloom.sources import Tables, TableSink

ADDRESS_WIDTH = 100


def staff(t: Tables) -> DataFrame:
    return t.persons.where(F.col("kind") == "employee")


def joined_address(prefix: str = "") -> F.Column:
    """country, city and street address joined by ', '; NULL without address."""
    return F.concat(F.col(prefix + "country"), F.lit(", "), F.col(prefix + "city"),
                    F.lit(", "), F.col(prefix + "address"))


def staff_profile_load(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW,
                       min_years: int = 60, output_dir: str | None = None) -> DataFrame:
    """Load staff older than ``min_years`` by calendar years with derived
    sex, personal number, joined address, e-mail, login and token."""
    t = Tables(spark, tables_dir)
    people = staff(t).where(F.lit(now.year) - F.year("born") > min_years)
    token = F.reverse(F.replace(
        F.concat(F.substring("notes", 16, 6), F.left("extension", F.lit(2)), F.lit(" "),
                 F.datediff("hired", "born").cast("string")),
        F.lit(" "), F.lit("#")))
    rows = people.select(
        "person_id", "first_name", "last_name",
        sex_code("title", "Zensko", "Musko").alias("sex"),
        date_text("born", "ddMMyyyy").alias("personal_no"), "born",
        joined_address().alias("address"),
        F.lower(F.concat("first_name", F.right(F.year("born").cast("string"), F.lit(2)),
                         F.lit("@staff.example.org"))).alias("email"),
        F.upper(full_name("first_name", "last_name", ".")).alias("login"),
        token.alias("token"))
    return TableSink(spark, "staff_profile_load", output_dir).write("staff", rows)


STAFF_PROFILE_LOAD_SQL = """
SELECT person_id, first_name, last_name,
       CASE WHEN lower(title) IN ('ms.', 'mrs.') THEN 'Zensko' ELSE 'Musko' END AS sex,
       strftime(born, '%d%m%Y') AS personal_no, born,
       country || ', ' || city || ', ' || address AS address,
       lower(first_name || right(CAST(year(born) AS VARCHAR), 2) || '@staff.example.org') AS email,
       upper(first_name || '.' || last_name) AS login,
       reverse(replace(substr(notes, 16, 6) || left(extension, 2) || ' '
                       || CAST(datediff('day', born, hired) AS VARCHAR), ' ', '#')) AS token
FROM persons WHERE kind = 'employee' AND 2018 - year(born) > 60
"""


def period_sales_load(spark: SparkSession, tables_dir: str, start: dt.date = SALES_START,
                      end: dt.date = SALES_END, output_dir: str | None = None) -> DataFrame:
    """Load the articles ordered in a date range and that range's sales by
    senior staff, summed per employee, article and day."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "period_sales_load", output_dir)
    orders = t.order_headers.where(in_day_range("ordered_at", start, end)).select("order_id")
    ordered = (t.order_lines.select("order_id", "product_id")
               .join(orders, "order_id", "left_semi").select("product_id").distinct())
    articles = (t.products.join(ordered, "product_id", "left_semi")
                .select("product_id", "name", F.round("list_price", 0).cast("decimal(18,0)").alias("price"),
                        "on_hand"))
    return sink.write_all({"articles": articles, "sales": senior_sales(t, start, end)})["sales"]


PERIOD_SALES_LOAD_SQL = "WITH " + SENIOR_SALES_CTE + " SELECT * FROM sales"


def sales_with_names(t: Tables, start: dt.date = SALES_START, end: dt.date = SALES_END) -> DataFrame:
    """Senior staff sales beside the employee's and the article's attributes."""
    people = staff(t).select(
        F.col("person_id").alias("employee_id"),
        full_name("first_name", "last_name").alias("employee_name"),
        "title", "born", "country", "city", "address")
    articles = t.products.select("product_id", F.col("name").alias("article_name"),
                                 "category", "list_price", "on_hand")
    return senior_sales(t, start, end).join(people, "employee_id").join(articles, "product_id")


def article_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles sold beyond their stock on hand in the sales period, with the
    shortfall to reorder."""
    t = Tables(spark, tables_dir)
    articles = t.products.select("product_id", "name", "on_hand")
    grouped = (senior_sales(t).join(articles, "product_id")
               .groupBy("name", "on_hand")
               .agg(F.sum("quantity").cast("decimal(28,0)").alias("ordered")))
    shortfall = (F.col("ordered") - F.col("on_hand")).cast("decimal(28,0)")
    return (grouped.withColumn("shortfall", shortfall)
            .where(F.col("shortfall") > 0))


ARTICLE_REORDER_SQL = "WITH " + SENIOR_SALES_CTE + """
SELECT p.name, p.on_hand, CAST(sum(s.quantity) AS DECIMAL(28,0)) AS ordered,
       CAST(sum(s.quantity) - p.on_hand AS DECIMAL(28,0)) AS shortfall
FROM sales s JOIN products p USING (product_id)
GROUP BY p.name, p.on_hand
HAVING sum(s.quantity) - p.on_hand > 0
"""


def _measures() -> list[F.Column]:
    return [F.concat(F.sum("quantity").cast("decimal(28,0)").cast("string"),
                     F.lit(" kom")).alias("quantity_text"),
            currency_text(F.sum(F.col("quantity") * F.col("list_price"))).alias("revenue_text")]


def staff_sales_by_country(spark: SparkSession, tables_dir: str,
                           prefix: str = "USA") -> DataFrame:
    """Pieces and revenue per staff member, article and category for staff
    whose joined address starts with ``prefix`` (case ignored)."""
    t = Tables(spark, tables_dir)
    head = F.left(joined_address(), F.lit(len(prefix)))
    rows = sales_with_names(t).where(F.upper(head) == F.lit(prefix.upper()))
    return (rows.groupBy("employee_name", "article_name",
                         F.coalesce("category", F.lit("N/A")).alias("category"))
            .agg(*_measures()))


_CURRENCY_SQL = ("replace(replace(replace(format('{{:,.2f}}', round({x}, 2)), ',', '#'), '.', ','), '#', '.')"
                 " || ' KM'")

STAFF_SALES_BY_COUNTRY_SQL = "WITH " + SENIOR_SALES_CTE + """
SELECT e.first_name || ' ' || e.last_name AS employee_name, p.name AS article_name,
       coalesce(p.category, 'N/A') AS category,
       CAST(CAST(sum(s.quantity) AS DECIMAL(28,0)) AS VARCHAR) || ' kom' AS quantity_text,
       """ + _CURRENCY_SQL.format(x="sum(s.quantity * p.list_price)") + """ AS revenue_text
FROM sales s JOIN persons e ON e.person_id = s.employee_id
JOIN products p ON p.product_id = s.product_id
WHERE upper(left(e.country || ', ' || e.city || ', ' || e.address, 3)) = 'USA'
GROUP BY 1, 2, 3
"""


def staff_sales_on_dates(spark: SparkSession, tables_dir: str,
                         initials: Sequence[str] = ("G", "R"),
                         dates: Sequence[dt.date] = (dt.date(2017, 8, 22), dt.date(2017, 9, 22))
                         ) -> DataFrame:
    """Per female staff member, article and day: pieces and revenue for
    uncategorised articles whose name starts with one of ``initials``, on
    the given dates."""
    t = Tables(spark, tables_dir)
    starts = F.lit(False)
    for letter in initials:
        starts = starts | like_ci("article_name", letter + "%")
    rows = (sales_with_names(t)
            .where(is_female_title("title") & F.col("category").isNull() & starts
                   & F.col("day").isin(*dates)))
    return (rows.groupBy("employee_name", "article_name", "day")
            .agg(*_measures())
            .select("employee_name", "article_name", F.lit("N/A").alias("category"),
                    "quantity_text", "revenue_text", "day"))


STAFF_SALES_ON_DATES_SQL = "WITH " + SENIOR_SALES_CTE + """
SELECT e.first_name || ' ' || e.last_name AS employee_name, p.name AS article_name,
       'N/A' AS category,
       CAST(CAST(sum(s.quantity) AS DECIMAL(28,0)) AS VARCHAR) || ' kom' AS quantity_text,
       """ + _CURRENCY_SQL.format(x="sum(s.quantity * p.list_price)") + """ AS revenue_text,
       s.day
FROM sales s JOIN persons e ON e.person_id = s.employee_id
JOIN products p ON p.product_id = s.product_id
WHERE lower(e.title) IN ('ms.', 'mrs.') AND p.category IS NULL
  AND (p.name ILIKE 'G%' OR p.name ILIKE 'R%')
  AND s.day IN (DATE '2017-08-22', DATE '2017-09-22')
GROUP BY 1, 2, s.day
"""


def staff_sales_count(spark: SparkSession, tables_dir: str,
                      start: dt.date = dt.date(2017, 8, 1),
                      end: dt.date = dt.date(2017, 8, 31)) -> DataFrame:
    """Number of sales rows per staff member in a month of the sales period,
    with birth date and sex, most first."""
    t = Tables(spark, tables_dir)
    rows = sales_with_names(t).where(F.col("day").between(F.lit(start), F.lit(end)))
    return (rows.groupBy("employee_name", date_text("born").alias("born"),
                         sex_code("title", "Zensko", "Musko").alias("sex"))
            .agg(F.count(F.lit(1)).alias("sales_count"))
            .orderBy(F.desc("sales_count"), "employee_name", "born", "sex"))


STAFF_SALES_COUNT_SQL = "WITH " + SENIOR_SALES_CTE + """
SELECT e.first_name || ' ' || e.last_name AS employee_name, strftime(e.born, '%d.%m.%Y') AS born,
       CASE WHEN lower(e.title) IN ('ms.', 'mrs.') THEN 'Zensko' ELSE 'Musko' END AS sex,
       count(*) AS sales_count
FROM sales s JOIN persons e ON e.person_id = s.employee_id
WHERE s.day BETWEEN DATE '2017-08-01' AND DATE '2017-08-31'
GROUP BY 1, 2, 3
"""


def staff_birthdate_shift_logins(spark: SparkSession, tables_dir: str, years: int = 2,
                                 output_dir: str | None = None) -> DataFrame:
    """Shift female staff birth dates by ``years`` (29 February becomes 28
    February), then rebuild every staff login from names and birth year.

    Both columns are set in one projection over the old row, then the login
    is derived from the new birth date, as two successive updates would.
    """
    t = Tables(spark, tables_dir)
    shifted = staff(t).withColumn(
        "born", F.when(is_female_title("title"), F.add_months("born", 12 * years))
                 .otherwise(F.col("born")))
    year_text = F.date_format("born", "yyyy")
    rows = shifted.withColumn("login", F.concat(
        F.lower("first_name"), F.lit("_"), F.substring(year_text, 2, 2), F.lit("_"),
        F.lower("last_name")))
    written = TableSink(spark, "staff_birthdate_shift_logins", output_dir).write(
        "staff", rows.select("person_id", "first_name", "last_name", "title", "born", "login"))
    return written.select("person_id", "born", "login")


STAFF_BIRTHDATE_SHIFT_LOGINS_SQL = """
WITH s AS (
  SELECT person_id, first_name, last_name,
         CASE WHEN lower(title) IN ('ms.', 'mrs.') THEN CAST(born + INTERVAL 2 YEAR AS DATE)
              ELSE born END AS born
  FROM persons WHERE kind = 'employee')
SELECT person_id, born,
       lower(first_name) || '_' || substr(strftime(born, '%Y'), 2, 2) || '_' || lower(last_name) AS login
FROM s
"""


def flat_contact_load(spark: SparkSession, tables_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """Flatten staff into a contact list under new dense keys 1, 2, 3, ...
    in person_id order."""
    t = Tables(spark, tables_dir)
    contacts = staff(t).select("person_id", "first_name", "last_name", "country", "city",
                               "email", "phone")
    keyed = assign_dense_keys(contacts, ["person_id"], "contact_id")
    written = TableSink(spark, "flat_contact_load", output_dir).write("contacts", keyed)
    return written.select("contact_id", "person_id", "first_name", "last_name", "country",
                          "city", "email", "phone")


FLAT_CONTACT_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY person_id) AS contact_id, person_id, first_name, last_name,
       country, city, email, phone
FROM persons WHERE kind = 'employee'
"""


def staff_address_relaxed_load(spark: SparkSession, tables_dir: str,
                               width: int = ADDRESS_WIDTH,
                               output_dir: str | None = None) -> DataFrame:
    """Load staff under a schema whose address became optional: a missing
    address is accepted, one wider than ``width`` is quarantined."""
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "staff_address_relaxed_load", output_dir)
    people = staff(t).select("person_id", "first_name", "last_name", "address")
    fits = F.col("address").isNull() | (F.char_length(F.rtrim("address")) <= width)
    quarantine = people.where(~fits).withColumn("reason", F.lit("address too long"))
    accepted = people.where(fits).withColumn("address_missing", F.col("address").isNull())
    return sink.write_all({"staff_quarantine": quarantine, "staff": accepted})["staff"]


STAFF_ADDRESS_RELAXED_LOAD_SQL = """
SELECT person_id, first_name, last_name, address, address IS NULL AS address_missing
FROM persons
WHERE kind = 'employee' AND (address IS NULL OR length(rtrim(address)) <= 100)
"""


def staff_delete_by_address(spark: SparkSession, tables_dir: str, address: str = "USA",
                            output_dir: str | None = None) -> DataFrame:
    """Delete the staff whose joined address contains a text, with the orders
    they sold and those orders' lines. Staff without an address stay."""
    t = Tables(spark, tables_dir)
    doomed = (staff(t).where(F.contains(F.lower(joined_address()), F.lower(F.lit(address))))
              .select("person_id"))
    orders = referenced(t.order_headers, ["employee_id"], doomed, ["person_id"]).select("order_id")
    lines = t.order_lines.dropDuplicates(["order_id", "line_no"])
    written = TableSink(spark, "staff_delete_by_address", output_dir).write_all({
        "persons": survivors(t.persons, ["person_id"], doomed, ["person_id"]),
        "orders": survivors(t.order_headers, ["employee_id"], doomed, ["person_id"]),
        "lines": survivors(lines, ["order_id"], orders, ["order_id"])})
    return written["lines"].select("order_id", "line_no", "product_id", "quantity")


STAFF_DELETE_BY_ADDRESS_SQL = """
WITH doomed AS (
  SELECT person_id FROM persons WHERE kind = 'employee'
    AND contains(lower(country || ', ' || city || ', ' || address), 'usa')),
sold AS (SELECT order_id FROM order_headers WHERE employee_id IN (SELECT person_id FROM doomed))
SELECT DISTINCT order_id, line_no, product_id, quantity FROM order_lines
WHERE order_id NOT IN (SELECT order_id FROM sold)
"""
