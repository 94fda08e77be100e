"""Derived tables that several jobs start from.

Each is a lazy DataFrame over the raw tables; Spark plans it into the job
that uses it, pushing filters and column pruning down into the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import ntz_literal
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.sources.tables import Tables

# The fixed clock of the delivered data: every timestamp is at or before it.
NOW = dt.datetime(2018, 7, 5, 12, 0, 0)

# Senior staff: older than 60 by calendar years in this year.
SENIOR_YEAR = 2018
SENIOR_AGE = 60

# The sales period of the staff reports.
SALES_START = dt.date(2017, 8, 1)
SALES_END = dt.date(2017, 9, 30)


def in_day_range(ts_col: str, start: dt.date | None, end: dt.date | None) -> F.Column:
    """``date(ts) BETWEEN start AND end`` written as a half-open timestamp
    range, so the bounds reach the Parquet scan as pushed filters. A
    missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= ntz_literal(dt.datetime.combine(start, dt.time())))
    if end is not None:
        hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        cond = cond & (F.col(ts_col) < ntz_literal(hi))
    return cond


def in_year(ts_col: str, year: int) -> F.Column:
    return in_day_range(ts_col, dt.date(year, 1, 1), dt.date(year, 12, 31))


# ---------------------------------------------------------------- stock

def current_stock(t: Tables, as_of: dt.datetime | None = None,
                  warehouses: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """Current count per (warehouse, product) with known parents.

    The latest ``counted_at`` wins; on a tie the larger quantity, NULL lowest.
    Counts are reduced to one row per pair before products are checked, so a
    product with very many counts never meets a join whole. The warehouse list
    is fixed at 60 rows, so it is broadcast and checked while scanning.
    ``warehouses`` and ``products`` limit the result to some of them; counts of
    other products are then left out before anything is aggregated.
    """
    if warehouses is None:
        warehouses = t.warehouses
    counts = t.stock_levels
    if as_of is not None:
        counts = counts.where(F.col("counted_at") <= ntz_literal(as_of))
    counts = counts.join(F.broadcast(warehouses.select("warehouse_id")), "warehouse_id", "left_semi")
    if products is not None:
        counts = counts.join(products.select("product_id"), "product_id", "left_semi")
    latest = pick_per_key(counts, ["warehouse_id", "product_id"], ["counted_at", "quantity"],
                          ["quantity", "counted_at"])
    if products is not None:
        return latest
    return latest.join(t.products.select("product_id"), "product_id", "left_semi")


def stock_at(t: Tables, moments: dict[str, dt.datetime | None]) -> DataFrame:
    """Stock as of several moments (None: now) from one pass over the counts.

    One row per pair with known parents; each moment's column holds its count as a struct
    (counted_at, quantity), null where the pair had none yet.
    """
    count = F.struct("counted_at", "quantity")
    at = [F.max(count if moment is None else F.when(F.col("counted_at") <= ntz_literal(moment), count)).alias(name)
          for name, moment in moments.items()]
    counts = t.stock_levels.join(F.broadcast(t.warehouses.select("warehouse_id")), "warehouse_id", "left_semi")
    return counts.groupBy("warehouse_id", "product_id").agg(*at).join(t.products.select("product_id"), "product_id", "left_semi")


def stock_detail_rows(t: Tables, warehouses: DataFrame | None = None,
                      products: DataFrame | None = None) -> DataFrame:
    """Current stock beside product code, name, price and warehouse details,
    of all warehouses and products or of the given ones."""
    if warehouses is None:
        warehouses = t.warehouses
    stock = current_stock(t, warehouses=warehouses, products=products)
    products = (t.products if products is None else products).select(
        "product_id", F.col("code").alias("product_code"),
        F.col("name").alias("product_name"), "list_price")
    warehouses = warehouses.select(
        "warehouse_id", F.col("code").alias("warehouse_code"),
        F.col("name").alias("warehouse_name"), "location")
    return (stock.join(products, "product_id")
                 .join(F.broadcast(warehouses), "warehouse_id")
                 .select("product_id", "product_code", "product_name", "list_price",
                         "warehouse_id", "warehouse_code", "warehouse_name",
                         "location", "quantity"))


# ---------------------------------------------------------------- orders

#: Order lines that one task compares with each other at most, on average.
LINES_PER_TASK = 500_000


def spread_lines(t: Tables, lines: DataFrame, *keys: str) -> DataFrame:
    """``lines`` dealt out by ``keys`` into parts that stay the same size as the table grows.

    Grouping by a key that hardly repeats keeps nearly all rows of a task in memory,
    before the shuffle those of a whole file split. Few lines stay where they are.
    """
    parts = t.order_lines.count() // LINES_PER_TASK  # the files' footers tell
    if parts < 2:
        return lines
    return lines.repartition(max(parts, int(t.spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def distinct_lines(t: Tables, *columns: str, orders: DataFrame | None = None,
                   products: DataFrame | None = None) -> DataFrame:
    """Order lines with exact repeats counted once.

    Repeated rows agree on every column whenever they share (order_id,
    line_no), so de-duplicating on that key (after pruning to the columns a
    job needs) equals ``distinct()`` on whole rows. Restricting to a set of
    ``orders`` or ``products`` commutes with de-duplication (copies share
    both), so those semi joins run first and only the surviving lines are
    shuffled for de-duplication.
    """
    cols = list(dict.fromkeys(["order_id", "line_no", *columns]))
    lines = t.order_lines.select(*cols)
    if orders is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    if products is not None:
        lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    return spread_lines(t, lines, "order_id", "line_no").dropDuplicates(["order_id", "line_no"])


def staff_ids(t: Tables, senior_only: bool = False) -> DataFrame:
    staff = t.persons.where(F.col("kind") == "employee")
    if senior_only:
        staff = staff.where(F.lit(SENIOR_YEAR) - F.year("born") > SENIOR_AGE)
    return staff.select(F.col("person_id").alias("employee_id"))


def purchase_lines(t: Tables, start: dt.date | None = None,
                   end: dt.date | None = None, senior_only: bool = False) -> DataFrame:
    """Distinct lines with a quantity and a known product, on orders sold by
    staff; columns order_id, line_no, buyer_id, product_id, day, quantity.

    Lines are joined to their (filtered) orders before de-duplication, so a
    date range cuts the lines that are shuffled; copies of a line share its
    order, so the result is the same.
    """
    orders = t.order_headers.select("order_id", "employee_id", "ordered_at")
    if start is not None or end is not None:
        orders = orders.where(in_day_range("ordered_at", start, end))
    orders = orders.join(staff_ids(t, senior_only), "employee_id", "left_semi")
    lines = (t.order_lines.select("order_id", "line_no", "product_id", "quantity")
             .where(F.col("quantity").isNotNull())
             .join(t.products.select("product_id"), "product_id", "left_semi")
             .join(orders, "order_id"))
    lines = spread_lines(t, lines, "order_id", "line_no").dropDuplicates(["order_id", "line_no"])
    return lines.select("order_id", "line_no", F.col("employee_id").alias("buyer_id"), "product_id",
                        F.to_date("ordered_at").alias("day"), "quantity")


def purchases(t: Tables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Produce purchases per (buyer, product, day): crates is the summed line
    quantity and quantity is 8 per crate. ``start``/``end`` limit the days."""
    key = ["buyer_id", "product_id", "day"]
    return (spread_lines(t, purchase_lines(t, start, end), *key)
            .groupBy(*key)
            .agg(F.sum("quantity").cast("bigint").alias("crates"))
            .select("buyer_id", "product_id", "day",
                    (F.col("crates") * 8).alias("quantity"), "crates"))


def senior_sales(t: Tables, start: dt.date = SALES_START,
                 end: dt.date = SALES_END) -> DataFrame:
    """Sales by senior staff in a period, summed per (employee, product, day)."""
    return (purchase_lines(t, start, end, senior_only=True)
            .groupBy(F.col("buyer_id").alias("employee_id"), "product_id", "day")
            .agg(F.sum("quantity").cast("decimal(18,0)").alias("quantity")))


# ---------------------------------------------------------------- transfers

TRANSFER_COLUMNS = ["transfer_id", "sent_at", "kind", "sender_id", "receiver_id",
                    "purpose", "amount", "received_at"]


def first_copies(t: Tables) -> DataFrame:
    """One row per transfer_id: the copy that arrived first (earliest
    received_at; remaining ties broken by the row's content)."""
    values = [c for c in TRANSFER_COLUMNS if c not in ("transfer_id", "received_at")]
    picked = pick_per_key(t.transfers, ["transfer_id"], ["received_at", *values],
                          ["received_at", *values], largest=False)
    return picked.select(*TRANSFER_COLUMNS)


def valid_transfers(t: Tables) -> DataFrame:
    """First copies whose sender and receiver both exist."""
    ids = t.persons.select("person_id")
    return (first_copies(t)
            .join(ids.withColumnRenamed("person_id", "sender_id"), "sender_id", "left_semi")
            .join(ids.withColumnRenamed("person_id", "receiver_id"), "receiver_id", "left_semi")
            .select(*TRANSFER_COLUMNS))


def first_accounts(t: Tables) -> DataFrame:
    """Per owner, the number of the account with the smallest account_id."""
    return pick_per_key(t.accounts.where(F.col("person_id").isNotNull()),
                        ["person_id"], ["account_id"], ["number"], largest=False)


# ---------------------------------------------------------------- trips

def valid_bookings(t: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Bookings of existing persons and trips, one per (person, trip): the
    earliest booked_at, then more adults, then more children (NULL lowest).
    With ``trips`` only bookings of these are read on."""
    order = [F.col("booked_at"), -F.col("adults"),
             F.col("children").isNull().cast("int"), -F.col("children")]
    bookings = t.bookings
    if trips is not None:
        bookings = bookings.join(trips.select("trip_id"), "trip_id", "left_semi")
    firsts = pick_per_key(bookings, ["person_id", "trip_id"], order,
                          ["booked_at", "adults", "children"], largest=False)
    known = firsts.join(t.persons.select("person_id"), "person_id", "left_semi")
    return known if trips is not None else known.join(t.trips.select("trip_id"), "trip_id", "left_semi")


def valid_price_requests(t: Tables) -> DataFrame:
    """Requests with a usable price; callers join them to the trips, which drops unknown ones."""
    return t.price_updates.where(F.col("new_price").isNotNull() & (F.col("new_price") > 0))


# ------------------------------------------------ equivalent SQL fragments
# DuckDB CTEs stating the same derived tables, for the tests that compare a
# job with plain SQL over the raw tables.

CURRENT_STOCK_CTE = """
current_stock AS (
  SELECT warehouse_id, product_id, quantity, counted_at FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY warehouse_id, product_id
      ORDER BY counted_at DESC, quantity DESC NULLS LAST) AS rn
    FROM stock_levels s
    WHERE warehouse_id IN (SELECT warehouse_id FROM warehouses)
      AND product_id IN (SELECT product_id FROM products)) WHERE rn = 1)
"""

STOCK_DETAIL_CTE = CURRENT_STOCK_CTE + """,
stock_detail AS (
  SELECT p.product_id, p.code AS product_code, p.name AS product_name, p.list_price,
         w.warehouse_id, w.code AS warehouse_code, w.name AS warehouse_name,
         w.location, s.quantity
  FROM current_stock s JOIN products p USING (product_id)
  JOIN warehouses w USING (warehouse_id))
"""

DISTINCT_LINES_CTE = """
lines AS (SELECT DISTINCT * FROM order_lines)
"""

PURCHASE_LINES_CTE = DISTINCT_LINES_CTE + """,
purchase_lines AS (
  SELECT l.order_id, l.line_no, o.employee_id AS buyer_id, l.product_id,
         CAST(o.ordered_at AS DATE) AS day, l.quantity
  FROM lines l JOIN order_headers o USING (order_id)
  WHERE l.quantity IS NOT NULL
    AND l.product_id IN (SELECT product_id FROM products)
    AND o.employee_id IN (SELECT person_id FROM persons WHERE kind = 'employee')),
purchases AS (
  SELECT buyer_id, product_id, day, 8 * CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(quantity) AS BIGINT) AS crates
  FROM purchase_lines GROUP BY buyer_id, product_id, day)
"""

SENIOR_SALES_CTE = DISTINCT_LINES_CTE + """,
sales AS (
  SELECT o.employee_id, l.product_id, CAST(o.ordered_at AS DATE) AS day,
         CAST(sum(l.quantity) AS DECIMAL(18,0)) AS quantity
  FROM lines l JOIN order_headers o USING (order_id)
  WHERE l.quantity IS NOT NULL
    AND l.product_id IN (SELECT product_id FROM products)
    AND CAST(o.ordered_at AS DATE) BETWEEN DATE '2017-08-01' AND DATE '2017-09-30'
    AND o.employee_id IN (SELECT person_id FROM persons
                          WHERE kind = 'employee' AND 2018 - year(born) > 60)
  GROUP BY ALL)
"""

VALID_TRANSFERS_CTE = """
first_copies AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (
      PARTITION BY transfer_id
      ORDER BY received_at, sent_at, kind, sender_id, receiver_id,
               purpose NULLS FIRST, amount) AS rn
    FROM transfers t) WHERE rn = 1),
valid_transfers AS (
  SELECT * FROM first_copies
  WHERE sender_id IN (SELECT person_id FROM persons)
    AND receiver_id IN (SELECT person_id FROM persons))
"""

TRANSFER_DETAIL_CTE = VALID_TRANSFERS_CTE + """,
first_accounts AS (
  SELECT person_id, arg_min(number, account_id) AS number
  FROM accounts WHERE person_id IS NOT NULL GROUP BY person_id),
transfer_detail AS (
  SELECT t.transfer_id, t.sent_at, t.kind,
         s.first_name || ' ' || s.last_name AS sender_name, sa.number AS sender_account,
         r.first_name || ' ' || r.last_name AS receiver_name, ra.number AS receiver_account,
         t.purpose, t.amount, s.last_name AS sender_last_name
  FROM valid_transfers t
  JOIN persons s ON s.person_id = t.sender_id
  JOIN persons r ON r.person_id = t.receiver_id
  LEFT JOIN first_accounts sa ON sa.person_id = t.sender_id
  LEFT JOIN first_accounts ra ON ra.person_id = t.receiver_id)
"""

VALID_BOOKINGS_CTE = """
valid_bookings AS (
  SELECT person_id, trip_id, booked_at, adults, children FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY person_id, trip_id
      ORDER BY booked_at, adults DESC, children DESC NULLS LAST) AS rn
    FROM bookings b
    WHERE person_id IN (SELECT person_id FROM persons)
      AND trip_id IN (SELECT trip_id FROM trips)) WHERE rn = 1)
"""

PRICE_HISTORY_CTE = """
price_history AS (
  SELECT u.update_id, u.trip_id, CAST(u.requested_at AS DATE) AS changed,
         coalesce(lag(u.new_price) OVER w, t.price) AS old_price, u.new_price,
         last_value(u.new_price) OVER (PARTITION BY u.trip_id ORDER BY u.requested_at, u.update_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_price
  FROM price_updates u JOIN trips t USING (trip_id)
  WHERE u.new_price IS NOT NULL AND u.new_price > 0
  WINDOW w AS (PARTITION BY u.trip_id ORDER BY u.requested_at, u.update_id))
"""
