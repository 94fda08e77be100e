"""Cross-domain profiles, sketches and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components
from ledgerloom.plans.accounts import distinct_payments
from ledgerloom.plans.common import DISTINCT_LINES_CTE, distinct_lines, first_copies
from ledgerloom.sources import Tables


def person_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per person: orders and their line revenue, payments from
    owned accounts, transfers sent and received, and trips booked.

    Every measure is aggregated on its own table and keyed by person_id, so
    each joins the persons table as one row per person; no fact table is
    joined to another.
    """
    t = Tables(spark, tables_dir)
    per_order = distinct_lines(t, "line_total").groupBy("order_id").agg(F.sum("line_total").alias("_r"))
    orders = (t.order_headers.select("order_id", F.col("customer_id").alias("person_id"))
              .join(per_order, "order_id", "left")
              .groupBy("person_id").agg(F.count(F.lit(1)).alias("order_count"),
                                        F.sum("_r").alias("order_revenue")))
    per_account = (distinct_payments(t).groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")))
    payments = (t.accounts.where(F.col("person_id").isNotNull()).select("account_id", "person_id")
                .join(per_account, "account_id")
                .groupBy("person_id").agg(F.sum("_n").alias("payment_count"),
                                          F.sum("_s").alias("payment_total")))
    transfers = first_copies(t).select("sender_id", "receiver_id", "amount")
    sent = transfers.groupBy(F.col("sender_id").alias("person_id")).agg(F.sum("amount").alias("sent_total"))
    received = transfers.groupBy(F.col("receiver_id").alias("person_id")).agg(
        F.sum("amount").alias("received_total"))
    booked = (t.bookings.select("person_id", "trip_id").distinct()
              .groupBy("person_id").agg(F.count(F.lit(1)).alias("booking_count")))
    out = t.persons.select("person_id")
    for part in (orders, payments, sent, received, booked):
        out = out.join(part, "person_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "person_id",
        F.coalesce("order_count", zero).alias("order_count"),
        F.col("order_revenue").cast("decimal(38,2)").alias("order_revenue"),
        F.coalesce(F.col("payment_count").cast("bigint"), zero).alias("payment_count"),
        F.col("payment_total").cast("decimal(38,2)").alias("payment_total"),
        F.col("sent_total").cast("decimal(38,2)").alias("sent_total"),
        F.col("received_total").cast("decimal(38,2)").alias("received_total"),
        F.coalesce("booking_count", zero).alias("booking_count"))


PERSON_ACTIVITY_SUMMARY_SQL = "WITH " + DISTINCT_LINES_CTE + """,
per_order AS (SELECT order_id, sum(line_total) AS r FROM lines GROUP BY order_id),
o AS (SELECT customer_id AS person_id, count(*) AS order_count, sum(r) AS order_revenue
      FROM order_headers LEFT JOIN per_order USING (order_id) GROUP BY 1),
pay AS (SELECT a.person_id, count(*) AS payment_count, sum(y.amount) AS payment_total
        FROM (SELECT DISTINCT * FROM payments) y JOIN accounts a USING (account_id)
        WHERE a.person_id IS NOT NULL GROUP BY 1),
tr AS (SELECT transfer_id, arg_min(sender_id, (received_at, sent_at, kind, sender_id, receiver_id, purpose, amount)) AS sender_id,
              arg_min(receiver_id, (received_at, sent_at, kind, sender_id, receiver_id, purpose, amount)) AS receiver_id,
              arg_min(amount, (received_at, sent_at, kind, sender_id, receiver_id, purpose, amount)) AS amount
       FROM transfers GROUP BY 1),
s AS (SELECT sender_id AS person_id, sum(amount) AS sent_total FROM tr GROUP BY 1),
r AS (SELECT receiver_id AS person_id, sum(amount) AS received_total FROM tr GROUP BY 1),
b AS (SELECT person_id, count(DISTINCT trip_id) AS booking_count FROM bookings GROUP BY 1)
SELECT p.person_id, coalesce(o.order_count, 0) AS order_count,
       CAST(o.order_revenue AS DECIMAL(38,2)) AS order_revenue,
       coalesce(pay.payment_count, 0) AS payment_count,
       CAST(pay.payment_total AS DECIMAL(38,2)) AS payment_total,
       CAST(s.sent_total AS DECIMAL(38,2)) AS sent_total,
       CAST(r.received_total AS DECIMAL(38,2)) AS received_total,
       coalesce(b.booking_count, 0) AS booking_count
FROM persons p LEFT JOIN o USING (person_id) LEFT JOIN pay USING (person_id)
LEFT JOIN s USING (person_id) LEFT JOIN r USING (person_id) LEFT JOIN b USING (person_id)
"""


def approx_distinct_payees(spark: SparkSession, tables_dir: str,
                           relative_error: float = 0.04) -> DataFrame:
    """Estimated number of distinct payee accounts per paying account.

    HyperLogLog++ sketches are merged on the map side, so the shuffle
    carries one small sketch per account and partition whatever the number
    of payments; an account holding a large share of all payments costs no
    more than any other. A relative error of 0.04 keeps 1024 registers
    (under 1 KB) per account in each partial aggregate while staying well
    inside a 10% error for 99% of accounts; small counts are exact-ish by
    linear counting.
    """
    t = Tables(spark, tables_dir)
    return (t.payments.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.greatest(F.approx_count_distinct("payee_account", relative_error), F.lit(1))
                 .cast("bigint").alias("estimate")))


def payment_amount_quantiles(spark: SparkSession, tables_dir: str,
                             accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts per
    calendar month (a Greenwald-Khanna summary per month, merged across
    partitions; rank error is at most n / accuracy, a tenth of the 1% the
    report allows, with summaries a tenth the size of the default)."""
    t = Tables(spark, tables_dir)
    monthly = (distinct_payments(t)
               .groupBy(F.trunc(F.to_date("paid_at"), "month").alias("month"))
               .agg(F.percentile_approx(F.col("amount").cast("double"),
                                        [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return monthly.select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99"))


def frequent_products(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all distinct order lines, with
    their line counts.

    The counts are exact (a hash aggregate pre-combined on the map side), so
    they meet any error bound an estimate would; the total is one scalar
    subquery over the same distinct lines.
    """
    t = Tables(spark, tables_dir)
    lines = distinct_lines(t, "product_id")
    total = lines.agg(F.count(F.lit(1)))
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.where(F.col("line_count") >= F.lit(support) * total.scalar())


FREQUENT_PRODUCTS_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT product_id, count(*) AS line_count FROM lines GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
"""


def duplicate_groups(t: Tables) -> DataFrame:
    """(person_id, master_id) of persons that share an e-mail or phone with
    others, directly or through a chain; the smallest id names the group.

    Each shared key links its persons to the key's smallest person (a star,
    not all pairs), then connected components close the links transitively.
    """
    email_key = F.lower(F.trim("email"))
    phone_key = F.regexp_replace(F.col("phone"), r"\D", "")
    keys = (t.persons.select("person_id", F.concat(F.lit("e:"), email_key).alias("k"))
            .where(email_key.isNotNull() & (email_key != ""))
            .unionByName(t.persons.select("person_id", F.concat(F.lit("p:"), phone_key).alias("k"))
                         .where(phone_key.isNotNull() & (phone_key != ""))))
    hubs = keys.groupBy("k").agg(F.min("person_id").alias("hub"), F.count(F.lit(1)).alias("_n"))
    edges = (keys.join(hubs.where(F.col("_n") > 1), "k")
             .select(F.col("person_id").alias("src"), F.col("hub").alias("dst")))
    return connected_components(edges, "src", "dst").select(
        F.col("node").alias("person_id"), F.col("component").alias("master_id"))


def person_duplicate_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve persons that share an e-mail or phone (transitively) to one
    master id, the smallest person_id of the group."""
    groups = duplicate_groups(Tables(spark, tables_dir))
    sizes = groups.groupBy("master_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes.where("group_size > 1"), "master_id").select("person_id", "master_id", "group_size")
