"""Bank accounts and payments: the typed ledger, reports and changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import full_name, hash_rank, like_ci, text_key, to_scale0
from ledgerloom.operators.changes import referenced, survivors, update_where
from ledgerloom.operators.dedup import pick_per_key
from ledgerloom.operators.sequence import running_sums, running_totals
from ledgerloom.plans.common import NOW, first_accounts
from ledgerloom.sources import StoredTables, Tables, TableSink

PAYMENT_COLUMNS = ["payment_id", "account_id", "paid_at", "received_at", "payee",
                   "payee_account", "payee_city", "payee_address", "purpose", "amount"]

PURPOSE_WIDTH = 200


def distinct_payments(t: Tables) -> DataFrame:
    """Payments once per payment_id (redeliveries are exact copies)."""
    return t.payments.dropDuplicates(["payment_id"])


def account_ledger_build(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Load accounts and payments into typed tables at scale 0.

    Accounts of an unknown owner are quarantined, and so are payments of an
    unknown or quarantined account and payments whose purpose is wider than
    200 characters. A payment without an account is kept.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "account_ledger_build", output_dir)
    owners = t.persons.select("person_id", F.lit(True).alias("_owner"))
    accounts = t.accounts.join(owners, "person_id", "left")
    account_ok = F.col("person_id").isNull() | F.col("_owner").isNotNull()
    account_quarantine = accounts.where(~account_ok).select(
        *t.accounts.columns, F.lit("unknown owner").alias("reason"))
    valid_accounts = accounts.where(account_ok).select(
        "account_id", "person_id", "kind", "number", "opened",
        to_scale0("balance").alias("balance"))
    known = valid_accounts.select("account_id", F.lit(True).alias("_known"))
    payments = distinct_payments(t).join(known, "account_id", "left")
    account_fine = F.col("account_id").isNull() | F.col("_known").isNotNull()
    purpose_fine = (F.col("purpose").isNull()
                    | (F.char_length(F.rtrim("purpose")) <= PURPOSE_WIDTH))
    reason = (F.when(~account_fine, "unknown account")
               .when(~purpose_fine, "purpose too long"))
    payment_quarantine = payments.where(reason.isNotNull()).select(
        *PAYMENT_COLUMNS, reason.alias("reason"))
    ledger = payments.where(account_fine & purpose_fine).select(
        "payment_id", "account_id", F.to_date("paid_at").alias("day"), "payee",
        "payee_account", "payee_city", "payee_address", "purpose",
        to_scale0("amount").alias("amount"))
    written = sink.write_all({"account_quarantine": account_quarantine, "accounts": valid_accounts,
                              "payment_quarantine": payment_quarantine, "payments": ledger})
    return written["payments"]


ACCOUNT_LEDGER_BUILD_SQL = """
WITH valid_accounts AS (
  SELECT * FROM accounts
  WHERE person_id IS NULL OR person_id IN (SELECT person_id FROM persons)),
payments_once AS (SELECT DISTINCT * FROM payments)
SELECT payment_id, account_id, CAST(paid_at AS DATE) AS day, payee, payee_account,
       payee_city, payee_address, purpose, CAST(round(amount, 0) AS DECIMAL(18,0)) AS amount
FROM payments_once
WHERE (account_id IS NULL OR account_id IN (SELECT account_id FROM valid_accounts))
  AND (purpose IS NULL OR length(rtrim(purpose)) <= 200)
"""


def clients(t: Tables) -> DataFrame:
    return t.persons.where(F.col("kind") == "client")


def client_account_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client with contact details, each account and each payment,
    NULL-padded where a client has no account or an account no payment.

    Payments are concentrated on a few accounts. In ``accounts LEFT JOIN
    payments`` they would sit on the side adaptive execution cannot split,
    so the rows with payments come from an inner join (whose skewed side can
    be split) and the accounts and clients without any from an anti join.
    """
    t = Tables(spark, tables_dir)
    people = clients(t).select("person_id", full_name("first_name", "last_name").alias("full_name"),
                               "city", "phone")
    owned = people.join(t.accounts.select("person_id", "account_id", "number", "balance"),
                        "person_id", "left")
    payments = distinct_payments(t).select("account_id", "payment_id",
                                           F.to_date("paid_at").alias("day"), "payee", "amount")
    columns = ["person_id", "full_name", "city", "phone", "account_id", "number",
               "balance", "payment_id", "day", "payee", "amount"]
    with_payments = payments.join(owned, "account_id").select(*columns)
    paid_accounts = t.payments.select("account_id").distinct()  # repeats do not matter here
    without = (owned.join(paid_accounts, "account_id", "left_anti")
               .select(*columns[:7], *[F.lit(None).cast(payments.schema[c].dataType).alias(c)
                                       for c in columns[7:]]))
    return with_payments.unionByName(without)


CLIENT_ACCOUNT_DETAIL_SQL = """
WITH payments_once AS (SELECT DISTINCT * FROM payments)
SELECT p.person_id, p.first_name || ' ' || p.last_name AS full_name, p.city, p.phone,
       a.account_id, a.number, a.balance, y.payment_id, CAST(y.paid_at AS DATE) AS day,
       y.payee, y.amount
FROM persons p
LEFT JOIN accounts a ON a.person_id = p.person_id
LEFT JOIN payments_once y ON y.account_id = a.account_id
WHERE p.kind = 'client'
"""


def account_owner_report(spark: SparkSession, tables_dir: str,
                         number: str | None = None) -> DataFrame:
    """Per client and owned account: owner, city, phone, account number,
    balance and payment total; the last three as text or 'N/A'."""
    t = Tables(spark, tables_dir)
    totals = (distinct_payments(t).groupBy("account_id")
              .agg(F.sum("amount").alias("_total")))
    rows = (clients(t).select("person_id", full_name("first_name", "last_name").alias("owner"),
                              "city", "phone")
            .join(t.accounts.select("person_id", "account_id", "number", "balance"),
                  "person_id", "left")
            .join(totals, "account_id", "left"))
    if number is not None:
        rows = rows.where(like_ci("number", number))
    na = F.lit("N/A")
    return rows.select(
        "person_id", "account_id", "owner", "city", "phone",
        F.coalesce("number", na).alias("account"),
        F.coalesce(to_scale0("balance").cast("string"), na).alias("balance"),
        F.coalesce(to_scale0("_total", 38).cast("string"), na).alias("payment_total"))


ACCOUNT_OWNER_REPORT_SQL = """
WITH totals AS (
  SELECT account_id, sum(amount) AS total FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
SELECT p.person_id, a.account_id, p.first_name || ' ' || p.last_name AS owner, p.city, p.phone,
       coalesce(a.number, 'N/A') AS account,
       coalesce(CAST(CAST(round(a.balance, 0) AS DECIMAL(18,0)) AS VARCHAR), 'N/A') AS balance,
       coalesce(CAST(CAST(round(t.total, 0) AS DECIMAL(38,0)) AS VARCHAR), 'N/A') AS payment_total
FROM persons p
LEFT JOIN accounts a ON a.person_id = p.person_id
LEFT JOIN totals t ON t.account_id = a.account_id
WHERE p.kind = 'client'
"""


def busiest_client_city(t: Tables) -> DataFrame:
    """One-row DataFrame: the city with the most clients, ties by smallest text."""
    return (clients(t).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "city").limit(1).select("city"))


def account_credit_by_city_month(spark: SparkSession, tables_dir: str,
                                 city: str | None = None, month: int = 6,
                                 amount: str = "500", output_dir: str | None = None) -> DataFrame:
    """Credit ``amount`` to accounts opened in ``month`` whose owner lives in
    ``city`` (default: the city with the most clients); other accounts keep
    their balance."""
    t = Tables(spark, tables_dir)
    city_value = F.lit(city) if city is not None else busiest_client_city(t).scalar()
    owners = t.persons.select("person_id", F.col("city").alias("_owner_city"))
    accounts = t.accounts.join(owners, "person_id", "left")
    hit = (text_key("_owner_city") == text_key(city_value)) & (F.month("opened") == month)
    credited = update_where(accounts, hit, {"balance": F.col("balance") + F.lit(amount).cast("decimal(18,2)")})
    out = credited.select("account_id", "person_id", "kind", "number", "opened", "balance")
    written = TableSink(spark, "account_credit_by_city_month", output_dir).write("accounts", out)
    return written.select("account_id", "balance")


ACCOUNT_CREDIT_BY_CITY_MONTH_SQL = """
WITH top_city AS (
  SELECT city FROM persons WHERE kind = 'client' GROUP BY city
  ORDER BY count(*) DESC, city LIMIT 1)
SELECT a.account_id,
       CASE WHEN lower(rtrim(p.city)) = lower(rtrim((SELECT city FROM top_city)))
             AND month(a.opened) = 6
            THEN CAST(a.balance + 500 AS DECIMAL(18,2)) ELSE a.balance END AS balance
FROM accounts a LEFT JOIN persons p ON p.person_id = a.person_id
"""


def client_cascade_delete(spark: SparkSession, tables_dir: str, city: str | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Delete the clients of ``city`` with their accounts and those accounts'
    payments. Accounts without owner and payments without account survive."""
    t = Tables(spark, tables_dir)
    city_value = F.lit(city) if city is not None else busiest_client_city(t).scalar()
    doomed_people = clients(t).where(text_key("city") == text_key(city_value)).select("person_id")
    doomed_accounts = referenced(t.accounts, ["person_id"], doomed_people, ["person_id"]).select("account_id")
    sink = TableSink(spark, "client_cascade_delete", output_dir)
    written = sink.write_all({
        "persons": survivors(t.persons, ["person_id"], doomed_people, ["person_id"]),
        "payments": survivors(t.payments, ["account_id"], doomed_accounts, ["account_id"]),
        "accounts": survivors(t.accounts, ["person_id"], doomed_people, ["person_id"])})
    return written["accounts"].select("account_id", "person_id")


CLIENT_CASCADE_DELETE_SQL = """
WITH top_city AS (
  SELECT city FROM persons WHERE kind = 'client' GROUP BY city
  ORDER BY count(*) DESC, city LIMIT 1),
doomed AS (
  SELECT person_id FROM persons
  WHERE kind = 'client' AND lower(rtrim(city)) = lower(rtrim((SELECT city FROM top_city))))
SELECT account_id, person_id FROM accounts
WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM doomed)
"""


def client_delete_by_id(spark: SparkSession, tables_dir: str, person_id: int | None = None,
                        output_dir: str | None = None) -> DataFrame:
    """Delete one client with all their accounts and those accounts' payments.

    By default the first client that owns an account. An id that is no
    client's deletes nothing.
    """
    t = Tables(spark, tables_dir)
    if person_id is None:
        owners = t.accounts.select("person_id").where(F.col("person_id").isNotNull()).distinct()
        person_id = (clients(t).join(owners, "person_id", "left_semi")
                     .agg(F.min("person_id")).first()[0])
    doomed = clients(t).where(F.col("person_id") == F.lit(person_id)).select("person_id")
    accounts = referenced(t.accounts, ["person_id"], doomed, ["person_id"]).select("account_id")
    written = TableSink(spark, "client_delete_by_id", output_dir).write_all({
        "persons": survivors(t.persons, ["person_id"], doomed, ["person_id"]),
        "accounts": survivors(t.accounts, ["person_id"], doomed, ["person_id"]),
        "payments": survivors(distinct_payments(t), ["account_id"], accounts, ["account_id"])})
    return written["payments"].select("payment_id", "account_id")


CLIENT_DELETE_BY_ID_SQL = """
WITH doomed AS (
  SELECT min(p.person_id) AS person_id FROM persons p JOIN accounts a USING (person_id)
  WHERE p.kind = 'client')
SELECT DISTINCT payment_id, account_id FROM payments
WHERE account_id IS NULL OR account_id NOT IN (
  SELECT account_id FROM accounts WHERE person_id = (SELECT person_id FROM doomed))
"""


def sampled_client_load(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 7,
                        output_dir: str | None = None) -> DataFrame:
    """Load ``n`` pseudo-randomly chosen clients (seeded MD5 order) with
    contact details, first account number, a first.last login and a short
    token (last 8 hex digits of the e-mail's MD5)."""
    t = Tables(spark, tables_dir)
    chosen = (clients(t).orderBy(hash_rank(seed, "person_id"), "person_id").limit(n)
              .select("person_id", "first_name", "last_name", "phone", "email"))
    rows = (chosen.join(first_accounts(t).withColumnRenamed("number", "account"),
                        "person_id", "left")
            .select("person_id", "first_name", "last_name", "phone", "email", "account",
                    full_name("first_name", "last_name", ".").alias("login"),
                    F.right(F.md5("email"), F.lit(8)).alias("token")))
    return TableSink(spark, "sampled_client_load", output_dir).write("clients", rows)


SAMPLED_CLIENT_LOAD_SQL = """
WITH chosen AS (
  SELECT * FROM persons WHERE kind = 'client'
  ORDER BY md5('7:' || CAST(person_id AS VARCHAR)), person_id LIMIT 10),
first_accounts AS (
  SELECT person_id, arg_min(number, account_id) AS number FROM accounts
  WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT c.person_id, c.first_name, c.last_name, c.phone, c.email, f.number AS account,
       c.first_name || '.' || c.last_name AS login, right(md5(c.email), 8) AS token
FROM chosen c LEFT JOIN first_accounts f USING (person_id)
"""


def order_payment_load(spark: SparkSession, tables_dir: str, account_id: int = 1,
                       n: int = 10, seed: int = 7, output_dir: str | None = None) -> DataFrame:
    """Turn ``n`` pseudo-randomly chosen orders into payments from one
    account; the amount is the order's line total at scale 0. They are added to
    the payments that earlier runs loaded into ``output_dir``."""
    t = Tables(spark, tables_dir)
    chosen = (t.order_headers.orderBy(hash_rank(seed, "order_id"), "order_id").limit(n)
              .select("order_id", "number", "ordered_at", "ship_name", "ship_city", "ship_address"))
    totals = (t.order_lines.select("order_id", "line_no", "line_total")
              .join(F.broadcast(chosen.select("order_id")), "order_id", "left_semi")
              .dropDuplicates(["order_id", "line_no"])
              .groupBy("order_id").agg(F.sum("line_total").alias("_total")))
    order_text = F.col("order_id").cast("string")  # longer ids stay whole
    rows = chosen.join(totals, "order_id", "left").select(
        F.lit(account_id).cast("bigint").alias("account_id"), "order_id",
        F.to_date("ordered_at").alias("day"), F.col("ship_name").alias("payee"),
        F.lpad(order_text, F.greatest(F.lit(16), F.length(order_text)), "0").alias("payee_account"),
        F.col("ship_city").alias("payee_city"), F.col("ship_address").alias("payee_address"),
        F.concat(F.lit("Order "), F.col("number")).alias("purpose"),
        to_scale0("_total").alias("amount"))
    return StoredTables.of_job(spark, "order_payment_load", output_dir).append({"payments": rows})["payments"]


ORDER_PAYMENT_LOAD_SQL = """
WITH chosen AS (
  SELECT * FROM order_headers ORDER BY md5('7:' || CAST(order_id AS VARCHAR)), order_id LIMIT 10),
totals AS (
  SELECT order_id, sum(line_total) AS total FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT CAST(1 AS BIGINT) AS account_id, c.order_id, CAST(c.ordered_at AS DATE) AS day,
       c.ship_name AS payee, lpad(CAST(c.order_id AS VARCHAR), 16, '0') AS payee_account,
       c.ship_city AS payee_city, c.ship_address AS payee_address,
       'Order ' || c.number AS purpose, CAST(round(t.total, 0) AS DECIMAL(18,0)) AS amount
FROM chosen c LEFT JOIN totals t USING (order_id)
"""


def payment_arrival_delay(spark: SparkSession, tables_dir: str, late_days: int = 1) -> DataFrame:
    """Per month of payment: payments, those that arrived ``late_days`` or
    more calendar days after they were made, and the longest delay in days
    (the lateness a streaming job on payments has to absorb)."""
    t = Tables(spark, tables_dir)
    delay = F.datediff(F.to_date("received_at"), F.to_date("paid_at"))
    return (distinct_payments(t).select(F.trunc(F.to_date("paid_at"), "month").alias("month"),
                                        delay.alias("_delay"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.count_if(F.col("_delay") >= late_days).alias("late_count"),
                 F.max("_delay").alias("max_delay_days")))


PAYMENT_ARRIVAL_DELAY_SQL = """
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, count(*) AS payment_count,
       count(*) FILTER (WHERE datediff('day', CAST(paid_at AS DATE), CAST(received_at AS DATE)) >= 1)
         AS late_count,
       CAST(max(datediff('day', CAST(paid_at AS DATE), CAST(received_at AS DATE))) AS INTEGER)
         AS max_delay_days
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
"""


def account_payee_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paying account: total paid, number of payees, the payee account
    that received the most (ties by smaller payee account text) and its
    share of the total, to flag accounts that pay mostly one party.

    Amounts are summed per (account, payee) first, with map-side partial
    sums; the top payee is then a per-key pick over those sums, so no
    account's payments are gathered in one task.
    """
    t = Tables(spark, tables_dir)
    per_payee = (distinct_payments(t).where(F.col("account_id").isNotNull())
                 .groupBy("account_id", "payee_account").agg(F.sum("amount").alias("paid")))
    totals = per_payee.groupBy("account_id").agg(F.sum("paid").alias("total_paid"),
                                                 F.count(F.lit(1)).alias("payee_count"))
    top = pick_per_key(per_payee, ["account_id"], [-F.col("paid"), F.col("payee_account")],
                       ["payee_account", "paid"], largest=False)
    return totals.join(top, "account_id").select(
        "account_id", "total_paid", "payee_count",
        F.col("payee_account").alias("top_payee_account"), F.col("paid").alias("top_payee_paid"),
        F.when(F.col("total_paid") != 0,
               F.round(F.col("paid").cast("double") / F.col("total_paid").cast("double"), 4))
         .alias("top_payee_share"))


ACCOUNT_PAYEE_CONCENTRATION_SQL = """
WITH per_payee AS (
  SELECT account_id, payee_account, sum(amount) AS paid
  FROM (SELECT DISTINCT * FROM payments) WHERE account_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(paid) OVER (PARTITION BY account_id) AS total_paid,
         count(*) OVER (PARTITION BY account_id) AS payee_count,
         row_number() OVER (PARTITION BY account_id ORDER BY paid DESC, payee_account) AS rn
  FROM per_payee)
SELECT account_id, total_paid, payee_count, payee_account AS top_payee_account,
       paid AS top_payee_paid,
       CASE WHEN total_paid <> 0 THEN round(CAST(paid AS DOUBLE) / CAST(total_paid AS DOUBLE), 4) END
         AS top_payee_share
FROM ranked WHERE rn = 1
"""


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's payments in order of time, numbered and with the total paid so far.

    Payments made at the same moment are ordered by payment_id. Busy accounts are spread over
    several tasks (see ``running_totals``).
    """
    t = Tables(spark, tables_dir)
    payments = distinct_payments(t).select("payment_id", "account_id", "paid_at", "payee", "amount")
    known = payments.join(t.accounts.select("account_id", "number"), "account_id")
    numbered = running_totals(known, "account_id", ["paid_at", "payment_id"], "amount", "payment_no", "paid_to_date")
    return numbered.select("payment_id", "account_id", "number", "paid_at", "payee", "amount", "payment_no",
                           F.col("paid_to_date").cast("decimal(38,2)").alias("paid_to_date"))


ACCOUNT_STATEMENT_SQL = """
SELECT p.payment_id, p.account_id, a.number, p.paid_at, p.payee, p.amount,
       row_number() OVER w AS payment_no, CAST(sum(p.amount) OVER w AS DECIMAL(38,2)) AS paid_to_date
FROM (SELECT DISTINCT * FROM payments) p JOIN accounts a USING (account_id)
WINDOW w AS (PARTITION BY p.account_id ORDER BY p.paid_at, p.payment_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def client_account_insert(spark: SparkSession, tables_dir: str, first_name: str = "Nela",
                          last_name: str = "Brezar", city: str = "Lipovac",
                          email: str = "nela.brezar@mail.example.org", phone: str | None = "+387 60 555 010",
                          kind: str = "current", number: str = "2200450018820037", balance: str = "250.50",
                          now: dt.datetime = NOW, output_dir: str | None = None) -> DataFrame:
    """Record a new client with a first account opened today, or nothing if the e-mail is in use.

    Case and trailing spaces of e-mails do not matter. Ids follow the largest existing ones. Clients and
    accounts are kept in ``output_dir``, by default in one folder for all runs on the same ``tables_dir``,
    and count as existing from then on. Both rows are added together or not at all.
    """
    t = Tables(spark, tables_dir)
    stored = StoredTables.beside(spark, tables_dir, output_dir)
    people = t.persons.select("person_id", "email")
    people = people.unionByName(stored.read("clients", people.schema))
    accounts = t.accounts.select("account_id")
    accounts = accounts.unionByName(stored.read("accounts", accounts.schema))
    used = F.count_if(text_key("email") == text_key(F.lit(email)))
    found = people.agg(used.alias("used"), F.coalesce(F.max("person_id"), F.lit(0)).alias("last")).first()
    last_account = accounts.agg(F.coalesce(F.max("account_id"), F.lit(0))).first()[0]
    row = spark.range(1).select(
        F.lit(found["last"] + 1).cast("bigint").alias("person_id"), F.lit(first_name).alias("first_name"),
        F.lit(last_name).alias("last_name"), F.lit(city).alias("city"), F.lit(email).alias("email"),
        F.lit(phone).cast("string").alias("phone"), F.lit(last_account + 1).cast("bigint").alias("account_id"),
        F.lit(kind).alias("kind"), F.lit(number).alias("number"), F.lit(now.date()).alias("opened"),
        to_scale0(F.lit(balance).cast("decimal(18,2)")).alias("balance"))
    if found["used"]:
        return row.limit(0)
    added = stored.append({
        "clients": row.select("person_id", "first_name", "last_name", "city", "email", "phone"),
        "accounts": row.select("person_id", "account_id", "kind", "number", "opened", "balance")})
    return added["clients"].join(added["accounts"], "person_id").select(*row.columns)


CLIENT_ACCOUNT_INSERT_SQL = """
SELECT (SELECT max(person_id) + 1 FROM persons) AS person_id, 'Nela' AS first_name, 'Brezar' AS last_name,
       'Lipovac' AS city, 'nela.brezar@mail.example.org' AS email, '+387 60 555 010' AS phone,
       (SELECT max(account_id) + 1 FROM accounts) AS account_id, 'current' AS kind,
       '2200450018820037' AS number, DATE '2018-07-05' AS opened, CAST(251 AS DECIMAL(18,0)) AS balance
WHERE NOT EXISTS (SELECT 1 FROM persons WHERE lower(rtrim(email)) = 'nela.brezar@mail.example.org')
"""


def unusual_payments(spark: SparkSession, tables_dir: str, days: int = 365, factor: int = 10,
                     least: int = 3) -> DataFrame:
    """Payments of more than ``factor`` times what their account paid on average in the ``days`` before.

    At least ``least`` earlier payments must tell. Later payments and times of arrival change nothing. The sums
    over a payment's history are the difference of the account's running sums at the
    history's end and beginning, which marks among the payments pick up; so busy accounts are spread over several tasks.
    """
    t = Tables(spark, tables_dir)
    payments = (distinct_payments(t).where(F.col("account_id").isNotNull() & (F.col("amount") > 0))
                .select("payment_id", "account_id", "paid_at", "payee", "amount"))
    begin = (F.col("paid_at") - F.expr(f"INTERVAL {int(days) * 24} HOURS")).cast("timestamp_ntz")
    # marks stand before payments of the same moment: those of the first moment count, those of the last do not
    steps = F.explode(F.array(*[
        F.struct(at.alias("at"), F.lit(step).alias("step"), n.cast("long").alias("n"), amount.alias("paid"))
        for at, step, n, amount in (
            (begin, 0, F.lit(0), F.lit(0).cast("decimal(18,2)")),
            (F.col("paid_at"), 1, F.lit(0), F.lit(0).cast("decimal(18,2)")),
            (F.col("paid_at"), 2, F.lit(1), F.col("amount")))])).alias("s")
    summed = running_sums(payments.select("payment_id", "account_id", steps).select("payment_id", "account_id", "s.*"),
                          "account_id", ["at", "step", "payment_id"], {"count": "n", "total": "paid"})
    sign = F.when(F.col("step") == 1, 1).otherwise(-1)
    history = (summed.where("step < 2").groupBy("payment_id")
               .agg(F.sum(sign * F.col("count")).alias("history_count"), F.sum(sign * F.col("total")).alias("_paid"))
               .where(F.col("history_count") >= least))
    unusual = payments.join(history, "payment_id").where(
        F.col("amount").cast("decimal(20,2)") * F.col("history_count").cast("decimal(12,0)")
        > F.col("_paid").cast("decimal(34,2)") * F.lit(factor))
    return unusual.select("payment_id", "account_id", "paid_at", "payee", "amount", "history_count",
                          (F.col("_paid").cast("double") / F.col("history_count")).alias("history_average"))


UNUSUAL_PAYMENTS_SQL = """
WITH once AS (SELECT DISTINCT * FROM payments WHERE account_id IS NOT NULL AND amount > 0)
SELECT p.payment_id, any_value(p.account_id) AS account_id, any_value(p.paid_at) AS paid_at, any_value(p.payee) AS payee,
       any_value(p.amount) AS amount, count(*) AS history_count, avg(h.amount) AS history_average
FROM once p JOIN once h ON h.account_id = p.account_id AND h.paid_at < p.paid_at
  AND h.paid_at >= p.paid_at - INTERVAL 8760 HOUR
GROUP BY p.payment_id HAVING count(*) >= 3 AND any_value(p.amount) * count(*) > 10 * sum(h.amount)
"""
