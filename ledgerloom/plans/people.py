"""Jobs that change persons everywhere: merging duplicates, masking personal data."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import trimmed_key
from ledgerloom.plans.analytics import duplicate_groups
from ledgerloom.sources import Tables, TableSink

FILLED = ["last_name", "email", "phone", "address"]


def _with_new_ids(table: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    """``table`` with merged ids in ``columns`` replaced; null and unknown ids stay."""
    names = table.columns
    for name in columns:
        table = (table.join(merged.select(F.col("person_id").alias("_old"), F.col("master_id").alias("_new")),
                            F.col(name) == F.col("_old"), "left")
                      .withColumn(name, F.coalesce("_new", name)).select(*names))
    return table


def duplicate_person_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge persons who share an e-mail or a phone, also through others, and
    point accounts, orders, transfers and bookings to the one who remains.

    The member with the smallest id remains and takes a missing last name,
    e-mail, phone or address from the next member who has one. Writes the
    changed tables and ``merged_ids`` (person_id, master_id); returns the
    remaining persons with what they own after the merge.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "duplicate_person_merge", output_dir)
    groups = duplicate_groups(t)
    merged = sink.write("merged_ids", groups.where(F.col("person_id") != F.col("master_id")))
    members = t.persons.select("person_id", *FILLED).join(groups, "person_id")
    fills = members.groupBy(F.col("master_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("merged_persons"),
        *[F.min(F.when(F.col(c).isNotNull(), F.struct("person_id", c)))[c].alias(f"any_{c}") for c in FILLED])
    persons = (t.persons.join(merged, "person_id", "left_anti").join(fills, "person_id", "left")
               .withColumns({c: F.coalesce(c, f"any_{c}") for c in FILLED})
               .withColumn("merged_persons", F.coalesce("merged_persons", F.lit(1).cast("long"))))
    new = sink.write_all({
        "persons": persons.select(*t.persons.columns, "merged_persons"),
        "accounts": _with_new_ids(t.accounts, ["person_id"], merged),
        "order_headers": _with_new_ids(t.order_headers, ["customer_id", "employee_id"], merged),
        "transfers": _with_new_ids(t.transfers, ["sender_id", "receiver_id"], merged),
        "bookings": _with_new_ids(t.bookings, ["person_id"], merged)})
    parties = new["transfers"].select("transfer_id", F.explode(F.array("sender_id", "receiver_id")).alias("person_id"))
    counted = {"account_count": new["accounts"].select("person_id"),
               "order_count": new["order_headers"].select(F.col("customer_id").alias("person_id")),
               "transfer_count": parties.distinct(),
               "trip_count": new["bookings"].select("person_id", "trip_id").where("trip_id is not null").distinct()}
    out = new["persons"].select("person_id", "merged_persons", *FILLED)
    for name, rows in counted.items():
        out = (out.join(rows.groupBy("person_id").agg(F.count(F.lit(1)).alias(name)), "person_id", "left")
                  .withColumn(name, F.coalesce(name, F.lit(0).cast("long"))))
    return out


DUPLICATE_PERSON_MERGE_SQL = """
WITH RECURSIVE keys AS (
  SELECT person_id, 'e' || lower(trim(email)) AS k FROM persons WHERE trim(email) <> ''
  UNION ALL
  SELECT person_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM persons
  WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
links AS (SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM keys a JOIN keys b USING (k)),
reach AS (
  SELECT person_id AS a, person_id AS b FROM persons
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
master AS (SELECT a AS person_id, min(b) AS master_id FROM reach GROUP BY a),
merged AS (
  SELECT master_id AS person_id, count(*) AS merged_persons,
         arg_min(last_name, person_id) FILTER (last_name IS NOT NULL) AS last_name,
         arg_min(email, person_id) FILTER (email IS NOT NULL) AS email,
         arg_min(phone, person_id) FILTER (phone IS NOT NULL) AS phone,
         arg_min(address, person_id) FILTER (address IS NOT NULL) AS address
  FROM persons JOIN master USING (person_id) GROUP BY master_id),
a AS (SELECT master_id AS person_id, count(*) AS n FROM accounts JOIN master USING (person_id) GROUP BY 1),
o AS (SELECT master_id AS person_id, count(*) AS n FROM order_headers JOIN master ON customer_id = person_id GROUP BY 1),
t AS (SELECT master_id AS person_id, count(DISTINCT transfer_id) AS n
      FROM transfers JOIN master ON person_id IN (sender_id, receiver_id) GROUP BY 1),
b AS (SELECT master_id AS person_id, count(DISTINCT trip_id) AS n FROM bookings JOIN master USING (person_id) GROUP BY 1)
SELECT m.*, coalesce(a.n, 0) AS account_count, coalesce(o.n, 0) AS order_count,
       coalesce(t.n, 0) AS transfer_count, coalesce(b.n, 0) AS trip_count
FROM merged m LEFT JOIN a USING (person_id) LEFT JOIN o USING (person_id)
LEFT JOIN t USING (person_id) LEFT JOIN b USING (person_id)
"""


def _keyed_hash(text: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of ``text`` as 64 hex digits, under a key of its own for each purpose."""
    key = hashlib.sha256(f"{purpose}\0{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def masked_test_copy(spark: SparkSession, tables_dir: str, secret: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Copy persons, accounts, payments and transfers with personal data replaced.

    Values that are equal but for case and surrounding spaces get the same
    replacement, so joins, groupings and clashes stay as they are. Account
    numbers and payees' accounts share theirs and also ignore dashes. Free text
    is emptied and birth dates keep their year. The same ``secret`` gives the
    same replacements again; without one, a random secret is drawn for this
    run and forgotten. Query plans hold keys made from it, so keep event logs of
    this job as safe as the secret. Returns the copied persons.
    """
    t = Tables(spark, tables_dir)
    sink = TableSink(spark, "masked_test_copy", output_dir)
    secret = secrets.token_hex(32) if secret is None else secret

    def word(column: str) -> Column:
        return F.substring(_keyed_hash(trimmed_key(column), secret, column), 1, 32)

    def digits(value: Column, purpose: str) -> Column:
        return F.substring(F.translate(_keyed_hash(value, secret, purpose), "abcdef", "012345"), 1, 40)

    def account(column: str) -> Column:
        return digits(F.trim(F.replace(F.lower(column), F.lit("-"), F.lit(""))), "account")

    copies = sink.write_all({
        "persons": t.persons.withColumns({
            "first_name": word("first_name"), "last_name": word("last_name"), "address": word("address"),
            "email": F.concat(word("email"), F.lit("@example.invalid")),
            "phone": digits(trimmed_key("phone"), "phone"),
            "born": F.trunc("born", "year"),
            "notes": F.lit(None).cast("string"), "extension": F.lit(None).cast("string")}),
        "accounts": t.accounts.withColumn("number", account("number")),
        "payments": t.payments.withColumns({
            "payee": word("payee"), "payee_address": word("payee_address"),
            "payee_account": account("payee_account"), "purpose": F.lit(None).cast("string")}),
        "transfers": t.transfers.withColumn("purpose", F.lit(None).cast("string"))})
    return copies["persons"].select("person_id", "kind", "born", "country", "city", "first_name", "last_name",
                                    "email", "phone", "address")
