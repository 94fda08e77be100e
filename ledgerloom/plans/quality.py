"""Data-quality jobs: the declared constraints of the business tables,
evaluated over whole tables and returned as violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text_key
from ledgerloom.operators.checks import clashes, key_violations, null_counts, over_length
from ledgerloom.sources import Tables

# Columns the business declares required although the raw tables allow NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "products": ["list_price"],
    "persons": ["last_name", "email", "phone"],
    "order_headers": ["total"],
    "order_lines": ["quantity", "unit_price", "discount", "line_total"],
    "stock_levels": ["quantity"],
    "bookings": ["children"],
    "price_updates": ["new_price"],
}

# Declared widths of text columns, in characters.
COLUMN_WIDTHS: dict[str, dict[str, int]] = {
    "products": {"code": 10, "name": 50},
    "persons": {"first_name": 50, "last_name": 50, "email": 100, "address": 100},
    "payments": {"payee": 50, "payee_address": 50, "purpose": 200},
    "trips": {"name": 100},
    "order_headers": {"number": 50},
}

# Declared primary keys.
PRIMARY_KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "persons": ["person_id"],
    "accounts": ["account_id"],
    "payments": ["payment_id"],
    "transfers": ["transfer_id"],
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "line_no"],
    "bookings": ["person_id", "trip_id"],
    "trips": ["trip_id"],
    "price_updates": ["update_id"],
}

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("accounts", "person_id", "persons", "person_id"),
    ("transfers", "sender_id", "persons", "person_id"),
    ("transfers", "receiver_id", "persons", "person_id"),
    ("order_headers", "customer_id", "persons", "person_id"),
    ("order_headers", "employee_id", "persons", "person_id"),
    ("bookings", "person_id", "persons", "person_id"),
    ("payments", "account_id", "accounts", "account_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("stock_levels", "product_id", "products", "product_id"),
    ("stock_levels", "warehouse_id", "warehouses", "warehouse_id"),
    ("bookings", "trip_id", "trips", "trip_id"),
    ("price_updates", "trip_id", "trips", "trip_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def required_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per required column (zero counts included), one scan per table."""
    t = Tables(spark, tables_dir)
    return _union([null_counts(t.get(name), name, cols) for name, cols in REQUIRED_COLUMNS.items()])


REQUIRED_VALUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {table}"
    for table, cols in REQUIRED_COLUMNS.items() for col in cols)


def over_length_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values wider than the declared width per column, with the widest length seen."""
    t = Tables(spark, tables_dir)
    return _union([over_length(t.get(name), name, widths) for name, widths in COLUMN_WIDTHS.items()])


OVER_LENGTH_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE length(rtrim({col})) > {width}) AS over_count, "
    f"CAST(max(length(rtrim({col}))) AS INTEGER) AS max_length FROM {table}"
    for table, widths in COLUMN_WIDTHS.items() for col, width in widths.items())


def key_violations_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary key values that repeat or contain NULL, with their row count."""
    t = Tables(spark, tables_dir)
    return _union([key_violations(t.get(name), name, key) for name, key in PRIMARY_KEYS.items()])


KEY_VIOLATIONS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, "
    + " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in key)
    + f" AS key_text, count(*) AS row_count FROM {table} GROUP BY ALL HAVING count(*) > 1 OR "
    + " OR ".join(f"any_value({c}) IS NULL" for c in key)
    for table, key in PRIMARY_KEYS.items())


def email_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose e-mail clashes with another person's, ignoring case and
    trailing spaces; all NULL e-mails share one key."""
    t = Tables(spark, tables_dir)
    return clashes(t.persons, "person_id", "email", text_key("email"), "email_key")


EMAIL_CLASHES_SQL = """
SELECT person_id, email_key, email, clash_size FROM (
  SELECT person_id, lower(rtrim(email)) AS email_key, email,
         count(*) OVER (PARTITION BY lower(rtrim(email))) AS clash_size
  FROM persons) WHERE clash_size > 1
"""


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent, per relation and missing key.

    The child keys of all relations that point at the same parent are
    counted together and checked with one anti join, so each parent table
    is scanned once however many relations reference it.
    """
    t = Tables(spark, tables_dir)
    by_parent: dict[tuple[str, str], list[DataFrame]] = {}
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = (t.get(child).where(F.col(col).isNotNull())
                .select(F.lit(f"{child}.{col}").alias("relation"),
                        F.col(col).cast("bigint").alias("missing_key")))
        by_parent.setdefault((parent, pcol), []).append(keys)
    found = []
    for (parent, pcol), keys in by_parent.items():
        counted = (_union(keys).groupBy("relation", "missing_key")
                   .agg(F.count(F.lit(1)).alias("child_rows")))
        parents = t.get(parent).select(F.col(pcol).cast("bigint").alias("missing_key"))
        found.append(counted.join(parents, "missing_key", "left_anti")
                     .select("relation", "missing_key", "child_rows"))
    return _union(found)


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS relation, CAST({col} AS BIGINT) AS missing_key, count(*) AS child_rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent}) GROUP BY {col}"
    for child, col, parent, pcol in FOREIGN_KEYS)
