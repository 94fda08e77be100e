"""Declared schemas of the raw business tables and a reader that applies them.

Reading under a declared schema (instead of inferring it) keeps column types
stable across deliveries and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D2 = T.DecimalType(18, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "warehouses": _schema(
        ("warehouse_id", T.ShortType()), ("code", T.StringType()),
        ("name", T.StringType()), ("location", T.StringType()),
        ("country", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()), ("code", T.StringType()),
        ("name", T.StringType()), ("category", T.StringType()),
        ("variety", T.StringType()), ("list_price", _D2),
        ("on_hand", T.IntegerType()), ("description", T.StringType()),
        ("listed_at", _TS)),
    "stock_levels": _schema(
        ("warehouse_id", T.ShortType()), ("product_id", T.LongType()),
        ("quantity", _D2), ("counted_at", _TS)),
    "persons": _schema(
        ("person_id", T.LongType()), ("kind", T.StringType()),
        ("title", T.StringType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("born", T.DateType()),
        ("hired", T.DateType()), ("country", T.StringType()),
        ("city", T.StringType()), ("address", T.StringType()),
        ("email", T.StringType()), ("phone", T.StringType()),
        ("extension", T.StringType()), ("notes", T.StringType()),
        ("registered_at", _TS)),
    "accounts": _schema(
        ("account_id", T.LongType()), ("person_id", T.LongType()),
        ("kind", T.StringType()), ("number", T.StringType()),
        ("opened", T.DateType()), ("balance", _D2)),
    "payments": _schema(
        ("payment_id", T.LongType()), ("account_id", T.LongType()),
        ("paid_at", _TS), ("received_at", _TS), ("payee", T.StringType()),
        ("payee_account", T.StringType()), ("payee_city", T.StringType()),
        ("payee_address", T.StringType()), ("purpose", T.StringType()),
        ("amount", _D2)),
    "transfers": _schema(
        ("transfer_id", T.LongType()), ("sent_at", _TS), ("kind", T.StringType()),
        ("sender_id", T.LongType()), ("receiver_id", T.LongType()),
        ("purpose", T.StringType()), ("amount", _D2), ("received_at", _TS)),
    "order_headers": _schema(
        ("order_id", T.LongType()), ("number", T.StringType()),
        ("customer_id", T.LongType()), ("employee_id", T.LongType()),
        ("ordered_at", _TS), ("source", T.StringType()),
        ("ship_name", T.StringType()), ("ship_city", T.StringType()),
        ("ship_address", T.StringType()), ("total", _D2)),
    "order_lines": _schema(
        ("order_id", T.LongType()), ("line_no", T.IntegerType()),
        ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("unit_price", _D2), ("discount", T.DecimalType(5, 2)),
        ("line_total", _D2)),
    "order_warehouses": _schema(
        ("order_id", T.LongType()), ("first_line", T.IntegerType()), ("warehouse_id", T.ShortType())),
    "trips": _schema(
        ("trip_id", T.LongType()), ("code", T.StringType()),
        ("name", T.StringType()), ("departs", T.DateType()),
        ("returns", T.DateType()), ("price", _D2),
        ("description", T.StringType())),
    "bookings": _schema(
        ("person_id", T.LongType()), ("trip_id", T.LongType()),
        ("booked_at", _TS), ("adults", T.IntegerType()),
        ("children", T.IntegerType())),
    "price_updates": _schema(
        ("update_id", T.LongType()), ("trip_id", T.LongType()),
        ("requested_at", _TS), ("new_price", _D2), ("source", T.StringType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one delivery folder.

    ``Tables(spark, d).order_lines`` reads ``<d>/order_lines.parquet`` under its
    declared schema. Nothing is scanned until an action runs, and only the
    columns a plan uses are read.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
