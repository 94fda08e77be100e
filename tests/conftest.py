"""Shared fixtures: one local Spark session and DuckDB views over the same
raw tables, so each job can be compared with plain SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.tables import RAW_SCHEMAS, table_path

TABLE_NAMES = sorted(RAW_SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "ledgerloom-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ledgerloom-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_views(odd_dir)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, float):
        return ("n", round(v, 4))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("z", "")
    return ("s", str(v))


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, min_rows: int = 1):
    got = rows_of(df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert len(got) >= min_rows
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
