"""Streaming jobs: the final tables equal the batch answer however the input
is cut into micro-batches, including a stop and restart in between."""

import os
import shutil
import tempfile

import duckdb
import pytest

from conftest import TABLE_NAMES, assert_same_rows
from ledgerloom.plans.common import CURRENT_STOCK_CTE, VALID_TRANSFERS_CTE
from ledgerloom.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def arriving(request, sf_dir, odd_dir):
    """A copy of the sample where each streamed table is a folder of four
    files in arrival order, plus DuckDB views over the same rows."""
    source_dir = sf_dir if request.param == "sf0.01" else odd_dir
    root = tempfile.mkdtemp(prefix="ledgerloom-arrivals-")
    con = duckdb.connect()
    order = {"payments": "received_at", "transfers": "received_at",
             "bookings": "booked_at", "stock_levels": "counted_at"}
    for name in TABLE_NAMES:
        src = os.path.join(source_dir, f"{name}.parquet")
        if name not in order:
            con.execute(f"COPY (SELECT * FROM '{src}') TO '{root}/{name}.parquet' (FORMAT parquet)")
            continue
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        n = con.execute(f"SELECT count(*) FROM '{src}'").fetchall()[0][0]
        # stock counts arrive out of time order: reverse the order of the pieces
        ordering = f"{order[name]} DESC" if name == "stock_levels" else order[name]
        for i in range(4):
            con.execute(f"""COPY (SELECT * FROM '{src}' ORDER BY {ordering}
                            LIMIT {n // 4 + 1} OFFSET {i * (n // 4 + 1)})
                            TO '{folder}/part-{i}.parquet' (FORMAT parquet)""")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet{'/*' if name in order else ''}')")
    return root, con


def _twice(job, spark, root, table, **kw):
    """Run a job while only the first two files of ``table`` have arrived,
    stop, let the other two arrive, then resume from the checkpoint."""
    landing = tempfile.mkdtemp(prefix="ledgerloom-landing-")
    for name in TABLE_NAMES:
        src = os.path.join(root, f"{name}.parquet")
        dst = os.path.join(landing, f"{name}.parquet")
        if name == table:
            os.makedirs(dst)
        else:
            os.symlink(src, dst)
    out = tempfile.mkdtemp(prefix="ledgerloom-stream-out-")
    folder = os.path.join(root, f"{table}.parquet")
    for part in (0, 1):
        shutil.copy(os.path.join(folder, f"part-{part}.parquet"), os.path.join(landing, f"{table}.parquet"))
    job(spark, landing, output_dir=out, max_files_per_trigger=1, **kw)
    for part in (2, 3):
        shutil.copy(os.path.join(folder, f"part-{part}.parquet"), os.path.join(landing, f"{table}.parquet"))
    return job(spark, landing, output_dir=out, max_files_per_trigger=1, **kw)


def test_payment_ingest_once_per_id(spark, arriving):
    root, con = arriving
    df = _twice(jobs.payment_stream_ingest, spark, root, "payments")
    assert_same_rows(df, con, "SELECT DISTINCT * FROM payments")


def test_payment_daily_totals(spark, arriving):
    root, con = arriving
    df = _twice(jobs.payment_daily_stream_totals, spark, root, "payments")
    assert_same_rows(df, con, """
        SELECT account_id, CAST(paid_at AS DATE) AS day, count(*) AS payment_count,
               sum(amount) AS amount_total
        FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2""")


def test_transfer_ingest_keeps_first_copy(spark, arriving):
    root, con = arriving
    df = _twice(jobs.transfer_stream_ingest, spark, root, "transfers")
    assert_same_rows(df, con, "WITH " + VALID_TRANSFERS_CTE + " SELECT * FROM valid_transfers")


DAILY_TRANSFERS_SQL = """
WITH firsts AS (
  SELECT * FROM transfers QUALIFY row_number() OVER (
    PARTITION BY transfer_id ORDER BY received_at, sent_at, kind, sender_id, receiver_id,
      purpose NULLS FIRST, amount) = 1),
sides AS (
  SELECT sender_id AS person_id, sent_at, 1 AS s, amount AS sa, 0 AS r, 0 AS ra FROM firsts UNION ALL
  SELECT receiver_id, sent_at, 0, 0, 1, amount FROM firsts)
SELECT person_id, CAST(sent_at AS DATE) AS day, sum(s) AS sent_count, sum(sa) AS sent_total,
       sum(r) AS received_count, sum(ra) AS received_total FROM sides GROUP BY 1, 2"""


def test_daily_transfer_totals(spark, arriving):
    root, con = arriving
    assert_same_rows(_twice(jobs.transfer_daily_stream_totals, spark, root, "transfers", compact_after=2),
                     con, DAILY_TRANSFERS_SQL)


def test_earlier_copy_read_last_takes_the_later_one_back(spark):
    """Copies made up so that the earliest, which differs in day, parties and amount, arrives last."""
    import datetime as dt
    from decimal import Decimal

    from ledgerloom.sources.tables import RAW_SCHEMAS
    t0 = dt.datetime(2016, 5, 1, 10)

    def copy(day, sender, receiver, amount, received, purpose="rent"):
        return (1, t0 + dt.timedelta(days=day), "standard", sender, receiver, purpose, Decimal(amount),
                t0 + dt.timedelta(days=received))

    files = [[copy(0, 1, 2, "5.00", 3)], [copy(0, 1, 2, "7.00", 2), copy(0, 1, 2, "9.00", 4)],
             [copy(1, 3, 3, "2.50", 1), copy(1, 3, 4, "2.00", 1, None)]]
    for order in (files, files[::-1]):
        landing, out = tempfile.mkdtemp(prefix="ledgerloom-landing-"), tempfile.mkdtemp(prefix="ledgerloom-out-")
        for rows in order:
            (spark.createDataFrame(rows, RAW_SCHEMAS["transfers"]).coalesce(1)
             .write.mode("append").parquet(os.path.join(landing, "transfers.parquet")))
            df = jobs.transfer_daily_stream_totals(spark, landing, output_dir=out)
        got = {(r["person_id"], r["day"].day, r["sent_count"], r["received_count"], r["sent_total"], r["received_total"])
               for r in df.collect()}
        assert got == {(3, 2, 1, 1, Decimal("2.50"), Decimal("2.50"))}


def test_daily_transfer_totals_need_no_python_worker(spark, sf_dir, monkeypatch):
    """A call into Python per transfer would take hours for some million transfers."""
    queries, start = [], jobs.run_available
    monkeypatch.setattr(jobs, "run_available", lambda *args: queries.append(start(*args)) or queries[-1])
    jobs.transfer_daily_stream_totals(spark, sf_dir)
    plan = queries[0]._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_booking_totals(spark, arriving):
    root, con = arriving
    df = _twice(jobs.trip_booking_totals_stream, spark, root, "bookings", compact_after=2)
    assert_same_rows(df, con, """
        SELECT trip_id, count(*) AS booking_rows, sum(adults) AS adults, sum(children) AS children,
               max(booked_at) AS last_booked_at FROM bookings GROUP BY 1""")


def test_stock_counts_out_of_order(spark, arriving):
    root, con = arriving
    df = _twice(jobs.stock_count_stream, spark, root, "stock_levels")
    assert_same_rows(df, con, "WITH " + CURRENT_STOCK_CTE + " SELECT * FROM current_stock")


def test_hourly_totals_only_close_hours(spark, arriving):
    root, con = arriving
    df = _twice(jobs.payment_hourly_watermark_totals, spark, root, "payments", lateness="2 hours")
    rows = df.collect()
    assert rows and all(r["payment_count"] >= 1 for r in rows)
    keys = [(r["account_id"], r["hour_start"]) for r in rows]
    assert len(keys) == len(set(keys))
    # no hour can hold more payments than were actually made in it
    exact = {(a, h): n for a, h, n in con.execute("""
        SELECT account_id, date_trunc('hour', paid_at), count(*) FROM (SELECT DISTINCT * FROM payments)
        GROUP BY 1, 2""").fetchall()}
    assert all(r["payment_count"] <= exact[(r["account_id"], r["hour_start"])] for r in rows)


def test_hourly_totals_are_exact_for_payments_on_time(spark, arriving):
    root, con = arriving
    punctual = tempfile.mkdtemp(prefix="ledgerloom-punctual-")
    for name in TABLE_NAMES:
        if name != "payments":
            os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(punctual, f"{name}.parquet"))
    folder = os.path.join(punctual, "payments.parquet")
    os.makedirs(folder)
    size = con.execute("SELECT count(*) // 4 + 1 FROM payments").fetchall()[0][0]
    for i in range(4):
        con.execute(f"""COPY (SELECT * FROM payments ORDER BY paid_at, payment_id LIMIT {size} OFFSET {i * size})
                        TO '{folder}/part-{i}.parquet' (FORMAT parquet)""")
    df = _twice(jobs.payment_hourly_watermark_totals, spark, punctual, "payments", lateness="2 hours")
    assert_same_rows(df, con, """
        SELECT account_id, date_trunc('hour', paid_at) AS hour_start,
               date_trunc('hour', paid_at) + INTERVAL 1 HOUR AS hour_end,
               count(*) AS payment_count, sum(amount) AS amount_total
        FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2, 3
        HAVING hour_end <= (SELECT max(paid_at) - INTERVAL 2 HOUR FROM payments)""")


@pytest.mark.parametrize("job, want", [
    (jobs.payment_stream_ingest, "SELECT DISTINCT * FROM payments"),
    (jobs.trip_booking_totals_stream, """
        SELECT trip_id, count(*) AS booking_rows, sum(adults) AS adults, sum(children) AS children,
               max(booked_at) AS last_booked_at FROM bookings GROUP BY 1""")])
def test_running_job_can_be_watched_and_stopped(spark, arriving, job, want):
    root, con = arriving
    out = tempfile.mkdtemp(prefix="ledgerloom-stream-out-")
    query = job(spark, root, output_dir=out, available_now=False)
    assert query.isActive
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job(spark, root, output_dir=out), con, want)


def test_upsert_log_compaction_keeps_the_table(spark, arriving):
    """Compacting between runs gives the same table, and reads after
    compaction only need the base and the newer log partitions."""
    from ledgerloom.streaming.sinks import UpsertLog
    root, con = arriving
    landing = tempfile.mkdtemp(prefix="ledgerloom-landing-")
    for name in TABLE_NAMES:
        if name != "bookings":
            os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))
    os.makedirs(os.path.join(landing, "bookings.parquet"))
    out = tempfile.mkdtemp(prefix="ledgerloom-stream-out-")
    folder = os.path.join(root, "bookings.parquet")
    for part in range(4):
        shutil.copy(os.path.join(folder, f"part-{part}.parquet"), os.path.join(landing, "bookings.parquet"))
        df = jobs.trip_booking_totals_stream(spark, landing, output_dir=out, max_files_per_trigger=1)
        if part == 1:
            log = UpsertLog(os.path.join(out, "trip_booking_totals_stream", "trip_totals"), ["trip_id"])
            assert log.compact(spark) is not None
    assert_same_rows(df, con, """
        SELECT trip_id, count(*) AS booking_rows, sum(adults) AS adults, sum(children) AS children,
               max(booked_at) AS last_booked_at FROM bookings GROUP BY 1""")


def test_payment_ingest_with_redelivery_bound(spark, arriving):
    root, con = arriving
    df = _twice(jobs.payment_stream_ingest, spark, root, "payments", redelivery_bound="7 days")
    assert_same_rows(df, con, "SELECT DISTINCT * FROM payments")
