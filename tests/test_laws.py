"""Laws of the loading and change jobs, checked on the tables they write."""

import glob
import os
import tempfile

from ledgerloom.plans import accounts, orders, snapshots, trips


def _written(out: str, job: str, table: str) -> str:
    (path,) = glob.glob(os.path.join(out, job, "run-*", table))
    return path


def test_ingest_accounts_for_every_distinct_row(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ledgerloom-laws-")
    clean = orders.order_ingest_validated(spark, odd_dir, output_dir=out)
    quarantine = spark.read.parquet(_written(out, "order_ingest_validated", "line_quarantine"))
    distinct = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet")).distinct()
    keys = ["order_id", "line_no"]
    assert clean.count() + quarantine.count() == distinct.count()
    assert clean.select(*keys).intersect(quarantine.select(*keys)).count() == 0
    assert quarantine.where("rule IS NULL").count() == 0


def test_snapshot_copies_equal_sources(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ledgerloom-laws-")
    counts = {r["table_name"]: r["row_count"] for r in
              snapshots.table_snapshot_full(spark, odd_dir, output_dir=out).collect()}
    for name in snapshots.SNAPSHOT_TABLES:
        source = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        copy = spark.read.parquet(_written(out, "table_snapshot_full", name))
        assert copy.schema == source.schema
        assert copy.exceptAll(source).count() == 0 and source.exceptAll(copy).count() == 0
        assert counts[name] == source.count()


def test_cascade_leaves_no_orphans(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ledgerloom-laws-")
    kept_accounts = accounts.client_cascade_delete(spark, odd_dir, output_dir=out)
    persons = spark.read.parquet(_written(out, "client_cascade_delete", "persons"))
    payments = spark.read.parquet(_written(out, "client_cascade_delete", "payments"))
    raw_accounts = spark.read.parquet(os.path.join(odd_dir, "accounts.parquet"))
    raw_persons = spark.read.parquet(os.path.join(odd_dir, "persons.parquet"))
    # no surviving account points at a deleted person
    deleted = raw_persons.select("person_id").subtract(persons.select("person_id"))
    assert deleted.count() > 0
    assert kept_accounts.join(deleted, "person_id").count() == 0
    # no surviving payment points at a deleted account
    gone = raw_accounts.select("account_id").subtract(kept_accounts.select("account_id"))
    assert payments.join(gone, "account_id").count() == 0
    assert kept_accounts.where("person_id IS NULL").count() == raw_accounts.where("person_id IS NULL").count()


def test_price_history_chains(spark, odd_dir):
    """Per trip, each logged change starts from the previous change's price,
    and the merged price is the last change's new price."""
    from ledgerloom.sources import Tables
    t = Tables(spark, odd_dir)
    rows = trips.price_history_rows(t).collect()
    stored = {r["trip_id"]: r["price"] for r in t.trips.collect()}
    by_trip = {}
    for r in sorted(rows, key=lambda r: (r["trip_id"], r["requested_at"], r["update_id"])):
        by_trip.setdefault(r["trip_id"], []).append(r)
    merged = {r["trip_id"]: r for r in trips.trip_price_merge(spark, odd_dir).collect()}
    assert by_trip
    for trip_id, chain in by_trip.items():
        assert chain[0]["old_price"] == stored[trip_id]
        for before, after in zip(chain, chain[1:]):
            assert after["old_price"] == before["new_price"]
        assert merged[trip_id]["new_price"] == chain[-1]["new_price"]
        assert merged[trip_id]["update_id"] == chain[-1]["update_id"]


def test_base_plus_diff_is_current(spark, odd_dir):
    from ledgerloom.operators.snapshot import apply_diff
    from ledgerloom.plans import stock
    from ledgerloom.plans.common import current_stock
    from ledgerloom.sources import Tables
    out = tempfile.mkdtemp(prefix="ledgerloom-laws-")
    diff = stock.stock_snapshot_diff(spark, odd_dir, output_dir=out)
    base = spark.read.parquet(_written(out, "stock_snapshot_diff", "base"))
    key = ["warehouse_id", "product_id"]
    rebuilt = apply_diff(base, diff.withColumnRenamed("quantity", "value"), key, "quantity")
    current = current_stock(Tables(spark, odd_dir)).select(*key, "quantity")
    assert diff.count() > 0
    assert rebuilt.exceptAll(current).count() == 0 and current.exceptAll(rebuilt).count() == 0
