"""Expected stock, adjustments, backups, statements, companions and recorded clients and bookings on
small tables. All names, e-mails and numbers are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.sequence import running_totals
from ledgerloom.operators.snapshot import backup_changes, restore
from ledgerloom.plans import accounts, orders, trips, warehousing
from test_small_cases import T0, person, write_tables

HOUR = dt.timedelta(hours=1)


def count(warehouse, product, quantity, at=T0):
    return dict(warehouse_id=warehouse, product_id=product, counted_at=at,
                quantity=None if quantity is None else D(quantity))


def line(order, no, product, quantity):
    return dict(order_id=order, line_no=no, product_id=product, quantity=quantity)


@pytest.fixture(scope="module")
def shop(spark):
    def order(i, at, customer=1):
        return dict(order_id=i, number=f"SO-{i}", customer_id=customer, ordered_at=at, source="web",
                    ship_name="A B", ship_city="Mostar")

    split = [dict(order_id=1, first_line=1, warehouse_id=1), dict(order_id=1, first_line=3, warehouse_id=2),
             dict(order_id=1, first_line=3, warehouse_id=2), dict(order_id=1, first_line=9, warehouse_id=1),
             dict(order_id=2, first_line=1, warehouse_id=1), dict(order_id=3, first_line=2, warehouse_id=1),
             dict(order_id=4, first_line=1, warehouse_id=None)]
    return write_tables(spark, {
        "warehouses": [dict(warehouse_id=w, code=f"WH-{w}", name="x", country="BiH") for w in (1, 2)],
        "products": [dict(product_id=p, code=f"P{p}", name="x", listed_at=T0) for p in (1, 2, 3)],
        "stock_levels": [count(1, 1, "50", T0 - HOUR), count(1, 1, "10.50"), count(2, 1, "20"), count(2, 2, None),
                         count(1, 3, "0"), count(9, 1, "7")],
        "order_headers": [order(1, T0 + HOUR), order(2, T0 - HOUR), order(3, T0 + 30 * HOUR), order(4, T0 + HOUR)],
        "order_lines": [line(1, 1, 1, 2), line(1, 1, 1, 2), line(1, 2, 2, 5), line(1, 3, 1, 4), line(1, 4, 2, 3),
                        line(2, 1, 1, 100), line(3, 1, 1, 100), line(3, 2, 1, -1), line(3, 3, 1, None), line(4, 1, 1, 100),
                        line(4, 2, 9, 1)],
        "order_warehouses": split,
    })


def test_split_orders_change_the_stock_of_both_warehouses(spark, shop):
    rows = {(r["warehouse_id"], r["product_id"]): (r["sold_since"], r["expected_quantity"])
            for r in warehousing.stock_after_sales(spark, shop).collect()}
    # earlier orders, lines before the first warehouse row and orders without warehouse do not count
    assert rows == {(1, 1): (1, D("9.50")), (2, 1): (4, D(16)), (2, 2): (3, None), (1, 3): (0, D(0))}


def test_turnover_has_months_with_only_sales_or_only_counts(spark):
    later = T0 + dt.timedelta(days=40)
    folder = write_tables(spark, {
        "warehouses": [dict(warehouse_id=1, code="WH-1", name="x", country="BiH")],
        "products": [dict(product_id=1, code="P1", name="x", listed_at=T0)],
        "stock_levels": [count(1, 1, "5"), count(1, 1, "8", T0 + HOUR), count(1, 9, "100")],
        "order_headers": [dict(order_id=1, number="1", customer_id=1, ordered_at=later, source="w", ship_name="A", ship_city="B")],
        "order_lines": [line(1, 1, 1, 3), line(7, 1, 1, 100)],
        "order_warehouses": [dict(order_id=o, first_line=1, warehouse_id=1) for o in (1, 7)]})
    rows = {r["month"].month: (r["counted_units"], r["sold_units"], r["turnover"])
            for r in warehousing.warehouse_stock_turnover(spark, folder).collect()}
    assert rows == {5: (D(8), 0, 0.0), 6: (D(0), 3, None)}


def test_adjustments_apply_in_order(spark, shop):
    steps = [(1, 1, "add", "1"), (1, 1, "set", "3"), (1, 1, "add", "0.25"), (1, 1, "add", "0.25"),
             (2, 2, "add", "5"), (2, 1, "add", "-1"), (2, 3, "set", "9"), (1, 3, "add", "2"), (1, 3, "set", "4")]
    rows = {(r["warehouse_id"], r["product_id"]): r["quantity"]
            for r in warehousing.stock_adjustments_apply(spark, shop, steps).collect()}
    assert rows == {(1, 1): D("3.50"), (2, 2): None, (2, 1): D(19), (1, 3): D(4)}
    with pytest.raises(ValueError):
        warehousing.stock_adjustments_apply(spark, shop, [(1, 1, "drop", "1")])


def test_backups_mark_deletions_and_keep_only_changes(spark):
    schema = "k long, a string, b long"
    full = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", 3), (4, "z", 4)], schema)
    later = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, None, 3), (5, None, None)], schema)
    changes = backup_changes(full, later, ["k"])
    assert {(r["k"], r["deleted"]) for r in changes.collect()} == {(3, False), (4, True), (5, False)}
    assert sorted(restore(full, changes, ["k"]).collect()) == sorted(later.collect())


def test_running_totals_of_a_busy_key(spark):
    rng = random.Random(7)
    rows = [(1 if i % 3 else rng.randint(2, 40), rng.randint(0, 50), i, None if i % 11 == 0 else rng.randint(-9, 99))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, at long, id long, v long").repartition(5)
    got = {r["id"]: (r["no"], r["total"]) for r in running_totals(df, "k", ["at", "id"], "v", "no", "total", 9).collect()}
    seen = {}
    for k, _, i, v in sorted(rows):
        no, total = seen.get(k, (0, None))
        seen[k] = (no + 1, total if v is None else (total or 0) + v)
        assert got[i] == seen[k]
    assert len(got) == len(rows)


def test_busy_account_is_ordered_in_slices(spark, sf_dir):
    """No task sorts more than its share, although one account makes a third of all rows."""
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0).alias("k"), F.col("id").alias("at"))
    sliced = running_totals(rows, "k", ["at"], "at", "no", "total", 8)
    assert sliced.where("k = 0").agg(F.max("no")).first()[0] == 6001
    from ledgerloom.operators.sequence import _sliced
    sizes = [r["count"] for r in _sliced(rows, "k", ["at"], 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 9000 / 4


def test_companions_count_each_order_once(spark, shop):
    rows = [tuple(r) for r in orders.product_companions(spark, shop).collect()]
    assert sorted(rows) == [(1, 1, 2, 1), (2, 1, 1, 1)]


def test_archive_and_rest_hold_every_row_once(spark, shop, tmp_path):
    day = (T0 + 24 * HOUR).date()
    first = [tuple(r) for r in orders.order_archive_move(spark, shop, day, output_dir=str(tmp_path)).collect()]
    assert [r[:3] for r in first] == [(1, 3, 1)]
    run, = (tmp_path / "order_archive_move").iterdir()
    for table, n in (("order_headers", 4), ("order_lines", 11), ("order_warehouses", 7)):
        parts = [spark.read.parquet(str(run / side / table)).count() for side in ("archive", "current")]
        assert sum(parts) == n and min(parts) > 0


@pytest.fixture(scope="module")
def people(spark):
    return write_tables(spark, {
        "persons": [person(1, "Ana", "Kovač", email="ana@mail.example.org "), person(5, "Edo", "Maj")],
        "accounts": [dict(account_id=8, person_id=1, kind="current", number="1", opened=dt.date(2010, 1, 1), balance=D(1))],
        "trips": [dict(trip_id=3, code="T3", name="Coast", departs=dt.date(2018, 8, 1), returns=dt.date(2018, 8, 9), price=D(9))],
        "bookings": [dict(person_id=1, trip_id=3, booked_at=T0, adults=1)]})


def test_new_clients_see_earlier_runs(spark, people):
    def add(email):
        return [(r["person_id"], r["account_id"], r["balance"])
                for r in accounts.client_account_insert(spark, people, email=email).collect()]

    assert add("ANA@mail.example.org") == []
    assert add("nela@mail.example.org") == [(6, 9, D(251))]
    assert add("Nela@mail.example.org  ") == []
    assert add("other@mail.example.org") == [(7, 10, D(251))]


def test_bookings_see_earlier_runs(spark, people):
    def book(**wanted):
        return [r["person_id"] for r in trips.booking_record_insert(spark, people, **wanted).collect()]

    assert book(person_id=1) == book(person_id=77) == book(trip_id=4, person_id=5) == []
    assert book() == [5]
    assert book(person_id=5) == book() == []
