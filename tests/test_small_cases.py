"""Hand-built tables with answers worked out by hand. All names, e-mails and
numbers below are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from ledgerloom.plans import accounts, orders, purchases, quality, staff, trips
from ledgerloom.sources import Tables
from ledgerloom.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2016, 5, 1, 10, 0)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table (missing ones empty) under the declared schemas."""
    folder = tempfile.mkdtemp(prefix="ledgerloom-small-")
    for name, schema in RAW_SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def person(pid, first, last, kind="client", city="Mostar", **kw):
    row = dict(person_id=pid, kind=kind, first_name=first, last_name=last, city=city,
               country="BiH", born=dt.date(1970, 1, 1), registered_at=T0)
    row.update(kw)
    return row


def transfer(tid, s, r, amount, when=T0, received=None):
    return dict(transfer_id=tid, sent_at=when, kind="standard", sender_id=s, receiver_id=r,
                purpose="rent", amount=D(amount), received_at=received or when)


@pytest.fixture(scope="module")
def people_dir(spark):
    return write_tables(spark, {
        "persons": [person(1, "Ana", "Kovač"), person(2, " ana ", "KOVAČ"), person(3, "Edo", "Maj"),
                    person(4, "Ida", None)],
        "transfers": [transfer(10, 3, 4, "2.50"), transfer(11, 3, 3, "-2.50"),
                      transfer(12, 4, 3, "7.00"), transfer(12, 4, 3, "7.00", received=T0 + dt.timedelta(days=2)),
                      transfer(13, 1, 3, "1.00"), transfer(14, 3, 99, "5.00")],
        "accounts": [dict(account_id=100, person_id=3, kind="current", number="111", opened=dt.date(2010, 6, 1),
                          balance=D("-120.40")),
                     dict(account_id=101, person_id=None, kind="current", number="222",
                          opened=dt.date(2010, 6, 1), balance=D("5.00"))],
        "payments": [dict(payment_id=1, account_id=None, paid_at=T0, received_at=T0, payee="X",
                          payee_account="9", payee_city="Y", amount=D("1.00"))],
    })


def test_owner_report_pads_with_na(spark, people_dir):
    rows = {r["person_id"]: (r["account"], r["balance"], r["payment_total"])
            for r in accounts.account_owner_report(spark, people_dir).collect()}
    assert rows[1] == ("N/A", "N/A", "N/A")
    assert rows[3] == ("111", "-120", "N/A")


def test_cascade_keeps_ownerless_accounts(spark, people_dir):
    kept = accounts.client_cascade_delete(spark, people_dir, city="mostar ").collect()
    assert [(r["account_id"], r["person_id"]) for r in kept] == [(101, None)]


def test_quality_finds_orphans(spark, people_dir):
    got = {(r["relation"], r["missing_key"]): r["child_rows"]
           for r in quality.orphan_references(spark, people_dir).collect()}
    assert got == {("transfers.receiver_id", 99): 1}


@pytest.fixture(scope="module")
def trips_dir(spark):
    def trip(tid, price):
        return dict(trip_id=tid, code=f"T{tid:08d}", name=f"Trip {tid}", departs=dt.date(2017, 6, 1),
                    returns=dt.date(2017, 6, 11), price=D(price))

    def booking(pid, tid, adults, children, minutes=0):
        return dict(person_id=pid, trip_id=tid, booked_at=T0 + dt.timedelta(minutes=minutes),
                    adults=adults, children=children)
    return write_tables(spark, {
        "persons": [person(i, f"P{i}", "Test") for i in range(1, 8)],
        "trips": [trip(1, "210.50"), trip(2, "64"), trip(8, "1999.99")],
        "bookings": [booking(1, 1, 2, 1), booking(2, 1, 1, 0), booking(3, 1, 3, 2), booking(4, 1, 2, None),
                     booking(5, 1, 1, 4),
                     booking(5, 1, 50, 50, minutes=9),    # later repeat of a pair: ignored
                     booking(1, 2, 2, 2), booking(6, 2, 4, 0), booking(7, 2, 1, 1),
                     booking(44, 2, 8, 8)],               # unknown person: ignored
    })


def test_busy_trip_discount(spark, trips_dir):
    rows = {r["trip_id"]: (r["old_price"], r["new_price"], r["touched"])
            for r in trips.busy_trip_discount(spark, trips_dir).collect()}
    assert rows == {1: (D("210.50"), D("189.45"), True), 2: (D("64.00"), D("64.00"), False),
                    8: (D("1999.99"), D("1999.99"), False)}


def test_trip_summary_and_revenue(spark, trips_dir):
    summary = {r["trip_id"]: r for r in trips.trip_summary(spark, trips_dir).collect()}
    assert (summary[1]["booking_count"], summary[1]["adults"], summary[1]["children"],
            summary[1]["travellers"]) == (5, 9, 7, 14)  # a booking without a number of children adds no travellers
    assert summary[8]["booking_count"] == 0 and summary[8]["adults"] is None
    assert summary[1]["departs"] == "01.06.2017"
    revenue = {r["name"]: r for r in trips.trip_revenue(spark, trips_dir, "t%2").collect()}
    assert revenue["Trip 2"]["adult_revenue"] == D("448.00")
    assert revenue["Trip 2"]["child_revenue"] == D("96.00")
    assert revenue["Trip 2"]["total_revenue"] == D("544.00")


def test_repeated_loads_append_only_what_is_new(spark, sf_dir, tmp_path):
    folder = str(tmp_path)
    first = purchases.purchase_batch_limited(spark, sf_dir, 5, folder).collect()
    second = purchases.purchase_batch_limited(spark, sf_dir, 5, folder).collect()
    assert len(first) == len(second) == 5
    keys = {(r["buyer_id"], r["product_id"], r["day"]) for r in first + second}
    assert len(keys) == 10
    rest = purchases.purchase_incremental_load(spark, sf_dir, folder).count()
    assert rest == purchases.new_purchases(Tables(spark, sf_dir)).count() - 10 > 0
    assert purchases.purchase_incremental_load(spark, sf_dir, folder).count() == 0


def test_long_order_ids_keep_their_digits(spark):
    ids = [1234567890123456780, 1234567890123456781]
    folder = write_tables(spark, {
        "order_headers": [dict(order_id=i, number=f"SO-{i}", customer_id=1, ordered_at=T0, source="shop",
                               ship_name="Ida Bek", ship_city="C") for i in ids],
        "order_lines": [dict(order_id=i, line_no=1, product_id=1, line_total=D("3")) for i in ids]})
    rows = accounts.order_payment_load(spark, folder).collect()
    assert {r["payee_account"] for r in rows} == {str(i) for i in ids}


def test_client_name_split(spark):
    folder = write_tables(spark, {"order_headers": [
        dict(order_id=1, number="SO-1", customer_id=5, ordered_at=T0, source="shop",
             ship_name="  Cher  ", ship_city="A"),
        dict(order_id=2, number="SO-2", customer_id=6, ordered_at=T0, source="shop",
             ship_name="Ana Marija Kovač", ship_city="B"),
        dict(order_id=3, number="SO-3", customer_id=6, ordered_at=T0 - dt.timedelta(days=1),
             source="shop", ship_name="Ida Bek", ship_city="C")]})
    rows = {r["customer_id"]: (r["first_name"], r["last_name"], r["city"], r["email"])
            for r in orders.active_client_name_split(spark, folder).collect()}
    assert rows[5] == ("", "Cher", "A", "cher@mail.example.org")
    assert rows[6] == ("Ida", "Bek", "C", "ida.bek@mail.example.org")


def test_default_never_replaces_explicit_null(spark):
    folder = write_tables(spark, {"persons": [
        person(1, "Ana", "Kovač", kind="buyer", email="a@example.org"),
        person(2, "Edo", None, kind="buyer", email="e@example.org"),
        person(3, "Ida", "Bek", kind="buyer", email=None)]})
    rows = purchases.buyer_default_insert(spark, folder).collect()
    assert [(r["person_id"], r["born"], r["active"]) for r in rows] == [(1, dt.date(2018, 7, 5), True)]


def test_variety_patterns_from_data(spark):
    from ledgerloom.plans import catalog
    folder = write_tables(spark, {"products": [
        dict(product_id=i, code=f"C{i}", name="x", variety=v, listed_at=T0)
        for i, v in enumerate(["Stand%", "Early", "back\\slash", "st_ndard", None])]})
    names = {r["name"] for r in catalog.variety_dimension_extract(spark, folder).collect()}
    assert names == {"Early", "back\\slash"}


@pytest.mark.parametrize("wanted", [
    {}, {"product_code": "p00-000001 "}, {"location": True}, {"product_code": "P00-000001", "warehouse_code": "wh-003"}])
def test_stock_search_filters_by_what_is_given(spark, sf_dir, wanted):
    from ledgerloom.plans import stock
    rows = stock.stock_detail(spark, sf_dir).collect()
    if wanted.get("location"):
        wanted = {"location": next(r["location"] for r in rows if r["location"])}
    expected = [r for r in rows if all((r[k] or "").rstrip().lower() == v.rstrip().lower() for k, v in wanted.items())]
    found = stock.stock_search(spark, sf_dir, **({"warehouse_code": None} | wanted)).collect()
    assert sorted(found) == sorted(expected) and (expected or len(wanted) == 2)


def test_fanout_rejects_clashes_and_bad_batches(spark, sf_dir):
    from ledgerloom.plans import stock
    rows = stock.product_fanout_insert(
        spark, sf_dir, [("p00-000001 ", "Clash", "1.00"), ("NEW-9", "Plum jam", "2.00")]).collect()
    assert {r["code"] for r in rows} == {"NEW-9"} and len(rows) == 60
    with pytest.raises(stock.RejectedBatch):
        stock.product_fanout_insert(spark, sf_dir, [("NEW-1", "a", "1"), ("new-1 ", "b", "2")])


def test_sales_on_dates_select_by_every_condition(spark):
    """One order on a wanted date by a senior woman, and one of each kind that must not count."""
    day, other = dt.datetime(2017, 8, 22, 9), dt.datetime(2017, 8, 23, 9)
    old = dict(kind="employee", born=dt.date(1950, 1, 1))
    sellers = [person(1, "Iva", "Kos", title="Ms.", **old), person(2, "Ivo", "Kos", title="Mr.", **old)]
    names = [(1, "Grape", None), (2, "rice", None), (3, "Plum", None), (4, "Gourd", "Fruit")]
    placed = [(1, 1, day), (2, 2, day), (3, 1, other)]
    folder = write_tables(spark, {
        "persons": sellers,
        "products": [dict(product_id=i, code=f"C{i}", name=n, category=c, list_price=D("2.50"), listed_at=T0)
                     for i, n, c in names],
        "order_headers": [dict(order_id=o, number=f"SO-{o}", customer_id=9, employee_id=e, ordered_at=at, source="web",
                               ship_name="A B", ship_city="X") for o, e, at in placed],
        "order_lines": [dict(order_id=o, line_no=i, product_id=i, quantity=i + 1) for o, _, _ in placed for i in range(1, 5)]})
    rows = [tuple(r) for r in staff.staff_sales_on_dates(spark, folder).collect()]
    assert sorted(rows) == [("Iva Kos", "Grape", "N/A", "2 kom", "5,00 KM", day.date()),
                            ("Iva Kos", "rice", "N/A", "3 kom", "7,50 KM", day.date())]
