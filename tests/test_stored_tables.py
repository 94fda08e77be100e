"""Tables that grow over runs: jobs run twice into one folder. All rows are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.plans import accounts, catalog, orders, stock, trips
from ledgerloom.sources import StoredTables


def stored(spark, folder, name, schema):
    return StoredTables(spark, str(folder)).read(name, spark.createDataFrame([], schema).schema).collect()


def test_a_failed_addition_adds_nothing(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    good = spark.createDataFrame([(1,)], "id long")
    tables.append({"a": good, "b": good})
    bad = good.selectExpr("id", "raise_error('broken') AS text")
    with pytest.raises(Exception, match="broken"):
        tables.append({"a": good, "b": bad})
    assert tables.read("a", good.schema).count() == tables.read("b", good.schema).count() == 1
    tables.append({"a": good.limit(0)})
    assert tables.read("a", good.schema).count() == 1


def test_other_errors_than_a_missing_table_are_raised(spark, tmp_path):
    tables = StoredTables(spark, str(tmp_path))
    rows = spark.createDataFrame([(1,)], "id long")
    tables.append({"a": rows})
    with pytest.raises(AnalysisException):
        tables.read("a", spark.createDataFrame([], "other long").schema)


def test_client_ids_continue(spark, sf_dir, tmp_path):
    counts = [orders.active_client_name_split(spark, sf_dir, year, output_dir=str(tmp_path)).count()
              for year in (2015, 2016)]
    ids = sorted(r[0] for r in stored(spark, tmp_path, "clients", "client_id long"))
    assert min(counts) > 0 and ids == list(range(1, sum(counts) + 1))


def test_second_load_adds_only_what_is_new(spark, sf_dir, tmp_path):
    out = str(tmp_path)
    first = catalog.variety_dimension_extract(spark, sf_dir, output_dir=out).count()
    assert first > 0 and catalog.variety_dimension_extract(spark, sf_dir, output_dir=out).count() == 0
    assert stock.product_fanout_insert(spark, sf_dir, output_dir=out).count() == 120
    assert stock.product_fanout_insert(spark, sf_dir, output_dir=out).count() == 0
    more = stock.product_fanout_insert(spark, sf_dir, [("NEW-0003", "Plum jam", "3.00")], output_dir=out)
    ids = {r[0] for r in stored(spark, tmp_path, "products", "product_id long")}
    assert len(ids) == 3 and {r["product_id"] for r in more.collect()} == {max(ids)}


def test_payments_and_histories_grow(spark, sf_dir, tmp_path):
    out = str(tmp_path)
    for seed in (1, 2):
        accounts.order_payment_load(spark, sf_dir, seed=seed, output_dir=out)
    assert len(stored(spark, tmp_path, "payments", "order_id long")) == 20
    merged = trips.trip_price_history(spark, sf_dir).count()
    for _ in range(2):
        trips.trip_price_merge(spark, sf_dir, output_dir=out)
    assert len(stored(spark, tmp_path, "trip_price_history", "update_id long")) == merged
    touched = trips.busy_trip_discount(spark, sf_dir, output_dir=out).where("touched").count()
    assert len(stored(spark, tmp_path, "trip_price_history", "update_id long")) == merged + touched > merged


def test_best_sellers_are_stored_once(spark, sf_dir, tmp_path):
    for warehouse in (3, 3, 4):
        stock.best_seller_stock_load(spark, sf_dir, warehouse_id=warehouse, output_dir=str(tmp_path))
    assert len(stored(spark, tmp_path, "products", "product_id long")) == 10
    assert len(stored(spark, tmp_path, "stock", "warehouse_id short, product_id long")) == 20
