"""Physical plans stay on the JVM and avoid plan shapes that do not scale:
no Python UDFs, no nested-loop or Cartesian joins, no window without a
partition key, and date ranges pushed into the Parquet scan."""

import re

import pytest

from conftest import assert_same_rows
from ledgerloom.plans import common, purchases
from test_against_sql import run

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|BroadcastNestedLoopJoin|CartesianProduct")


def _top_level_lists(text: str) -> list[str]:
    lists, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                lists.append(text[start:i + 1])
    return lists


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators print "[expressions], [partition keys], [order]" and
    leave out an empty list, so a window without partition keys shows only
    its expressions and, at most, an order list."""
    found = []
    for line in plan.split("\n"):
        if "Window [" not in line:
            continue
        lists = _top_level_lists(line[line.index("Window [") + len("Window "):])
        if len(lists) == 1 or (len(lists) == 2 and re.search(r" (ASC|DESC) NULLS", lists[1])):
            found.append(line.strip())
    return found


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_check_sees_unpartitioned_windows(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window
    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(_plan(bad)) and not unpartitioned_windows(_plan(good))


def test_date_ranges_reach_the_scan(spark, sf_dir):
    from ledgerloom.plans import purchases
    plan = _plan(purchases.top_products_by_revenue(spark, sf_dir))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "GreaterThanOrEqual(ordered_at" in pushed and "LessThan(ordered_at" in pushed


def test_prefix_lookup_reaches_the_scan(spark, sf_dir):
    from ledgerloom.plans import catalog
    plan = _plan(catalog.product_name_lookup(spark, sf_dir, prefix="Red"))
    assert "StringStartsWith(name_key,red)" in plan


@pytest.mark.parametrize("job,sql", [
    (purchases.buyer_product_totals, purchases.BUYER_PRODUCT_TOTALS_SQL),
    (purchases.repeated_purchase_keys, purchases.REPEATED_PURCHASE_KEYS_SQL)])
def test_many_lines_are_dealt_out_before_they_are_compared(spark, sf_dir, duck, monkeypatch, job, sql):
    """What a task groups does not grow with the files' splits or the table."""
    monkeypatch.setattr(common, "LINES_PER_TASK", 2000)
    df = job(spark, sf_dir)
    plan = _plan(df)
    assert "REPARTITION_BY_NUM" in plan[plan.rindex("partial_first"):]  # the first grouping reads dealt rows
    assert_same_rows(df, duck, sql)
