"""Each job with an equivalent SQL statement must return the same rows as that
SQL run by DuckDB over the same raw tables, on the regular sample and on the
small sample with NULLs, repeated rows and repeated keys."""

import inspect
import tempfile

import pytest

from conftest import rows_of
from ledgerloom.plans import (
    accounts, catalog, stock,
    trips)

# Jobs whose defaults select nothing on the small samples (only a few senior staff exist there).
MAY_BE_EMPTY = {"staff_sales_on_dates", "article_reorder", "staff_profile_load",
                "staff_sales_count", "staff_sales_by_country"}


def run(job, spark, tables_dir):
    """Run a job into a folder of its own, so that no earlier run counts."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, tables_dir, output_dir=tempfile.mkdtemp(prefix="ledgerloom-sql-"))
    return job(spark, tables_dir)


def test_changes_touch_some_rows_but_not_all(spark, sf_dir):
    """Updates and deletes on the sample must be real changes."""
    t_all = rows_of(stock.stock_detail(spark, sf_dir))
    changed = stock.stock_quantity_set(spark, sf_dir).where("warehouse_id = 1").count()
    assert 0 < changed < len(t_all)
    kept = catalog.product_delete_by_category(spark, sf_dir).count()
    assert 0 < kept < spark.read.parquet(f"{sf_dir}/products.parquet").count()
