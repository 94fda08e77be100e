"""The command-line entry point runs a job and saves its rows."""

import os
import tempfile

from ledgerloom.__main__ import available_jobs, main


def test_cli_lists_every_job():
    jobs = available_jobs()
    assert {"stock_search", "trip_revenue", "payment_stream_ingest"} <= set(jobs)
    assert "pick_per_key" not in jobs


def test_cli_runs_and_saves(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-cli-"), "rows")
    assert main(["stock_search", sf_dir, "--param", "warehouse_code=WH-007", "--save", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r["warehouse_code"] for r in rows} == {"WH-007"}
