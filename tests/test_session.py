"""Where jobs write: the shared folder and fresh run folders."""

import os

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.session import new_run_dir, output_root, shared_dir
from ledgerloom.sources import TableSink


def test_shared_folder_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert output_root(spark).startswith(shared_dir(spark))


def test_every_run_gets_a_new_folder(spark, tmp_path):
    first = new_run_dir(spark, "job", str(tmp_path))
    second = new_run_dir(spark, "job", str(tmp_path))
    assert first != second and first.startswith(str(tmp_path))


def test_sink_never_overwrites(spark, tmp_path):
    sink = TableSink(spark, "job", str(tmp_path))
    sink.write("t", spark.range(3))
    with pytest.raises(AnalysisException):
        sink.write("t", spark.range(5))
    assert spark.read.parquet(os.path.join(sink.root, "t")).count() == 3
