"""Column expressions on small hand-built rows with known answers."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import (
    currency_text, date_text, digit_mask, full_name, hash_rank, like_ci, sex_code, text_key,
    to_scale0, trimmed_key)


def test_currency_text_rounds_half_away_and_groups(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("1234567.5"),), (Decimal("-2.005"),),
                                (None,)], "x decimal(18,3)")
    got = [r[0] for r in df.select(currency_text("x")).collect()]
    assert got == ["0,13 KM", "1.234.567,50 KM", "-2,01 KM", None]


def test_to_scale0_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),), (Decimal("0.4"),),
                                (Decimal("356.15"),), (Decimal("2131.25"),)], "x decimal(18,2)")
    got = [r[0] for r in df.select(to_scale0("x")).collect()]
    assert got == [Decimal(3), Decimal(-3), Decimal(0), Decimal(356), Decimal(2131)]


def test_digit_mask_examples(spark):
    df = spark.createDataFrame([(123456789,), (1,), (12000000345,)], "x bigint")
    got = [r[0] for r in df.select(digit_mask("x")).collect()]
    assert got == ["123-45-6789", "000-00-0001", "12000-00-0345"]


def test_text_keys_ignore_case_and_spaces(spark):
    df = spark.createDataFrame([("  Ab C  ",), (None,)], "s string")
    row = df.select(text_key("s"), trimmed_key("s")).first()
    assert row[0] == "  ab c" and row[1] == "ab c"
    assert df.select(text_key("s")).collect()[1][0] is None


def test_like_ci_pattern_and_null(spark):
    df = spark.createDataFrame([("Red Apple",), ("bred",), (None,), ("R_x",)], "s string")
    got = [r[0] for r in df.select(like_ci("s", "r%")).collect()]
    assert got == [True, False, None, True]
    got = [r[0] for r in df.select(like_ci("s", "r_x")).collect()]
    assert got == [False, False, None, True]


def test_full_name_null_propagates(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["A B", None]


def test_sex_code_titles(spark):
    df = spark.createDataFrame([("Ms.",), ("MRS.",), ("Mr.",), (None,), ("Dr.",)], "t string")
    assert [r[0] for r in df.select(sex_code("t", "Z", "M")).collect()] == ["Z", "Z", "M", "M", "M"]


def test_dates_render_and_shift(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "d date")
    row = df.select(date_text("d"), date_text("d", "ddMMyyyy"), F.add_months("d", 24),
                    F.datediff(F.lit(dt.date(2001, 1, 1)), F.lit(dt.date(2000, 12, 31)))).first()
    assert row[0] == "29.02.2000" and row[1] == "29022000"
    assert row[2] == dt.date(2002, 2, 28) and row[3] == 1


def test_hash_rank_matches_md5_text(spark):
    import hashlib
    df = spark.createDataFrame([(12,)], "k bigint")
    assert df.select(hash_rank(7, "k")).first()[0] == hashlib.md5(b"7:12").hexdigest()


def test_ntz_literal_keeps_wall_clock_in_any_zone(spark):
    from ledgerloom.functions import ntz_literal
    when = dt.datetime(2018, 7, 5, 12, 0)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(ntz_literal(when).alias("t")).first()
        field = spark.range(1).select(ntz_literal(when).alias("t")).schema["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["t"] == when and field.dataType.simpleString() == "timestamp_ntz"
