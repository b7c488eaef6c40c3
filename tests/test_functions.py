"""Column helpers and series on small made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import scalar as S
from blotter.functions.sql_functions import HOUR_BAND, register_sql_function
from blotter.operators import series


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


def test_feed_dates_and_integers(spark):
    df = spark.createDataFrame([("03/01/2020 12:00:00 AM",), ("2020-03-01",), ("13/01/2020 12:00:00 AM",),
                                ("2020-3-1x",), (None,)], "s string")
    assert [r[0] for r in df.select(S.parse_feed_date("s")).collect()] == [
        dt.date(2020, 3, 1), dt.date(2020, 3, 1), None, None, None]
    ints = spark.createDataFrame([("+5",), ("-3",), (" 12",), ("34.0",), ("99999999999",)], "s string")
    assert [r[0] for r in ints.select(S.parse_integer_text("s")).collect()] == [5, -3, None, None, None]


def test_clock_times_and_keys(spark):
    assert _one(spark, S.hhmm_to_time(F.lit(845))) == "08:45:00"
    assert _one(spark, S.hhmm_to_time(F.lit(5))) == "00:05:00"
    assert _one(spark, S.hhmm_to_time(F.lit(None).cast("int"))) is None
    with pytest.raises(Exception):
        _one(spark, S.hhmm_to_time(F.lit(1260)))
    assert _one(spark, S.normalize_category(F.lit(" f "))) == "F"
    assert _one(spark, S.normalize_category(F.lit("H"))) == "UNKNOWN"
    assert _one(spark, S.surrogate_key([F.lit(34), F.lit("M")], separator="")) == \
        "ff48d2b2275f5032286ba01d9f6bf65b"
    assert _one(spark, S.date_key(F.lit(dt.date(2020, 2, 29)))) == 20200229
    assert _one(spark, S.weekday_sunday0(F.lit(dt.date(2020, 3, 1)))) == 0


def test_portable_helpers(spark):
    assert _one(spark, S.concat_strict(F.lit("a"), F.lit(None).cast("string"))) is None
    assert _one(spark, S.hash_text(F.lit(None).cast("int"))) is None
    assert _one(spark, S.position_of("c", F.lit("abc"))) == 3
    assert _one(spark, S.position_of("z", F.lit("abc"))) == 0
    assert _one(spark, S.right_chars(F.lit("abcdef"), 2)) == "ef"
    assert _one(spark, S.right_chars(F.lit("abcdef"), -2)) == "cdef"
    assert _one(spark, S.split_part_text(F.lit("a,b,c"), ",", -1)) == "c"
    assert _one(spark, S.safe_cast(F.lit("x"), "int")) is None
    assert _one(spark, S.bool_to_text(F.lit(True))) == "true"
    assert _one(spark, S.last_day_of(F.lit(dt.date(2024, 2, 10)), "month")) == dt.date(2024, 2, 29)
    assert _one(spark, S.periods_between(F.lit(dt.date(2024, 1, 31)), F.lit(dt.date(2024, 2, 1)), "month")) == 1
    assert _one(spark, S.add_periods("month", 1, F.lit(dt.date(2024, 1, 31)))) == dt.datetime(2024, 2, 29)
    assert _one(spark, S.array_append_value(F.lit(None).cast("array<int>"), F.lit(3))) == [3]
    assert _one(spark, S.array_concat_arrays(F.array(F.lit(1)), F.lit(None).cast("array<int>"))) == [1]
    assert _one(spark, S.typed_array()) == []


def test_series(spark):
    assert [r[0] for r in series.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        series.generate_series(spark, 0)
    spine = series.day_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 2))
    assert [r[0] for r in spine.orderBy("date_day").collect()] == [
        dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    with pytest.raises(ValueError):
        series.date_spine(spark, "day", dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_hour_band_function(spark):
    register_sql_function(spark, HOUR_BAND)
    rows = spark.sql("SELECT hour_band('05:59:00'), hour_band('06:00:00'), hour_band('17:00:00'), "
                     "hour_band('23:59:00'), hour_band(NULL)").collect()[0]
    assert tuple(rows) == ("night", "morning", "afternoon", "evening", None)
