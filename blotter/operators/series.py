"""Generated series: integer ranges and calendar spines, built with spark.range.

The rows are generated in parallel from a range, never from one exploded
array, so a long spine is split across tasks like any other scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.scalar import add_periods, periods_between, wall_clock


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound as `generated_number`; a bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError(f"upper bound must be at least 1, got {upper_bound}")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start: dt.date | dt.datetime,
               end: dt.date | dt.datetime) -> DataFrame:
    """`start + i` periods for i in 0..n-1, n being the periods from start to end (end excluded).

    The column is `date_<datepart>`, a timestamp without zone.
    """
    n = spark.range(1).select(periods_between(wall_clock(start), wall_clock(end), datepart).alias("n")).collect()[0]["n"]
    if n is None or n <= 0:
        raise ValueError(f"empty spine from {start} to {end} by {datepart}")
    step = F.col("id").cast("int")
    value = F.timestamp_add(datepart.upper(), step, wall_clock(start)).cast("timestamp_ntz")
    return spark.range(n).select(value.alias(f"date_{datepart}"))


def day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from start up to but excluding end, as `date_day` dates."""
    return date_spine(spark, "day", start, end).select(F.col("date_day").cast("date").alias("date_day"))


