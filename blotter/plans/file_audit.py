"""Audit of delivered feed files: what each name promises, what the file holds, and which numbers never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.scalar import (array_append_value, array_concat_arrays, bool_to_text, concat_strict, parse_feed_date,
                                      position_of, replace_text, right_chars, safe_cast, split_part_text, text_length, typed_array)
from blotter.operators.joins import broadcast_if_small
from blotter.operators.series import generate_series
from blotter.session import materialize
from blotter.sources.feed import FeedSource

#: Digits of a file's number, the last part of its name.
NUMBER_DIGITS = 7


def _problems(checks: dict[str, F.Column]) -> F.Column:
    """Names of the checks that hold, in order."""
    found = typed_array((), "string")
    for name, holds in checks.items():
        found = F.when(F.coalesce(holds, F.lit(False)), array_append_value(found, F.lit(name), "string")).otherwise(found)
    return found


def audit_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file, and one per number up to the highest that no file carries.

    A name reads incidents_<day>_<number>.csv, the day being the last report
    date the file covers. problems lists, in this order: misnamed, empty (no
    lines), day_differs (the lines' last readable report date is another),
    or never_received alone; sound is 'true' without any.
    """
    lines = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"), F.max(parse_feed_date("date_rptd")).alias("last_reported"))
    number = replace_text(split_part_text("source_file", "_", -1), ".csv", "")
    named = files.join(lines, "source_file", "left").select(
        "source_file", "arrived_at", "last_reported", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        number.alias("number"), safe_cast(number, "int").alias("file_no"),
        F.try_to_timestamp(split_part_text("source_file", "_", 2), F.lit("yyyyMMdd")).cast("date").alias("named_day"))
    padded = right_chars(concat_strict(F.lit("0" * NUMBER_DIGITS), F.col("file_no").cast("string")), NUMBER_DIGITS)
    day = replace_text(F.col("named_day").cast("string"), "-", "")
    expected = concat_strict(F.lit("incidents_"), day, F.lit("_"), padded, F.lit(".csv"))
    misnamed = ((position_of(".csv", "source_file") == 0) | (text_length("number") != NUMBER_DIGITS)
                | ~F.col("source_file").eqNullSafe(expected))
    content = {"empty": F.col("n_lines") == 0, "day_differs": F.col("last_reported") != F.col("named_day")}
    received = materialize(named.withColumn("problems", array_concat_arrays(_problems({"misnamed": misnamed}), _problems(content))))
    highest = received.agg(F.max("file_no")).first()[0]
    if highest is not None and highest >= 0:
        numbers = generate_series(feed.sparkSession, highest + 1).select((F.col("generated_number") - 1).cast("int").alias("file_no"))
        missing = numbers.join(broadcast_if_small(received.select("file_no")), "file_no", "left_anti").select(
            "file_no", typed_array(("never_received",), "string").alias("problems"))
        received = received.unionByName(missing, allowMissingColumns=True)
    return received.select("file_no", "source_file", "named_day", "last_reported", "arrived_at", "n_lines", "problems",
                           bool_to_text(F.size("problems") == 0).alias("sound"))


def report_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the names, contents and numbers of all delivered feed files."""
    source = FeedSource(spark, source_dir)
    return audit_files(source.incident_feed, source.feed_files)
