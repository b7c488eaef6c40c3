"""From feed lines to the typed raw table.

The load gate is one aggregation over the feed grouped by file; Spark
combines it on the map side, so its shuffle carries one row per file and
input partition however the lines are spread over files. Typed rows are
the feed lines of accepted files joined to the (small, counted) accepted
list.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.scalar import parse_feed_date, parse_integer_text
from blotter.operators.joins import broadcast_if_small
from blotter.session import materialize
from blotter.sources.catalog import Warehouse
from blotter.sources.csv import csv_headers, csv_scan
from blotter.sources.feed import (CRITICAL_COLUMNS, OPTIONAL_HEADERS, REQUIRED_COLUMNS,
                                  REQUIRED_HEADERS, FeedSource)

#: "Today" for the warehouse checks; dates after it are in the future.
DEFAULT_AS_OF = dt.date(2027, 1, 1)
#: Earliest incident date a file may carry.
DATE_FLOOR = dt.date(2020, 1, 1)

#: Raw table columns and their types, in table order.
RAW_SCHEMA = (
    ("dr_no", "bigint"), ("date_occ", "date"), ("time_occ", "int"), ("area", "int"),
    ("area_name", "string"), ("crm_cd", "int"), ("crm_cd_desc", "string"),
    ("vict_age", "int"), ("vict_sex", "string"), ("status", "string"),
    ("status_desc", "string"), ("source_file", "string"), ("line_no", "int"),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_SCHEMA)
RAW_TABLE = "raw_crime"

#: Optional feed columns carried by the wide raw rows, with their types.
WIDE_EXTRA_SCHEMA = (
    ("date_rptd", "date"), ("premis_desc", "string"), ("weapon_desc", "string"),
    ("location", "string"), ("mocodes", "string"),
)


def complete_row() -> F.Column:
    """All eleven required columns are present."""
    cond = None
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def missing_headers(header_col: str = "header") -> F.Column:
    """Required headers absent from a file's header, sorted by code point, each once."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.array_sort(F.array_distinct(F.array_except(required, F.coalesce(
        F.col(header_col), F.array().cast("array<string>")))))


def feed_header_check(files: DataFrame) -> DataFrame:
    """Files whose header lacks required columns, naming the missing ones."""
    return (files.select("source_file", missing_headers().alias("missing_headers"))
            .where(F.size("missing_headers") > 0)
            .select("source_file", "missing_headers",
                    F.size("missing_headers").cast("int").alias("n_missing")))


#: Integer columns of the raw table and their types.
INTEGER_COLUMNS = (("dr_no", "bigint"), ("time_occ", "int"), ("area", "int"), ("crm_cd", "int"),
                   ("vict_age", "int"))

#: Columns of the gate verdict reported per file.
GATE_COLUMNS = ("source_file", "n_rows", "header_ok", "null_critical", "bad_dates", "min_date",
                "max_date", "accepted")


def feed_load_gate(feed: DataFrame, files: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   floor: dt.date = DATE_FLOOR) -> DataFrame:
    """One verdict per feed file: header, critical-null and date-range gates.

    The same pass counts complete lines whose integer text does not parse
    (`bad_integers`): such a line in an accepted file fails the load, which
    is checked on this small per-file table rather than line by line.
    """
    critical_null = None
    for c in CRITICAL_COLUMNS:
        critical_null = F.col(c).isNull() if critical_null is None else critical_null | F.col(c).isNull()
    bad_integer = F.lit(False)
    for name, dtype in INTEGER_COLUMNS:
        bad_integer = bad_integer | (F.col(name).isNotNull() & parse_integer_text(name, dtype).isNull())
    # Each line's facts are computed once, then only booleans and a date are aggregated.
    facts = feed.select(
        "source_file", critical_null.alias("critical_null"), complete_row().alias("complete"),
        parse_feed_date("date_occ").alias("occ"),
        bad_integer.alias("bad_integer"))
    stats = facts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("critical_null").alias("null_critical"),
        F.count_if(F.col("complete") & F.col("occ").isNull()).alias("bad_dates"),
        F.min(F.when(F.col("complete"), F.col("occ"))).alias("min_date"),
        F.max(F.when(F.col("complete"), F.col("occ"))).alias("max_date"),
        F.count_if(F.col("complete") & F.col("bad_integer")).alias("bad_integers"),
    )
    header_ok = F.size(missing_headers()) == 0
    gate = (files.select("source_file", header_ok.alias("header_ok"))
            .join(stats, "source_file", "left")
            .select("source_file",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "header_ok",
                    F.coalesce("null_critical", F.lit(0)).cast("bigint").alias("null_critical"),
                    F.coalesce("bad_dates", F.lit(0)).cast("bigint").alias("bad_dates"),
                    "min_date", "max_date",
                    F.coalesce("bad_integers", F.lit(0)).cast("bigint").alias("bad_integers")))
    in_range = F.col("min_date").isNull() | (
        (F.col("min_date") >= F.lit(floor)) & (F.col("max_date") <= F.lit(as_of)))
    accepted = (F.col("header_ok") & (F.col("null_critical") == 0)
                & (F.col("bad_dates") == 0) & in_range)
    return gate.withColumn("accepted", accepted)


def rejected_files(gate: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   floor: dt.date = DATE_FLOOR) -> DataFrame:
    """Files stopped by the gate, with the first gate each one failed and its figures."""
    failed = (F.when(~F.col("header_ok"), F.lit("header"))
              .when(F.col("null_critical") > 0, F.lit("critical_nulls"))
              .when(F.col("bad_dates") > 0, F.lit("date_format"))
              .otherwise(F.lit("date_range")))
    detail = F.format_string(
        "rows=%d null_critical=%d bad_dates=%d min_date=%s max_date=%s floor=%s as_of=%s",
        "n_rows", "null_critical", "bad_dates", F.col("min_date").cast("string"),
        F.col("max_date").cast("string"), F.lit(str(floor)), F.lit(str(as_of)))
    return (gate.where(~F.col("accepted"))
            .select("source_file", failed.alias("failed_gate"), detail.alias("detail")))


def accepted_lines(feed: DataFrame, gate: DataFrame, gate_rows: int | None = None) -> DataFrame:
    """Feed lines of accepted files (all copies), before the completeness filter.

    The accepted list (one row per file) is broadcast when `gate_rows`, a
    proven bound on its rows, is small; each line carries its file's
    `bad_integers` count for the strict parse of the typed rows.
    """
    accepted = gate.where("accepted").select("source_file", "bad_integers")
    accepted = broadcast_if_small(accepted, known_rows=gate_rows)
    return feed.join(accepted, "source_file", "inner")


def _report_number() -> F.Column:
    """dr_no as a number; a line of a file holding non-integer text fails the job.

    The per-file count comes from the gate through the join, so the check
    runs only on lines of accepted files and cannot be moved before the join.
    """
    parsed = parse_integer_text("dr_no", "bigint")
    if_bad = F.raise_error(F.concat(F.lit("non-integer text in accepted file "), F.col("source_file")))
    return F.when(F.coalesce(F.col("bad_integers"), F.lit(0)) > 0, if_bad.cast("bigint")).otherwise(parsed)


def _typed_exprs() -> list[F.Column]:
    """The raw table's columns from feed text of accepted lines.

    Accepted files' dates all parse; their integer text is checked per file
    by the gate and enforced through the report number.
    """
    return [
        _report_number().alias("dr_no"),
        parse_feed_date("date_occ").alias("date_occ"),
        parse_integer_text("time_occ").alias("time_occ"),
        parse_integer_text("area").alias("area"),
        F.col("area_name"),
        parse_integer_text("crm_cd").alias("crm_cd"),
        F.col("crm_cd_desc"),
        parse_integer_text("vict_age").alias("vict_age"),
        F.col("vict_sex"), F.col("status"), F.col("status_desc"), F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
    ]


def _with_file_checks(lines: DataFrame) -> DataFrame:
    """Lines not joined to a gate carry no per-file counts, so each is checked for itself."""
    if "bad_integers" in lines.columns:
        return lines
    bad = F.lit(False)
    for name, dtype in INTEGER_COLUMNS:
        bad = bad | (F.col(name).isNotNull() & parse_integer_text(name, dtype).isNull())
    return lines.withColumn("bad_integers", bad.cast("int"))


def typed_raw_rows(lines: DataFrame) -> DataFrame:
    """Complete lines cast to the raw table's types, every copy kept."""
    return _with_file_checks(lines).where(complete_row()).select(*_typed_exprs())


def wide_raw_rows(lines: DataFrame, extra_columns: list[str]) -> DataFrame:
    """Typed raw rows plus the listed optional columns (date_rptd read as a date)."""
    order = [name for name, _ in WIDE_EXTRA_SCHEMA if name in extra_columns]
    extras = [(parse_feed_date(n) if n == "date_rptd" else F.col(n)).alias(n) for n in order]
    return _with_file_checks(lines).where(complete_row()).select(*_typed_exprs(), *extras)


class GatedFeed:
    """A feed folder and its load gate.

    Single-use plans take the gate as a subquery: it is computed once inside
    the broadcast of the accepted list, bounded by the number of feed files.
    `gate` materializes it for the jobs that report it.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 files_filter: F.Column | None = None):
        self.source = FeedSource(spark, source_dir)
        self.as_of = as_of
        files = self.source.feed_files
        feed = self.source.incident_feed
        if files_filter is not None:
            files = files.where(files_filter)
            feed = feed.join(files.select("source_file"), "source_file", "left_semi")
        self.files = files
        self.feed = feed
        self._gate: DataFrame | None = None
        self._gate_rows: int | None = None
        self._files_rows: int | None = None

    @property
    def gate(self) -> DataFrame:
        """The per-file verdicts (materialized once; the contract columns only)."""
        return self._full_gate.select(*GATE_COLUMNS)

    def _file_bound(self) -> int:
        if self._files_rows is None:
            self._files_rows = self.files.count()
        return self._files_rows

    @property
    def _full_gate(self) -> DataFrame:
        if self._gate is None:
            self._gate = materialize(feed_load_gate(self.feed, self.files, self.as_of))
            self._gate_rows = self._gate.count()
        return self._gate

    def accepted_lines(self) -> DataFrame:
        if self._gate is not None:
            return accepted_lines(self.feed, self._gate, self._gate_rows)
        gate = feed_load_gate(self.feed, self.files, self.as_of)
        return accepted_lines(self.feed, gate, self._file_bound())

    def raw_rows(self) -> DataFrame:
        """Typed raw rows of the accepted files, every copy kept."""
        return typed_raw_rows(self.accepted_lines())

    def optional_columns_present(self) -> list[str]:
        """Optional feed columns some file of this feed lists in its header."""
        headers = {r[0] for r in self.files.select(F.explode("header")).distinct().collect()}
        return [col for h, col in OPTIONAL_HEADERS.items() if h in headers]

    def wide_raw_rows(self) -> DataFrame:
        """Raw rows plus the optional columns that this feed's files carry."""
        return wide_raw_rows(self.accepted_lines(), self.optional_columns_present())


def load_raw(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
             as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Gate the feed and append the accepted rows to raw.raw_crime.

    Creates the layer databases when absent. Every load appends again, as a
    partition of its own (`load_id`), so reloading the same files doubles
    them. Fails when the raw table is empty after the load. Returns the rows
    of this load and the rejected files with their failed gate.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    warehouse.ensure_databases()
    feed = GatedFeed(spark, source_dir, as_of)
    rejected = rejected_files(feed.gate, as_of)
    return _append_load(warehouse, feed.raw_rows()), rejected


def _append_load(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Append one load to raw.raw_crime as a partition of its own; return its rows."""
    rows = materialize(rows)
    load_id = f"batch-{uuid.uuid4().hex}"
    table = warehouse.name("raw", RAW_TABLE)
    warehouse.append(rows.withColumn("load_id", F.lit(load_id)), table, partition_by=["load_id"])
    if warehouse.read(table).limit(1).count() == 0:
        raise RuntimeError(f"{table} is empty after the load")
    return rows


def load_csv_files(spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gate the CSV files of a folder and append the accepted rows to raw.raw_crime; return them.

    Columns are found by each file's own header. CSV lines carry no line
    number, so line_no is null in the raw table and left out of the result.
    Rejected files are stored in audit.rejected_files with their failed gate.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    warehouse.ensure_databases()
    files = materialize(csv_headers(spark, folder))
    names = {**dict(zip(REQUIRED_HEADERS, REQUIRED_COLUMNS)), **OPTIONAL_HEADERS}
    lines = csv_scan(spark, folder, columns=list(names), required=(), normalize_names=False, multi_line=True, headers=files)
    feed = lines.withColumnsRenamed(names).withColumn("line_no", F.lit(None).cast("int"))
    gate = materialize(feed_load_gate(feed, files, as_of))
    warehouse.replace_table(rejected_files(gate, as_of), warehouse.name("audit", "rejected_files"))
    return _append_load(warehouse, typed_raw_rows(accepted_lines(feed, gate, gate.count()))).drop("line_no")
