"""The warehouse models: staging, five dimensions and the incident fact.

Each model is a pure function of DataFrames. `StarBuild` chains them for a
feed folder and materializes staging once, since five models read it; the
dimensions are then counted, and broadcast to the fact only under a bound.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.scalar import (UNKNOWN, clean_code, date_key, hhmm_to_time,
                                      normalize_category, surrogate_key, weekday_sunday0)
from blotter.operators.dedup import Order, latest_per_key
from blotter.operators.joins import DEFAULT_BROADCAST_ROWS, dimension_lookup
from blotter.plans.loading import DEFAULT_AS_OF, GatedFeed
from blotter.session import materialize

#: Staging columns and types, in table order.
STG_SCHEMA = (
    ("dr_no", "bigint"), ("date_occ", "date"), ("time_occ", "string"), ("area", "int"),
    ("area_name", "string"), ("crm_cd", "int"), ("crm_cd_desc", "string"),
    ("vict_age", "int"), ("vict_sex", "string"), ("status", "string"),
    ("status_desc", "string"),
)
STG_COLUMNS = tuple(name for name, _ in STG_SCHEMA)

FACT_COLUMNS = ("crime_id", "dr_no", "date_key", "area_key", "crime_type_key",
                "victim_key", "status_key")

#: Codes whose dimension has one row for each label they carry.
LABELLED_CODES = (("area", "area_name"), ("crm_cd", "crm_cd_desc"), ("status", "status_desc"))

#: The calendar dimension spans these days, both included.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


def clean_raw(raw: DataFrame, carry=()) -> DataFrame:
    """Staging's cleaning and age filter, before one row per report is chosen.

    The age filter runs first: zero, negative and null ages go, so a report
    whose only recent row has age 0 keeps an older row. Columns in `carry`
    are kept unchanged after the staging columns.
    """
    return raw.where(F.col("vict_age") > 0).select(
        F.col("dr_no").cast("bigint").alias("dr_no"),
        F.col("date_occ").cast("date").alias("date_occ"),
        hhmm_to_time("time_occ").alias("time_occ"),
        F.col("area").cast("int").alias("area"),
        "area_name",
        F.col("crm_cd").cast("int").alias("crm_cd"),
        "crm_cd_desc",
        F.col("vict_age").cast("int").alias("vict_age"),
        normalize_category("vict_sex").alias("vict_sex"),
        clean_code("status").alias("status"),
        F.trim("status_desc").alias("status_desc"),
        *carry,
    )


#: Which staged row wins for a report: the latest incident date.
STAGING_ORDER = [Order("date_occ", descending=True, nulls_first=True)]


def choose_latest(cleaned: DataFrame) -> DataFrame:
    """One row per report: latest date_occ, then the smallest other columns."""
    return latest_per_key(cleaned, ["dr_no"], STAGING_ORDER)


def stg_crime(raw: DataFrame) -> DataFrame:
    """Clean raw rows and keep one row per report number."""
    return choose_latest(clean_raw(raw))


def distinct_dimension(df: DataFrame, key: str, key_name: str, attributes: list[str]) -> DataFrame:
    """Distinct (key, attributes) among rows with a non-null key; repeats of a key stay."""
    return (df.where(F.col(key).isNotNull())
            .select(F.col(key).alias(key_name), *attributes).distinct())


def dim_area(stg: DataFrame) -> DataFrame:
    return distinct_dimension(stg, "area", "area_key", ["area_name"])


def dim_crime_type(stg: DataFrame) -> DataFrame:
    return distinct_dimension(stg, "crm_cd", "crime_type_key", ["crm_cd_desc"])


def dim_status(stg: DataFrame) -> DataFrame:
    return distinct_dimension(stg, "status", "status_key", ["status_desc"])


def victim_key(age="vict_age", sex="vict_sex") -> F.Column:
    """md5 of the age's text (empty if null) followed by the normalized sex."""
    return surrogate_key([age, normalize_category(sex)], separator="")


def dim_victim(stg: DataFrame) -> DataFrame:
    """Distinct age and sex with a hashed key; no null filter."""
    return (stg.select("vict_age", "vict_sex").distinct()
            .select(victim_key().alias("victim_key"), "vict_age", "vict_sex"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from `start` to `end`, both included."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select(date_key("full_date").alias("date_key"), "full_date",
                    F.year("full_date").alias("year"), F.month("full_date").alias("month"),
                    F.dayofmonth("full_date").alias("day"),
                    weekday_sunday0("full_date").alias("weekday")))


def crime_id() -> F.Column:
    """md5 of the report's fields without separator; sex null as UNKNOWN."""
    parts = [F.col("dr_no").cast("string"), F.date_format("date_occ", "yyyy-MM-dd"),
             F.col("time_occ"), F.col("area").cast("string"), F.col("crm_cd").cast("string"),
             F.col("vict_age").cast("string"), F.coalesce(F.col("vict_sex"), F.lit(UNKNOWN)),
             F.col("status")]
    return F.md5(F.concat_ws("", *[F.coalesce(p, F.lit("")) for p in parts]))


@dataclass
class Dimensions:
    area: DataFrame
    crime_type: DataFrame
    status: DataFrame
    victim: DataFrame
    date: DataFrame
    #: Counted rows of each materialized dimension ("area", "crime_type", ...).
    rows: dict | None = None
    #: Largest dimension broadcast on the strength of its count.
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def small(self) -> dict[str, bool]:
        """Dimensions proven small enough to broadcast."""
        return {k: v <= self.max_broadcast_rows for k, v in (self.rows or {}).items()}

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_area": self.area, "dim_crime_type": self.crime_type,
                "dim_status": self.status, "dim_victim": self.victim, "dim_date": self.date}


def build_dimensions(spark: SparkSession, stg: DataFrame) -> Dimensions:
    return Dimensions(dim_area(stg), dim_crime_type(stg), dim_status(stg), dim_victim(stg),
                      dim_date(spark))


def fact_crime(stg: DataFrame, dims: Dimensions) -> DataFrame:
    """Five left lookups; unmatched rows keep a null key, repeated keys multiply rows."""
    small = dims.small
    rows = stg.select(*STG_COLUMNS, crime_id().alias("crime_id"),
                      date_key("date_occ").alias("__date_key"))
    rows = dimension_lookup(rows, dims.date, ["__date_key"], ["date_key"], {"date_key": "date_key"},
                            broadcast=True)
    rows = dimension_lookup(rows, dims.area, ["area"], ["area_key"], {"area_key": "area_key"},
                            broadcast=small.get("area", False))
    rows = dimension_lookup(rows, dims.crime_type, ["crm_cd"], ["crime_type_key"],
                            {"crime_type_key": "crime_type_key"},
                            broadcast=small.get("crime_type", False))
    rows = dimension_lookup(rows, dims.victim, ["vict_age", "vict_sex"], ["vict_age", "vict_sex"],
                            {"victim_key": "victim_key"}, broadcast=small.get("victim", False))
    rows = dimension_lookup(rows, dims.status, ["status"], ["status_key"],
                            {"status_key": "status_key"}, broadcast=small.get("status", False))
    return rows.select(*FACT_COLUMNS)


class StarBuild:
    """Staging, dimensions and fact for one feed folder.

    Staging is materialized once (five models read it) and the dimensions
    are materialized and counted, so the fact's lookups broadcast only
    dimensions proven small.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 files_filter: F.Column | None = None,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.feed = GatedFeed(spark, source_dir, as_of, files_filter)
        self.max_broadcast_rows = max_broadcast_rows
        self._stg: DataFrame | None = None
        self._dims: Dimensions | None = None
        self._fact: DataFrame | None = None

    def raw(self) -> DataFrame:
        return self.feed.raw_rows()

    def stg_lazy(self) -> DataFrame:
        """Staging as a lazy plan, for single-use reports."""
        return stg_crime(self.raw())

    @property
    def stg(self) -> DataFrame:
        if self._stg is None:
            self._stg = materialize(self.stg_lazy())
        return self._stg

    @property
    def dims(self) -> Dimensions:
        if self._dims is None:
            built = build_dimensions(self.spark, self.stg)
            rows = {}
            parts = {}
            for name in ("area", "crime_type", "status", "victim"):
                df = materialize(getattr(built, name))
                parts[name] = df
                rows[name] = df.count()
            rows["date"] = (CALENDAR_END - CALENDAR_START).days + 1
            self._dims = Dimensions(parts["area"], parts["crime_type"], parts["status"],
                                    parts["victim"], built.date, rows, self.max_broadcast_rows)
        return self._dims

    @property
    def fact(self) -> DataFrame:
        if self._fact is None:
            self._fact = fact_crime(self.stg, self.dims)
        return self._fact
