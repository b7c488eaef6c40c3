"""The incident feed: its tables, header names and column names.

Feed files arrive as headered CSV text. The feed tables hold one row per CSV
line (`incident_feed`, every value as received) and one row per file
(`feed_files`, with the header in file order). `case_updates` holds the
periodic open-case extracts and `offence_codes` the offence lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Headers a feed file must carry, in the order of the raw table.
REQUIRED_HEADERS = (
    "DR_NO", "DATE OCC", "TIME OCC", "AREA", "AREA NAME", "Crm Cd", "Crm Cd Desc",
    "Vict Age", "Vict Sex", "Status", "Status Desc",
)

#: Optional headers and the feed column each one fills.
OPTIONAL_HEADERS = {
    "REPORTED ON": "date_rptd",
    "PREMISE": "premis_desc",
    "WEAPON": "weapon_desc",
    "ADDRESS": "location",
    "MO CODES": "mocodes",
}


def header_to_column(header: str) -> str:
    """CSV header to column name: lower case, each space turned into '_'."""
    return header.lower().replace(" ", "_")


#: Column names of the required headers, in raw-table order.
REQUIRED_COLUMNS = tuple(header_to_column(h) for h in REQUIRED_HEADERS)

#: Columns whose null fails a whole file at the load gate.
CRITICAL_COLUMNS = ("dr_no", "date_occ", "area", "crm_cd")

#: All value columns of a feed line, in feed-table order.
FEED_VALUE_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "crm_cd",
    "crm_cd_desc", "vict_age", "vict_sex", "premis_desc", "weapon_desc", "status",
    "status_desc", "location", "mocodes",
)

#: Lineage columns of a feed line.
LINEAGE_COLUMNS = ("source_file", "line_no")

FEED_TABLES = ("incident_feed", "feed_files", "case_updates", "offence_codes")


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class FeedSource:
    """The source tables of one feed folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source_table(self.spark, self.source_dir, name)

    @property
    def incident_feed(self) -> DataFrame:
        return self.table("incident_feed")

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def case_updates(self) -> DataFrame:
        return self.table("case_updates")

    @property
    def offence_codes(self) -> DataFrame:
        return self.table("offence_codes")
