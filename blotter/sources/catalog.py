"""Warehouse tables in Spark's catalog: layers, writes, views and clones.

Parquet tables in the built-in catalog reject MERGE, UPDATE and DELETE, so
every write builds new files and then points the catalog at them:

- a build is a managed table of its own, `<table>__build_<id>`, with a folder
  that no other build shares;
- the table readers use is an entry over those files. Replacing a table
  points its entry at the new build in one step; replacing partitions points
  each of them at its folder in the new build, and leaves the others alone.

A failed build therefore changes nothing, and a reader sees the old rows or
the new ones. Builds that this process made are dropped some time after the
last entry pointing at them moved on, so readers that started before can end.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

#: Session setting naming the folder under which the layer databases live.
WAREHOUSE_ROOT_SETTING = "blotter.warehouse.root"

#: Layer databases: raw lines, staging, the star, and stored check results.
LAYERS = ("raw", "stg", "dwh", "audit")

#: Seconds a build outlives the last entry that pointed at it.
KEEP_SECONDS = 3600.0


@dataclass
class _Build:
    """Files this process wrote, and the partitions that still point at them."""

    name: str
    table: str
    live: set[str] = field(default_factory=set)
    unused_since: float | None = None


_builds: list[_Build] = []
_pointer_lock = threading.RLock()


def _types(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Warehouse:
    """The raw, staging and mart layers as catalog databases.

    `root`, when given, places each layer database at `<root>/<layer>.db`;
    otherwise the catalog's own warehouse folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 databases: dict[str, str] | None = None, keep_seconds: float = KEEP_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.databases = {layer: layer for layer in LAYERS}
        self.databases.update(databases or {})
        self.keep_seconds = keep_seconds

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Warehouse":
        """The warehouse the session names in `blotter.warehouse.root`; without
        that setting, the catalog's own warehouse folder."""
        return cls(spark, spark.conf.get(WAREHOUSE_ROOT_SETTING, None))

    # -- names ---------------------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        return f"{self.databases[layer]}.{table}"

    def ensure_databases(self) -> None:
        """Create the layer databases when absent."""
        for db in self.databases.values():
            location = f" LOCATION '{self.root}/{db}.db'" if self.root else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{location}")

    def exists(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(qualified)

    def is_view(self, qualified: str) -> bool:
        return self.exists(qualified) and self.spark.catalog.getTable(qualified).tableType == "VIEW"

    def read(self, qualified: str) -> DataFrame:
        return self.spark.table(qualified)

    def partition_columns(self, qualified: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(qualified) if c.isPartition]

    def _location(self, qualified: str) -> str:
        return (self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'")
                .select("data_type").first()[0].rstrip("/"))

    def _partitions(self, qualified: str) -> list[str]:
        """Partition paths such as `load_id=a`, as the catalog lists them."""
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {qualified}").collect()]

    # -- writes --------------------------------------------------------------
    def _build(self, df: DataFrame, qualified: str, partition_by: list[str] | None) -> str:
        building = f"{qualified}__build_{uuid.uuid4().hex[:12]}"
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(building)
        return building

    def replace_table(self, df: DataFrame, qualified: str, partition_by: list[str] | None = None,
                      before_swap: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Full rebuild: build aside, then point the table at the new build.

        A failure while building leaves the old table untouched. `before_swap`
        sees the built table while the old one is still in place; raising
        there keeps the old one. Unpartitioned tables change in one step,
        partitioned ones partition by partition. A build that drops, moves or
        retypes columns makes the entry anew. Returns the stored table.
        """
        building = self._build(df, qualified, partition_by)
        if before_swap:
            before_swap(self.read(building))
        with _pointer_lock:
            if self.is_view(qualified):
                self.spark.sql(f"DROP VIEW {qualified}")
            if self.exists(qualified) and not self._take_new_columns(qualified, building, partition_by):
                self.spark.sql(f"DROP TABLE {qualified}")
            location = self._location(building)
            if not self.exists(qualified):
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} LIKE {building} LOCATION '{location}'")
            if partition_by:
                self._point_partitions(qualified, building, self._partitions(qualified), whole=True)
            else:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                self._retire(qualified, building, {""}, whole=True)
        return self._refreshed(qualified)

    def _take_new_columns(self, qualified: str, building: str, partition_by: list[str] | None) -> bool:
        """Whether the entry can keep standing over the build's files, adding the build's new last columns to it."""
        parts = partition_by or []
        if self.partition_columns(qualified) != parts:
            return False
        old, new = ([c for c in _types(self.read(t).schema) if c[0] not in parts] for t in (qualified, building))
        if new[:len(old)] != old or _types(self.read(qualified).schema)[len(old):] != _types(self.read(building).schema)[len(new):]:
            return False
        self.add_columns(qualified, self.read(building).schema.fields[len(old):len(new)])
        return True

    def add_columns(self, qualified: str, fields: list[StructField]) -> None:
        """Add columns to a table, before its partition columns; rows stored so far have nulls in them."""
        if fields:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({added})")

    def replace_partitions(self, df: DataFrame, qualified: str, emptied: Iterable[str] = ()) -> DataFrame:
        """Point exactly the partitions present in `df` at newly written files; others keep theirs.

        `emptied` lists partition paths (`column=value`) to remove when `df`
        has no rows for them. Writing the same rows again leaves the table's
        rows unchanged, which makes repeated runs safe. Columns match by name.
        """
        columns, parts = self.read(qualified).columns, self.partition_columns(qualified)
        building = self._build(df.select(*columns), qualified, parts)
        with _pointer_lock:
            self._point_partitions(qualified, building, list(emptied))
        return self._refreshed(qualified)

    def overwrite_partitions(self, df: DataFrame, qualified: str, partition_by: list[str]) -> DataFrame:
        """`replace_partitions`, creating the table when absent."""
        if self.exists(qualified):
            return self.replace_partitions(df, qualified)
        return self.replace_table(df, qualified, partition_by)

    def _point_partitions(self, qualified: str, building: str, emptied: list[str], whole: bool = False) -> None:
        location, built, present = self._location(building), self._partitions(building), set(self._partitions(qualified))
        for path in present.intersection(built):
            self.spark.sql(f"ALTER TABLE {qualified} PARTITION ({_spec(path)}) SET LOCATION '{location}/{path}'")
        new = [f"PARTITION ({_spec(path)}) LOCATION '{location}/{path}'" for path in built if path not in present]
        if new:
            self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {' '.join(new)}")
        gone = [f"PARTITION ({_spec(path)})" for path in set(emptied).intersection(present) - set(built)]
        if gone:
            self.spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS {', '.join(gone)}")
        self._retire(qualified, building, set(built), set(built) | set(emptied), whole)

    def _retire(self, qualified: str, building: str, live: set[str], replaced: set[str] = frozenset(),
                whole: bool = False) -> None:
        """Note what the new build holds, and drop builds of this process that have long been out of use."""
        now = time.monotonic()
        for build in _builds:
            if build.table == qualified and build.unused_since is None:
                build.live = set() if whole else build.live - replaced
                if not build.live:
                    build.unused_since = now
        _builds.append(_Build(building, qualified, live))
        for build in [b for b in _builds if b.unused_since is not None and now - b.unused_since >= self.keep_seconds]:
            self.spark.sql(f"DROP TABLE IF EXISTS {build.name}")
            _builds.remove(build)

    def _refreshed(self, qualified: str) -> DataFrame:
        self.spark.catalog.refreshTable(qualified)
        return self.read(qualified)

    def append(self, df: DataFrame, qualified: str,
               partition_by: list[str] | None = None) -> None:
        """Append rows, matching columns by name; creates the table when absent."""
        if self.exists(qualified):
            # The table's own column order puts partition columns last.
            df.select(*self.read(qualified).columns).write.mode("append").insertInto(qualified)
            self.spark.catalog.refreshTable(qualified)
        else:
            self.replace_table(df, qualified, partition_by)

    def truncate(self, qualified: str) -> None:
        """Empty a table and keep its schema."""
        self.replace_table(self.read(qualified).limit(0), qualified, self.partition_columns(qualified))

    def count(self, qualified: str) -> int:
        return self.read(qualified).count()

    # -- views and clones ----------------------------------------------------
    def publish_view(self, select_sql: str, qualified: str) -> DataFrame:
        """Publish a query as a view, replacing any view or table of the name."""
        if self.exists(qualified) and not self.is_view(qualified):
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {select_sql}")
        return self.read(qualified)

    def clone(self, source: str, qualified: str, full_refresh: bool = False,
              as_view: bool = True) -> DataFrame:
        """Expose `source` under another name; an existing name is kept unless full refresh."""
        if self.exists(qualified) and not full_refresh:
            return self.read(qualified)
        if as_view:
            return self.publish_view(f"SELECT * FROM {source}", qualified)
        return self.replace_table(self.read(source), qualified)


def _spec(path: str) -> str:
    """`a=1/b=x` as the column values of a PARTITION clause."""
    pairs = (part.split("=", 1) for part in path.split("/"))
    return ", ".join(f"`{column}` = '{value}'" for column, value in pairs)
