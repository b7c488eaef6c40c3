"""Streaming loads of landed feed files.

Feed files land whole, one landing file per feed file, so every micro-batch
holds complete files and the per-file load gate can run inside the batch.
The file source records in its checkpoint which files each batch took, so a
file is read once. Raw rows go to a partition `load_id = stream-<stream
id>-<batch id>`, which a replayed batch replaces.

The keyed streams run in two steps. The first gates landed files and adds
their accepted lines to a folder beside its checkpoint. The second reads that
folder and keeps its keyed state in Spark's state store, part of the
checkpoint: the winning row of each report, or the lines seen and the counts.
Each batch gives only the keys it touched, and only rows that differ from the
stored table are written to it. Repeated lines and replayed batches change
neither state nor table.

Every stream has tables of its own, named after the id Spark keeps in the
checkpoint, so streams do not disturb each other. Checkpoint and tables belong
together: keep the tables in a persistent catalog.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from blotter.operators import incremental as M
from blotter.operators.dedup import order_struct, ordered_row
from blotter.operators.joins import broadcast_if_small
from blotter.plans import loading, star
from blotter.session import STATE_SETTINGS, materialize_packed, session_settings
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import FEED_VALUE_COLUMNS, LINEAGE_COLUMNS, REQUIRED_COLUMNS

#: Schema of landed feed lines: the feed's text columns plus lineage.
FEED_SCHEMA = StructType([StructField(c, StringType()) for c in FEED_VALUE_COLUMNS]
                         + [StructField("source_file", StringType()), StructField("line_no", IntegerType())])


def feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream, oldest first, with the columns that loading needs."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A batch is read whole each time it is used, so what no step needs is left out here.
    return reader.parquet(landing).select(*REQUIRED_COLUMNS, *LINEAGE_COLUMNS)


def gate_batch(lines: DataFrame, files: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Gate the files of one micro-batch: (accepted lines, gate verdicts)."""
    gate = loading.feed_load_gate(lines, files, as_of).where("n_rows > 0")
    accepted = gate.where("accepted").select("source_file", "bad_integers")
    return lines.join(broadcast_if_small(accepted, known_rows=files.count()), "source_file"), gate.select(*loading.GATE_COLUMNS)


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id Spark gave the stream of a checkpoint; None before its first start."""
    try:
        return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    except AnalysisException:
        return None


def _run(stream: DataFrame, process, checkpoint: str, query_name: str, mode: str = "append") -> None:
    writer = (stream.writeStream.queryName(query_name).outputMode(mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    with session_settings(stream.sparkSession, STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_new_files(spark: SparkSession, landing: str, files: DataFrame, checkpoint: str,
                     warehouse: Warehouse | None = None, as_of: dt.date = loading.DEFAULT_AS_OF,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Gate each newly landed file and append its complete rows to raw.raw_crime, once.

    Rejected files are recorded in audit.stream_rejected_files. Returns the
    rows this stream has loaded so far.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    warehouse.ensure_databases()
    raw_name = warehouse.name("raw", loading.RAW_TABLE)
    rejected_name = warehouse.name("audit", "stream_rejected_files")

    def process(batch: DataFrame, batch_id: int) -> None:
        lines, gate = gate_batch(batch, files, as_of)
        load_id = f"stream-{stream_id(spark, checkpoint)}-{batch_id}"
        rows = loading.typed_raw_rows(lines).withColumn("load_id", F.lit(load_id))
        warehouse.overwrite_partitions(rows, raw_name, ["load_id"])
        rejected = loading.rejected_files(gate, as_of).withColumn("load_id", F.lit(load_id))
        warehouse.overwrite_partitions(rejected, rejected_name, ["load_id"])

    _run(feed_stream(spark, landing, max_files_per_trigger), process, checkpoint, "ingest_new_files")
    return (warehouse.read(raw_name).where(F.col("load_id").startswith(f"stream-{stream_id(spark, checkpoint)}-"))
            .select(*loading.RAW_COLUMNS))


def accepted_lines(spark: SparkSession, landing: str, files: DataFrame, checkpoint: str, as_of: dt.date,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Gate newly landed files; a stream of the typed raw rows of all accepted ones."""
    accepted = f"{checkpoint.rstrip('/')}/accepted"
    none = loading.typed_raw_rows(spark.createDataFrame([], FEED_SCHEMA))
    if stream_id(spark, f"{checkpoint}/gate") is None:
        none.write.mode("append").parquet(accepted)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines, _ = gate_batch(batch, files, as_of)
        # A replayed batch adds its lines once more; the states that read them count them once.
        loading.typed_raw_rows(lines).write.mode("append").parquet(accepted)

    _run(feed_stream(spark, landing, max_files_per_trigger), process, f"{checkpoint}/gate", "accepted_lines")
    return spark.readStream.schema(none.schema).parquet(accepted)


def keep_current(states: DataFrame, warehouse: Warehouse, layer: str, table: str, key: list[str], parts: M.Parts,
                 checkpoint: str) -> DataFrame:
    """Write what changes in a keyed state to the stream's own table; returns the table.

    `states` is a streaming aggregation whose rows have unique keys.
    """
    spark = states.sparkSession

    def stored_name() -> str:
        return warehouse.name(layer, f"{table}_{stream_id(spark, checkpoint)[:8]}")

    def process(batch: DataFrame, batch_id: int) -> None:
        name = stored_name()
        if not warehouse.exists(name):
            M.incremental_load(warehouse, batch, name, parts=parts)
            return
        values = F.struct(*[c for c in batch.columns if c not in key])
        stored = warehouse.read(name).select(*[F.col(c).alias(f"__{c}") for c in key], values.alias("__stored"))
        same_key = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key])
        # Only keys need to meet; a key that is not stored yet has no values there.
        changed = batch.join(stored, same_key, "left").where(F.col("__stored").isNull() | ~values.eqNullSafe(F.col("__stored")))
        M.update_parts(warehouse, name, materialize_packed(changed.select(*batch.columns)), parts, "delete+insert", key)

    _run(states, process, checkpoint, table, "update")
    if not warehouse.exists(stored_name()):
        return spark.createDataFrame([], states.schema)
    return warehouse.read(stored_name()).drop(parts.column)


def stream_area_daily_counts(spark: SparkSession, landing: str, files: DataFrame, checkpoint: str,
                             warehouse: Warehouse | None = None, as_of: dt.date = loading.DEFAULT_AS_OF,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of loaded lines per area and incident day, late lines included.

    The state remembers every (file, line) it counted, so a line delivered
    again, in any later batch, counts once. Late lines just add to their
    (area, day) row: the table equals the same count over all files at once.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    warehouse.ensure_databases()
    lines = accepted_lines(spark, landing, files, checkpoint, as_of, max_files_per_trigger)
    counts = (lines.dropDuplicates(["source_file", "line_no"]).groupBy("area", "date_occ")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    return keep_current(counts, warehouse, "dwh", "area_daily_line_counts", ["area", "date_occ"],
                        M.month_parts("date_occ"), f"{checkpoint}/counts")


def stream_latest_report_state(spark: SparkSession, landing: str, files: DataFrame, checkpoint: str,
                               warehouse: Warehouse | None = None, as_of: dt.date = loading.DEFAULT_AS_OF,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the staged row of every report current as revisions arrive.

    The state holds each report's winner under the staging rule. It is a
    minimum under a total order, so arrival order never changes the outcome.
    """
    warehouse = warehouse or Warehouse.from_session(spark)
    warehouse.ensure_databases()
    staged = star.clean_raw(accepted_lines(spark, landing, files, checkpoint, as_of, max_files_per_trigger))
    best = order_struct(staged, ["dr_no"], star.STAGING_ORDER)
    winners = staged.groupBy("dr_no").agg(F.min(best).alias("winner")).select(
        "dr_no", *ordered_row(staged, ["dr_no"], star.STAGING_ORDER, "winner"))
    return keep_current(winners, warehouse, "stg", "stg_crime_stream", ["dr_no"], M.key_buckets("dr_no"),
                        f"{checkpoint}/reports")
