"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: The state of streams lies in RocksDB, which keeps on disk what memory cannot
#: hold; Spark's default holds every key in the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting keys would look up each one before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

#: Settings the warehouse jobs rely on. ANSI mode makes bad casts fail the
#: job instead of producing nulls; the session zone is UTC because every
#: timestamp in the data is a wall-clock time without zone.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    **STATE_SETTINGS,
}


def build_session(master: str | None = None, app_name: str = "blotter",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an already running session
            pass
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on in an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold settings while a block runs, then put back what the session had."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the session names none, checkpoints go under the catalog's
    warehouse folder, which tables already share across the cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where several later steps read the same intermediate result: the
    checkpoint files live in the shared checkpoint folder, so a lost
    executor costs a re-read, not a recomputation from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_packed(df: DataFrame) -> DataFrame:
    """The same for large tables, as Parquet: far smaller than a checkpoint, and later steps read only the columns they need."""
    path = scratch_path(df.sparkSession, "packed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
