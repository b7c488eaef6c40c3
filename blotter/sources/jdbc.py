"""Relational database tables: batched inserts and partitioned reads over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_export(df: DataFrame, url: str, table: str, batch_size: int = 10_000, mode: str = "append",
                num_partitions: int | None = None, properties: dict[str, str] | None = None) -> None:
    """Insert rows in batches of `batch_size`; `num_partitions` caps concurrent connections."""
    writer = df.write.mode(mode).option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back, split into ranges of a numeric column when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) bounds", properties=properties or {})
              .select(F.col("lo").cast("long"), F.col("hi").cast("long")).collect()[0])
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"] + 1, numPartitions=num_partitions,
                           properties=properties or {})
