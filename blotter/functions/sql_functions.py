"""Typed SQL functions registered in the session for later queries.

A SQL function's body is a Spark SQL expression, so Catalyst inlines it
into the calling plan and it runs inside generated code like any built-in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SqlFunction:
    name: str
    args: str
    returns: str
    body: str


#: Band of the day for 'HH:mm:ss' text: night 0-5, morning 6-11,
#: afternoon 12-17, evening 18-23; null for null.
HOUR_BAND = SqlFunction(
    name="hour_band",
    args="t STRING",
    returns="STRING",
    body="""CASE
        WHEN t IS NULL THEN NULL
        WHEN CAST(substr(t, 1, 2) AS INT) < 6 THEN 'night'
        WHEN CAST(substr(t, 1, 2) AS INT) < 12 THEN 'morning'
        WHEN CAST(substr(t, 1, 2) AS INT) < 18 THEN 'afternoon'
        ELSE 'evening' END""",
)


def register_sql_function(spark: SparkSession, fn: SqlFunction, temporary: bool = True) -> None:
    """Create or replace a typed SQL scalar function."""
    kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
    spark.sql(f"CREATE OR REPLACE {kind} {fn.name}({fn.args}) RETURNS {fn.returns} RETURN {fn.body}")
