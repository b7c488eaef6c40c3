"""The warehouse's declared rules and checks, applied to staging and the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from blotter.functions.scalar import KNOWN_SEXES, UNKNOWN
from blotter.operators import quality as Q
from blotter.operators.joins import broadcast_if_small
from blotter.plans.loading import DATE_FLOOR, DEFAULT_AS_OF, GatedFeed
from blotter.plans.star import Dimensions, StarBuild
from blotter.sources.catalog import Warehouse
from blotter.sources.feed import CRITICAL_COLUMNS, FeedSource

ACCEPTED_SEXES = (*KNOWN_SEXES, UNKNOWN)
AGE_RANGE = (0, 120)


def staging_rules(as_of: dt.date = DEFAULT_AS_OF) -> list[Q.Rule]:
    """The ten declared rules on staged incidents."""
    rules = [Q.Rule("stg_crime", c, "not_null")
             for c in ("date_occ", "time_occ", "area", "crm_cd", "vict_sex", "vict_age", "status")]
    rules.append(Q.Rule("stg_crime", "date_occ", "accepted_range", low=DATE_FLOOR, high=as_of))
    rules.append(Q.Rule("stg_crime", "vict_age", "accepted_range", low=AGE_RANGE[0], high=AGE_RANGE[1]))
    rules.append(Q.Rule("stg_crime", "vict_sex", "accepted_values", values=ACCEPTED_SEXES))
    return rules


#: Each fact key column with its dimension and the dimension's key.
FACT_KEYS = (
    ("date_key", "dim_date", "date_key"),
    ("area_key", "dim_area", "area_key"),
    ("crime_type_key", "dim_crime_type", "crime_type_key"),
    ("victim_key", "dim_victim", "victim_key"),
    ("status_key", "dim_status", "status_key"),
)


def mart_rules() -> list[Q.Rule]:
    """The 26 declared rules on the fact and dimension tables."""
    rules = [Q.Rule("fact_crime", "crime_id", "unique"), Q.Rule("fact_crime", "crime_id", "not_null")]
    for col, dim, key in FACT_KEYS:
        rules.append(Q.Rule("fact_crime", col, "not_null"))
        rules.append(Q.Rule("fact_crime", col, "relationships", parent=dim, parent_field=key))
    for _, dim, key in FACT_KEYS:
        rules.append(Q.Rule(dim, key, "unique"))
        rules.append(Q.Rule(dim, key, "not_null"))
    rules.append(Q.Rule("dim_area", "area_name", "not_null"))
    rules.append(Q.Rule("dim_crime_type", "crm_cd_desc", "not_null"))
    rules.append(Q.Rule("dim_date", "full_date", "not_null"))
    rules.append(Q.Rule("dim_victim", "vict_sex", "accepted_values", values=ACCEPTED_SEXES))
    return rules


def _dim_bounds(dims: Dimensions) -> dict[str, int]:
    """Counted rows of each dimension, by table name."""
    return {f"dim_{name}": n for name, n in (dims.rows or {}).items()}


def staging_rule_checks(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One verdict per staging rule, from a single pass over staging."""
    return (Q.run_rules({"stg_crime": stg}, staging_rules(as_of))
            .select("column_name", "rule", "failures", "passed"))


def mart_rule_checks(fact: DataFrame, dims: Dimensions) -> DataFrame:
    tables = {"fact_crime": fact, **dims.as_dict()}
    return Q.run_rules(tables, mart_rules(), _dim_bounds(dims))


def referential_integrity(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Fact rows whose area, offence or victim key is null or has no dimension row."""
    tests = (("Missing area keys", "area_key", dims.area, "area_key", "area"),
             ("Missing crime type keys", "crime_type_key", dims.crime_type, "crime_type_key", "crime_type"),
             ("Missing victim keys", "victim_key", dims.victim, "victim_key", "victim"))
    rows = fact
    counts = []
    for i, (name, col, dim, key, small_name) in enumerate(tests):
        keys = dim.select(F.col(key).alias(f"__k{i}"), F.lit(True).alias(f"__hit{i}")).distinct()
        if dims.small.get(small_name):
            keys = F.broadcast(keys)
        rows = rows.join(keys, F.col(col) == F.col(f"__k{i}"), "left")
        counts.append(F.struct(F.lit(name).alias("test_name"),
                               F.count_if(F.col(f"__hit{i}").isNull()).cast("bigint").alias("failed_count")))
    return (rows.agg(F.array(*counts).alias("t")).select(F.explode("t").alias("t")).select("t.*")
            .where(F.col("failed_count") > 0))


def unique_violations(raw: DataFrame, fact: DataFrame, dims: Dimensions) -> DataFrame:
    checked = [("raw_crime", raw, "dr_no"), ("fact_crime", fact, "crime_id"),
               ("dim_area", dims.area, "area_key"), ("dim_crime_type", dims.crime_type, "crime_type_key"),
               ("dim_victim", dims.victim, "victim_key"), ("dim_status", dims.status, "status_key"),
               ("dim_date", dims.date, "date_key")]
    out = None
    for table, df, col in checked:
        part = Q.unique_failures(df, col).select(F.lit(table).alias("table_name"), "unique_field", "n_records")
        out = part if out is None else out.unionByName(part)
    return out


def relationship_orphans(fact: DataFrame, dims: Dimensions, case_updates: DataFrame,
                         stg: DataFrame) -> DataFrame:
    """Child rows whose non-null key has no parent: fact keys, and case snapshots against staging."""
    tables, bounds = dims.as_dict(), _dim_bounds(dims)
    rows, missing = fact, []
    for i, (col, dim, key) in enumerate(FACT_KEYS):
        parents = tables[dim].select(F.col(key).alias(f"__k{i}")).distinct()
        if dim in bounds:
            parents = broadcast_if_small(parents, known_rows=bounds[dim])
        rows = rows.join(parents, F.col(col) == F.col(f"__k{i}"), "left")
        missing.append(F.when(F.col(col).isNotNull() & F.col(f"__k{i}").isNull(), F.struct(
            F.lit("fact_crime").alias("from_table"), F.lit(col).alias("from_column"), Q.value_text(col).alias("from_field"))))
    out = rows.select(F.inline(F.filter(F.array(*missing), lambda m: m.isNotNull())))
    cases = Q.relationship_failures(case_updates, "dr_no", stg, "dr_no")
    return out.unionByName(cases.select(F.lit("case_updates").alias("from_table"),
                                        F.lit("dr_no").alias("from_column"),
                                        Q.value_text("dr_no").alias("from_field")))


def feed_null_violations(feed: DataFrame) -> DataFrame:
    """Feed rows with a null critical value, whole; a row appears once."""
    cond = None
    for c in CRITICAL_COLUMNS:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return feed.where(cond)


def victim_sex_values(raw: DataFrame) -> DataFrame:
    return Q.accepted_values_failures(raw, "vict_sex", ACCEPTED_SEXES)


def accepted_range_violations(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per staged row and failed range rule."""
    age = (Q.accepted_range_failures(stg, "vict_age", *AGE_RANGE)
           .select(F.lit("vict_age").alias("rule"), "dr_no", "vict_age", "date_occ"))
    date = (Q.accepted_range_failures(stg, "date_occ", DATE_FLOOR, as_of)
            .select(F.lit("date_occ").alias("rule"), "dr_no", "vict_age", "date_occ"))
    return age.unionByName(date)


def check_verdicts(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Three checks turned into verdicts with thresholds, a row filter and a limit."""
    age = Q.verdict(Q.accepted_range_failures(stg, "vict_age", *AGE_RANGE), warn_if="> 0", error_if="> 100")
    sex = Q.verdict(stg.where(F.col("vict_sex") == UNKNOWN), where=F.col("date_occ") >= F.lit(dt.date(2025, 1, 1)),
                    warn_if="> 1000", error_if="> 100000")
    future = Q.verdict(stg.where(F.col("date_occ") > F.lit(as_of)), limit=10, warn_if="!= 0", error_if="!= 0")
    parts = [v.select(F.lit(n).alias("check_name"), F.col("failures").cast("bigint"), "should_warn", "should_error")
             for n, v in (("age_range", age), ("unknown_sex", sex), ("future_date", future))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def staging_failure_rows(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Failing rows per staging rule, keyed by '<column>__<rule>'."""
    out = {}
    for r in staging_rules(as_of):
        key = f"{r.column}__{r.kind}"
        if r.kind == "not_null":
            rows = Q.not_null_failures(stg, r.column).select(F.col("dr_no"))
        elif r.kind == "accepted_range":
            rows = Q.accepted_range_failures(stg, r.column, r.low, r.high).select("dr_no")
        else:
            rows = (Q.accepted_values_failures(stg, r.column, r.values)
                    .select(F.lit(None).cast("bigint").alias("dr_no")))
        out[key] = rows.select(F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"), "dr_no")
    return out


def store_staging_failures(stg: DataFrame, warehouse: Warehouse, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replace one audit table per staging rule with its failing rows; return them all."""
    warehouse.ensure_databases()
    stored = None
    for key, rows in staging_failure_rows(stg, as_of).items():
        table = warehouse.replace_table(rows, warehouse.name("audit", f"stg_crime__{key}"))
        stored = table if stored is None else stored.unionByName(table)
    return stored


#: Declared contract of the fact table.
FACT_CONTRACT = StructType([
    StructField("crime_id", StringType()), StructField("dr_no", LongType()),
    StructField("date_key", IntegerType()), StructField("area_key", IntegerType()),
    StructField("crime_type_key", IntegerType()), StructField("victim_key", StringType()),
    StructField("status_key", StringType()),
])
FACT_NOT_NULL = ("crime_id", "date_key", "area_key", "crime_type_key", "victim_key", "status_key")


def enforce_fact_contract(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    return Q.enforce_contract(fact, FACT_CONTRACT, not_null=FACT_NOT_NULL, unique=("crime_id",))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def run_staging_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict per staging rule, stored as audit.staging_rule_verdicts."""
    verdicts = staging_rule_checks(StarBuild(spark, source_dir).stg_lazy())
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    return warehouse.replace_table(verdicts, warehouse.name("audit", "staging_rule_verdicts"))


def run_mart_rule_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return mart_rule_checks(build.fact, build.dims)


def run_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return referential_integrity(build.fact, build.dims)


def run_unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return unique_violations(build.raw(), build.fact, build.dims)


def run_relationship_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    build = StarBuild(spark, source_dir)
    return relationship_orphans(build.fact, build.dims, build.feed.source.case_updates, build.stg)


def run_feed_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_null_violations(FeedSource(spark, source_dir).incident_feed)


def run_victim_sex_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return victim_sex_values(GatedFeed(spark, source_dir).raw_rows())


def run_accepted_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return accepted_range_violations(StarBuild(spark, source_dir).stg_lazy())


def run_check_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_verdicts(StarBuild(spark, source_dir).stg_lazy())


def run_stored_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_staging_failures(StarBuild(spark, source_dir).stg, Warehouse.from_session(spark))


def run_enforce_fact_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the fact against its contract, then write the rows that meet it.

    A column mismatch fails before anything is written. Rows meeting every
    constraint replace dwh.fact_crime in declared column order; rows
    breaking one are stored in audit.fact_crime_contract_violations with the
    constraints they break.
    """
    kept, violations = enforce_fact_contract(StarBuild(spark, source_dir).fact)
    warehouse = Warehouse.from_session(spark)
    warehouse.ensure_databases()
    warehouse.replace_table(violations, warehouse.name("audit", "fact_crime_contract_violations"))
    return warehouse.replace_table(kept, warehouse.name("dwh", "fact_crime"))

