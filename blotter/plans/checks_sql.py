"""Reference SQL (DuckDB dialect) for the rule checks, over the source tables."""

from blotter.plans.star_sql import STAGING_CTES, STAR_CTES

_W = "WITH " + STAGING_CTES
_WS = "WITH " + STAR_CTES

_SEXES = "('M', 'F', 'X', 'UNKNOWN')"

STAGING_RULE_CHECKS_SQL = _W + f""",
counts AS (
    SELECT count(*) FILTER (WHERE date_occ IS NULL) AS nn_date_occ,
           count(*) FILTER (WHERE time_occ IS NULL) AS nn_time_occ,
           count(*) FILTER (WHERE area IS NULL) AS nn_area,
           count(*) FILTER (WHERE crm_cd IS NULL) AS nn_crm_cd,
           count(*) FILTER (WHERE vict_sex IS NULL) AS nn_vict_sex,
           count(*) FILTER (WHERE vict_age IS NULL) AS nn_vict_age,
           count(*) FILTER (WHERE status IS NULL) AS nn_status,
           count(*) FILTER (WHERE date_occ < DATE '2020-01-01' OR date_occ > DATE '2027-01-01') AS ar_date_occ,
           count(*) FILTER (WHERE vict_age < 0 OR vict_age > 120) AS ar_vict_age,
           count(DISTINCT vict_sex) FILTER (WHERE vict_sex NOT IN {_SEXES}) AS av_vict_sex
    FROM stg_crime
)
SELECT column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
    SELECT 'date_occ' AS column_name, 'not_null' AS rule, nn_date_occ AS failures FROM counts
    UNION ALL SELECT 'time_occ', 'not_null', nn_time_occ FROM counts
    UNION ALL SELECT 'area', 'not_null', nn_area FROM counts
    UNION ALL SELECT 'crm_cd', 'not_null', nn_crm_cd FROM counts
    UNION ALL SELECT 'vict_sex', 'not_null', nn_vict_sex FROM counts
    UNION ALL SELECT 'vict_age', 'not_null', nn_vict_age FROM counts
    UNION ALL SELECT 'status', 'not_null', nn_status FROM counts
    UNION ALL SELECT 'date_occ', 'accepted_range', ar_date_occ FROM counts
    UNION ALL SELECT 'vict_age', 'accepted_range', ar_vict_age FROM counts
    UNION ALL SELECT 'vict_sex', 'accepted_values', av_vict_sex FROM counts)"""


def _mart_rule_rows() -> str:
    parts = []

    def add(table, column, rule, failures_sql):
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
                     f"CAST(({failures_sql}) AS BIGINT) AS failures")

    def unique(table, column):
        return (f"SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1)")

    def not_null(table, column):
        return f"SELECT count(*) FROM {table} WHERE {column} IS NULL"

    add("fact_crime", "crime_id", "unique", unique("fact_crime", "crime_id"))
    add("fact_crime", "crime_id", "not_null", not_null("fact_crime", "crime_id"))
    keys = (("date_key", "dim_date", "date_key"), ("area_key", "dim_area", "area_key"),
            ("crime_type_key", "dim_crime_type", "crime_type_key"), ("victim_key", "dim_victim", "victim_key"),
            ("status_key", "dim_status", "status_key"))
    for col, dim, key in keys:
        add("fact_crime", col, "not_null", not_null("fact_crime", col))
        add("fact_crime", col, "relationships",
            f"SELECT count(*) FROM fact_crime f WHERE f.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})")
    for _, dim, key in keys:
        add(dim, key, "unique", unique(dim, key))
        add(dim, key, "not_null", not_null(dim, key))
    add("dim_area", "area_name", "not_null", not_null("dim_area", "area_name"))
    add("dim_crime_type", "crm_cd_desc", "not_null", not_null("dim_crime_type", "crm_cd_desc"))
    add("dim_date", "full_date", "not_null", not_null("dim_date", "full_date"))
    add("dim_victim", "vict_sex", "accepted_values",
        f"SELECT count(DISTINCT vict_sex) FROM dim_victim WHERE vict_sex IS NOT NULL AND vict_sex NOT IN {_SEXES}")
    return "\nUNION ALL\n".join(parts)


MART_RULE_CHECKS_SQL = _WS + f""",
verdicts AS (
{_mart_rule_rows()}
)
SELECT table_name, column_name, rule, failures, failures = 0 AS passed FROM verdicts"""

REFERENTIAL_INTEGRITY_SQL = _WS + """,
counts AS (
    SELECT 'Missing area keys' AS test_name,
           (SELECT count(*) FROM fact_crime f WHERE f.area_key IS NULL
               OR NOT EXISTS (SELECT 1 FROM dim_area d WHERE d.area_key = f.area_key)) AS failed_count
    UNION ALL
    SELECT 'Missing crime type keys',
           (SELECT count(*) FROM fact_crime f WHERE f.crime_type_key IS NULL
               OR NOT EXISTS (SELECT 1 FROM dim_crime_type d WHERE d.crime_type_key = f.crime_type_key))
    UNION ALL
    SELECT 'Missing victim keys',
           (SELECT count(*) FROM fact_crime f WHERE f.victim_key IS NULL
               OR NOT EXISTS (SELECT 1 FROM dim_victim d WHERE d.victim_key = f.victim_key))
)
SELECT test_name, CAST(failed_count AS BIGINT) AS failed_count FROM counts WHERE failed_count > 0"""


def _unique_part(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({column} AS VARCHAR) AS unique_field, "
            f"CAST(count(*) AS BIGINT) AS n_records FROM {table} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1")


UNIQUE_VIOLATIONS_SQL = _WS + "\n" + "\nUNION ALL\n".join(
    _unique_part(t, c) for t, c in (("raw_crime", "dr_no"), ("fact_crime", "crime_id"), ("dim_area", "area_key"),
                                    ("dim_crime_type", "crime_type_key"), ("dim_victim", "victim_key"),
                                    ("dim_status", "status_key"), ("dim_date", "date_key")))

VICTIM_SEX_ACCEPTED_VALUES_SQL = _W + f"""
SELECT vict_sex AS value_field, CAST(count(*) AS BIGINT) AS n_records FROM raw_crime
WHERE vict_sex IS NOT NULL AND vict_sex NOT IN {_SEXES} GROUP BY vict_sex"""

ACCEPTED_RANGE_VIOLATIONS_SQL = _W + """
SELECT 'vict_age' AS rule, dr_no, vict_age, date_occ FROM stg_crime WHERE vict_age < 0 OR vict_age > 120
UNION ALL
SELECT 'date_occ', dr_no, vict_age, date_occ FROM stg_crime
WHERE date_occ < DATE '2020-01-01' OR date_occ > DATE '2027-01-01'"""


def _orphan_part(col: str, dim: str, key: str) -> str:
    return (f"SELECT 'fact_crime' AS from_table, '{col}' AS from_column, CAST(f.{col} AS VARCHAR) AS from_field "
            f"FROM fact_crime f WHERE f.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{col})")


RELATIONSHIP_ORPHANS_SQL = _WS + "\n" + "\nUNION ALL\n".join(
    [_orphan_part(c, d, k) for c, d, k in (("date_key", "dim_date", "date_key"), ("area_key", "dim_area", "area_key"),
                                           ("crime_type_key", "dim_crime_type", "crime_type_key"),
                                           ("victim_key", "dim_victim", "victim_key"),
                                           ("status_key", "dim_status", "status_key"))]
    + ["SELECT 'case_updates', 'dr_no', CAST(c.dr_no AS VARCHAR) FROM case_updates c WHERE c.dr_no IS NOT NULL "
       "AND NOT EXISTS (SELECT 1 FROM stg_crime s WHERE s.dr_no = c.dr_no)"])

FEED_NULL_VIOLATIONS_SQL = """
SELECT * FROM incident_feed WHERE dr_no IS NULL OR date_occ IS NULL OR area IS NULL OR crm_cd IS NULL"""

CHECK_VERDICTS_SQL = _W + """,
counts AS (
    SELECT 'age_range' AS check_name, (SELECT count(*) FROM stg_crime WHERE vict_age < 0 OR vict_age > 120) AS failures,
           0 AS warn_above, 100 AS error_above
    UNION ALL
    SELECT 'unknown_sex', (SELECT count(*) FROM stg_crime WHERE vict_sex = 'UNKNOWN' AND date_occ >= DATE '2025-01-01'),
           1000, 100000
    UNION ALL
    SELECT 'future_date', (SELECT count(*) FROM (SELECT 1 FROM stg_crime WHERE date_occ > DATE '2027-01-01' LIMIT 10)),
           0, 0
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN check_name = 'future_date' THEN failures <> 0 ELSE failures > warn_above END AS should_warn,
       CASE WHEN check_name = 'future_date' THEN failures <> 0 ELSE failures > error_above END AS should_error
FROM counts"""

STORED_FAILURES_SQL = _W + f"""
SELECT 'date_occ' AS column_name, 'not_null' AS rule, dr_no FROM stg_crime WHERE date_occ IS NULL
UNION ALL SELECT 'time_occ', 'not_null', dr_no FROM stg_crime WHERE time_occ IS NULL
UNION ALL SELECT 'area', 'not_null', dr_no FROM stg_crime WHERE area IS NULL
UNION ALL SELECT 'crm_cd', 'not_null', dr_no FROM stg_crime WHERE crm_cd IS NULL
UNION ALL SELECT 'vict_sex', 'not_null', dr_no FROM stg_crime WHERE vict_sex IS NULL
UNION ALL SELECT 'vict_age', 'not_null', dr_no FROM stg_crime WHERE vict_age IS NULL
UNION ALL SELECT 'status', 'not_null', dr_no FROM stg_crime WHERE status IS NULL
UNION ALL SELECT 'date_occ', 'accepted_range', dr_no FROM stg_crime
    WHERE date_occ < DATE '2020-01-01' OR date_occ > DATE '2027-01-01'
UNION ALL SELECT 'vict_age', 'accepted_range', dr_no FROM stg_crime WHERE vict_age < 0 OR vict_age > 120
UNION ALL SELECT 'vict_sex', 'accepted_values', CAST(NULL AS BIGINT) FROM stg_crime
    WHERE vict_sex IS NOT NULL AND vict_sex NOT IN {_SEXES} GROUP BY vict_sex"""

ENFORCE_FACT_CONTRACT_SQL = _WS + """
SELECT crime_id, dr_no, date_key, area_key, crime_type_key, victim_key, status_key FROM fact_crime f
WHERE crime_id IS NOT NULL AND date_key IS NOT NULL AND area_key IS NOT NULL AND crime_type_key IS NOT NULL
  AND victim_key IS NOT NULL AND status_key IS NOT NULL
  AND (SELECT count(*) FROM fact_crime g WHERE g.crime_id = f.crime_id) = 1"""
