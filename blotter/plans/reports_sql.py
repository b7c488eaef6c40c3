"""Reference SQL (DuckDB dialect) for the reports, over the source tables.

Each constant restates one report independently of the Spark code; the
tests compare the two as multisets of rows.
"""

from blotter.plans.star_sql import STAGING_CTES, STAR_CTES, _OCC, _RPTD

_W = "WITH " + STAGING_CTES
_WS = "WITH " + STAR_CTES

TOP_OFFENCES_BY_AREA_SQL = _W + """
SELECT area, CAST(rank AS INTEGER) AS rank, crm_cd, crm_cd_desc, n_incidents FROM (
    SELECT area, crm_cd, min(crm_cd_desc) AS crm_cd_desc, CAST(count(*) AS BIGINT) AS n_incidents,
           row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, crm_cd ASC) AS rank
    FROM stg_crime GROUP BY area, crm_cd)
WHERE rank <= 3"""

TOP_OFFENCES_LIST_BY_AREA_SQL = _W + """
SELECT area, string_agg(CAST(crm_cd AS VARCHAR), ',' ORDER BY rank) AS top_offences FROM (
    SELECT area, crm_cd, row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, crm_cd ASC) AS rank
    FROM stg_crime GROUP BY area, crm_cd)
WHERE rank <= 5 GROUP BY area"""

LATEST_INCIDENTS_PREVIEW_SQL = _W + """
SELECT * FROM stg_crime ORDER BY date_occ DESC, time_occ DESC, dr_no DESC LIMIT 100"""

_ADDRESSES = _W + """,
report_address AS (
    SELECT CAST(dr_no AS BIGINT) AS dr_no,
           min(upper(regexp_replace(trim(location), ' +', ' ', 'g'))) AS address
    FROM incident_feed
    WHERE location IS NOT NULL AND regexp_full_match(dr_no, '[+-]?[0-9]+')
    GROUP BY 1
),
addresses AS (
    SELECT s.dr_no, s.date_occ, a.address FROM stg_crime s JOIN report_address a USING (dr_no)
)"""

INCIDENT_ADDRESSES_SQL = _ADDRESSES + """
SELECT address, CAST(count(*) AS BIGINT) AS n_incidents FROM addresses GROUP BY address"""

REPEAT_ADDRESSES_TWO_YEARS_SQL = _ADDRESSES + """
SELECT address FROM addresses WHERE year(date_occ) = 2025
INTERSECT
SELECT address FROM addresses WHERE year(date_occ) = 2026"""

NEW_ADDRESSES_2026_SQL = _ADDRESSES + """
SELECT address FROM addresses WHERE year(date_occ) = 2026
EXCEPT
SELECT address FROM addresses WHERE year(date_occ) = 2025"""

INCIDENTS_BY_WEEKDAY_HOUR_SQL = _W + """
SELECT CAST(dayofweek(date_occ) AS INTEGER) AS weekday, CAST(substr(time_occ, 1, 2) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_incidents
FROM stg_crime GROUP BY 1, 2"""

MONTHLY_TREND_BY_CATEGORY_SQL = _W + """
SELECT CAST(date_trunc('month', s.date_occ) AS DATE) AS month_start,
       CAST(last_day(s.date_occ) AS DATE) AS month_end, o.category,
       CAST(count(*) AS BIGINT) AS n_incidents
FROM stg_crime s LEFT JOIN offence_codes o ON CAST(o.crm_cd AS INTEGER) = s.crm_cd
GROUP BY 1, 2, 3"""

REPORTING_DELAY_DISTRIBUTION_SQL = _W + f""",
lines_once AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM accepted_feed
)
SELECT CAST(date_diff('day', {_OCC}, {_RPTD}) AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS n_lines
FROM lines_once WHERE {_RPTD} IS NOT NULL
GROUP BY 1"""

MOCODE_FREQUENCY_SQL = _W + """,
pairs AS (
    SELECT DISTINCT CAST(dr_no AS BIGINT) AS dr_no, code
    FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS code FROM accepted_feed WHERE mocodes IS NOT NULL)
    WHERE code <> ''
)
SELECT code AS mocode, CAST(count(DISTINCT dr_no) AS BIGINT) AS n_reports, CAST(count(*) AS BIGINT) AS n_mentions
FROM pairs GROUP BY code"""

AREA_ROLLING_28_DAY_COUNTS_SQL = _W + """,
per_day AS (SELECT area, date_occ, count(*) AS n_day FROM stg_crime GROUP BY 1, 2)
SELECT a.area, a.date_occ, CAST(a.n_day AS BIGINT) AS n_day, CAST(sum(b.n_day) AS BIGINT) AS n_28d
FROM per_day a JOIN per_day b ON a.area = b.area AND b.date_occ BETWEEN a.date_occ - 27 AND a.date_occ
GROUP BY a.area, a.date_occ, a.n_day"""

INCIDENTS_BY_HOUR_SQL = _W + """
SELECT CAST(h AS INTEGER) AS hour,
       CAST((SELECT count(*) FROM stg_crime WHERE CAST(substr(time_occ, 1, 2) AS INTEGER) = h) AS BIGINT) AS n_incidents
FROM range(24) t(h)"""

DAILY_INCIDENT_COUNTS_SQL = _W + """,
days AS (SELECT CAST(d AS DATE) AS date_day FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT d.date_day, CAST(count(s.dr_no) AS BIGINT) AS n_incidents
FROM days d LEFT JOIN stg_crime s ON s.date_occ = d.date_day GROUP BY d.date_day"""

INCIDENTS_IN_DATE_RANGE_SQL = _W + """
SELECT * FROM stg_crime WHERE date_occ BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""

NO_FUTURE_DATES_SQL = _W + """
SELECT date_occ, CAST(count(*) AS BIGINT) AS future_date_count FROM stg_crime
WHERE date_occ > DATE '2027-01-01' GROUP BY date_occ"""

OFFENCE_LABEL_DRIFT_SQL = _W + """
SELECT p.crm_cd, p.feed_desc, o.crm_cd_desc AS lookup_desc, p.n_incidents
FROM (SELECT crm_cd, crm_cd_desc AS feed_desc, CAST(count(*) AS BIGINT) AS n_incidents FROM stg_crime GROUP BY 1, 2) p
LEFT JOIN offence_codes o ON CAST(o.crm_cd AS INTEGER) = p.crm_cd
WHERE o.crm_cd_desc IS NULL OR o.crm_cd_desc <> p.feed_desc"""

REPEATED_LINES_REPORT_SQL = """
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS n_copies FROM incident_feed
GROUP BY 1, 2 HAVING count(*) > 1"""

FILE_ARRIVAL_LATENESS_SQL = """
SELECT source_file, covered_date, arrived_at, lateness_hours FROM (
    SELECT source_file, CAST(strptime(regexp_extract(source_file, 'incidents_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS covered_date,
           arrived_at
    FROM feed_files), LATERAL (
    SELECT CAST(floor(epoch(arrived_at - CAST(covered_date AS TIMESTAMP)) / 3600) AS BIGINT) AS lateness_hours)
WHERE lateness_hours > 48"""

FEED_FRESHNESS_SQL = """
WITH pairs AS (
    SELECT DISTINCT f.area, f.source_file, ff.arrived_at
    FROM incident_feed f JOIN feed_files ff USING (source_file)
),
per_area AS (
    SELECT area, max(arrived_at) AS max_loaded_at FROM pairs GROUP BY area
    UNION ALL
    SELECT 'ALL', max(arrived_at) FROM pairs
)
SELECT area, max_loaded_at, TIMESTAMP '2027-01-01 00:00:00' AS snapshotted_at,
       CAST(floor(epoch(TIMESTAMP '2027-01-01 00:00:00' - max_loaded_at) / 3600) AS BIGINT) AS age_hours
FROM per_area"""

_INT_CHECKS = (("dr_no", "BIGINT"), ("time_occ", "INTEGER"), ("area", "INTEGER"),
               ("crm_cd", "INTEGER"), ("vict_age", "INTEGER"))


def _bad_integer(name: str, sql_type: str) -> str:
    ok = f"(regexp_full_match({name}, '[+-]?[0-9]+') AND TRY_CAST({name} AS {sql_type}) IS NOT NULL)"
    if name == "time_occ":
        v = f"TRY_CAST({name} AS INTEGER)"
        ok = f"({ok} AND {v} BETWEEN 0 AND 2359 AND {v} % 100 <= 59)"
    return f"{name} IS NOT NULL AND NOT {ok}"


UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    [f"SELECT source_file, line_no, '{n}' AS column_name, {n} AS value FROM incident_feed WHERE {_bad_integer(n, t)}"
     for n, t in _INT_CHECKS]
    + ["SELECT source_file, line_no, 'date_occ', date_occ FROM incident_feed "
       f"WHERE date_occ IS NOT NULL AND {_OCC} IS NULL",
       "SELECT source_file, line_no, 'date_rptd', date_rptd FROM incident_feed "
       f"WHERE date_rptd IS NOT NULL AND {_RPTD} IS NULL"])

_FEED_COLUMNS = ("dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "crm_cd",
                 "crm_cd_desc", "vict_age", "vict_sex", "premis_desc", "weapon_desc", "status",
                 "status_desc", "location", "mocodes", "source_file", "line_no")


def _profile_row(c: str) -> str:
    if c == "date_occ":
        lo, hi = f"strftime(min({_OCC}), '%Y-%m-%d')", f"strftime(max({_OCC}), '%Y-%m-%d')"
    elif c == "date_rptd":
        lo, hi = f"strftime(min({_RPTD}), '%Y-%m-%d')", f"strftime(max({_RPTD}), '%Y-%m-%d')"
    else:
        lo = hi = "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_nulls, {lo} AS min_value, {hi} AS max_value "
            "FROM incident_feed")


FEED_PROFILE_SQL = "\nUNION ALL\n".join(_profile_row(c) for c in _FEED_COLUMNS)

DROPPED_ROWS_BY_REASON_SQL = _W + """,
tagged AS (
    SELECT f.dr_no, CASE
        WHEN NOT coalesce(g.accepted, false) THEN 'rejected_file'
        WHEN NOT (f.dr_no IS NOT NULL AND f.date_occ IS NOT NULL AND f.time_occ IS NOT NULL AND f.area IS NOT NULL
                  AND f.area_name IS NOT NULL AND f.crm_cd IS NOT NULL AND f.crm_cd_desc IS NOT NULL
                  AND f.vict_age IS NOT NULL AND f.vict_sex IS NOT NULL AND f.status IS NOT NULL
                  AND f.status_desc IS NOT NULL) THEN 'incomplete'
        WHEN NOT coalesce(TRY_CAST(f.vict_age AS INTEGER) > 0, false) THEN 'age_filter'
        ELSE 'kept' END AS stage
    FROM incident_feed f LEFT JOIN feed_gate_verdict g USING (source_file)
),
stages AS (SELECT * FROM (VALUES ('rejected_file'), ('incomplete'), ('age_filter'), ('superseded'), ('staged')) t(stage))
SELECT s.stage, CAST(CASE s.stage
        WHEN 'staged' THEN (SELECT count(*) FROM stg_crime)
        WHEN 'superseded' THEN (SELECT count(*) FROM tagged WHERE stage = 'kept') - (SELECT count(*) FROM stg_crime)
        ELSE (SELECT count(*) FROM tagged t WHERE t.stage = s.stage) END AS BIGINT) AS n_rows
FROM stages s"""

REPORT_REVISION_SUMMARY_SQL = _W + """
SELECT dr_no, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (date_occ, time_occ, area, area_name, crm_cd, crm_cd_desc, vict_age, vict_sex, status, status_desc)) AS BIGINT) AS n_versions,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       string_agg(DISTINCT strftime(date_occ, '%Y-%m-%d'), ',' ORDER BY strftime(date_occ, '%Y-%m-%d')) AS dates,
       count(DISTINCT upper(trim(status))) > 1 AS status_changed
FROM raw_crime GROUP BY dr_no
HAVING count(DISTINCT (date_occ, time_occ, area, area_name, crm_cd, crm_cd_desc, vict_age, vict_sex, status, status_desc)) >= 2"""

REPORT_STATUS_TRAIL_SQL = _W + """,
lines AS (
    SELECT r.dr_no, upper(trim(r.status)) AS status, ff.arrived_at, r.source_file, r.line_no
    FROM (SELECT DISTINCT ON (source_file, line_no) * FROM raw_crime) r
    LEFT JOIN feed_files ff USING (source_file)
),
ordered AS (
    SELECT *, row_number() OVER w AS pos, lag(status) OVER w AS prev
    FROM lines WINDOW w AS (PARTITION BY dr_no ORDER BY arrived_at, source_file, line_no)
)
SELECT dr_no, list(status ORDER BY pos) AS trail, CAST(count(*) - 1 AS INTEGER) AS n_changes
FROM ordered WHERE pos = 1 OR status IS DISTINCT FROM prev
GROUP BY dr_no"""

VICTIM_DEMOGRAPHICS_REPORT_SQL = _WS + """
SELECT v.vict_sex, CAST(floor(v.vict_age / 10) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS n_incidents
FROM fact_crime f JOIN dim_victim v USING (victim_key) GROUP BY 1, 2"""

STATUS_MIX_BY_AREA_YEAR_SQL = _WS + """,
counts AS (
    SELECT f.area_key, d.year, f.status_key, count(*) AS n
    FROM fact_crime f JOIN dim_area a ON a.area_key = f.area_key JOIN dim_date d ON d.date_key = f.date_key
    JOIN dim_status s ON s.status_key = f.status_key
    GROUP BY 1, 2, 3
)
SELECT area_key, year, status_key, CAST(n AS BIGINT) AS n_incidents,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY area_key, year) AS share
FROM counts"""

INCIDENTS_BY_PREMISES_YEAR_SQL = _W + """,
report_premises AS (
    SELECT CAST(dr_no AS BIGINT) AS dr_no, min(upper(trim(premis_desc))) AS premises
    FROM incident_feed
    WHERE premis_desc IS NOT NULL AND regexp_full_match(dr_no, '[+-]?[0-9]+')
    GROUP BY 1
)
SELECT p.premises, CAST(year(s.date_occ) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_incidents
FROM stg_crime s LEFT JOIN report_premises p USING (dr_no)
GROUP BY 1, 2"""

WEAPON_USE_BY_CATEGORY_SQL = _W + """,
weapon_files AS (SELECT source_file FROM feed_files WHERE list_contains(header, 'WEAPON')),
per_report AS (
    SELECT CAST(dr_no AS BIGINT) AS dr_no, bool_or(weapon_desc IS NOT NULL) AS has_weapon
    FROM incident_feed
    WHERE source_file IN (SELECT source_file FROM weapon_files) AND regexp_full_match(dr_no, '[+-]?[0-9]+')
    GROUP BY 1
)
SELECT o.category, CAST(count(*) AS BIGINT) AS n_incidents,
       CAST(count(*) FILTER (WHERE p.has_weapon) AS BIGINT) AS n_with_weapon,
       CAST(count(*) FILTER (WHERE p.has_weapon) AS DOUBLE) / count(*) AS share
FROM stg_crime s JOIN per_report p USING (dr_no) LEFT JOIN offence_codes o ON CAST(o.crm_cd AS INTEGER) = s.crm_cd
GROUP BY 1"""
