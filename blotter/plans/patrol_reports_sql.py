"""Reference SQL (DuckDB dialect) for the reports to command staff and analysts."""

from blotter.plans.star_sql import STAGING_CTES

PERIOD_COMPARISON_SQL = "WITH " + STAGING_CTES + """,
periods(period, since) AS (VALUES ('7_days', DATE '2026-06-24'), ('28_days', DATE '2026-06-03'), ('year_to_date', DATE '2026-01-01')),
incidents AS (
    SELECT s.area, o.category, s.date_occ FROM stg_crime s LEFT JOIN offence_codes o ON CAST(o.crm_cd AS INTEGER) = s.crm_cd),
counts AS (
    SELECT area, category, period,
           count(*) FILTER (WHERE date_occ BETWEEN since AND DATE '2026-06-30') AS n_now,
           count(*) FILTER (WHERE date_occ BETWEEN since - INTERVAL 1 YEAR AND DATE '2025-06-30') AS n_before
    FROM incidents CROSS JOIN periods GROUP BY ALL)
SELECT area, category, period, n_now, n_before,
       CASE WHEN n_before > 0 THEN 100.0::DOUBLE * (n_now - n_before) / n_before END AS change_pct
FROM counts
QUALIFY max(CASE WHEN period = 'year_to_date' THEN n_now + n_before END) OVER (PARTITION BY area, category) > 0"""

#: Over a table case_history with the versions.
DAILY_BACKLOG_SQL = """
SELECT CAST(d AS DATE) AS day, status, count(*) AS n_cases, min(valid_from) AS oldest_since
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)
JOIN case_history ON valid_from <= d AND (valid_to IS NULL OR valid_to > d)
GROUP BY ALL"""

_FIELDS = ("date_occ", "time_occ", "area", "area_name", "crm_cd", "crm_cd_desc", "vict_age", "vict_sex", "status", "status_desc")

REVISION_FIELD_CHANGES_SQL = "WITH " + STAGING_CTES + """,
lines AS (
    SELECT dr_no, source_file, line_no, strftime(date_occ, '%Y-%m-%d') AS date_occ,
           printf('%02d:%02d:00', time_occ // 100, time_occ % 100) AS time_occ,
           CAST(area AS VARCHAR) AS area, area_name, CAST(crm_cd AS VARCHAR) AS crm_cd, crm_cd_desc,
           CAST(vict_age AS VARCHAR) AS vict_age,
           CASE WHEN upper(trim(vict_sex)) IN ('M', 'F', 'X') THEN upper(trim(vict_sex)) ELSE 'UNKNOWN' END AS vict_sex,
           upper(trim(status)) AS status, trim(status_desc) AS status_desc
    FROM (SELECT DISTINCT ON (source_file, line_no) * FROM raw_crime)),
fields AS (
    SELECT l.dr_no, l.source_file, l.line_no, f.arrived_at, u.field, u.value
    FROM lines l JOIN feed_files f USING (source_file),
         LATERAL (VALUES """ + ", ".join(f"('{c}', l.{c})" for c in _FIELDS) + """) u(field, value)),
compared AS (
    SELECT dr_no, source_file, line_no, field, value AS new_value,
           lag(value) OVER w AS old_value, row_number() OVER w AS place
    FROM fields WINDOW w AS (PARTITION BY dr_no, field ORDER BY arrived_at, source_file, line_no))
SELECT dr_no, source_file, line_no, field, old_value, new_value FROM compared
WHERE place > 1 AND old_value IS DISTINCT FROM new_value"""

_LOCATED = "WITH " + STAGING_CTES + """,
located AS (
    SELECT s.dr_no, s.date_occ, s.crm_cd, a.address FROM stg_crime s JOIN (
        SELECT TRY_CAST(dr_no AS BIGINT) AS dr_no, min(upper(regexp_replace(trim(location), ' +', ' ', 'g'))) AS address
        FROM incident_feed WHERE location IS NOT NULL AND dr_no IS NOT NULL GROUP BY 1) a USING (dr_no))"""

REPEAT_INCIDENT_SERIES_SQL = _LOCATED + """,
gaps AS (
    SELECT *, coalesce(date_occ - lag(date_occ) OVER w > 14, TRUE) AS starts FROM located
    WINDOW w AS (PARTITION BY address ORDER BY date_occ, dr_no)),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY address ORDER BY date_occ, dr_no) AS series FROM gaps)
SELECT address, min(date_occ) AS first_date, max(date_occ) AS last_date, count(*) AS n_incidents,
       list_sort(list(DISTINCT crm_cd)) AS crm_cds
FROM numbered GROUP BY address, series HAVING count(*) >= 2"""

SPLIT_ADDRESSES = _LOCATED + """,
split AS (
    SELECT dr_no, date_occ, crm_cd, CASE WHEN numbered THEN substr(address, instr(address, ' ') + 1) ELSE address END AS street,
           CASE WHEN numbered THEN CAST(split_part(address, ' ', 1) AS INTEGER) END AS block
    FROM (SELECT *, regexp_matches(address, '^[0-9]{1,9} .') AS numbered FROM located))"""

STREET_HOT_SPOTS_SQL = SPLIT_ADDRESSES + """,
blocks AS (SELECT street, block, count(*) AS n FROM split GROUP BY ALL)
SELECT street, CAST(sum(n) AS BIGINT) AS n_incidents, count(block) AS n_blocks,
       first(block ORDER BY block IS NULL, n DESC, block) AS worst_block,
       coalesce(max(n) FILTER (WHERE block IS NOT NULL), 0) AS worst_block_incidents
FROM blocks GROUP BY street"""

LINKED_BY_METHOD_SQL = "WITH " + STAGING_CTES + """,
codes AS (
    SELECT DISTINCT CAST(dr_no AS BIGINT) AS dr_no, unnest(string_split(mocodes, ' ')) AS code FROM accepted_feed WHERE mocodes IS NOT NULL),
methods AS (
    SELECT dr_no, any_value(date_occ) AS date_occ, list(code) AS codes FROM stg_crime JOIN codes USING (dr_no)
    WHERE code <> '' GROUP BY dr_no HAVING count(*) >= 3),
pairs AS (
    SELECT a.dr_no AS dr_no_a, b.dr_no AS dr_no_b, len(list_intersect(a.codes, b.codes)) AS n_shared,
           len(a.codes) + len(b.codes) AS n_both, abs(a.date_occ - b.date_occ) AS days_apart
    FROM methods a JOIN methods b ON a.dr_no < b.dr_no AND b.date_occ BETWEEN a.date_occ - 28 AND a.date_occ + 28)
SELECT dr_no_a, dr_no_b, CAST(n_shared AS INTEGER) AS n_shared, n_shared / (n_both - n_shared) AS similarity,
       CAST(days_apart AS INTEGER) AS days_apart
FROM pairs WHERE n_shared >= 3 AND 5 * n_shared >= 4 * (n_both - n_shared)"""
