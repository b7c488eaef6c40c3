"""Reference SQL (DuckDB dialect) for the load gate, raw rows, staging and star.

Each constant is a complete query over the source tables registered as
views under their own names (incident_feed, feed_files, case_updates,
offence_codes). They restate the rules of the Spark models independently,
row order aside, and the tests compare the two.
"""

#: Reads feed date text in either layout.
_OCC = ("CAST(coalesce(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p'), "
        "try_strptime(date_occ, '%Y-%m-%d')) AS DATE)")
_RPTD = ("CAST(coalesce(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p'), "
         "try_strptime(date_rptd, '%Y-%m-%d')) AS DATE)")
_COMPLETE = ("dr_no IS NOT NULL AND date_occ IS NOT NULL AND time_occ IS NOT NULL AND area IS NOT NULL "
             "AND area_name IS NOT NULL AND crm_cd IS NOT NULL AND crm_cd_desc IS NOT NULL "
             "AND vict_age IS NOT NULL AND vict_sex IS NOT NULL AND status IS NOT NULL "
             "AND status_desc IS NOT NULL")
_REQUIRED = ("['DR_NO', 'DATE OCC', 'TIME OCC', 'AREA', 'AREA NAME', 'Crm Cd', 'Crm Cd Desc', "
             "'Vict Age', 'Vict Sex', 'Status', 'Status Desc']")

def staging_ctes(prefix: str = "", files_where: str = "TRUE") -> str:
    """CTEs {prefix}feed_gate_verdict, {prefix}raw_crime and {prefix}stg_crime over the
    feed files meeting `files_where` (a condition on feed_files)."""
    p = prefix
    return f"""
{p}files AS (SELECT * FROM feed_files WHERE {files_where}),
{p}feed AS (SELECT * FROM incident_feed WHERE source_file IN (SELECT source_file FROM {p}files)),
{p}gate_stats AS (
    SELECT source_file,
           count(*) AS n_rows,
           count(*) FILTER (WHERE dr_no IS NULL OR date_occ IS NULL OR area IS NULL OR crm_cd IS NULL) AS null_critical,
           count(*) FILTER (WHERE {_COMPLETE} AND {_OCC} IS NULL) AS bad_dates,
           min(CASE WHEN {_COMPLETE} THEN {_OCC} END) AS min_date,
           max(CASE WHEN {_COMPLETE} THEN {_OCC} END) AS max_date
    FROM {p}feed GROUP BY source_file
),
{p}feed_gate AS (
    SELECT f.source_file,
           CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
           len(list_filter({_REQUIRED}, lambda h: NOT list_contains(f.header, h))) = 0 AS header_ok,
           CAST(coalesce(s.null_critical, 0) AS BIGINT) AS null_critical,
           CAST(coalesce(s.bad_dates, 0) AS BIGINT) AS bad_dates,
           s.min_date, s.max_date
    FROM {p}files f LEFT JOIN {p}gate_stats s USING (source_file)
),
{p}feed_gate_verdict AS (
    SELECT *, header_ok AND null_critical = 0 AND bad_dates = 0
              AND (min_date IS NULL OR (min_date >= DATE '2020-01-01' AND max_date <= DATE '2027-01-01')) AS accepted
    FROM {p}feed_gate
),
{p}accepted_feed AS (
    SELECT * FROM {p}feed
    WHERE source_file IN (SELECT source_file FROM {p}feed_gate_verdict WHERE accepted) AND {_COMPLETE}
),
{p}raw_crime AS (
    SELECT CAST(dr_no AS BIGINT) AS dr_no, {_OCC} AS date_occ, CAST(time_occ AS INTEGER) AS time_occ,
           CAST(area AS INTEGER) AS area, area_name, CAST(crm_cd AS INTEGER) AS crm_cd, crm_cd_desc,
           CAST(vict_age AS INTEGER) AS vict_age, vict_sex, status, status_desc, source_file,
           CAST(line_no AS INTEGER) AS line_no
    FROM {p}accepted_feed
),
{p}stg_cleaned AS (
    SELECT dr_no, date_occ,
           printf('%02d:%02d:00', time_occ // 100, time_occ % 100) AS time_occ,
           area, area_name, crm_cd, crm_cd_desc, vict_age,
           CASE WHEN upper(trim(vict_sex)) IN ('M', 'F', 'X') THEN upper(trim(vict_sex)) ELSE 'UNKNOWN' END AS vict_sex,
           upper(trim(status)) AS status, trim(status_desc) AS status_desc
    FROM {p}raw_crime WHERE vict_age > 0
),
{p}stg_crime AS (
    SELECT dr_no, date_occ, time_occ, area, area_name, crm_cd, crm_cd_desc, vict_age, vict_sex, status, status_desc
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dr_no
            ORDER BY date_occ DESC NULLS FIRST, time_occ ASC NULLS LAST, area ASC NULLS LAST,
                     area_name ASC NULLS LAST, crm_cd ASC NULLS LAST, crm_cd_desc ASC NULLS LAST,
                     vict_age ASC NULLS LAST, vict_sex ASC NULLS LAST, status ASC NULLS LAST,
                     status_desc ASC NULLS LAST) AS rn
        FROM {p}stg_cleaned)
    WHERE rn = 1
)"""


#: Common table expressions: feed_gate_verdict, raw_crime, stg_crime over all files.
STAGING_CTES = staging_ctes()

#: Star CTEs on top of staging: the five dimensions and the fact.
STAR_CTES = STAGING_CTES + """,
dim_area AS (SELECT DISTINCT area AS area_key, area_name FROM stg_crime WHERE area IS NOT NULL),
dim_crime_type AS (SELECT DISTINCT crm_cd AS crime_type_key, crm_cd_desc FROM stg_crime WHERE crm_cd IS NOT NULL),
dim_status AS (SELECT DISTINCT status AS status_key, status_desc FROM stg_crime WHERE status IS NOT NULL),
dim_victim AS (
    SELECT md5(coalesce(CAST(vict_age AS VARCHAR), '') ||
               CASE WHEN upper(trim(vict_sex)) IN ('M', 'F', 'X') THEN upper(trim(vict_sex)) ELSE 'UNKNOWN' END) AS victim_key,
           vict_age, vict_sex
    FROM (SELECT DISTINCT vict_age, vict_sex FROM stg_crime)
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
           CAST(dayofweek(d) AS INTEGER) AS weekday
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2035-12-31', INTERVAL 1 DAY) t(d)
),
fact_crime AS (
    SELECT md5(coalesce(CAST(s.dr_no AS VARCHAR), '') || coalesce(strftime(s.date_occ, '%Y-%m-%d'), '') ||
               coalesce(s.time_occ, '') || coalesce(CAST(s.area AS VARCHAR), '') ||
               coalesce(CAST(s.crm_cd AS VARCHAR), '') || coalesce(CAST(s.vict_age AS VARCHAR), '') ||
               coalesce(s.vict_sex, 'UNKNOWN') || coalesce(s.status, '')) AS crime_id,
           s.dr_no, d.date_key, a.area_key, c.crime_type_key, v.victim_key, st.status_key
    FROM stg_crime s
    LEFT JOIN dim_date d ON d.date_key = year(s.date_occ) * 10000 + month(s.date_occ) * 100 + day(s.date_occ)
    LEFT JOIN dim_area a ON a.area_key = s.area
    LEFT JOIN dim_crime_type c ON c.crime_type_key = s.crm_cd
    LEFT JOIN dim_victim v ON v.vict_age = s.vict_age AND v.vict_sex = s.vict_sex
    LEFT JOIN dim_status st ON st.status_key = s.status
)"""

FEED_LOAD_GATE_SQL = "WITH " + STAGING_CTES + """
SELECT source_file, n_rows, header_ok, null_critical, bad_dates, min_date, max_date, accepted
FROM feed_gate_verdict"""

FEED_HEADER_CHECK_SQL = f"""
SELECT source_file, missing_headers, CAST(len(missing_headers) AS INTEGER) AS n_missing
FROM (SELECT source_file,
             list_sort(list_distinct(list_filter({_REQUIRED}, lambda h: NOT list_contains(header, h)))) AS missing_headers
      FROM feed_files)
WHERE len(missing_headers) > 0"""

RAW_CRIME_LOAD_SQL = "WITH " + STAGING_CTES + "\nSELECT * FROM raw_crime"

STG_CRIME_SQL = "WITH " + STAGING_CTES + "\nSELECT * FROM stg_crime"

DIM_AREA_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM dim_area"
DIM_CRIME_TYPE_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM dim_crime_type"
DIM_STATUS_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM dim_status"
DIM_VICTIM_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM dim_victim"
FACT_CRIME_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM fact_crime"

INCIDENTS_BY_AREA_YEAR_SQL = "WITH " + STAR_CTES + """
SELECT a.area_key, a.area_name, d.year, CAST(count(*) AS BIGINT) AS n_incidents
FROM fact_crime f JOIN dim_area a ON a.area_key = f.area_key JOIN dim_date d ON d.date_key = f.date_key
GROUP BY 1, 2, 3"""
