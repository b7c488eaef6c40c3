"""Reference SQL (DuckDB dialect) for the whole warehouse job and its published tables."""

from blotter.plans.star_sql import INCIDENTS_BY_AREA_YEAR_SQL, STAR_CTES

WAREHOUSE_LOAD_SQL = "WITH " + STAR_CTES + """
SELECT 'raw.raw_crime' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM raw_crime
UNION ALL SELECT 'stg.stg_crime', count(*) FROM stg_crime
UNION ALL SELECT 'dwh.dim_area', count(*) FROM dim_area
UNION ALL SELECT 'dwh.dim_crime_type', count(*) FROM dim_crime_type
UNION ALL SELECT 'dwh.dim_status', count(*) FROM dim_status
UNION ALL SELECT 'dwh.dim_victim', count(*) FROM dim_victim
UNION ALL SELECT 'dwh.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dwh.fact_crime', count(*) FROM fact_crime"""

#: After the refresh over all files the summary equals a recomputation.
REFRESH_AREA_YEAR_SUMMARY_SQL = INCIDENTS_BY_AREA_YEAR_SQL

INCIDENT_WIDE_VIEW_SQL = "WITH " + STAR_CTES + """
SELECT f.crime_id, f.dr_no, d.full_date, d.weekday, a.area_name, c.crm_cd_desc, v.vict_age, v.vict_sex, s.status_desc
FROM fact_crime f
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_area a ON a.area_key = f.area_key
LEFT JOIN dim_crime_type c ON c.crime_type_key = f.crime_type_key
LEFT JOIN dim_victim v ON v.victim_key = f.victim_key
LEFT JOIN dim_status s ON s.status_key = f.status_key"""

CLONE_FACT_TABLE_SQL = "WITH " + STAR_CTES + "\nSELECT * FROM fact_crime"

HOUR_BAND_FUNCTION_SQL = "WITH " + STAR_CTES + """
SELECT CASE WHEN CAST(substr(time_occ, 1, 2) AS INTEGER) < 6 THEN 'night'
            WHEN CAST(substr(time_occ, 1, 2) AS INTEGER) < 12 THEN 'morning'
            WHEN CAST(substr(time_occ, 1, 2) AS INTEGER) < 18 THEN 'afternoon'
            ELSE 'evening' END AS band,
       CAST(count(*) AS BIGINT) AS n_incidents
FROM stg_crime GROUP BY 1"""
