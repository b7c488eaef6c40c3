"""Reference SQL (DuckDB dialect) for the incremental strategies over two staged batches."""

from blotter.plans.star_sql import STAR_CTES, _RPTD, staging_ctes

#: Staging over files arriving before 2025 (early_*) and from 2025 on (late_*).
_BATCHES = ("WITH " + staging_ctes("early_", "arrived_at < TIMESTAMP '2025-01-01'") + ","
            + staging_ctes("late_", "arrived_at >= TIMESTAMP '2025-01-01'"))

APPEND_BATCH_SQL = _BATCHES + """
SELECT * FROM early_stg_crime UNION ALL SELECT * FROM late_stg_crime"""

DELETE_INSERT_BATCH_SQL = _BATCHES + """
SELECT * FROM early_stg_crime e
WHERE e.dr_no IS NULL OR NOT EXISTS (SELECT 1 FROM late_stg_crime l WHERE l.dr_no = e.dr_no)
UNION ALL
SELECT * FROM late_stg_crime"""

MERGE_STATUS_BATCH_SQL = _BATCHES + """
SELECT e.dr_no, e.date_occ, e.time_occ, e.area, e.area_name, e.crm_cd, e.crm_cd_desc, e.vict_age, e.vict_sex,
       CASE WHEN l.dr_no IS NOT NULL THEN l.status ELSE e.status END AS status,
       CASE WHEN l.dr_no IS NOT NULL THEN l.status_desc ELSE e.status_desc END AS status_desc
FROM early_stg_crime e LEFT JOIN late_stg_crime l ON l.dr_no = e.dr_no
UNION ALL
SELECT * FROM late_stg_crime l
WHERE l.dr_no IS NULL OR NOT EXISTS (SELECT 1 FROM early_stg_crime e WHERE e.dr_no = l.dr_no)"""

INSERT_OVERWRITE_BATCH_SQL = _BATCHES + """
SELECT * FROM early_stg_crime WHERE NOT coalesce(date_occ >= DATE '2024-07-01', false)
UNION ALL
SELECT * FROM late_stg_crime"""

#: Wide raw rows of files arriving before 2023 (old_*) and from 2023 on (new_*).
_WIDE = ("WITH " + staging_ctes("old_", "arrived_at < TIMESTAMP '2023-01-01'") + ","
         + staging_ctes("new_", "arrived_at >= TIMESTAMP '2023-01-01'") + f""",
old_wide AS (
    SELECT r.*, {_RPTD.replace('date_rptd', 'a.date_rptd')} AS date_rptd, a.premis_desc, a.location, a.mocodes
    FROM old_accepted_feed a POSITIONAL JOIN old_raw_crime r
),
new_wide AS (
    SELECT r.*, {_RPTD.replace('date_rptd', 'a.date_rptd')} AS date_rptd, a.premis_desc, a.weapon_desc, a.location, a.mocodes
    FROM new_accepted_feed a POSITIONAL JOIN new_raw_crime r
)""")

SCHEMA_CHANGE_IGNORE_SQL = _WIDE + """
SELECT * FROM old_wide
UNION ALL
SELECT * EXCLUDE (weapon_desc) FROM new_wide"""

SCHEMA_CHANGE_APPEND_COLUMNS_SQL = _WIDE + """
SELECT *, CAST(NULL AS VARCHAR) AS weapon_desc FROM old_wide
UNION ALL
SELECT * EXCLUDE (weapon_desc), weapon_desc FROM new_wide"""

SCHEMA_CHANGE_SYNC_COLUMNS_SQL = _WIDE + """
SELECT dr_no, date_occ, time_occ, area, area_name, crm_cd, crm_cd_desc, vict_age, vict_sex, status, status_desc,
       source_file, line_no, date_rptd, premis_desc, CAST(NULL AS VARCHAR) AS weapon_desc, location, mocodes
FROM old_wide
UNION ALL
SELECT * FROM new_wide"""

INCREMENTAL_MICROBATCH_BY_DAY_SQL = "WITH " + STAR_CTES + """
SELECT * FROM fact_crime WHERE date_key IS NULL OR date_key < 20240101 OR date_key >= 20250101
UNION ALL
SELECT f.* FROM fact_crime f JOIN stg_crime s ON s.dr_no = f.dr_no
WHERE s.date_occ >= DATE '2024-01-01' AND s.date_occ < DATE '2025-01-01'"""
