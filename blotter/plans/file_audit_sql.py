"""Reference SQL (DuckDB dialect) for the audit of delivered feed files."""

from blotter.plans.star_sql import _RPTD

FEED_FILE_AUDIT_SQL = f"""
WITH lines AS (SELECT source_file, count(*) AS n_lines, max({_RPTD}) AS last_reported FROM incident_feed GROUP BY source_file),
named AS (
    SELECT f.source_file, f.arrived_at, coalesce(l.n_lines, 0) AS n_lines, l.last_reported,
           regexp_full_match(f.source_file, 'incidents_[0-9]{{8}}_[0-9]{{7}}[.]csv') AS well_named,
           TRY_CAST(regexp_extract(f.source_file, '_([0-9]+)[.]csv$', 1) AS INTEGER) AS file_no,
           CAST(try_strptime(regexp_extract(f.source_file, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) AS named_day
    FROM feed_files f LEFT JOIN lines l USING (source_file)),
judged AS (
    SELECT *, list_filter([CASE WHEN NOT well_named THEN 'misnamed' END, CASE WHEN n_lines = 0 THEN 'empty' END,
                           CASE WHEN last_reported <> named_day THEN 'day_differs' END], lambda x: x IS NOT NULL) AS problems
    FROM named)
SELECT file_no, source_file, named_day, last_reported, arrived_at, n_lines, problems,
       CASE WHEN len(problems) = 0 THEN 'true' ELSE 'false' END AS sound FROM judged
UNION ALL
SELECT CAST(n AS INTEGER), NULL, NULL, NULL, NULL, NULL, ['never_received'], 'false'
FROM range((SELECT max(file_no) + 1 FROM named)) t(n) WHERE n NOT IN (SELECT file_no FROM named WHERE file_no IS NOT NULL)"""
