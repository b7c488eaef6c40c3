"""Reference SQL (DuckDB dialect) for the snapshot comparisons over case_updates."""

CASE_SNAPSHOT_KEY_CHECK_SQL = """
SELECT snapshot_at, dr_no, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (dr_no, snapshot_at, status, status_desc, updated_at, unit)) AS BIGINT) AS n_versions,
       count(DISTINCT (dr_no, snapshot_at, status, status_desc, updated_at, unit)) > 1 AS conflicting
FROM case_updates GROUP BY snapshot_at, dr_no HAVING count(*) > 1"""

CASE_CHANGE_SET_SQL = """
WITH rows AS (SELECT DISTINCT snapshot_at, dr_no, status, status_desc, updated_at FROM case_updates),
listed AS (SELECT snapshot_at, dr_no, count(*) AS n, min(status) AS status, min(status_desc) AS status_desc
           FROM rows GROUP BY ALL),
grid AS (
    SELECT s.snapshot_at, k.dr_no, CASE WHEN l.n > 1 THEN NULL
        ELSE struct_pack(present := l.n IS NOT NULL, status := l.status, status_desc := l.status_desc) END AS state
    FROM (SELECT DISTINCT snapshot_at FROM rows) s CROSS JOIN (SELECT DISTINCT dr_no FROM rows) k
    LEFT JOIN listed l USING (snapshot_at, dr_no)
),
compared AS (
    SELECT *, row_number() OVER w AS nth, last_value(state IGNORE NULLS) OVER (
        PARTITION BY dr_no ORDER BY snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
    FROM grid WINDOW w AS (PARTITION BY dr_no ORDER BY snapshot_at)
),
labelled AS (
    SELECT snapshot_at, dr_no, state.present AS here, coalesce(known.present, false) AS before,
           state.status IS DISTINCT FROM known.status OR state.status_desc IS DISTINCT FROM known.status_desc AS diff
    FROM compared WHERE nth > 1 AND state IS NOT NULL
)
SELECT snapshot_at, dr_no, 'insert' AS action FROM labelled WHERE here AND (NOT before OR diff)
UNION ALL SELECT snapshot_at, dr_no, 'update' FROM labelled WHERE here AND before AND diff
UNION ALL SELECT snapshot_at, dr_no, 'delete' FROM labelled WHERE before AND NOT here"""
