"""Reference SQL (DuckDB dialect) for the reports on cases, milestones, incomplete months and near repeats."""

from blotter.plans.patrol_reports_sql import SPLIT_ADDRESSES
from blotter.plans.star_sql import _RPTD, STAGING_CTES

_DELIVERED = "WITH " + STAGING_CTES + f""",
delivered AS (
    SELECT CAST(a.dr_no AS BIGINT) AS dr_no, {_RPTD} AS date_rptd, upper(trim(a.status)) AS status, a.source_file, a.line_no,
           f.arrived_at
    FROM accepted_feed a JOIN feed_files f USING (source_file))"""

CASE_FEED_RECONCILIATION_SQL = _DELIVERED + """,
listed AS (
    SELECT snapshot_at, dr_no, upper(trim(any_value(status))) AS case_status
    FROM (SELECT DISTINCT snapshot_at, dr_no, status, status_desc, updated_at FROM case_updates)
    GROUP BY ALL HAVING count(*) = 1),
compared AS (
    SELECT l.*, d.status AS feed_status, d.source_file AS feed_file,
           CASE WHEN d.dr_no IS NULL THEN 'not_delivered' WHEN case_status IS NULL THEN 'no_status'
                WHEN case_status <> d.status THEN 'differs' END AS finding
    FROM listed l LEFT JOIN delivered d ON d.dr_no = l.dr_no AND d.arrived_at <= l.snapshot_at
    QUALIFY row_number() OVER (PARTITION BY l.snapshot_at, l.dr_no ORDER BY d.arrived_at DESC, d.source_file DESC, d.line_no DESC) = 1)
SELECT snapshot_at, dr_no, finding, case_status, feed_status, feed_file FROM compared WHERE finding IS NOT NULL"""

FACT_CASE_MILESTONES_SQL = _DELIVERED + """,
moments AS (
    SELECT dr_no, arrived_at AS moment FROM delivered WHERE status IN ('AA', 'JA')
    UNION ALL SELECT dr_no, snapshot_at FROM case_updates WHERE upper(trim(status)) IN ('AA', 'JA'))
SELECT s.dr_no, s.date_occ, (SELECT min(date_rptd) FROM delivered d WHERE d.dr_no = s.dr_no) AS date_rptd,
       (SELECT min(arrived_at) FROM delivered d WHERE d.dr_no = s.dr_no) AS first_delivered,
       (SELECT max(arrived_at) FROM delivered d WHERE d.dr_no = s.dr_no) AS last_delivered,
       (SELECT min(moment) FROM moments m WHERE m.dr_no = s.dr_no) AS arrest_known,
       (SELECT max(snapshot_at) FROM case_updates c WHERE c.dr_no = s.dr_no) AS last_open
FROM stg_crime s"""

INCIDENT_NOWCAST_SQL = _DELIVERED + """,
reports AS (
    SELECT s.area, CAST(date_trunc('month', s.date_occ) AS DATE) AS month_start,
           date_diff('month', s.date_occ, DATE '2026-12-31') AS age,
           greatest(date_diff('month', s.date_occ, min(d.date_rptd)), 0) AS delay
    FROM stg_crime s JOIN delivered d USING (dr_no)
    GROUP BY s.dr_no, s.area, s.date_occ HAVING min(d.date_rptd) <= DATE '2026-12-31' AND s.date_occ <= DATE '2026-12-31'),
growth AS (
    SELECT k, coalesce(count(*) FILTER (WHERE delay <= k + 1) / nullif(count(*) FILTER (WHERE delay <= k), 0), 1) AS g
    FROM range(83) t(k) LEFT JOIN reports ON age >= k + 1 GROUP BY k),
ahead AS (
    SELECT a.age, coalesce(list_reduce(list(g ORDER BY k DESC) FILTER (WHERE k IS NOT NULL), lambda x, y: x * y), 1) AS factor
    FROM range(84) a(age) LEFT JOIN growth ON k >= a.age GROUP BY a.age)
SELECT month_start, area, count(*) AS n_reported, count(*) * any_value(factor) AS n_expected
FROM reports JOIN ahead USING (age) GROUP BY month_start, area"""

NEAR_REPEAT_RISK_SQL = SPLIT_ADDRESSES + """,
incidents AS (
    SELECT s.dr_no, o.category, s.street, s.block, s.date_occ FROM split s JOIN offence_codes o ON CAST(o.crm_cd AS INTEGER) = s.crm_cd
    WHERE s.block IS NOT NULL),
pairs AS (
    SELECT a.category, abs(a.block - b.block) // 100 AS blocks_apart, abs(a.date_occ - b.date_occ) // 7 AS weeks_apart, count(*) AS n
    FROM incidents a JOIN incidents b ON a.category = b.category AND a.street = b.street AND a.dr_no < b.dr_no GROUP BY ALL),
sums AS (
    SELECT c.category, CAST(x AS INTEGER) AS blocks_apart, CAST(y AS INTEGER) AS weeks_apart,
           (SELECT coalesce(sum(n), 0) FROM pairs p WHERE p.category = c.category AND p.blocks_apart = x AND p.weeks_apart = y) AS n_pairs,
           (SELECT coalesce(sum(n), 0) FROM pairs p WHERE p.category = c.category AND p.blocks_apart = x) AS near,
           (SELECT coalesce(sum(n), 0) FROM pairs p WHERE p.category = c.category AND p.weeks_apart = y) AS soon,
           (SELECT sum(n) FROM pairs p WHERE p.category = c.category) AS every
    FROM (SELECT DISTINCT category FROM pairs) c, range(4) r(x), range(4) q(y))
SELECT category, blocks_apart, weeks_apart, CAST(n_pairs AS BIGINT) AS n_pairs, CAST(near AS DOUBLE) * soon / every AS n_expected,
       n_pairs / nullif(CAST(near AS DOUBLE) * soon / every, 0) AS risk_ratio
FROM sums"""
