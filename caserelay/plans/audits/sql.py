"""DuckDB reference queries for the expected results of the delivery audits."""

from __future__ import annotations

from caserelay.plans.feeds.sql import (
    ACCEPTED,
    BACKLOG_BUNDLE_SQL,
    CHANGED_RECORDS_SQL,
    CURSORS_SQL,
    DATA_START,
    METADATA_ROWS_SQL,
    build_records_sql,
    build_wire_records_sql,
    format_wire_time,
)
from caserelay.plans.history.sql import seconds_between

POSSIBLE_DELIVERIES_SQL = f"""
SELECT * FROM delivery_log
WHERE feed = 'data' AND case_id IS NOT NULL AND ({ACCEPTED} OR http_status IS NULL)"""

REPORT_STATES_SQL = f"""
SELECT coalesce(id, case_id) AS id, updated_at AS source_updated_at, delivered_updated_at,
       CASE WHEN r.id IS NULL THEN 'deleted'
            WHEN updated_at IS NULL OR updated_at <= {DATA_START} THEN 'out_of_scope'
            WHEN case_id IS NULL THEN 'missing'
            WHEN delivered_updated_at < updated_at THEN 'stale'
            ELSE 'current' END AS state
FROM incident_reports r
FULL JOIN (SELECT case_id, max(row_updated_at) AS delivered_updated_at FROM delivery_log
           WHERE feed = 'data' AND case_id IS NOT NULL AND {ACCEPTED} GROUP BY 1) ON case_id = r.id
"""

LOST_WIRE_RECORDS_SQL = build_wire_records_sql(f"""
    SELECT * FROM incident_reports
    WHERE id IN (SELECT id FROM ({REPORT_STATES_SQL}) WHERE state IN ('missing', 'stale'))
      AND updated_at <= (SELECT cursor_at FROM ({CURSORS_SQL}) WHERE feed = 'data')""")

PAGES_TO_REPAIR_SQL = f"""
WITH pages AS (
    SELECT page_id, max(chunk_count) AS chunk_count, max(sent_at) AS last_sent_at
    FROM delivery_log GROUP BY 1),
needed AS (SELECT *, unnest(range(1, chunk_count + 1))::INT AS chunk_no FROM pages),
tried AS (
    SELECT page_id, chunk_no, bool_or({ACCEPTED}) AS accepted, list(case_id) AS case_ids
    FROM delivery_log GROUP BY ALL)
SELECT page_id, chunk_count,
       coalesce(list(chunk_no ORDER BY chunk_no) FILTER (NOT accepted), []) AS failed_chunks,
       coalesce(list(chunk_no ORDER BY chunk_no) FILTER (accepted IS NULL), []) AS unsent_chunks,
       list_sort(list_distinct(flatten(list(case_ids)))) AS case_ids, last_sent_at
FROM needed LEFT JOIN tried USING (page_id, chunk_no)
WHERE accepted IS NOT TRUE GROUP BY page_id, chunk_count, last_sent_at"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT case_id, row_updated_at, count(http_status) AS accepted,
       count(*) - count(http_status) AS timed_out,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT DISTINCT case_id, row_updated_at, page_id, chunk_no, sent_at, http_status
      FROM ({POSSIBLE_DELIVERIES_SQL}))
GROUP BY ALL HAVING count(*) >= 2"""

DELIVERY_GAPS_SQL = f"""
WITH gaps AS (
    SELECT feed, lag(sent_at) OVER (PARTITION BY feed ORDER BY sent_at) AS silent_from,
           sent_at AS silent_until
    FROM (SELECT DISTINCT feed, sent_at FROM delivery_log WHERE {ACCEPTED})
    QUALIFY silent_until > silent_from + INTERVAL 24 HOURS)
SELECT *, (SELECT count(DISTINCT (page_id, chunk_no, sent_at)) FROM delivery_log d
           WHERE d.feed = g.feed AND sent_at > silent_from AND sent_at < silent_until)
          AS failed_requests
FROM gaps g"""

BACKLOG_BY_TABLE_SQL = f"""
SELECT feed, table_name, cursor_at, count(id) AS source_rows,
       count(id) FILTER (updated_at > cursor_at) AS backlog_rows,
       count(id) FILTER (updated_at IS NULL) AS unstamped_rows,
       min(updated_at) FILTER (updated_at > cursor_at) AS oldest_waiting,
       max(updated_at) FILTER (updated_at > cursor_at) AS newest_waiting,
       (SELECT max(sent_at) FROM delivery_log d
        WHERE d.feed = c.feed AND d.table_name = c.table_name AND {ACCEPTED}) AS last_accepted_at
FROM ({CURSORS_SQL}) c
LEFT JOIN (SELECT table_name, id, updated_at FROM ({METADATA_ROWS_SQL})
           UNION ALL SELECT 'incident_reports', id, updated_at FROM incident_reports)
    USING (table_name)
GROUP BY feed, table_name, cursor_at"""

LATE_VERSIONS_SQL = f"""
WITH seen AS (
    SELECT id, updated_at, landed_at,
           max(updated_at) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING
                                 AND INTERVAL 1 MICROSECOND PRECEDING) AS cursor_at
    FROM report_changes WHERE updated_at IS NOT NULL)
SELECT id, updated_at, landed_at AS first_landed_at, cursor_at,
       {seconds_between("updated_at", "cursor_at")} AS behind_seconds
FROM seen
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY landed_at) = 1
    AND updated_at <= cursor_at"""

RECOVERY_BY_LOOKBACK_SQL = f"""
WITH late AS MATERIALIZED ({LATE_VERSIONS_SQL})
SELECT *, (SELECT count(*) FROM late) - caught AS missed,
       caught / nullif((SELECT count(*) FROM late), 0) AS caught_share
FROM (SELECT overlap_hours,
             (SELECT count(*) FROM late WHERE updated_at > cursor_at - to_hours(overlap_hours))
                 AS caught
      FROM unnest([1, 6, 24, 168, 720, 2160, 8760]) options(overlap_hours))"""

PAGE_LIMIT_LOSSES_SQL = f"""
WITH RECURSIVE backlog AS MATERIALIZED (
    SELECT updated_at, row_number() OVER (ORDER BY updated_at) AS place,
           count(*) OVER (ORDER BY updated_at) AS through,
           count(DISTINCT id) OVER (PARTITION BY updated_at) AS reports
    FROM ({CHANGED_RECORDS_SQL})),
pages AS (
    SELECT 0 AS page_no, {DATA_START} AS cursor_to, 0::BIGINT AS sent, 0::BIGINT AS lost,
           0::BIGINT AS reports, 0::BIGINT AS through
    UNION ALL
    SELECT p.page_no + 1, b.updated_at, b.place - p.through, b.through - b.place, b.reports,
           b.through
    FROM pages p JOIN backlog b ON b.place = least(p.through + 5000, (SELECT count(*) FROM backlog))
    WHERE b.place > p.through)
SELECT page_no, cursor_to, sent, lost, if(lost > 0, reports, 0) AS reports_to_resend
FROM pages WHERE page_no > 0"""

_EDITED_REPORTS = f"""
SELECT r.*, max(d.updated_at) AS edited_at
FROM incident_reports r JOIN survivor_details d ON d.case_id = r.id
WHERE d.updated_at > {DATA_START} AND (r.updated_at IS NULL OR r.updated_at < d.updated_at)
GROUP BY ALL"""

MISSED_UPDATE_RECORDS_SQL = f"""
SELECT * EXCLUDE (edited_at), edited_at FROM ({build_records_sql(_EDITED_REPORTS)})"""

METADATA_AT_RISK_SQL = f"""
WITH cursors AS MATERIALIZED (SELECT * FROM ({CURSORS_SQL}) WHERE feed = 'meta')
SELECT m.table_name, m.id, m.updated_at, cursor_at,
       CASE WHEN s.id IS NOT NULL AND p.id IS NULL THEN 'no_parent'
            WHEN s.id IS NOT NULL AND (p.updated_at > cursor_at) IS NOT TRUE THEN 'parent_unchanged'
            WHEN m.updated_at <= (SELECT max(cursor_at) FROM cursors) THEN 'behind_shared_cursor'
       END AS reason
FROM ({METADATA_ROWS_SQL}) m
JOIN cursors c ON c.table_name = if(m.table_name = 'sub_counties', 'counties', m.table_name)
LEFT JOIN sub_counties s ON m.table_name = 'sub_counties' AND s.id = m.id
LEFT JOIN counties p ON p.id = s.county_id
WHERE m.updated_at > cursor_at AND reason IS NOT NULL"""

_COORDINATE_AND_TIMESTAMP_FIELDS = f"""
'latitude', latitude, 'longitude', longitude,
'created_at', {format_wire_time("created_at")}, 'updated_at', {format_wire_time("updated_at")}"""

RESENT_METADATA_SQL = f"""
WITH at_risk AS MATERIALIZED (SELECT table_name, id, reason FROM ({METADATA_AT_RISK_SQL})),
children AS MATERIALIZED (
    SELECT *, json_object('id', id, 'name', subcounty, 'county_id', county_id,
                          {_COORDINATE_AND_TIMESTAMP_FIELDS}) AS record
    FROM sub_counties JOIN at_risk USING (id) WHERE table_name = 'sub_counties'),
carried AS (
    SELECT county_id AS id, list(id ORDER BY updated_at, id) AS ids,
           list(record ORDER BY updated_at, id) AS records
    FROM children GROUP BY county_id)
SELECT table_name, id, 'resent' AS outcome, label, updated_at, subcounty_ids, record
FROM ({BACKLOG_BUNDLE_SQL}) JOIN at_risk USING (table_name, id) WHERE table_name <> 'counties'
UNION ALL
SELECT table_name, id, if(reason = 'no_parent', 'set_aside', 'resent'), subcounty,
       {format_wire_time("updated_at")}, NULL, if(reason = 'no_parent', NULL, record::VARCHAR)
FROM children
UNION ALL
SELECT 'counties', id, if(reason IS NULL, 'carrier', 'resent'), name, {format_wire_time("updated_at")},
       coalesce(ids, []),
       json_object('id', id, 'name', name, {_COORDINATE_AND_TIMESTAMP_FIELDS},
                   'subcounties', coalesce(records, []))::VARCHAR
FROM counties LEFT JOIN carried USING (id)
LEFT JOIN (FROM at_risk WHERE table_name = 'counties') USING (id)
WHERE reason IS NOT NULL OR ids IS NOT NULL"""
