"""DuckDB reference queries for the expected output of the history jobs."""

from __future__ import annotations

from caserelay.plans.feeds.sql import REPORT_COLUMNS_SQL, format_list, build_records_sql
from caserelay.schema import REPORT_COLUMNS

CLEAN_STATUS = "coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown')"


def seconds_between(start: str, end: str) -> str:
    """Build a SQL expression for the seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


_VERSIONS = """
SELECT * FROM report_changes WHERE updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY change_id DESC) = 1"""

_VERSION_WINDOW = "(PARTITION BY id ORDER BY updated_at)"
_STATE = f"struct_pack({format_list(name for name in REPORT_COLUMNS if name != 'updated_at')})"

DISTINCT_VERSIONS_SQL = f"""
SELECT min(change_id) AS change_id, id, updated_at, status, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(*) AS copies
FROM report_changes GROUP BY {REPORT_COLUMNS_SQL}"""

LATEST_CHANGES_SQL = f"""
SELECT change_id, {REPORT_COLUMNS_SQL} FROM report_changes
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1"""

LATEST_RECORDS_SQL = build_records_sql(LATEST_CHANGES_SQL)

SOURCE_DIFFERENCES_SQL = f"""
SELECT coalesce(s.id, c.id) AS id,
       CASE WHEN s.id IS NULL THEN 'deleted'
            WHEN c.id IS NULL THEN 'missing'
            WHEN s.updated_at > coalesce(c.updated_at, '-infinity') THEN 'stale'
            WHEN c.updated_at > coalesce(s.updated_at, '-infinity') THEN 'ahead'
            ELSE 'silent_edit' END AS kind,
       s.updated_at AS source_updated_at, c.updated_at AS copy_updated_at,
       [name FOR name IN [{format_list(REPORT_COLUMNS, "if(s.{0} IS DISTINCT FROM c.{0}, '{0}', NULL)")}]
        IF name IS NOT NULL AND s.id = c.id] AS changed_columns
FROM incident_reports s FULL JOIN ({LATEST_CHANGES_SQL}) c ON c.id = s.id
WHERE {" OR ".join(f"s.{name} IS DISTINCT FROM c.{name}" for name in REPORT_COLUMNS)}"""

REPAIRED_REPORTS_SQL = f"""
SELECT {REPORT_COLUMNS_SQL},
       CASE WHEN kind IS NULL THEN 'kept' WHEN kind = 'deleted' THEN 'deleted'
            WHEN kind = 'missing' THEN 'inserted' ELSE 'replaced' END AS action
FROM incident_reports FULL JOIN ({SOURCE_DIFFERENCES_SQL}) USING (id)"""

MISMATCHED_RANGES_SQL = f"""
SELECT first_id,
       (SELECT count(*) FROM incident_reports WHERE (id & ~31) = first_id) AS source_reports,
       (SELECT count(DISTINCT id) FROM report_changes WHERE (id & ~31) = first_id) AS copy_reports
FROM (SELECT DISTINCT id & ~31 AS first_id FROM ({SOURCE_DIFFERENCES_SQL}))"""

VALIDITY_PERIODS_SQL = f"""
SELECT id, (row_number() OVER {_VERSION_WINDOW})::INT AS version_no, change_id, status,
       client_consent_share_data, updated_at AS valid_from,
       lead(updated_at) OVER {_VERSION_WINDOW} AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM ({_VERSIONS}) QUALIFY {_STATE} IS DISTINCT FROM lag({_STATE}) OVER {_VERSION_WINDOW})
"""

FIELD_CHANGES_SQL = f"WITH versions AS MATERIALIZED ({_VERSIONS})" + " UNION ALL ".join(
    f"""
    SELECT id, updated_at AS changed_at, '{name}' AS column_name,
           (lag({name}) OVER {_VERSION_WINDOW})::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM versions QUALIFY row_number() OVER {_VERSION_WINDOW} > 1 AND old_value IS DISTINCT FROM new_value
    """ for name in REPORT_COLUMNS if name not in ("id", "created_at", "updated_at")
)

MONTHLY_CASELOAD_SQL = f"""
SELECT as_of::DATE AS as_of, status, count(*) AS reports FROM (
    SELECT as_of, {CLEAN_STATUS} AS status
    FROM generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(as_of)
    JOIN report_changes ON updated_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updated_at DESC, change_id DESC) = 1)
GROUP BY ALL"""

STATUS_TRANSITIONS_SQL = f"""
WITH cleaned AS (SELECT id, updated_at, {CLEAN_STATUS} AS status FROM ({_VERSIONS})),
stays AS (SELECT * FROM cleaned QUALIFY status IS DISTINCT FROM lag(status) OVER {_VERSION_WINDOW}),
moves AS (
    SELECT id, status AS from_status, lead(status) OVER {_VERSION_WINDOW} AS to_status,
           {seconds_between("updated_at", f"lead(updated_at) OVER {_VERSION_WINDOW}")} AS seconds
    FROM stays)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS reports,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""
