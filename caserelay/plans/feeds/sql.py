"""DuckDB reference queries that define the expected output of the feeds."""

from __future__ import annotations

from collections.abc import Iterable

from caserelay.bundle import BUNDLE_KEYS, LOOKUPS
from caserelay.schema import (
    CONTACT_TABLES,
    FLAGS,
    RECORD_COLUMNS,
    REPORT_COLUMNS,
    SURVIVOR_COLUMNS,
)


def format_list(names: Iterable[str], template: str = "{}") -> str:
    """Format each name with ``template`` and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def format_wire_time(column: str) -> str:
    """Build a SQL expression that converts a date or timestamp to the wire format."""
    return f"strftime({column}::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%gZ')"


REPORT_COLUMNS_SQL = format_list(REPORT_COLUMNS)
SURVIVOR_COLUMNS_SQL = format_list(SURVIVOR_COLUMNS)
BOOLEAN_FLAGS_SQL = format_list(FLAGS, "{0} IS NOT DISTINCT FROM 'yes' AS {0}")
DATA_START = "TIMESTAMP '2021-01-01'"
META_START = "TIMESTAMP '2000-01-01'"
ACCEPTED = "coalesce(http_status BETWEEN 200 AND 299, false)"
SHARED_LOOKUP_NAMES_SQL = format_list(
    (name for name in LOOKUPS if name not in CONTACT_TABLES), "'{}'"
)

CHANGED_REPORTS_SQL = f"SELECT * FROM incident_reports WHERE updated_at > {DATA_START}"


def build_raw_records_sql(reports_sql: str) -> str:
    """Build SQL that joins reports to all three child tables and aggregates the result."""
    return f"""
    SELECT * EXCLUDE (detail_created_at, detail_updated_at) FROM (
        SELECT r.*, {format_list(SURVIVOR_COLUMNS, "d.{}")}, n.nature_of_violence_id,
               d.created_at AS detail_created_at, d.updated_at AS detail_updated_at,
               list_sort(list(n.nature_of_violence_id), 'ASC', 'NULLS FIRST')
                   AS nature_of_violences,
               list_sort(list(s.survivor_status_id), 'ASC', 'NULLS FIRST') AS survivor_statuses
        FROM ({reports_sql}) r
        LEFT JOIN case_natures n ON n.case_id = r.id
        LEFT JOIN case_statuses s ON s.case_id = r.id
        LEFT JOIN survivor_details d ON d.case_id = r.id
        GROUP BY ALL)"""


def build_records_sql(reports_sql: str) -> str:
    """Build SQL that returns cleaned records for the given reports."""
    return f"""
    SELECT * REPLACE (
        {BOOLEAN_FLAGS_SQL},
        [code FOR code IN nature_of_violences IF code <> 0] AS nature_of_violences,
        [code FOR code IN survivor_statuses IF code <> 0] AS survivor_statuses)
    FROM ({build_raw_records_sql(reports_sql)})"""


def build_wire_records_sql(reports_sql: str) -> str:
    """Build SQL that returns cleaned records with dates and timestamps in the wire format."""
    timestamp_exprs = ", ".join(
        f"{format_wire_time(column)} AS {column}"
        for column in ("incident_date", "created_at", "updated_at")
    )
    return (
        f"SELECT * REPLACE ({timestamp_exprs}) FROM ({build_records_sql(reports_sql)})"
    )


CHANGED_RECORDS_SQL = build_records_sql(CHANGED_REPORTS_SQL)
CHANGED_WIRE_RECORDS_SQL = build_wire_records_sql(CHANGED_REPORTS_SQL)

OLDEST_RECORDS_SQL = f"""
SELECT * FROM ({CHANGED_RECORDS_SQL})
ORDER BY updated_at, id, nature_of_violence_id NULLS FIRST,
         {format_list(SURVIVOR_COLUMNS, "{} NULLS FIRST")},
         len(nature_of_violences), len(survivor_statuses)
LIMIT 5000"""

JSON_LINES_SQL = f"""
SELECT id, json_object({format_list(RECORD_COLUMNS, "'{0}', {0}")})::VARCHAR AS record
FROM ({CHANGED_WIRE_RECORDS_SQL})"""

CASE_DOCUMENTS_SQL = f"""
SELECT r.* REPLACE ({BOOLEAN_FLAGS_SQL}),
       coalesce(n.codes, []) AS nature_of_violences,
       coalesce(s.codes, []) AS survivor_statuses,
       coalesce(d.survivors, []) AS survivors
FROM ({CHANGED_REPORTS_SQL}) r
LEFT JOIN (SELECT case_id, list_sort(list(DISTINCT nature_of_violence_id)) AS codes
           FROM case_natures WHERE nature_of_violence_id <> 0 GROUP BY 1) n ON n.case_id = r.id
LEFT JOIN (SELECT case_id, list_sort(list(DISTINCT survivor_status_id)) AS codes
           FROM case_statuses WHERE survivor_status_id <> 0 GROUP BY 1) s ON s.case_id = r.id
LEFT JOIN (SELECT case_id,
                  list(struct_pack({SURVIVOR_COLUMNS_SQL})
                       ORDER BY {format_list(SURVIVOR_COLUMNS, "{} NULLS FIRST")}) AS survivors
           FROM (SELECT DISTINCT case_id, {SURVIVOR_COLUMNS_SQL} FROM survivor_details)
           GROUP BY 1) d ON d.case_id = r.id"""

RAW_CODE_ARRAYS_SQL = """
SELECT id, nature_ids, status_ids
FROM (SELECT id, list(nature_of_violence_id ORDER BY nature_of_violence_id NULLS FIRST) nature_ids
      FROM incident_reports LEFT JOIN case_natures ON case_id = id GROUP BY id)
JOIN (SELECT id, list(s.survivor_status_id ORDER BY s.survivor_status_id NULLS FIRST) status_ids
      FROM incident_reports LEFT JOIN case_statuses s ON case_id = id GROUP BY id) USING (id)"""

MONTHLY_RECORDS_SQL = f"""
SELECT date_trunc('month', created_at)::DATE AS created_month,
       count(DISTINCT id) AS reports, count(*) AS records,
       sum(len(nature_of_violences))::BIGINT AS nature_elements,
       sum(len(survivor_statuses))::BIGINT AS status_elements,
       max(updated_at) AS newest_updated_at
FROM ({build_records_sql("FROM incident_reports")}) GROUP BY 1"""

PAGES_SQL = f"""
WITH RECURSIVE backlog AS MATERIALIZED (
    SELECT id, updated_at, row_number() OVER (ORDER BY updated_at) AS place,
           count(*) OVER (ORDER BY updated_at) AS through
    FROM ({CHANGED_RECORDS_SQL})),
pages AS (
    SELECT 0 AS page_no, NULL::TIMESTAMP AS cursor_from, {DATA_START} AS cursor_to,
           0::BIGINT AS through
    UNION ALL
    SELECT p.page_no + 1, p.cursor_to, b.updated_at, b.through
    FROM pages p JOIN backlog b ON b.place = least(p.through + 5000, (SELECT count(*) FROM backlog))
    WHERE b.place > p.through)
SELECT page_no, cursor_from, cursor_to, count(*) AS records, count(DISTINCT id) AS reports
FROM pages JOIN backlog ON updated_at > cursor_from AND updated_at <= cursor_to
GROUP BY ALL"""

CURSORS_SQL = f"""
WITH logged AS (
    SELECT *, {ACCEPTED} AS accepted, max(chunk_count) OVER (PARTITION BY page_id) AS needed
    FROM delivery_log),
complete AS (
    SELECT page_id FROM logged GROUP BY page_id, needed
    HAVING count(DISTINCT chunk_no) FILTER (accepted AND chunk_no BETWEEN 1 AND needed) >= needed),
configured AS (
    SELECT 'data' AS feed, 'incident_reports' AS table_name, {DATA_START} AS start
    UNION ALL SELECT 'meta', unnest([{format_list(BUNDLE_KEYS, "'{}'")}]), {META_START})
SELECT feed, table_name, coalesce(max(row_updated_at), start) AS cursor_at,
       max(row_updated_at) IS NULL AS is_start
FROM configured
LEFT JOIN (SELECT * FROM logged JOIN complete USING (page_id) WHERE accepted)
    USING (feed, table_name)
GROUP BY feed, table_name, start"""

_START_CURSORS = f"""
SELECT unnest([{format_list(BUNDLE_KEYS, "'{}'")}]) AS table_name, {META_START} AS cursor_at"""

_BACKLOG_REPORTS = f"""
SELECT * FROM incident_reports
WHERE updated_at > (SELECT cursor_at FROM ({CURSORS_SQL}) WHERE feed = 'data')"""

BACKLOG_RECORDS_SQL = build_records_sql(_BACKLOG_REPORTS)
BACKLOG_WIRE_RECORDS_SQL = build_wire_records_sql(_BACKLOG_REPORTS)

_SUB_COUNTY = """
struct_pack(s.id, name := s.subcounty, s.county_id, s.latitude, s.longitude,
            s.created_at, s.updated_at)"""

GEOGRAPHY_SQL = f"""
SELECT c.*, coalesce((SELECT list({_SUB_COUNTY} ORDER BY s.updated_at NULLS FIRST, s.id)
                      FROM sub_counties s WHERE s.county_id = c.id), []) AS subcounties
FROM counties c"""


def build_bundle_sql(cursors_sql: str) -> str:
    """Build SQL that returns bundle rows updated after their cursors, with JSON and labels."""
    timestamp_fields = f"""'created_at', {format_wire_time("created_at")}, 'updated_at', {format_wire_time("updated_at")}"""
    contact_fields = format_list(
        ("phone_number_1", "phone_number_2", "email_address"), "'{0}', {0}"
    )
    return f"""
    WITH cursors AS MATERIALIZED ({cursors_sql}),
    nested AS (
        SELECT c.*, coalesce((
            SELECT list({_SUB_COUNTY} ORDER BY s.updated_at, s.id) FROM sub_counties s
            WHERE s.county_id = c.id
              AND s.updated_at > (SELECT cursor_at FROM cursors WHERE table_name = 'counties')),
            []) AS subcounties
        FROM counties c),
    bundle AS (
        SELECT table_name, id, name, created_at, updated_at,
               json_object('id', id, 'name', name, {timestamp_fields}) AS record
        FROM lookup_entries
        WHERE table_name IN ({SHARED_LOOKUP_NAMES_SQL})
          AND table_name NOT IN ('age_brackets', 'case_sub_categories')
        UNION ALL BY NAME
        SELECT table_name, id, created_at, updated_at, min, max,
               json_object('id', id, {timestamp_fields}, 'min', min, 'max', max) AS record
        FROM lookup_entries WHERE table_name = 'age_brackets'
        UNION ALL BY NAME
        SELECT table_name, id, created_at, updated_at, sub_category_name, case_category_id,
               json_object('id', id, {timestamp_fields}, 'sub_category_name', sub_category_name,
                           'case_category_id', case_category_id) AS record
        FROM lookup_entries WHERE table_name = 'case_sub_categories'
        UNION ALL BY NAME
        SELECT 'gbvrc_contacts' AS table_name, *,
               json_object('id', id, {timestamp_fields}, 'gbv_name', gbv_name, {contact_fields}) AS record
        FROM gbvrc_contacts
        UNION ALL BY NAME
        SELECT 'health_centers_contacts' AS table_name, *,
               json_object('id', id, {timestamp_fields}, 'center_name', center_name,
                           'county_id', county_id, {contact_fields}) AS record
        FROM health_centers_contacts
        UNION ALL BY NAME
        SELECT 'counties' AS table_name, *,
               json_object('id', id, 'name', name, 'latitude', latitude, 'longitude', longitude,
                           {timestamp_fields}, 'subcounties',
                           [struct_update(s, created_at := {format_wire_time("s.created_at")},
                                          updated_at := {format_wire_time("s.updated_at")})
                            FOR s IN subcounties]) AS record
        FROM nested)
    SELECT bundle.*, array_to_string(json_keys(record), ',') AS fields,
           coalesce(name, sub_category_name, gbv_name, center_name) AS label
    FROM bundle JOIN cursors USING (table_name) WHERE updated_at > cursor_at"""


_LOOKUP_COLUMNS = """
name, created_at, updated_at, min, max, sub_category_name, case_category_id, gbv_name, center_name,
county_id, phone_number_1, phone_number_2, email_address"""

FULL_BUNDLE_SQL = build_bundle_sql(_START_CURSORS)

CHANGED_METADATA_SQL = f"""
SELECT table_name, id, fields, {_LOOKUP_COLUMNS}, latitude, longitude, subcounties
FROM ({FULL_BUNDLE_SQL})"""

CHANGED_LOOKUPS_SQL = f"""
SELECT table_name, id, fields, {_LOOKUP_COLUMNS}
FROM ({FULL_BUNDLE_SQL}) WHERE table_name <> 'counties'"""

ENCODED_BUNDLE_SQL = f"""
SELECT table_name, id, label, updated_at, record::VARCHAR AS record FROM ({FULL_BUNDLE_SQL})"""

DELIVERED_BUNDLE_SQL = f"SELECT table_name, record FROM ({ENCODED_BUNDLE_SQL})"

BACKLOG_BUNDLE_SQL = f"""
SELECT table_name, id, label, {format_wire_time("updated_at")} AS updated_at,
       len(json_keys(record))::INT AS field_count, [s.id FOR s IN subcounties] AS subcounty_ids,
       record::VARCHAR AS record
FROM ({build_bundle_sql(CURSORS_SQL)})"""

TWO_CYCLES_SQL = f"""
WITH delivered AS (
    SELECT 'incident_reports' AS table_name, updated_at FROM ({build_records_sql(_BACKLOG_REPORTS)})
    UNION ALL SELECT table_name, updated_at FROM ({build_bundle_sql(CURSORS_SQL)})),
first_run AS (
    SELECT feed, table_name, cursor_at AS cursor_before, count(updated_at) AS rows_delivered,
           coalesce(max(updated_at), cursor_at) AS cursor_after
    FROM ({CURSORS_SQL}) LEFT JOIN delivered USING (table_name)
    GROUP BY feed, table_name, cursor_at)
SELECT 1 AS run_no, * FROM first_run
UNION ALL SELECT 2, feed, table_name, cursor_after, 0, cursor_after FROM first_run"""

METADATA_ROWS_SQL = f"""
SELECT table_name, id,
       CASE table_name WHEN 'age_brackets' THEN NULL
                       WHEN 'case_sub_categories' THEN sub_category_name ELSE name END AS label,
       created_at, updated_at
FROM lookup_entries WHERE table_name IN ({SHARED_LOOKUP_NAMES_SQL})
UNION ALL SELECT 'gbvrc_contacts', id, gbv_name, created_at, updated_at FROM gbvrc_contacts
UNION ALL SELECT 'health_centers_contacts', id, center_name, created_at, updated_at
          FROM health_centers_contacts
UNION ALL SELECT 'counties', id, name, created_at, updated_at FROM counties
UNION ALL SELECT 'sub_counties', id, subcounty, created_at, updated_at FROM sub_counties"""

CAPPED_METADATA_SQL = f"""
SELECT * EXCLUDE (place), if(table_name = 'counties', NULL, place)::INT AS row_no
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at, id) AS place
      FROM ({METADATA_ROWS_SQL}) WHERE updated_at > {META_START})
WHERE place <= if(table_name IN ('counties', 'sub_counties'), 5000, 50000)"""

EXPORTED_CHANGES_SQL = f"SELECT {REPORT_COLUMNS_SQL} FROM report_changes"

REPORTS_WITH_DETAILS_SQL = f"""
SELECT id, {SURVIVOR_COLUMNS_SQL} FROM incident_reports LEFT JOIN survivor_details ON case_id = id"""

REPORTS_WITH_CODES_SQL = """
SELECT id, n.nature_of_violence_id, s.survivor_status_id
FROM incident_reports
LEFT JOIN case_natures n ON n.case_id = id
LEFT JOIN case_statuses s ON s.case_id = id"""

RECORD_GROUPS_SQL = f"""
SELECT id, {SURVIVOR_COLUMNS_SQL}, nature_of_violence_id, len(nature_of_violences) AS combinations
FROM ({build_raw_records_sql("SELECT id FROM incident_reports")})"""

RAW_ARRAYS_SQL = f"""
SELECT id, nature_of_violence_id, nature_of_violences, survivor_statuses
FROM ({build_raw_records_sql("SELECT id FROM incident_reports")})"""

CLEAN_ARRAYS_SQL = f"""
SELECT id, nature_of_violence_id, nature_of_violences, survivor_statuses
FROM ({build_records_sql("FROM incident_reports")})"""

EXPORTED_FLAGS_SQL = f"SELECT id, {BOOLEAN_FLAGS_SQL} FROM incident_reports"

EXPORTED_HEALTH_CENTERS_SQL = """
SELECT id, created_at, updated_at, center_name, county_id, phone_number_1, phone_number_2,
       email_address
FROM health_centers_contacts"""

CHANGED_HEALTH_CENTERS_SQL = (
    f"{EXPORTED_HEALTH_CENTERS_SQL} WHERE updated_at > {META_START}"
)
