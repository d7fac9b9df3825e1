"""Reference implementations of the data quality checks in DuckDB SQL."""

from __future__ import annotations

from caserelay.plans.feeds.sql import format_list
from caserelay.plans.quality.integrity import FOREIGN_KEYS
from caserelay.schema import FLAGS, TABLE_SCHEMAS

REPORT_VALIDATION_SQL = f"""
SELECT id, problems = [] AS is_valid, problems FROM (
    SELECT id, [problem FOR problem IN found IF problem IS NOT NULL] AS problems FROM (
        SELECT id, [
            if(updated_at IS NULL, 'no_stamp', NULL),
            if(updated_at < created_at, 'stamp_order', NULL),
            if(incident_date <= DATE '1970-01-01' OR incident_date > created_at::DATE,
               'incident_date', NULL),
            if({" OR ".join(f"{flag} NOT IN ('yes', 'no')" for flag in FLAGS)}, 'flag_text', NULL),
            if(NOT EXISTS (FROM survivor_details WHERE case_id = r.id), 'no_details', NULL),
            if(EXISTS (FROM survivor_details
                       WHERE case_id = r.id AND age_estimate NOT BETWEEN 0 AND 120), 'age', NULL),
            if(EXISTS (FROM survivor_details d JOIN sub_counties s ON s.id = d.sub_county_id
                       WHERE case_id = r.id AND s.county_id <> d.county_id), 'county', NULL)
        ] AS found
        FROM incident_reports r))"""


def _build_target_ids_sql(target: str) -> str:
    if target in TABLE_SCHEMAS:
        return f"SELECT id FROM {target}"
    return f"SELECT id FROM lookup_entries WHERE table_name = '{target}'"


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER (value IS NULL) AS nulls, count(id) AS matched,
           count(*) FILTER (id IS NULL AND value = 0) AS zeros,
           count(*) FILTER (id IS NULL AND value <> 0) AS orphans,
           count(DISTINCT value) FILTER (id IS NULL AND value <> 0) AS orphan_ids
    FROM (SELECT {column} AS value FROM {table}) LEFT JOIN ({_build_target_ids_sql(target)}) ON id = value"""
    for table, column, target in FOREIGN_KEYS
)

FLAG_VALUES_SQL = f"""
SELECT flag_name, raw_value, count(*) AS reports, raw_value IS NOT DISTINCT FROM 'yes' AS exported,
       CASE lower(trim(raw_value, ' ')) WHEN 'yes' THEN 'yes' WHEN 'no' THEN 'no'
            ELSE 'unknown' END AS meaning,
       NOT exported AND meaning <> 'no' AS distorted
FROM (SELECT unnest([{format_list(FLAGS, "'{}'")}]) AS flag_name, unnest([{format_list(FLAGS)}]) AS raw_value
      FROM incident_reports)
GROUP BY flag_name, raw_value"""

FANOUT_REPORTS_SQL = """
SELECT id, nature_rows, status_rows, detail_rows,
       greatest(nature_rows, 1) * greatest(status_rows, 1) * greatest(detail_rows, 1)
           AS combinations,
       greatest(natures, 1) * greatest(details, 1) AS records
FROM (SELECT id,
             (SELECT count(*) FROM case_natures WHERE case_id = id) AS nature_rows,
             (SELECT count(*) FROM case_statuses WHERE case_id = id) AS status_rows,
             (SELECT count(*) FROM survivor_details WHERE case_id = id) AS detail_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM case_natures) WHERE case_id = id)
                 AS natures,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM survivor_details) WHERE case_id = id)
                 AS details
      FROM incident_reports)
WHERE combinations > 1"""
