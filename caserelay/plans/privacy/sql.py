"""DuckDB reference queries for the expected output of the privacy jobs."""

from __future__ import annotations

from caserelay.plans.audits.sql import POSSIBLE_DELIVERIES_SQL
from caserelay.plans.feeds.sql import (
    CHANGED_RECORDS_SQL,
    CHANGED_REPORTS_SQL,
    SURVIVOR_COLUMNS_SQL,
)

SHAREABLE_RECORDS_SQL = f"""
SELECT sha256('demo-secret:' || id) AS case_key,
       * EXCLUDE (id, type_of_non_gbv_related, non_intervention)
FROM ({CHANGED_RECORDS_SQL}) WHERE client_consent_share_data"""

REPORTS_TO_ERASE_SQL = f"""
SELECT case_id,
       CASE WHEN case_id NOT IN (SELECT id FROM incident_reports) THEN 'deleted'
            WHEN case_id IN (SELECT id FROM report_changes WHERE client_consent_share_data = 'yes')
                THEN 'withdrawn'
            ELSE 'no_consent' END AS reason,
       count(DISTINCT row_updated_at) AS versions,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM ({POSSIBLE_DELIVERIES_SQL})
WHERE case_id NOT IN (SELECT id FROM incident_reports WHERE client_consent_share_data = 'yes')
GROUP BY case_id"""

RARE_PROFILES_SQL = f"""
SELECT county_id, count(*) AS profiles, sum(size)::BIGINT AS entries,
       sum(if(size = 1, size, 0))::BIGINT AS unique_entries,
       sum(if(size < 5, size, 0))::BIGINT AS rare_entries, rare_entries / entries AS rare_share
FROM (SELECT county_id, count(DISTINCT id) AS size
      FROM ({CHANGED_REPORTS_SQL}) JOIN survivor_details ON case_id = id
      GROUP BY {SURVIVOR_COLUMNS_SQL}, year(incident_date))
GROUP BY county_id"""
