"""DuckDB reference query for the sampling job."""

from __future__ import annotations

from caserelay.plans.feeds.sql import CHANGED_REPORTS_SQL

STRATIFIED_SAMPLE_SQL = f"""
SELECT id, category_id, updated_at,
       count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM ({CHANGED_REPORTS_SQL})
WINDOW stratum AS (PARTITION BY category_id)
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY sha256('audit:' || id)) <= 50"""
