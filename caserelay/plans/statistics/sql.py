"""Reference DuckDB SQL queries that define the expected result of each statistic."""

from __future__ import annotations

from caserelay.schema import CODED_COLUMNS

REPORT_COUNTIES = """
SELECT DISTINCT case_id AS id, county_id FROM survivor_details WHERE county_id <> 0"""

_REPORT_NATURES = """
SELECT DISTINCT case_id AS id, nature_of_violence_id FROM case_natures
WHERE nature_of_violence_id <> 0 AND case_id IN (SELECT id FROM incident_reports)"""

_LABELS = ", ".join(
    f"{lookup}.{'sub_category_name' if column == 'sub_category_id' else 'name'} AS {column[:-3]}"
    for column, lookup in CODED_COLUMNS.items()
)
_UNRESOLVED = " + ".join(
    f"if(r.{column} <> 0 AND {lookup}.id IS NULL, 1, 0)"
    for column, lookup in CODED_COLUMNS.items()
)
_LOOKUP_JOINS = " ".join(
    f"LEFT JOIN lookup_entries {name} ON {name}.table_name = '{name}' AND {name}.id = r.{column}"
    for column, name in CODED_COLUMNS.items()
)

LABELLED_CODES_SQL = f"""
SELECT r.id, {_LABELS}, {_UNRESOLVED} AS unresolved FROM incident_reports r {_LOOKUP_JOINS}"""

MONTHLY_COUNTS_SQL = f"""
WITH counts AS (
    SELECT date_trunc('month', incident_date)::DATE AS incident_month, county_id,
           nature_of_violence_id, count(*) AS reports
    FROM incident_reports
    LEFT JOIN ({REPORT_COUNTIES}) USING (id) LEFT JOIN ({_REPORT_NATURES}) USING (id)
    WHERE incident_date IS NOT NULL GROUP BY ALL)
SELECT c.*, coalesce(b.reports, 0) AS reports_year_before
FROM counts c LEFT JOIN counts b
    ON b.incident_month = c.incident_month - INTERVAL 1 YEAR
   AND b.county_id IS NOT DISTINCT FROM c.county_id
   AND b.nature_of_violence_id IS NOT DISTINCT FROM c.nature_of_violence_id"""

WEEKLY_SURGES_SQL = f"""
WITH weeks AS (
    SELECT county_id, date_trunc('week', incident_date)::DATE AS week_start, count(*) AS reports
    FROM incident_reports JOIN ({REPORT_COUNTIES}) USING (id)
    WHERE incident_date > DATE '1970-01-01' GROUP BY ALL)
SELECT *, reports >= 5 AND reports >= 3 * baseline AS is_surge FROM (
    SELECT *, (SELECT coalesce(sum(reports), 0) / 8 FROM weeks b
               WHERE b.county_id = w.county_id
                 AND b.week_start BETWEEN w.week_start - 56 AND w.week_start - 7) AS baseline
    FROM weeks w)"""

LOCATION_COUNTS_SQL = """
SELECT level, county_id, sub_county_id, ward_id, name AS county_name, reports, survivors FROM (
    SELECT CASE grouping(county_id, sub_county_id, ward_id)
                WHEN 0 THEN 'ward' WHEN 1 THEN 'sub_county' WHEN 3 THEN 'county' ELSE 'total'
           END AS level,
           county_id, sub_county_id, ward_id,
           count(DISTINCT case_id) AS reports, count(*) AS survivors
    FROM (SELECT DISTINCT * EXCLUDE (created_at, updated_at) FROM survivor_details
          WHERE case_id IN (SELECT id FROM incident_reports))
    GROUP BY ROLLUP (county_id, sub_county_id, ward_id))
LEFT JOIN counties ON id = county_id"""

REPORTS_PER_CENTER_SQL = """
SELECT *, reports / nullif(centers, 0) AS reports_per_center FROM (
    SELECT c.id AS county_id, name AS county_name,
           (SELECT count(DISTINCT r.id) FROM incident_reports r
            JOIN survivor_details d ON d.case_id = r.id WHERE d.county_id = c.id) AS reports,
           (SELECT count(*) FROM health_centers_contacts h WHERE h.county_id = c.id) AS centers
    FROM counties c)"""

AGE_AND_GENDER_COUNTS_SQL = """
SELECT year(incident_date)::INT AS incident_year, b.id AS bracket_id,
       CASE lower(trim(gender, ' ')) WHEN 'female' THEN 'female' WHEN 'male' THEN 'male'
            ELSE 'other_or_unknown' END AS gender,
       count(DISTINCT r.id) AS reports
FROM incident_reports r JOIN survivor_details ON case_id = r.id
LEFT JOIN (FROM lookup_entries WHERE table_name = 'age_brackets') b
    ON age_estimate BETWEEN 0 AND 120 AND age_estimate >= b.min
   AND (b.max IS NULL OR age_estimate <= b.max)
GROUP BY 1, 2, 3"""


def _build_rate_sql(flag: str) -> str:
    normalized = f"lower(trim({flag}, ' '))"
    return f"count_if({normalized} = 'yes') / nullif(count_if({normalized} IN ('yes', 'no')), 0)"


OUTCOME_RATES_SQL = f"""
SELECT year(created_at)::INT AS created_year, category_id, count(*) AS reports,
       {_build_rate_sql("client_referred")} AS referred_rate,
       {_build_rate_sql("survivor_access_justice")} AS justice_rate, {_build_rate_sql("client_safe")} AS safe_rate
FROM incident_reports GROUP BY ALL"""

REPORTING_DELAYS_SQL = """
SELECT created_year, category_id, count(*) AS reports,
       list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(days))[(9 * count(*) + 9) // 10] AS p90_days, avg(days) AS mean_days
FROM (SELECT year(created_at)::INT AS created_year, category_id,
             (created_at::DATE - incident_date)::INT AS days
      FROM incident_reports WHERE incident_date > DATE '1970-01-01')
WHERE days >= 0 GROUP BY ALL"""

NATURE_LIFT_SQL = f"""
WITH natures AS (
    SELECT id, nature_of_violence_id AS nature, count(*) OVER (PARTITION BY nature) AS reports
    FROM ({_REPORT_NATURES}))
SELECT a.nature AS nature_a, b.nature AS nature_b, count(*) AS together,
       a.reports AS reports_a, b.reports AS reports_b,
       count(*) * (SELECT count(DISTINCT id) FROM natures) / (a.reports * b.reports) AS lift
FROM natures a JOIN natures b ON a.id = b.id AND a.nature < b.nature
GROUP BY a.nature, b.nature, a.reports, b.reports"""
