"""DuckDB reference queries for the receiver jobs."""

from __future__ import annotations

from pyspark.sql.types import DataType

from caserelay.bundle import LABEL_FIELDS
from caserelay.plans.feeds.sql import (
    REPORT_COLUMNS_SQL,
    SURVIVOR_COLUMNS_SQL,
    format_list,
)
from caserelay.schema import (
    BIGINT,
    BOOLEAN,
    CODED_COLUMNS,
    DATE,
    INT,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TIMESTAMP,
    SURVIVOR_COLUMNS,
    STRING,
)

_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"


def build_typed_field_sql(json_expr: str, field_name: str, dtype: DataType) -> str:
    """Build SQL that extracts a JSON field as ``dtype``, or null on a JSON type mismatch."""
    value = f"({json_expr} -> '$.{field_name}')"
    text = f"({json_expr} ->> '$.{field_name}')"
    if dtype in (TIMESTAMP, DATE):
        pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"
        parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gZ')"
        cast = "::DATE" if dtype == DATE else ""
        return f"if(regexp_full_match({text}, '{pattern}'), {parsed}, NULL){cast}"
    if dtype in (BIGINT, INT):
        number = f"TRY_CAST({text} AS {dtype.simpleString()})"
        return f"if(json_type({value}) IN {_JSON_INTEGER_TYPES}, {number}, NULL)"
    if dtype == BOOLEAN:
        return f"if(json_type({value}) = 'BOOLEAN', {text} = 'true', NULL)"
    if dtype == STRING:
        return f"if(json_type({value}) = 'VARCHAR', {text}, NULL)"
    numbers = f"""[if(json_type(e) IN {_JSON_INTEGER_TYPES}, TRY_CAST(e::VARCHAR AS BIGINT), NULL)
                   FOR e IN json_extract({value}, '$[*]')]"""
    is_integer_array = (
        f"json_type({value}) = 'ARRAY' AND len({numbers}) = list_count({numbers})"
    )
    return f"if({is_integer_array}, {numbers}, NULL)"


def _build_version_key_sql(json_expr: str) -> str:
    return f"""{build_typed_field_sql(json_expr, "id", BIGINT)} AS id,
               {build_typed_field_sql(json_expr, "updated_at", TIMESTAMP)} AS updated_at"""


PARSED_ENVELOPES_CTE = f"""
WITH parsed AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM posted_envelopes),
judged AS MATERIALIZED (
    SELECT envelope_id, received_at, feed, {build_typed_field_sql("document", "name", STRING)} AS source,
           document -> '$.data' AS data,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(source, '') = '' THEN 'bad_name'
                WHEN feed = 'data' AND json_type(data) = 'ARRAY' THEN 'ok'
                WHEN feed = 'meta' AND json_type(data) = 'OBJECT' THEN 'ok'
                ELSE 'bad_data' END AS verdict
    FROM parsed),
arrays AS (
    SELECT envelope_id, NULL AS table_name, data AS elements
    FROM judged WHERE verdict = 'ok' AND feed = 'data'
    UNION ALL
    SELECT envelope_id, unnest(json_keys(data)), unnest(json_extract(data, '$.*'))
    FROM judged WHERE verdict = 'ok' AND feed = 'meta'),
items AS MATERIALIZED (
    SELECT *, {_build_version_key_sql("item")}, id IS NOT NULL AND updated_at IS NOT NULL AS is_usable
    FROM (SELECT envelope_id, table_name, unnest(json_extract(elements, '$[*]')) AS item,
                 unnest(range(1, json_array_length(elements)::BIGINT + 1))::INT AS item_no
          FROM arrays)
    JOIN (SELECT envelope_id, received_at, feed, source FROM judged) USING (envelope_id))"""

ENVELOPE_VALIDATION_SQL = f"""{PARSED_ENVELOPES_CTE}
SELECT envelope_id, verdict, if(verdict = 'ok', j.source, NULL) AS source,
       if(verdict = 'ok', count(*) FILTER (is_usable), NULL) AS usable,
       if(verdict = 'ok', count(*) FILTER (NOT is_usable), NULL) AS unusable
FROM judged j LEFT JOIN items USING (envelope_id) GROUP BY envelope_id, verdict, j.source"""

TYPED_RECORDS_SQL = f"""{PARSED_ENVELOPES_CTE}
SELECT envelope_id, item_no, source,
       {", ".join(f"{build_typed_field_sql('item', name, dtype)} AS {name}" for name, dtype in RECORD_TYPES.items())}
FROM items WHERE feed = 'data' AND is_usable"""

RECEIVED_REPORTS_SQL = f"""
SELECT source, id, updated_at, envelope_id, count(*) AS records,
       [n FOR n IN list_sort(list(nature_of_violence_id)) IF n IS NOT NULL] AS nature_ids
FROM ({TYPED_RECORDS_SQL}) GROUP BY source, id, updated_at, envelope_id
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY updated_at DESC, envelope_id DESC) = 1
"""

ERASED_AND_STORED_SQL = f"""
WITH versions AS MATERIALIZED (
    SELECT source, id, updated_at, envelope_id, received_at, count(*) AS records
    FROM ({TYPED_RECORDS_SQL}) JOIN posted_envelopes USING (envelope_id) GROUP BY ALL),
barred AS (
    SELECT source, case_id AS id, min(received_at) AS erased_at
    FROM erasure_notices WHERE case_id IS NOT NULL AND source <> '' GROUP BY ALL)
SELECT *, NULL::TIMESTAMP AS erased_at, 0::BIGINT AS records_removed
FROM ({RECEIVED_REPORTS_SQL}) ANTI JOIN barred USING (source, id)
UNION ALL
SELECT source, id, NULL, NULL, 0, [], erased_at,
       coalesce((SELECT records FROM versions v
                 WHERE v.source = b.source AND v.id = b.id
                   AND (received_at < '2023-01-01' OR erased_at >= '2024-01-01')
                 ORDER BY updated_at DESC, envelope_id DESC LIMIT 1), 0)
FROM barred b"""

NOTICE_OUTCOMES_SQL = f"""
WITH ranked AS (
    SELECT notice_id, source, case_id AS id,
           rank() OVER (PARTITION BY source, case_id ORDER BY received_at, notice_id) AS place
    FROM erasure_notices)
SELECT notice_id, source, id AS case_id,
       CASE WHEN (id IS NOT NULL AND source <> '') IS NOT TRUE THEN 'unusable'
            WHEN place > 1 THEN 'repeated' WHEN records > 0 THEN 'erased' ELSE 'barred' END outcome,
       CASE WHEN outcome = 'erased' THEN records ELSE 0 END AS records_removed
FROM ranked LEFT JOIN ({RECEIVED_REPORTS_SQL}) USING (source, id)"""

_CODES_OR_NULL = "coalesce(list(DISTINCT {0}) FILTER ({0} <> 0), [NULL]) AS {0}s"

CROSS_SITE_COUNTS_SQL = f"""
WITH reports AS MATERIALIZED (
    SELECT source, id, date_trunc('month', min(incident_date))::DATE AS incident_month,
           {format_list(("county_id", "nature_of_violence_id"), _CODES_OR_NULL)}
    FROM ({TYPED_RECORDS_SQL})
    SEMI JOIN ({RECEIVED_REPORTS_SQL}) USING (source, id, updated_at, envelope_id)
    GROUP BY source, id HAVING incident_month IS NOT NULL),
counts AS MATERIALIZED (
    SELECT 'site' AS level, source, incident_month, county_id, nature_of_violence_id,
           count(*) AS reports
    FROM reports, unnest(county_ids) c(county_id),
         unnest(nature_of_violence_ids) n(nature_of_violence_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'all_sites', NULL, incident_month, NULL, NULL, count(*) FROM reports GROUP BY ALL)
SELECT c.*, coalesce(y.reports, 0) AS reports_year_before
FROM counts c LEFT JOIN counts y
  ON y.incident_month = c.incident_month - INTERVAL 1 YEAR
 AND y.source IS NOT DISTINCT FROM c.source AND y.county_id IS NOT DISTINCT FROM c.county_id
 AND y.nature_of_violence_id IS NOT DISTINCT FROM c.nature_of_violence_id"""

_DISTINCT_CODES = (
    "[c FOR c IN list_sort(list_distinct(flatten(list({0})))) IF c <> 0] AS {0}"
)

RECEIVED_CASES_SQL = f"""
WITH newest AS MATERIALIZED (
    SELECT * FROM ({TYPED_RECORDS_SQL})
    QUALIFY rank() OVER (PARTITION BY source, id ORDER BY updated_at DESC, envelope_id DESC) = 1)
SELECT * FROM (SELECT DISTINCT ON (source, id) source, {REPORT_COLUMNS_SQL} FROM newest ORDER BY item_no)
JOIN (SELECT source, id, {format_list(("nature_of_violences", "survivor_statuses"), _DISTINCT_CODES)},
             coalesce((SELECT list(struct_pack({SURVIVOR_COLUMNS_SQL})
                                   ORDER BY {format_list(SURVIVOR_COLUMNS, "{} NULLS FIRST")})
                       FROM (SELECT DISTINCT source, id, {SURVIVOR_COLUMNS_SQL} FROM newest) s
                       WHERE s.source = n.source AND s.id = n.id
                         AND coalesce({format_list(SURVIVOR_COLUMNS, "{}::VARCHAR")}) IS NOT NULL),
                      []) AS survivors
      FROM newest n GROUP BY source, id) USING (source, id)"""

_LATEST_FIRST = "updated_at DESC, envelope_id DESC, item_no DESC"

RECEIVED_LOOKUPS_SQL = f"""{PARSED_ENVELOPES_CTE}
SELECT source, table_name, id, updated_at, envelope_id,
       coalesce({", ".join(build_typed_field_sql("item", name, STRING) for name in LABEL_FIELDS)}) AS label,
       item::VARCHAR AS record
FROM items WHERE table_name <> 'counties' AND is_usable
QUALIFY row_number() OVER (PARTITION BY source, table_name, id ORDER BY {_LATEST_FIRST}) = 1"""

RECEIVED_GEOGRAPHY_SQL = f"""{PARSED_ENVELOPES_CTE},
posted AS (SELECT * FROM items WHERE table_name = 'counties' AND is_usable),
children AS (
    SELECT source, county, {_build_version_key_sql("child")}, {build_typed_field_sql("child", "name", STRING)} AS name
    FROM (SELECT source, id AS county, envelope_id, item_no,
                 unnest(json_extract(item, '$.subcounties[*]')) AS child,
                 generate_subscripts(json_extract(item, '$.subcounties[*]'), 1) AS child_no
          FROM posted)
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY {_LATEST_FIRST}, child_no DESC) = 1)
SELECT source, id, {build_typed_field_sql("item", "name", STRING)} AS name, updated_at,
       coalesce((SELECT list(struct_pack(c.id, c.name, c.updated_at) ORDER BY c.id) FROM children c
                 WHERE c.source = p.source AND c.county = p.id), []) AS subcounties
FROM posted p QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY {_LATEST_FIRST}) = 1"""

_EXPECTED_FIELDS = f"""[{format_list(RECORD_COLUMNS, "'{}'")}]"""

FIELD_TYPES_SQL = f"""{PARSED_ENVELOPES_CTE},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(item) || {_EXPECTED_FIELDS})) AS field_name
    FROM items WHERE feed = 'data' AND json_type(item) = 'OBJECT')
SELECT source, field_name,
       CASE coalesce(json_type(item, '$."' || field_name || '"'), 'MISSING')
            WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE 'number' END AS json_type,
       count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen,
       list_contains({_EXPECTED_FIELDS}, field_name) AS expected
FROM fields GROUP BY ALL"""

_DIMENSIONS = {
    **CODED_COLUMNS,
    "county_id": "counties",
    "sub_county_id": "sub_counties",
}


def _build_members_sql(envelope_filter: str) -> str:
    """Build SQL for the known and referenced dimension members in the filtered envelopes."""
    return f"""
    WITH posted_envelopes AS (FROM everything WHERE {envelope_filter}),
    newest AS MATERIALIZED (
        FROM ({TYPED_RECORDS_SQL}) QUALIFY 1 = rank() OVER (
            PARTITION BY source, id ORDER BY updated_at DESC, envelope_id DESC)),
    links AS (
        SELECT source, id, 'survivor_statuses' AS dimension, unnest(survivor_statuses) AS code
        FROM newest
        UNION ALL
        SELECT source, id, unnest({list(_DIMENSIONS.values())}), unnest([{format_list(_DIMENSIONS)}])
        FROM newest),
    geography AS MATERIALIZED ({RECEIVED_GEOGRAPHY_SQL}),
    known AS (
        SELECT source, table_name AS dimension, id AS code, label FROM ({RECEIVED_LOOKUPS_SQL})
        WHERE table_name IN {tuple(CODED_COLUMNS.values())}
        UNION ALL SELECT source, 'counties', id, name FROM geography
        UNION ALL SELECT source, 'sub_counties', s.id, s.name
                  FROM geography, unnest(subcounties) nested(s))
    FROM (SELECT *, true AS is_known FROM known)
    FULL JOIN (SELECT source, dimension, code, count(DISTINCT id) AS reports
               FROM links WHERE code <> 0 GROUP BY ALL) USING (source, dimension, code)"""


MART_MEMBERS_SQL = f"""
WITH everything AS (FROM posted_envelopes),
load_1 AS MATERIALIZED ({_build_members_sql("received_at < '2023-01-01'")}),
load_2 AS MATERIALIZED ({_build_members_sql("true")})
SELECT source, dimension, code, b.label, if(a.source IS NULL, 2, 1) AS first_load,
       CASE WHEN b.is_known IS NULL THEN 'placeholder'
            WHEN first_load = 1 AND a.is_known IS NULL THEN 'filled' ELSE 'known' END AS state,
       coalesce(b.reports, 0) AS reports
FROM load_1 a FULL JOIN load_2 b USING (source, dimension, code)"""

SCRUBBED_COUNTS_SQL = f"""{PARSED_ENVELOPES_CTE},
marked AS (
    SELECT envelope_id, feed = 'data' AND EXISTS (
        FROM erasure_notices n
        WHERE n.source = items.source
          AND case_id::VARCHAR = coalesce(id::VARCHAR, {build_typed_field_sql("item", "id", STRING)})) AS barred
    FROM items)
SELECT envelope_id, received_at, feed, verdict, if(verdict = 'ok', source, NULL) AS source,
       if(verdict = 'ok', count(*) FILTER (barred), NULL) AS removed,
       if(verdict = 'ok', count(*) FILTER (NOT barred), NULL) AS kept
FROM judged LEFT JOIN marked USING (envelope_id)
GROUP BY envelope_id, received_at, feed, verdict, judged.source"""
