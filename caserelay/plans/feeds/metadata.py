"""Build the metadata bundle from changed geography and lookup rows, using configured columns.

Tables are passed by name. Each lookup is read from its dedicated table if one exists, and
otherwise from the shared ``lookup_entries`` table, which is scanned once for all such lookups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from caserelay.bundle import (
    BUNDLE_FIELDS,
    BUNDLE_KEYS,
    COUNTY_FIELDS,
    LABEL_FIELDS,
    LOOKUP_FIELDS,
    LookupFields,
)
from caserelay.functions.quoting import name_sql, to_sql_literals
from caserelay.functions.times import timestamp_sql
from caserelay.functions.wire import to_wire_json, to_wire_values
from caserelay.operators.changes import changed_since, get_oldest_changes, union_by_name
from caserelay.operators.nesting import nest_children
from caserelay.schema import GEOGRAPHY_CAP, LOOKUP_CAP, META_START, TABLE_SCHEMAS
from caserelay.session import session_settings
from caserelay.sources.tables import FolderSource, read_tables, require_columns
from caserelay.storage.scratch import materialize

Tables = Mapping[str, DataFrame]
Cursors = Mapping[str, datetime]

START_CURSORS: Cursors = dict.fromkeys(BUNDLE_KEYS, META_START)

_GEOGRAPHY = ("counties", "sub_counties")

# Output column order for the union of all lookups.
LOOKUP_COLUMNS = (
    "table_name",
    "id",
    "fields",
    "name",
    "created_at",
    "updated_at",
    "min",
    "max",
    "sub_category_name",
    "case_category_id",
    "gbv_name",
    "center_name",
    "county_id",
    "phone_number_1",
    "phone_number_2",
    "email_address",
)


def validate_metadata(tables: Tables, fields: LookupFields = LOOKUP_FIELDS) -> None:
    """Raise ``SourceError`` if any geography column or configured lookup column is missing."""
    for name in _GEOGRAPHY:
        require_columns(name, tables.get(name), TABLE_SCHEMAS[name].names)
    _validate_lookups(tables, fields)


def _validate_lookups(tables: Tables, fields: LookupFields) -> None:
    for name, columns in fields.items():
        require_columns(name, tables.get(name, tables.get("lookup_entries")), columns)


def project_sub_counties(sub_counties: DataFrame) -> DataFrame:
    """Select the exported sub-county columns, renaming ``subcounty`` to ``name``."""
    exported_df = sub_counties.selectExpr(*TABLE_SCHEMAS["sub_counties"].names)
    return exported_df.withColumnRenamed("subcounty", "name")


def nest_geography(counties: DataFrame, sub_counties: DataFrame) -> DataFrame:
    """Nest sub-counties under their county as an array ordered by ``updated_at`` and ``id``."""
    child_df = project_sub_counties(sub_counties)
    return nest_children(
        counties.selectExpr(*TABLE_SCHEMAS["counties"].names),
        child_df,
        link={"id": "county_id"},
        name="subcounties",
        fields=child_df.columns,
        order=["updated_at", "id"],
    )


def get_changed_lookups(
    tables: Tables,
    cursors: Cursors = START_CURSORS,
    fields: LookupFields = LOOKUP_FIELDS,
) -> DataFrame:
    """Return each configured lookup's rows updated after its cursor. Supports streaming input.

    Columns that a lookup does not export are null in its rows.
    """
    _validate_lookups(tables, fields)
    return union_by_name(
        _cut(df, source_fields, cursors)
        for df, source_fields in _iter_lookup_sources(tables, fields)
    )


def _iter_lookup_sources(
    tables: Tables, fields: LookupFields
) -> Iterator[tuple[DataFrame, LookupFields]]:
    """Yield each source DataFrame, tagged with ``table_name``, and the fields of its lookups."""
    shared_lookups = {
        name: columns for name, columns in fields.items() if name not in tables
    }
    if shared_lookups:
        yield tables["lookup_entries"].filter(
            f"table_name IN ({to_sql_literals(*shared_lookups)})"
        ), shared_lookups
    for name, columns in fields.items():
        if name in tables:
            yield tables[name].withColumn("table_name", lit(name)), {name: columns}


def _cut(df: DataFrame, fields: LookupFields, cursors: Cursors) -> DataFrame:
    def build_export_expr(column: str) -> str:
        column_sql = name_sql(column)
        expr_by_table = {
            name: column_sql if column in columns else "NULL"
            for name, columns in fields.items()
        }
        return f"{_build_table_case_expr(expr_by_table)} AS {column_sql}"

    fields_expr = _build_table_case_expr(
        {name: to_sql_literals(",".join(columns)) for name, columns in fields.items()}
    )
    exported_columns = dict.fromkeys(
        column for columns in fields.values() for column in columns
    )
    # Filter on the earliest cursor first for predicate pushdown, then on each table's own cursor.
    return (
        changed_since(df, min(cursors[name] for name in fields))
        .filter(
            f"updated_at > {_build_table_case_expr({name: timestamp_sql(cursors[name]) for name in fields})}"
        )
        .selectExpr(
            "table_name",
            f"{fields_expr} AS fields",
            *map(build_export_expr, exported_columns),
        )
    )


def _build_table_case_expr(expr_by_table: Mapping[str, str]) -> str:
    """Build a SQL CASE on ``table_name``, with one branch per distinct expression."""
    tables_by_expr = defaultdict(list)
    for name, expr in expr_by_table.items():
        tables_by_expr[expr].append(name)
    *other_exprs, most_common_expr = sorted(
        tables_by_expr, key=lambda expr: len(tables_by_expr[expr])
    )
    branches = [
        f"WHEN table_name IN ({to_sql_literals(*tables_by_expr[e])}) THEN {e}"
        for e in other_exprs
    ]
    return (
        f"CASE {' '.join(branches)} ELSE {most_common_expr} END"
        if branches
        else most_common_expr
    )


def get_changed_metadata(
    tables: Tables,
    cursors: Cursors = START_CURSORS,
    fields: LookupFields = LOOKUP_FIELDS,
) -> DataFrame:
    """Return all changed bundle rows, with ``fields`` listing each row's exported columns.

    Counties and sub-counties are filtered before nesting, so a changed sub-county of an
    unchanged county is excluded. ``plans.audits.blind_spots`` detects these rows.
    """
    validate_metadata(tables, fields)
    counties, sub_counties = (
        changed_since(tables[n], cursors["counties"]) for n in _GEOGRAPHY
    )
    return union_by_name(
        [
            get_changed_lookups(tables, cursors, fields),
            build_geography_rows(counties, sub_counties),
        ]
    )


def build_geography_rows(counties: DataFrame, sub_counties: DataFrame) -> DataFrame:
    """Build bundle rows for counties and their nested sub-counties."""
    return nest_geography(counties, sub_counties).withColumns(
        {"table_name": lit("counties"), "fields": lit(",".join(COUNTY_FIELDS))}
    )


def get_changed_rows(
    tables: Tables,
    table_name: str,
    cursor: datetime = META_START,
    columns: Sequence[str] | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Return the rows of one lookup or geography table updated after ``cursor``.

    ``columns`` defaults to the table's exported columns. If ``cap`` is set, only the oldest
    ``cap`` changes are returned.
    """
    columns = (
        columns or LOOKUP_FIELDS.get(table_name) or TABLE_SCHEMAS[table_name].names
    )
    _validate_lookups(tables, {table_name: columns})
    [(source_df, _)] = _iter_lookup_sources(tables, {table_name: columns})
    changed_df = changed_since(source_df, cursor)
    return (changed_df if cap is None else get_oldest_changes(changed_df, cap)).select(
        *columns
    )


def encode_bundle(df: DataFrame, fields: LookupFields = BUNDLE_FIELDS) -> DataFrame:
    """Serialize each bundle row to a JSON ``record`` containing exactly its exported fields."""
    df, field_lists = to_wire_values(df), dict.fromkeys(fields.values())
    json_exprs = (
        when(df.fields == ",".join(columns), to_wire_json(columns))
        for columns in field_lists
    )
    record = coalesce(*json_exprs).alias("record")
    return df.select("table_name", "id", _label_column(df), "updated_at", record)


def _label_column(df: DataFrame) -> Column:
    label_fields = [field for field in LABEL_FIELDS if field in df.columns]
    return coalesce(*label_fields, lit(None).cast("string")).alias("label")


def get_capped_counties(
    counties: DataFrame, cursor: datetime, cap: int = GEOGRAPHY_CAP
) -> DataFrame:
    """Return up to ``cap`` changed counties, in no particular order."""
    return changed_since(counties, cursor).limit(cap)


def get_capped_metadata(
    tables: Tables,
    cursor: datetime = META_START,
    geography_cap: int = GEOGRAPHY_CAP,
    lookup_cap: int = LOOKUP_CAP,
) -> DataFrame:
    """Return each table's changes up to its cap, ranked oldest first. Counties are unordered."""
    lookups = get_changed_lookups(tables, dict.fromkeys(BUNDLE_KEYS, cursor))
    sub_counties = project_sub_counties(changed_since(tables["sub_counties"], cursor))
    counties = get_capped_counties(tables["counties"], cursor, geography_cap)

    def project_summary(df: DataFrame, table_name: Column) -> DataFrame:
        tagged_df = df.withColumn("table_name", table_name)
        return tagged_df.select(
            "table_name", "id", _label_column(df), "created_at", "updated_at"
        )

    def limit_per_table(df: DataFrame, cap: int) -> DataFrame:
        window = Window.partitionBy("table_name").orderBy("updated_at", "id")
        return df.withColumn("row_no", row_number().over(window)).filter(
            col("row_no") <= cap
        )

    capped_df = union_by_name(
        [
            limit_per_table(project_summary(lookups, lookups.table_name), lookup_cap),
            limit_per_table(
                project_summary(sub_counties, lit("sub_counties")), geography_cap
            ),
            project_summary(counties, lit("counties")),
        ]
    )
    # Spark only applies window group limits map-side up to this threshold. Raise it to the
    # largest cap to avoid shuffling all of a large table into a single task.
    threshold = str(max(geography_cap, lookup_cap))
    with session_settings(
        capped_df.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": threshold},
    ):
        return materialize(capped_df, "capped-metadata")


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bundle rows updated after the metadata feed's initial cursor."""
    bundle = get_changed_metadata(FolderSource(spark, data_dir).metadata_tables())
    return bundle.select(*LOOKUP_COLUMNS, "latitude", "longitude", "subcounties")


def capped_meta_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that one capped run extracts from each geography and lookup table."""
    return get_capped_metadata(FolderSource(spark, data_dir).metadata_tables())


def join_nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all counties with their nested sub-counties, without filtering for changes."""
    return nest_geography(*read_tables(spark, data_dir, "counties", "sub_counties"))
