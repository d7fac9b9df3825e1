"""A single store for all lookup tables, loaded from files with evolving schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from caserelay.bundle import LOOKUP_FIELDS, LookupFields
from caserelay.operators.changes import union_by_name
from caserelay.schema import CONTACT_TABLES, build_schema
from caserelay.sources.evolving import (
    ColumnTypes,
    infer_column_types,
    merge_column_types,
)
from caserelay.sources.tables import SourceError
from caserelay.storage.files import Folder
from caserelay.storage.keyed_table import KeyedTable

_SHARED_LOOKUP_TABLE = "lookup_entries"


class LookupStore:
    """Stores the latest version of each lookup row under one schema, partitioned by table name.

    The schema is inferred from the files and evolves additively. Added columns are null in older
    rows, dropped columns are null in newer rows, and type widening is applied when old files are
    read, so a load writes only its own rows. Columns and lookups not listed in ``fields`` are
    never stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: LookupFields = LOOKUP_FIELDS
    ):
        self._spark = spark
        self._fields = fields
        self._table = KeyedTable(
            spark, path, ["table_name", "id"], partition_by=["table_name"]
        )

    def load(self, source_dir: str, generation: int) -> None:
        """Upsert a folder's ``<lookup>.parquet`` tables and its shared ``lookup_entries`` table.

        Contact directories are loaded only from standalone tables. A row replaces the stored row if
        its timestamp is later, or equal with a later ``generation``, so loads are idempotent. All
        types are validated before writing: an incompatible type raises an error and leaves the
        store unchanged.
        """
        file_names = Folder(self._spark, source_dir).names("*.parquet")
        table_names = [
            name
            for name in (_SHARED_LOOKUP_TABLE, *self._fields)
            if f"{name}.parquet" in file_names
        ]
        if not table_names:
            raise SourceError(f"{source_dir} holds no lookups")
        paths = {name: f"{source_dir}/{name}.parquet" for name in table_names}
        column_types = self.types()
        for name, path in paths.items():
            column_types = merge_column_types(
                name, column_types, self._landed_types(name, path)
            )
        updates_df = union_by_name(
            self._rows(name, path, column_types) for name, path in paths.items()
        )
        updates_df = updates_df.withColumn("generation", lit(generation))
        self._table.upsert(updates_df, ("updated_at", "generation"))

    def types(self) -> ColumnTypes:
        """Return the widest type seen for each column loaded so far."""
        if self._table.ledger.latest() is None:
            return {}
        stored_schema = self._table.read().drop("generation").schema
        return {field.name: field.dataType for field in stored_schema}

    def read(self, table_name: str | None = None) -> DataFrame:
        """Read all stored rows, or one lookup's configured columns from its partition."""
        df = self._table.read()
        if table_name is None:
            return df
        lookup_cols = (name for name in self._fields[table_name] if name in df.columns)
        return df.filter(df.table_name == table_name).select(*lookup_cols, "generation")

    def _landed_types(self, name: str, path: str) -> ColumnTypes:
        required_cols = (
            ("table_name", "id", "updated_at")
            if name == _SHARED_LOOKUP_TABLE
            else ("id", "updated_at")
        )
        field_lists = (
            self._fields.values()
            if name == _SHARED_LOOKUP_TABLE
            else [self._fields[name]]
        )
        selected_cols = dict.fromkeys(
            column for columns in (required_cols, *field_lists) for column in columns
        )
        column_types = infer_column_types(self._spark, path, name, selected_cols)
        if missing_cols := [
            column for column in required_cols if column not in column_types
        ]:
            raise SourceError(f"{name} lacks {', '.join(missing_cols)}")
        return column_types

    def _rows(self, name: str, path: str, column_types: ColumnTypes) -> DataFrame:
        """Read configured lookup rows with a non-null id, setting unexported columns to null."""
        df = self._spark.read.schema(build_schema(**column_types)).parquet(path)
        table_name_col = df.table_name if name == _SHARED_LOOKUP_TABLE else lit(name)
        allowed_tables = (
            self._fields.keys() - CONTACT_TABLES
            if name == _SHARED_LOOKUP_TABLE
            else {name}
        )

        def nullify_if_not_exported(column: str) -> Column:
            exporting_tables = [
                table for table, columns in self._fields.items() if column in columns
            ]
            return when(table_name_col.isin(exporting_tables), df[column]).alias(column)

        columns = (column for column in column_types if column != "table_name")
        valid_df = df.filter(
            table_name_col.isin(sorted(allowed_tables)) & df.id.isNotNull()
        )
        return valid_df.select(
            table_name_col.alias("table_name"), *map(nullify_if_not_exported, columns)
        )
