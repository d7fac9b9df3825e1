"""Access to source tables by name, independent of the storage backend."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caserelay.functions.collation import resolve_spark_collation
from caserelay.operators.changes import (
    changed_since,
    compute_covering_ranges,
    filter_by_key_ranges,
)
from caserelay.operators.membership import JoinKeyPrefilter
from caserelay.schema import CASE_TABLES, CONTACT_TABLES, TABLE_SCHEMAS
from caserelay.session import side_by_side


class SourceError(LookupError):
    """The source is missing a table or column that a job is configured to read."""


def require_columns(name: str, table: DataFrame | None, columns: Iterable[str]) -> None:
    """Raise ``SourceError`` if the table or any of the required columns is missing."""
    if table is None:
        raise SourceError(f"no table holds {name}")
    present = set(table.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SourceError(f"{name} lacks {', '.join(missing)}")


@dataclass(frozen=True)
class Cases:
    """Incident reports and the three child tables that reference them by ``case_id``.

    ``co_located`` means the tables are bucketed identically by report id and have no hot keys.
    Strings are compared using ``collation`` (exactly, if unset), and dates use time zone ``zone``.
    """

    reports: DataFrame
    details: DataFrame
    natures: DataFrame
    statuses: DataFrame
    co_located: bool = False
    collation: str | None = None
    zone: str = "UTC"

    @property
    def children(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The child tables: details, natures and statuses."""
        return self.details, self.natures, self.statuses

    def with_reports(self, reports: DataFrame) -> Cases:
        """Return a copy with the reports replaced and the child tables unchanged."""
        return replace(self, reports=reports)

    def with_children(self, transform: Callable[[DataFrame], DataFrame]) -> Cases:
        """Return a copy with ``transform`` applied to each child table."""
        details, natures, statuses = map(transform, self.children)
        return replace(self, details=details, natures=natures, statuses=statuses)

    def collated(self, name: str | None) -> Cases:
        """Return the cases with the named collation, if any; raise ``ValueError`` if unknown."""
        if name is None:
            return self
        return replace(
            self, collation=resolve_spark_collation(self.reports.sparkSession, name)
        )

    def narrowed(
        self,
        extent: Sequence[int] | None = None,
        sieve: JoinKeyPrefilter = JoinKeyPrefilter(),
    ) -> Cases:
        """Prefilter the child tables by report id before they are shuffled.

        Only a small fraction of reports change per run. Their id ranges are pushed down to the
        scans to skip whole files and row groups, and ``sieve`` then filters the rest by join key.
        """
        count, ranges = compute_covering_ranges(self.reports, "id", extent=extent)
        prefilter = sieve.of(self.reports.selectExpr("id AS case_id"), count)
        return self.with_children(
            lambda child: prefilter(filter_by_key_ranges(child, "case_id", ranges))
        )


class Source(ABC):
    """A set of tables, addressed by the names defined in ``caserelay.schema``."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema; raise ``SourceError`` if it does not exist."""

    @abstractmethod
    def metadata_tables(self) -> dict[str, DataFrame]:
        """Return the geography and lookup tables with their stored schemas, keyed by name."""

    def cases(self) -> Cases:
        """Return all reports and their child tables."""
        return Cases(*map(self.table, CASE_TABLES))

    def changed_cases(self, cursor: datetime, until: datetime | None = None) -> Cases:
        """Return the reports changed since ``cursor``, with a superset of their child rows."""
        cases = self.cases()
        return cases.with_reports(changed_since(cases.reports, cursor, until))

    def children_of(self, reports: DataFrame) -> Cases:
        """Pair external reports, such as landed changes, with their child rows in this source.

        The report id ranges are pushed down to the scans, so a small batch reads little data.
        """
        count, ranges = compute_covering_ranges(reports, "id")
        prefilter = JoinKeyPrefilter().of(reports.selectExpr("id AS case_id"), count)
        return Cases(
            reports,
            *(prefilter(self.rows_within(name, ranges)) for name in CASE_TABLES[1:]),
        )

    def reports_among(self, ids: DataFrame) -> DataFrame:
        """Return the reports whose ``id`` is in ``ids``, pushing id ranges down to the scan."""
        count, ranges = compute_covering_ranges(ids, "id")
        prefiltered = JoinKeyPrefilter().of(ids, count)(
            self.rows_within("incident_reports", ranges)
        )
        return prefiltered.join(ids, "id", "left_semi")

    def rows_within(self, name: str, ranges: list[tuple[int, int]]) -> DataFrame:
        """Return the rows of a case table whose report id is in any of the inclusive ranges."""
        return filter_by_key_ranges(
            self.table(name), TABLE_SCHEMAS[name].names[0], ranges
        )

    def repeated_since(self, at: datetime) -> datetime | None:
        """Return the start of the source's repeated (DST fall-back) hour around ``at``, if any."""
        return None

    def check_cases(self) -> None:
        """Raise ``SourceError`` unless the four case tables have their declared columns."""
        for name, table in self._all_as_stored(CASE_TABLES).items():
            require_columns(name, table, TABLE_SCHEMAS[name].names)

    def _all_as_stored(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        tables = side_by_side(
            self.spark, *(partial(self.as_stored, name) for name in names)
        )
        return dict(zip(names, tables))


class FolderSource(Source):
    """A source backed by a folder with one ``<name>.parquet`` file or directory per table.

    The small lookup tables are combined in ``lookup_entries`` and identified by ``table_name``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder.rstrip("/")
        self._stored_schemas: dict[str, StructType] = {}

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def as_stored(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        try:
            if name not in self._stored_schemas:
                self._stored_schemas[name] = self.spark.read.parquet(path).schema
            return self.spark.read.schema(self._stored_schemas[name]).parquet(path)
        except AnalysisException as error:
            raise SourceError(f"{self.folder} has no readable table {name}") from error

    def metadata_tables(self) -> dict[str, DataFrame]:
        return self._all_as_stored(
            ("counties", "sub_counties", "lookup_entries", *CONTACT_TABLES)
        )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from a folder."""
    return FolderSource(spark, folder).table(name)
