"""A source wrapper that converts local timestamps to UTC."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import convert_timezone, lit

from caserelay.functions.times import parse_cursor
from caserelay.operators.changes import changed_since
from caserelay.schema import TIMESTAMP
from caserelay.sources.tables import Cases, Source

_DAY = timedelta(days=1)


class LocalTimeSource(Source):
    """Another source whose stamps are clock times of a ``zone``, such as ``Africa/Nairobi``.

    A clock time that occurs twice means its earlier instant, and one that the clocks skipped is
    read with the offset from before. Rows and cursors go by the same rules, the JVM's, and neither
    the machine's nor the session's zone matters. Dates stay dates until they are sent.
    """

    def __init__(self, source: Source, zone: str) -> None:
        super().__init__(source.spark)
        self._time = source.spark._jvm.java.time
        if not self._time.ZoneId.getAvailableZoneIds().contains(zone):
            raise ValueError(f"unknown time zone: {zone!r}")
        self._rules = self._time.ZoneId.of(zone).getRules()
        self._source = source
        self._zone = zone

    def table(self, name: str) -> DataFrame:
        return self._in_utc(self._source.table(name))

    def as_stored(self, name: str) -> DataFrame:
        return self._in_utc(self._source.as_stored(name))

    def metadata_tables(self) -> dict[str, DataFrame]:
        return {
            name: self._in_utc(df)
            for name, df in self._source.metadata_tables().items()
        }

    def rows_within(self, name: str, ranges: list[tuple[int, int]]) -> DataFrame:
        return self._in_utc(self._source.rows_within(name, ranges))

    def cases(self) -> Cases:
        return self._cases_in_utc(self._source.cases())

    def changed_cases(self, cursor: datetime, until: datetime | None = None) -> Cases:
        """Scan with conservative local bounds, then filter in UTC, which cannot be pushed down."""
        local_bounds = min(self._clock_times(cursor)), until and max(
            self._clock_times(until)
        )
        cases = self._cases_in_utc(self._source.changed_cases(*local_bounds))
        return cases.with_reports(changed_since(cases.reports, cursor, until))

    def repeated_since(self, utc_time: datetime) -> datetime | None:
        transition = self._rules.nextTransition(self._instant(utc_time - _DAY))
        if transition is None or not transition.isOverlap():
            return None
        transition_at = parse_cursor(transition.getInstant().toString())
        overlap = timedelta(seconds=-transition.getDuration().getSeconds())
        return (
            transition_at - overlap
            if transition_at - overlap <= utc_time < transition_at + overlap
            else None
        )

    def _instant(self, utc_time: datetime):
        return self._time.Instant.parse(f"{utc_time.isoformat()}Z")

    def _clock_times(self, utc_time: datetime) -> list[datetime]:
        """Convert a UTC time to local times using the offsets of the previous, same and next day."""
        offsets = (
            self._rules.getOffset(self._instant(utc_time + days * _DAY))
            for days in (-1, 0, 1)
        )
        return [
            utc_time + timedelta(seconds=offset.getTotalSeconds()) for offset in offsets
        ]

    def _in_utc(self, df: DataFrame) -> DataFrame:
        timestamp_columns = [
            field.name for field in df.schema if field.dataType == TIMESTAMP
        ]
        zones = lit(self._zone), lit("UTC")
        return df.withColumns(
            {name: convert_timezone(*zones, name) for name in timestamp_columns}
        )

    def _cases_in_utc(self, cases: Cases) -> Cases:
        converted = cases.with_children(self._in_utc)
        return replace(converted, reports=self._in_utc(cases.reports), zone=self._zone)
