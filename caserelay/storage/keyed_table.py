"""A Parquet table that supports upserts by key, at a cost that scales with the batch size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, pmod, struct
from pyspark.sql.types import StructType

from caserelay.operators.changes import get_latest_per_key
from caserelay.operators.membership import JoinKeyPrefilter
from caserelay.operators.skew import broadcast_keys_if_small
from caserelay.schema import INT, build_schema
from caserelay.session import create_small_df, compute_task_count
from caserelay.storage.files import Folder
from caserelay.storage.ledger import WRITE_ID, StagedWrite, Ledger

Transform = Callable[[DataFrame], DataFrame]

LOADS_BETWEEN_COMPACTIONS = 24
ID_RANGES = "id div 100000"
MAX_RANGES = 4_096
SLOT_COLUMN = "_slot"

_RANGE_COLUMN = "key_range"
_ROWS_PER_SLOT = 500_000
_SLOT_ALLOCATION_SCHEMA = build_schema(
    **{_RANGE_COLUMN: INT}, _first_slot=INT, _slots=INT
)


class KeyedTable:
    """A merge-on-read table in which each load replaces all stored rows for the keys it contains.

    Keys are partitioned into ranges by ``ranged_by``, an integer SQL expression taken modulo
    ``MAX_RANGES``, and each write has one folder per range. A load reads only the ranges of its
    keys and writes only its own rows; readers filter out superseded rows. A range with more than
    ``compact_after`` writes is compacted independently. Each commit lists the writes for every
    range, so readers never see a partially replaced key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        ranged_by: str = ID_RANGES,
        partition_by: Sequence[str] = (),
        compact_after: int = LOADS_BETWEEN_COMPACTIONS,
    ) -> None:
        self.ledger = Ledger(spark, path)
        self.keys = list(keys)
        self._range = f"int(pmod({ranged_by}, {MAX_RANGES}))"
        self._partition_by = partition_by
        self._compact_after = compact_after
        self._own_folders: set[str] = set()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._current(self._parts(), lambda df: df)

    def stored_for(self, load: DataFrame) -> DataFrame | None:
        """Return the stored rows for the keys in ``load``, or ``None`` before the first commit.

        A small load's keys are broadcast, so other rows in its ranges are dropped at the scan.
        """
        if self.ledger.latest() is None:
            return None
        sizes = self._range_sizes(load)
        keys = (
            broadcast_keys_if_small(load, self.keys, sum(sizes.values()))
            or load.select(*self.keys).distinct()
        )
        return self._current(sizes, lambda df: df.join(keys, self.keys, "left_semi"))

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Write ``df``, replacing all stored rows with matching keys."""
        self._publish(self.ledger.begin(), df, notes)

    def upsert(
        self,
        load: DataFrame,
        version: Sequence[str],
        keep_ties: bool = False,
        expand: Transform | None = None,
        **notes: Any,
    ) -> None:
        """Upsert the latest row for each key, unless the stored version is the same or newer.

        Null versions sort lowest. With ``keep_ties``, a version can consist of several rows.
        ``expand`` transforms the selected rows before they are written.
        """
        staged = self.ledger.begin()
        stored = self.stored_for(load)
        load = get_latest_per_key(load, self.keys, version, keep_ties)
        if stored is not None:
            stored_versions = stored.groupBy(*self.keys).agg(
                F.max(struct(*version)).alias("held")
            )
            is_newer = col("held").isNull() | (struct(*version) > col("held"))
            load = (
                load.join(stored_versions, self.keys, "left")
                .filter(is_newer)
                .select(*load.columns)
            )
        self._publish(staged, expand(load) if expand else load, notes)

    def merge(self, load: DataFrame, combine: Transform, **notes: Any) -> None:
        """Union ``load`` with its keys' stored rows, apply ``combine`` and write the result."""
        staged = self.ledger.begin()
        stored = self.stored_for(load)
        self._publish(
            staged, combine(load if stored is None else load.unionByName(stored)), notes
        )

    def merge_in_slots(
        self,
        load: DataFrame,
        counts: DataFrame,
        combine: Transform,
        hash_columns: Sequence[str],
        **notes: Any,
    ) -> DataFrame:
        """Merge in a single shuffle and return the written rows. Requires a single integer key.

        ``counts`` holds each key in ``load`` with its approximate row ``count``. ``combine``
        receives the rows repartitioned by key range and must also group by ``SLOT_COLUMN``, which
        is equal for rows with the same key and ``hash_columns``. For a large load, the prefilter
        lets a few other keys through, so ``combine`` must leave already combined rows unchanged.
        """
        staged = self.ledger.begin()
        key_range = expr(self._range)
        range_stats = (
            counts.groupBy(key_range).agg(count("*"), F.sum("count")).collect()
        )
        sizes = Counter({range_id: row_count for range_id, _, row_count in range_stats})
        if staged.previous:
            prefilter = JoinKeyPrefilter().of(
                counts.select(*self.keys),
                sum(key_count for _, key_count, _ in range_stats),
            )
            stored = self._current(
                [f"{_RANGE_COLUMN}={range_id}" for range_id in sizes], prefilter
            )
            sizes.update(dict(stored.groupBy(key_range).count().collect()))
            load = load.unionByName(stored)
        combined = combine(self._in_slots(load, sizes, hash_columns)).drop(SLOT_COLUMN)
        self._publish(staged, combined, notes, dealt=True)
        return staged.read().drop(_RANGE_COLUMN)

    def remove(self, keys: DataFrame) -> None:
        """Delete the given keys by rewriting the ranges that contain them."""
        stored = self.stored_for(keys)
        if stored is not None:
            keys_to_delete = keys.select(*self.keys).distinct()
            self._rewrite(
                self._range_sizes(stored),
                lambda df: df.join(keys_to_delete, self.keys, "left_anti"),
            )

    def obsolete_folders(self) -> list[str]:
        """List superseded or abandoned folders for a retention job to clean up."""
        in_use = {
            self._folder(write_id, partition)
            for partition, write_ids in self._parts().items()
            for write_id in write_ids
        }
        existing = (
            self._folder(write_id, partition)
            for write_id in self.ledger.past_writes()
            for partition in self._parts_of(write_id)
        )
        return sorted(set(existing) - in_use)

    def delete_own_obsolete_folders(self) -> list[str]:
        """Delete the obsolete folders written by this instance and return the remaining ones."""
        obsolete = self.obsolete_folders()
        for folder in self._own_folders.intersection(obsolete):
            Folder(self.ledger.spark, folder).delete()
        return [folder for folder in obsolete if folder not in self._own_folders]

    def _parts(self) -> dict[str, list[str]]:
        latest = self.ledger.latest()
        return latest.parts if latest else {}

    def _parts_of(self, write_id: str) -> list[str]:
        return Folder(self.ledger.spark, self.ledger.folder(write_id)).names(
            f"{{{_RANGE_COLUMN}=*,_temporary}}"
        )

    def _folder(self, write_id: str, partition: str) -> str:
        return f"{self.ledger.folder(write_id)}/{partition}"

    def _range_sizes(self, df: DataFrame) -> dict[str, int]:
        sizes = df.groupBy(expr(self._range)).count().collect()
        return {f"{_RANGE_COLUMN}={range_id}": size for range_id, size in sizes}

    def _in_slots(
        self, df: DataFrame, sizes: Counter[int], hash_columns: Sequence[str]
    ) -> DataFrame:
        """Repartition with tasks allocated by range size, so each task writes to few folders."""
        spark = self.ledger.spark
        total_rows = sizes.total()
        task_count = compute_task_count(spark, total_rows, _ROWS_PER_SLOT)
        slot_counts = [ceil(task_count * size / total_rows) for size in sizes.values()]
        allocation = create_small_df(
            spark,
            zip(sizes, accumulate(slot_counts, initial=0), slot_counts),
            _SLOT_ALLOCATION_SCHEMA,
        )
        slot = (
            col("_first_slot") + pmod(F.hash(*self.keys, *hash_columns), "_slots")
        ) % task_count
        joined = df.withColumn(_RANGE_COLUMN, expr(self._range)).join(
            broadcast(allocation), _RANGE_COLUMN
        )
        return joined.select(*df.columns, slot.alias(SLOT_COLUMN)).repartitionById(
            task_count, SLOT_COLUMN
        )

    def _current(self, partitions: Collection[str], row_filter: Transform) -> DataFrame:
        """Read the partitions' current rows, filtering first to reduce the anti-join's shuffle."""
        latest = self.ledger.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published to {self.ledger.path}")
        schema = StructType.fromJson(latest.schema)
        partition_paths = [
            [
                self._folder(write_id, partition)
                for write_id in latest.parts.get(partition, ())
            ]
            for partition in partitions
        ]
        df = row_filter(
            self.ledger.read_folders(
                [path for paths in partition_paths for path in paths], schema
            )
        )
        if update_paths := [path for paths in partition_paths for path in paths[1:]]:
            updates = row_filter(
                self.ledger.read_folders(update_paths, schema)
            ).groupBy(*self.keys)
            updates = updates.agg(F.max(WRITE_ID).alias("replaced_by"))
            key_conditions = [df[key] == updates[key] for key in self.keys]
            df = df.join(
                updates,
                [*key_conditions, df[WRITE_ID] < updates.replaced_by],
                "left_anti",
            )
        return df.select(*(name for name in schema.names if name != _RANGE_COLUMN))

    def _publish(
        self,
        staged: StagedWrite,
        df: DataFrame,
        notes: dict[str, Any],
        dealt: bool = False,
    ) -> None:
        self._write(
            staged, df, staged.previous.parts if staged.previous else {}, notes, dealt
        )
        partitions_to_compact = [
            partition
            for partition, write_ids in staged.parts.items()
            if len(write_ids) > self._compact_after
        ]
        self._rewrite(partitions_to_compact, lambda df: df)

    def _rewrite(self, partitions: Collection[str], row_filter: Transform) -> None:
        if partitions:
            staged = self.ledger.begin()
            retained_partitions = {
                partition: write_ids
                for partition, write_ids in staged.previous.parts.items()
                if partition not in partitions
            }
            self._write(
                staged,
                self._current(partitions, row_filter),
                retained_partitions,
                staged.previous.notes,
            )

    def _write(
        self,
        staged: StagedWrite,
        df: DataFrame,
        retained_partitions: dict[str, list[str]],
        notes: dict,
        dealt: bool = False,
    ) -> None:
        ranged_df = df.withColumn(_RANGE_COLUMN, expr(self._range))
        staged.write(ranged_df, [_RANGE_COLUMN, *self._partition_by], dealt=dealt)
        written = self._parts_of(staged.write_id)
        self._own_folders.update(
            self._folder(staged.write_id, partition) for partition in written
        )
        staged.parts = retained_partitions | {
            partition: [*retained_partitions.get(partition, ()), staged.write_id]
            for partition in written
        }
        staged.commit(replaces=not retained_partitions, **notes)
