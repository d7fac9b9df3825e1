"""A commit log for atomic writes on plain files.

A job writes to a new folder under ``files/`` and then adds a small numbered file under
``commits/`` that references the folder, along with metadata such as the new cursor. Readers see
only committed writes. Data and progress therefore become visible together, an interrupted write is
never read, and only the first of two concurrent runs to commit succeeds.

Every second commit embeds the previous commit, every fourth the previous three, and so on, so
reading n commits opens about log n files.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caserelay.schema import STRING
from caserelay.session import create_small_df
from caserelay.storage.files import DetachedFolder, Folder

# Column identifying the write that produced a row. Later writes have greater values.
WRITE_ID = "write_id"


class ConcurrentCommitError(RuntimeError):
    """Another run committed to the same destination first."""


@dataclass(frozen=True)
class Commit:
    """A committed write. If ``replaces`` is set, it supersedes all earlier commits.

    For tables updated per partition, ``parts`` maps each partition to its write ids.
    """

    number: int
    write_id: str
    schema: dict | None
    replaces: bool
    notes: dict[str, Any]
    parts: dict[str, list[str]] = field(default_factory=dict)


class Ledger:
    """A destination folder whose contents are defined by its commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = Folder(spark, f"{self.path}/commits")

    def _open(self, number: int) -> list[Commit]:
        """Read a commit file and return its embedded commits, followed by the commit itself."""
        payload = json.loads(self._commits.read(_commit_file_name(number)))
        return [Commit(**fields) for fields in (*payload.pop("earlier", ()), payload)]

    def _count(self) -> int:
        """Count the commits. Numbers are contiguous, so binary search avoids a folder listing."""
        upper_bound = 1
        while self._commits.has(_commit_file_name(upper_bound)):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers,
            True,
            upper_bound // 2,
            key=lambda n: not self._commits.has(_commit_file_name(n)),
        )

    def _live_between(self, after: int, last: int) -> list[Commit]:
        commits: list[Commit] = []
        while last > after and not (commits and commits[0].replaces):
            commits[:0] = self._open(last)
            last = commits[0].number - 1
        return commits

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        number = self._count()
        return self._open(number)[-1] if number else None

    def live(self) -> list[Commit]:
        """Return the visible commits, oldest first. Only the last is sure to include its schema."""
        return self._live_between(0, self._count())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed, i.e. is being replayed."""
        latest = self.latest()
        return latest is not None and latest.notes.get("batch_id", -1) >= batch_id

    def folder(self, write_id: str) -> str:
        """Return the path of a write's data folder."""
        return f"{self.path}/files/{WRITE_ID}={write_id}"

    def past_writes(self) -> list[str]:
        """List write ids, except those numbered after the last commit, which may be in progress."""
        in_progress_prefix = f"{self._count() + 1:010d}"
        names = Folder(self.spark, f"{self.path}/files").names()
        write_ids = (name.removeprefix(f"{WRITE_ID}=") for name in names)
        return [write_id for write_id in write_ids if write_id < in_progress_prefix]

    def obsolete_folders(self) -> list[str]:
        """List superseded or abandoned folders for a retention job, without deleting them."""
        write_ids = self.past_writes()
        live_ids = {commit.write_id for commit in self.live()}
        return [
            self.folder(write_id) for write_id in write_ids if write_id not in live_ids
        ]

    def begin(self) -> StagedWrite:
        """Start a staged write based on the latest commit."""
        return StagedWrite(self, self.latest())

    def add(self, commit: Commit) -> None:
        """Append a commit to the log; raise ``ConcurrentCommitError`` if its number is taken."""
        number = commit.number
        earlier = (
            []
            if commit.replaces
            else self._live_between(number & (number - 1), number - 1)
        )
        embedded = [asdict(replace(other, schema=None, parts={})) for other in earlier]
        try:
            self._commits.create(
                _commit_file_name(number),
                json.dumps(asdict(commit) | {"earlier": embedded}),
            )
        except FileExistsError:
            raise ConcurrentCommitError(
                f"another run has written to {self.path}"
            ) from None

    def publish(self, df: DataFrame, replaces: bool = False, **notes: Any) -> Commit:
        """Write ``df`` as Parquet and commit it."""
        staged = self.begin()
        staged.write(df)
        return staged.commit(replaces, **notes)

    def read(self) -> DataFrame:
        """Read the rows of all visible commits."""
        return self.read_commits(self.live()).drop(WRITE_ID)

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits, tagged with their write id."""
        if not commits:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        schema = StructType.fromJson(commits[-1].schema)
        return self.read_writes((commit.write_id for commit in commits), schema)

    def read_writes(self, write_ids: Iterable[str], schema: StructType) -> DataFrame:
        """Read the rows of the given writes, committed or not, tagged with their write id."""
        return self.read_folders(
            [self.folder(write_id) for write_id in dict.fromkeys(write_ids)], schema
        )

    def read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the rows in the given write or partition folders, tagged with their write id."""
        read_schema = StructType(list(schema)).add(WRITE_ID, STRING)
        if not folders:
            return create_small_df(self.spark, [], read_schema.toNullable())
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/files"
        )
        return reader.parquet(*folders).to(read_schema.toNullable())


class StagedWrite:
    """A write that is invisible to readers until it is committed."""

    def __init__(self, ledger: Ledger, previous: Commit | None) -> None:
        self._ledger = ledger
        self._schema: dict | None = None
        self.previous = self._last = previous
        self.parts: dict[str, list[str]] = {}
        self.write_id = f"{self._number:010d}-{uuid4().hex}"
        self.folder = ledger.folder(self.write_id)

    @property
    def _number(self) -> int:
        return self._last.number + 1 if self._last else 1

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
        dealt: bool = False,
    ) -> None:
        """Stage ``df`` as Parquet, rebalancing it to produce few files per partition.

        Spark splits large partitions across tasks. ``split_by`` names extra rebalance columns that
        are not stored. Set ``dealt`` to skip the shuffle if rows are already distributed by
        partition.
        """
        if partition_by and not dealt:
            df = df.hint("rebalance", *partition_by, *split_by).drop(*split_by)
        self._schema = df.schema.jsonValue()
        df.write.partitionBy(*partition_by).parquet(self.folder)

    def read(self) -> DataFrame:
        """Read back the staged rows so they can be validated before committing."""
        schema = StructType.fromJson(self._schema)
        return self._ledger.read_writes([self.write_id], schema).drop(WRITE_ID)

    def commit(self, replaces: bool = False, **notes: Any) -> Commit:
        """Commit the write. Committing again records updated ``notes`` for the same files."""
        commit = Commit(
            self._number, self.write_id, self._schema, replaces, notes, self.parts
        )
        self._ledger.add(commit)
        self._last = commit
        return commit

    def successor(self) -> StagedWrite:
        """Start a write based on this one. Its commit fails if another run commits in between."""
        return StagedWrite(self._ledger, self._last)


def commit_metadata(path: str, number: int, **notes: Any) -> None:
    """Add a metadata-only commit without a Spark session. ``path`` must be fully qualified."""
    commit = Commit(number, write_id="", schema=None, replaces=True, notes=notes)
    try:
        DetachedFolder(f"{path}/commits").create(
            _commit_file_name(number), json.dumps(asdict(commit))
        )
    except FileExistsError:
        raise ConcurrentCommitError(f"another run has written to {path}") from None


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
