"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caserelay.storage.files import Folder

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="caserelay-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when its scope or the Spark application ends."""
    folder = Folder(spark, get_scratch_root(spark)).new_subfolder(label, temporary=True)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so no copies of case data are left behind."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).delete()


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The result survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    return write_table(df, path, partition_by, options)
