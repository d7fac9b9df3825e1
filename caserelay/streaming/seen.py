"""Exact stream deduplication using bitmaps, with about one bit of state per id."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    conv,
    expr,
    getbit,
    shiftright,
    substring,
)

from caserelay.operators.changes import get_latest_per_key
from caserelay.operators.skew import MAX_BROADCAST_BYTES
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.scratch import materialize

# Size of a Spark bitmap, which covers a block of 32,768 consecutive ids.
_BITMAP_BYTES = 4_096


class SeenIds:
    """Tracks the seen values of an integer ``key``, storing one bitmap per block of ids.

    Spark's built-in deduplication keeps a state row per id until the watermark evicts it, which is
    never safe if duplicates can arrive years late. Sequential ids fill their blocks densely, so a
    billion of them take about 30,000 rows here, and a batch reads and writes only its own blocks.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self._table = KeyedTable(spark, path, ["block"], ranged_by="block div 1024")
        self._key = key

    @contextmanager
    def admit(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per unseen id, then mark the ids as seen on success.

        Marking ids is idempotent. Rows with a null id cannot be deduplicated and are dropped.
        """
        df, key = df.dropna(subset=self._key), self._key
        by_block = df.groupBy(bitmap_bucket_number(key).alias("block"))
        bitmaps_df = by_block.agg(
            bitmap_construct_agg(bitmap_bit_position(key)).alias("bitmap")
        )
        bitmaps_df = materialize(bitmaps_df, "bitmaps")
        yield self._unseen(get_latest_per_key(df, [key], [key]), bitmaps_df)
        self._table.merge(
            bitmaps_df,
            lambda union_df: union_df.groupBy("block").agg(
                expr("bitmap_or_agg(bitmap) bitmap")
            ),
        )

    def blocks(self) -> DataFrame:
        """Return each stored block with its count of seen ids in ``ids``."""
        return self._table.read().select("block", bitmap_count("bitmap").alias("ids"))

    def _unseen(self, df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
        """Anti-join against the stored bitmaps to drop previously seen ids.

        ``df`` is already deduplicated, which bounds skew: a block has at most one row per bit.
        """
        stored_df = self._table.stored_for(bitmaps_df)
        if stored_df is None:
            return df
        can_broadcast = bitmaps_df.count() * _BITMAP_BYTES <= MAX_BROADCAST_BYTES
        stored_df = stored_df.hint("broadcast" if can_broadcast else "merge")
        bit_pos = bitmap_bit_position(df[self._key]).cast("int")
        byte = conv(
            F.hex(substring(stored_df.bitmap, shiftright(bit_pos, 3) + 1, 1)), 16, 10
        )
        same_block = bitmap_bucket_number(df[self._key]) == stored_df.block
        is_bit_set = getbit(byte.cast("int"), bit_pos % 8) == 1
        return df.join(stored_df, same_block & is_bit_set, "left_anti")
