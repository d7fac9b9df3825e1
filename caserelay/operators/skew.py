"""Join and aggregation helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import ceil, log2

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from caserelay.functions.quoting import name_sql
from caserelay.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20
MAX_BROADCAST_KEYS = 1_000_000
HOT_KEY_ROWS = 5_000
NUM_SHARDS = 256
MAX_TRACKED_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 200


def broadcast_keys_if_small(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame | None:
    """Return the key columns with a broadcast hint, or ``None`` if there are too many rows.

    Triggers a count unless the caller provides ``row_count``.
    """
    keys_df = df.select(*keys)
    row_count = keys_df.count() if row_count is None else row_count
    return broadcast(keys_df) if row_count <= MAX_BROADCAST_KEYS else None


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is at most ``max_bytes``.

    Lookup codes are low-cardinality and skewed, so they are poor shuffle keys for the large side.
    """
    size_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


def group_by_shard(df: DataFrame, *keys: str) -> GroupedData:
    """Group by shard and ``keys`` for the first stage of a two-stage aggregation.

    Intended for aggregations with few groups and large, mergeable state, where a single stage
    would merge every task's sketch in one final task.
    """
    return df.withColumn("_shard", spark_partition_id() % NUM_SHARDS).groupBy(
        "_shard", *keys
    )


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    cast_exprs = (
        f"CAST({name_sql(k)} AS {df.schema[k].dataType.simpleString()})" for k in keys
    )
    return f"xxhash64({', '.join(cast_exprs)})"


@dataclass(frozen=True)
class HotKeySalter:
    """Salts join keys that have too many rows for a single task.

    ``scatter`` distributes a hot key's rows across salt buckets, ``replicate`` copies the other
    side's rows into each bucket, and the salt is added to the join key. Other keys use one bucket.

    ``fingerprint`` is the SQL expression that hashes a key, and ``lanes`` maps each hot key's hash
    to its bucket count. A hash collision only causes an extra key to be salted.
    """

    fingerprint: str
    lanes: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
    ) -> HotKeySalter:
        """Detect the most frequent keys above ``hot_rows`` by sampling the key columns in one pass.

        The sample is just large enough for a hot key to appear a few hundred times. Estimation
        error affects only how a key is distributed, never the result.
        """
        hash_sql = _key_hash_sql(df, keys)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
        grouped_sample = df.sample(fraction, seed=0).groupBy(expr(hash_sql))
        return cls._heaviest(
            grouped_sample.agg((F.count("*") / fraction).alias("count")),
            hash_sql,
            hot_rows,
        )

    @classmethod
    def counted(
        cls,
        summary_df: DataFrame,
        keys: Sequence[str],
        count_col: str,
        hot_rows: int = HOT_KEY_ROWS,
    ) -> HotKeySalter:
        """Detect hot keys from the precomputed per-key row counts in ``count_col``."""
        hash_sql = _key_hash_sql(summary_df, keys)
        counts_df = summary_df.select(expr(hash_sql), col(count_col).alias("count"))
        return cls._heaviest(counts_df, hash_sql, hot_rows)

    @classmethod
    def _heaviest(
        cls, counts_df: DataFrame, hash_sql: str, hot_rows: int
    ) -> HotKeySalter:
        """Build a salter for the most frequent keys above ``hot_rows``.

        The key limit is at least the number of shuffle partitions, so no key excluded by it is
        larger than an average partition.
        """
        num_partitions = get_shuffle_partitions(counts_df.sparkSession)
        hot_keys_df = counts_df.filter(col("count") > hot_rows)
        top_keys = hot_keys_df.orderBy(desc("count")).take(
            max(MAX_TRACKED_KEYS, num_partitions)
        )
        # Round bucket counts up to powers of two to limit the CASE branches evaluated per row.
        bucket_counts = {
            key: 2 ** ceil(log2(count / hot_rows)) for key, count in top_keys
        }
        return cls(
            hash_sql,
            {
                key: min(count, 2 * num_partitions)
                for key, count in bucket_counts.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return expr(self._is_among(self.lanes))

    def _is_among(self, keys: Iterable[int]) -> str:
        return f"{self.fingerprint} IN ({', '.join(f'{key}L' for key in keys)})"

    def _lane_count(self) -> Column:
        keys_by_bucket_count = groupby(
            sorted(self.lanes, key=self.lanes.get), self.lanes.get
        )
        branches = (
            f"WHEN {self._is_among(keys)} THEN {count}"
            for count, keys in keys_by_bucket_count
        )
        return expr(f"CASE {' '.join(branches)} ELSE 1 END") if self else lit(1)

    def scatter(
        self, df: DataFrame, salt_col: str, hash_cols: Sequence[str]
    ) -> DataFrame:
        """Assign each row a salt by hashing ``hash_cols``, so task retries are deterministic."""
        return df.withColumn(salt_col, pmod(F.hash(*hash_cols), self._lane_count()))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._lane_count() - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        hash_cols: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Perform a salted inner, left or anti join to a table with one row per key."""
        if not self:
            return df.join(lookup_df, list(keys), how)
        salted_df = self.scatter(df, "_lane", hash_cols)
        replicated_df = self.replicate(lookup_df, "_lane")
        return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    scatter_by: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform an inner or left join to a table with one row per key, salting hot keys.

    Adaptive query execution (AQE) does not split a skewed join directly on top of an aggregation,
    which is the plan produced by joining a summary back to its source rows.
    """
    return HotKeySalter.find(df, keys, hot_rows).join(
        df, lookup_df, keys, scatter_by, how
    )


def join_with_summary(
    df: DataFrame,
    summary_df: DataFrame,
    key: str,
    scatter_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to their stored summary, whose ``holders`` column is the row count per key.

    Like ``salted_lookup_join``, but reads hot keys from the summary so ``df`` is scanned only once.
    """
    return HotKeySalter.counted(summary_df, [key], "holders").join(
        df, summary_df, [key], scatter_by, how
    )


def salted_left_join(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a one-to-many left join, salting hot keys.

    Adaptive query execution cannot split skewed partitions on the right side of a left join.
    """
    salter = HotKeySalter.find(children_df, [key], hot_rows)
    if not salter:
        return parents_df.join(children_df, key, "left")
    salted_df = salter.scatter(children_df, "_lane", children_df.columns).withColumn(
        "_found", lit(True)
    )
    joined_df = salter.replicate(parents_df, "_lane").join(
        salted_df, [key, "_lane"], "left"
    )
    return joined_df.filter(col("_found") | ~salter.is_hot()).drop("_lane", "_found")
