"""Pack documents into training sequences without splitting those that fit in one sequence.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins become sequences. Underfull bins from several groups are repacked as
items in the next round, forming a tree, until a single group has packed the remainder or no more
bins can be merged. The rounds shuffle only item metadata; tokens are shuffled once, at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from caserelay.llm.corpus import read_corpus, store, with_fields
from caserelay.llm.tokens import tokenize_and_chunk
from caserelay.shipping import ship_library

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

_PLACEMENT_SCHEMA = "item long, sequence_id long, offset long, load long"
_BINS_PER_GROUP = 1 << 32


@dataclass(frozen=True)
class BestFitPacker:
    """Packs document chunks into sequences of at most ``capacity`` tokens.

    Bins below ``full_share`` of capacity are underfull. A task packs about ``group_items`` items.
    """

    capacity: int = SEQUENCE_TOKENS
    full_share: float = 0.99
    group_items: int = 5_000

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Add a ``sequence_id`` and a contiguous ``offset`` within that sequence to every row.

        Requires ``doc_id``, ``piece`` and a ``length`` no greater than the capacity. Ties are
        broken by ``doc_id`` and ``piece``, so the result does not depend on partitioning. Null ids
        and duplicate rows are packed like any other row. Existing ``sequence_id`` and ``offset``
        columns are overwritten; all others are preserved. Empty input produces empty output.
        """
        ship_library(chunks.sparkSession)
        indexed = chunks.select(struct("*").alias("row"), monotonically_increasing_id())
        stored = store(indexed.toDF("row", "item"), "pieces")
        placements = self._places(
            stored.select("item", "row.doc_id", "row.piece", "row.length")
        )
        packed_chunks = stored.join(placements.hint("shuffle_hash"), "item")
        return with_fields(packed_chunks, struct("sequence_id", "offset"), "row.*")

    def _places(self, items: DataFrame) -> DataFrame:
        """Run the packing rounds, then resolve each item's final sequence and offset."""
        count, max_length = items.selectExpr("count(*)", "max(length)").first()
        if count and max_length > self.capacity:
            raise ValueError(f"a piece of {max_length} tokens fits no sequence")
        group_ids = range(max(1, ceil(count / self.group_items)))
        rounds = [self._round(items, ["doc_id", "piece"], group_ids)]
        while len(group_ids) > 1:
            items = self._underfull(rounds[-1])
            previous_count, count = count, items.count()
            if count < 2 or (count == previous_count and len(rounds) > 1):
                break
            group_ids = range(
                group_ids.stop, group_ids.stop + ceil(count / self.group_items)
            )
            rounds.append(self._round(items, ["item"], group_ids))
        return reduce(
            lambda acc, placements: _remap_placements(placements, acc), reversed(rounds)
        )

    def _round(
        self, items: DataFrame, key_cols: Sequence[str], group_ids: range
    ) -> DataFrame:
        """Hash-partition items into groups and pack each. A bin id's high bits are its group id."""
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in key_cols),
        ]

        def pack_group(group: pa.Table) -> pa.Table:
            group = group.sort_by(sort_keys)
            bin_ids, offsets, loads = pack_best_fit(
                group["length"].to_pylist(), self.capacity
            )
            sequence_ids = group["group"][0].as_py() * _BINS_PER_GROUP + bin_ids
            return pa.table(
                {
                    "item": group["item"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                    "load": loads[bin_ids],
                }
            )

        partitioned = items.withColumn(
            "group", group_ids.start + pmod(xxhash64(*key_cols), len(group_ids))
        )
        return store(
            partitioned.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA),
            "bins",
        )

    def _underfull(self, placements: DataFrame) -> DataFrame:
        """Return the next round's items: underfull bins with room for the smallest such bin."""
        is_open = (col("offset") == 0) & (col("load") < self.full_share * self.capacity)
        bins = placements.filter(is_open).selectExpr(
            "sequence_id AS item", "load AS length"
        )
        min_length = bins.agg(F.min("length")).first()[0] or 0
        return bins.filter(col("length") + min_length <= self.capacity)


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item to the fullest bin it fits; return bin ids, offsets and per-bin loads."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bin_ids, offsets, loads = [], [], []
    for length in lengths:
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id = len(loads)
            loads.append(0)
        else:
            bin_id = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del free_sizes[idx]
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        free_size = capacity - loads[bin_id]
        if not bins_by_free_size[free_size]:
            insort(free_sizes, free_size)
        bins_by_free_size[free_size].append(bin_id)
    return np.array(bin_ids), np.array(offsets), np.array(loads)


def _remap_placements(placements: DataFrame, later_placements: DataFrame) -> DataFrame:
    """Update each item's sequence id and offset if its bin was repacked in a later round."""
    bin_mapping = later_placements.selectExpr("item", "sequence_id", "offset").alias(
        "move"
    )
    joined = placements.alias("own").join(
        bin_mapping, expr("own.sequence_id = move.item"), "left"
    )
    return joined.select(
        "own.item",
        expr("coalesce(move.sequence_id, own.sequence_id) AS sequence_id"),
        expr("coalesce(move.offset, 0) + own.offset AS offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ordered ``doc_ids`` and ``lengths``, and concatenated ``ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def chunk_with_defaults(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default tokenizer and chunk them for 4096-token sequences."""
    return tokenize_and_chunk(
        docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, word_by_word=True
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each chunk's placement with a checksum of its token ids."""
    chunks = chunk_with_defaults(read_corpus(spark, data_dir, "documents"))
    return BestFitPacker().pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
