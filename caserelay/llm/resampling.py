"""Select the documents most similar to a target dataset using importance resampling.

The corpus and the target are each modeled as a distribution over hashed word n-grams. A document's
weight is its log-likelihood ratio under the two, and taking the top weights after adding Gumbel
noise gives a sample without replacement (Xie et al., "Data selection for language models via
importance resampling"). Text is processed as bytes: a translation table normalizes it,
``bytes.split`` tokenizes it, and each n-gram's CRC seeds the CRC of the next longer n-gram. The
corpus is scanned twice and never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    desc,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    when,
)

from caserelay.llm.arrays import as_bytes, as_struct
from caserelay.llm.corpus import (
    SLICE_BYTES,
    filter_by_ids,
    read_corpus,
    iter_batch_slices,
    store,
    make_text_udf,
)
from caserelay.schema import BIGINT, INT, build_schema
from caserelay.session import create_small_df
from caserelay.shipping import ship_library

# Log ratios, weights and scores are fixed-point (thousandths of a natural log), so sums are exact.
SCALE = 1000

# Keep digits, letters and non-ASCII bytes, map everything else to a space, and lowercase A-Z.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples ``percent`` of the documents that have at least ``min_words`` words.

    Features are space-joined n-grams of 1 to ``max_words`` words, bucketed by CRC-32 modulo
    ``buckets``. A document's noise depends only on ``seed`` and its id, so the sample is
    deterministic across task retries and reruns.
    """

    max_words: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row.

        Sampled documents are ranked from 1 by descending score, with ties broken by the lowest id;
        the rest have a null rank. Text that is null or has no words has no features and weight 0,
        and long texts are not truncated. A row with a null id contributes to the corpus counts but
        has a null score and is not eligible for sampling. Duplicate rows are counted and ranked
        separately. Extra columns are ignored, an empty target is treated as a uniform distribution,
        and empty input produces empty output.
        """
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
            self.gains(docs, target)
        )
        weight_udf = make_text_udf(
            lambda texts: self._weigh(texts, log_ratios_bc.value),
            "n_words long, n_features long, weight long",
        )
        weighted_df = docs.select(
            col("doc_id").cast("long"), weight_udf("text").alias("found")
        )
        scored_df = weighted_df.select("doc_id", "found.*").withColumns(
            {
                "score": col("weight") + self._noise(),
                "row_no": monotonically_increasing_id(),
            }
        )
        scored_df = store(scored_df, "scores")
        is_eligible = expr(f"n_words >= {self.min_words} AND score IS NOT NULL")
        ranked_df = self._ranked(scored_df.filter(is_eligible))
        result_df = ranked_df.unionByName(
            scored_df.filter(~is_eligible), allowMissingColumns=True
        )
        return result_df.select("doc_id", "n_features", "weight", "score", "rank")

    def keep(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return every row whose id was sampled, with all columns and including duplicates."""
        return filter_by_ids(
            docs, self.draw(docs, target).dropna(subset="rank"), "left_semi"
        )

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's log ratio of target probability to corpus probability.

        Add-one smoothing keeps the log ratio finite when a bucket is empty in either dataset.
        """
        corpus_counts, target_counts = (
            self.bucket_counts(df) + 1 for df in (docs, target)
        )
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return np.array([floor(SCALE * log(ratio)) for ratio in ratios.tolist()])

    def bucket_counts(self, df: DataFrame) -> np.ndarray:
        """Count the features in each bucket. Each task pre-aggregates to one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = Counter()
            for texts in (batch["text"] for batch in batches):
                for batch_slice in iter_batch_slices(texts, 4 * SLICE_BYTES):
                    ngram_hashes = chain.from_iterable(
                        map(self._hashes, as_bytes(texts[batch_slice]))
                    )
                    for crc, count in Counter(
                        chain.from_iterable(ngram_hashes)
                    ).items():
                        totals[crc % self.buckets] += count
            if totals:
                yield pa.record_batch(
                    {"bucket": list(totals), "copies": list(totals.values())}
                )

        ship_library(df.sparkSession)
        partial_counts = df.select("text").mapInArrow(
            count_partition, "bucket long, copies long"
        )
        buckets, bucket_totals = (
            partial_counts.groupBy("bucket").sum("copies").toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = bucket_totals.to_numpy()
        return counts

    def _hashes(self, text: bytes) -> list[list[int]]:
        """Return the CRCs of unigrams, bigrams and so on, without materializing the n-grams."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        ngram_hashes = [list(map(crc32, words))]
        for offset in range(1, self.max_words):
            ngram_hashes.append(
                list(map(crc32, map(b" ".__add__, words[offset:]), ngram_hashes[-1]))
            )
        return ngram_hashes

    def _weigh(self, texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
        stats = np.zeros((3, len(texts)), np.int64)
        for row, ngram_hashes in enumerate(map(self._hashes, as_bytes(texts))):
            hashes = np.fromiter(chain.from_iterable(ngram_hashes), np.int64)
            stats[:, row] = (
                len(ngram_hashes[0]),
                len(hashes),
                log_ratios[hashes % self.buckets].sum(),
            )
        return as_struct(n_words=stats[0], n_features=stats[1], weight=stats[2])

    def _noise(self) -> Column:
        """Derive Gumbel noise from the first 32 bits of a hash of the seed and document id."""
        digest = sha2(concat(lit(f"{self.seed}:"), col("doc_id").cast("string")), 256)
        uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / float(
            1 << 32
        )
        return F.floor(-SCALE * ln(-ln(uniform)))

    def _ranked(self, scored_df: DataFrame) -> DataFrame:
        """Rank the top ``percent`` of rows, using range partitioning to avoid a single-task sort.

        The partitions are materialized because recomputing them would sample different boundaries.
        Their sizes give each partition's rank offset, and partitions past the sample size are
        never sorted.
        """
        sort_keys = desc("score"), "doc_id", "row_no"
        partitioned_df = scored_df.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
        partitioned_df = store(partitioned_df, "ranges")
        partition_sizes = dict(
            sorted(partitioned_df.groupBy("range").count().collect())
        )
        sample_size = sum(partition_sizes.values()) * self.percent // 100
        offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        offsets = {
            partition_id: offset
            for partition_id, offset in offsets
            if offset < sample_size
        }

        in_top_partitions = col("range") <= max(offsets, default=-1)
        offsets_df = create_small_df(
            scored_df.sparkSession,
            offsets.items(),
            build_schema(range=INT, start=BIGINT),
        )
        rank = col("start") + row_number().over(
            Window.partitionBy("range").orderBy(*sort_keys)
        )
        top_df = (
            partitioned_df.filter(in_top_partitions)
            .join(broadcast(offsets_df), "range")
            .withColumn("rank", rank)
        )
        top_df = top_df.withColumn(
            "rank", when(col("rank") <= sample_size, col("rank"))
        )
        return top_df.unionByName(
            partitioned_df.filter(~in_top_partitions), allowMissingColumns=True
        )


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by unigram similarity to ``benchmark`` and rank a 10% sample."""
    docs, target = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ImportanceResampler(max_words=1).draw(docs, target)
