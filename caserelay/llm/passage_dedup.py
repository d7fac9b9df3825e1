"""Passage-level deduplication using a sparse suffix array over words.

1. For each window of ``min_words`` words, select its minimiser: the n-gram of ``key_words`` words
   with the smallest hash. Identical windows select the same offset, so only suffixes that start at
   a minimiser are indexed, about one word in thirteen.
2. Sort the suffixes in two passes. The first buckets them by minimiser and discards singleton
   buckets. Left and right context is loaded only for the remaining suffixes.
3. Deduplicate suffixes with identical context using an aggregation, which scales to any number.
4. Sort the rest within each bucket. Compare adjacent suffixes to extend each match to the right,
   then split the runs of matching suffixes by their left context, one word at a time.

A bucket too large for one task, such as that of licence boilerplate, is split by content: each
window of its suffixes becomes a separate suffix, which step 3 deduplicates with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
)

from caserelay.llm.arrays import (
    WordBatch,
    as_struct,
    interval_mask,
    find_true_runs,
    mix_hash64,
    counts_to_offsets,
    expand_ranges,
    replace_rows,
    run_start_mask,
    rolling_hashes,
)
from caserelay.llm.corpus import (
    apply_edits,
    map_texts,
    read_corpus,
    store,
    make_text_udf,
    get_versioned_texts,
)
from caserelay.operators.skew import join_with_summary

_POSITION_SCHEMA = "doc_id long, version long, position long"
_CONTEXT_SCHEMA = "left array<int>, right array<int>"
_SUFFIX_SCHEMA = f"{_POSITION_SCHEMA}, start long, end long, bucket long, identity long, {_CONTEXT_SCHEMA}"
_SPAN_SCHEMA = "doc_id long, version long, start long, end long"
_DEDUP_RESULT_SCHEMA = "text string, n_removed_words long, removed_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _Minimisers:
    """A batch's minimisers, each with the word range (``start`` to ``end``) its windows cover."""

    row: np.ndarray
    word: np.ndarray
    bucket: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class PassageDeduplicator:
    """Finds every passage of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on
    ASCII whitespace and compared by case-sensitive hash. The result does not depend on
    ``key_words`` or on ``bucket_suffixes``, the maximum number of suffixes sorted in one bucket.
    """

    min_words: int = 50
    key_words: int = 26
    bucket_suffixes: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.key_words < self.min_words:
            raise ValueError("key_words must be positive and less than min_words")

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return duplicate word spans as ``doc_id``, ``version``, ``start`` and ``end``.

        Spans may overlap.
        """
        suffixes = self._shared_suffixes(get_versioned_texts(docs))
        location = struct("doc_id", "version", "position")
        duplicate_groups = suffixes.groupBy("identity").agg(
            F.min(location).alias("first"), count("*").alias("holders")
        )
        duplicate_groups = store(duplicate_groups.filter("holders > 1"), "twins")
        joined = join_with_summary(
            suffixes, duplicate_groups, "identity", ["doc_id", "position"], "left"
        )
        is_first = coalesce(location == col("first"), lit(True))
        matched_spans = (
            joined.filter(is_first & col("bucket").isNotNull())
            .select("bucket", "right", "left", "doc_id", "version", "position")
            .repartition("bucket")
            .sortWithinPartitions("bucket", "right")
            .mapInArrow(
                lambda batches: map(self._extend, _align_batches_to_buckets(batches)),
                _SPAN_SCHEMA,
            )
        )
        return (
            joined.filter(~is_first)
            .select(*matched_spans.columns)
            .unionByName(matched_spans)
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text``, keeping the first occurrence of each.

        Returns all rows and columns, adding or overwriting ``n_removed_words`` and
        ``removed_spans`` (end-exclusive code point offsets into the original text). Whitespace
        around a span is preserved. Rows with a null id, or a null, empty or short text, are
        unchanged. Rows with the same id and text are treated as one document, but all are
        returned; different texts with the same id are ordered by text hash. Long texts are not
        truncated. Empty input produces empty output.
        """
        edits = self.spans(docs).groupBy("doc_id", "version")
        edits = store(
            edits.agg(collect_list(struct("start", "end")).alias("edits")), "repeats"
        )
        return apply_edits(docs, edits, make_text_udf(_cut, _DEDUP_RESULT_SCHEMA))

    def _minimisers(self, words: WordBatch, word_hashes: np.ndarray) -> _Minimisers:
        key_hashes = mix_hash64(rolling_hashes(word_hashes, self.key_words))
        window_starts = words.window_starts(self.min_words)
        window_argmins = sliding_argmin(
            key_hashes, self.min_words - self.key_words + 1
        )[window_starts]
        run_starts = np.flatnonzero(run_start_mask(window_argmins))
        word_idx = window_argmins[run_starts]
        start = window_starts[run_starts]
        end = (
            start + np.diff(run_starts, append=len(window_argmins)) - 1 + self.min_words
        )
        rows = np.searchsorted(words.firsts, word_idx, "right") - 1
        return _Minimisers(
            rows, word_idx, key_hashes[word_idx].view(np.int64), start, end
        )

    def _shared_suffixes(self, docs: DataFrame) -> DataFrame:
        """Return the indexed suffixes that share a bucket, with their left and right context."""
        minimisers = store(
            map_texts(docs, self._retain, f"{_POSITION_SCHEMA}, bucket long"),
            "minimisers",
        )
        buckets = minimisers.groupBy("bucket").agg(count("*").alias("holders"))
        buckets = store(buckets.filter("holders > 1"), "buckets")
        is_oversized = (col("holders") > self.bucket_suffixes).alias("crowded")
        candidates = (
            join_with_summary(
                minimisers,
                buckets.hint("shuffle_hash"),
                "bucket",
                ["doc_id", "position"],
            )
            .groupBy("doc_id", "version")
            .agg(collect_set(struct("position", is_oversized)).alias("wanted"))
        )
        candidate_docs = docs.join(
            candidates.hint("shuffle_hash"), ["doc_id", "version"]
        )
        return store(
            map_texts(candidate_docs, self._describe, _SUFFIX_SCHEMA), "suffixes"
        )

    def _retain(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch.of(docs["text"])
        minimisers = self._minimisers(words, words.hashes())
        position = minimisers.word - words.firsts[minimisers.row]
        return _build_record_batch(
            docs, minimisers.row, position=position, bucket=minimisers.bucket
        )

    def _describe(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return candidate suffixes with their context words.

        Suffixes in oversized buckets are expanded to one row per window, with no context.
        """
        words = WordBatch.of(docs["text"])
        word_hashes = words.hashes()
        minimisers = self._minimisers(words, word_hashes)
        candidates = docs["wanted"].flatten()
        rows = _parent_indices(docs["wanted"])
        position = candidates.field("position").to_numpy()
        minimiser_idx = np.searchsorted(minimisers.word, words.firsts[rows] + position)
        is_oversized = candidates.field("crowded").to_numpy(zero_copy_only=False)

        n_windows = (
            (minimisers.end - minimisers.start)[minimiser_idx] - self.min_words + 1
        )
        candidate_idx, start = expand_ranges(
            minimisers.start[minimiser_idx], np.where(is_oversized, n_windows, 1)
        )
        minimiser_idx, is_oversized = (
            minimiser_idx[candidate_idx],
            is_oversized[candidate_idx],
        )
        end = np.where(
            is_oversized, start + self.min_words, minimisers.end[minimiser_idx]
        )
        word_idx = np.where(is_oversized, start, minimisers.word[minimiser_idx])
        hash_prefix_sums = counts_to_offsets(
            mix_hash64(rolling_hashes(word_hashes, self.min_words)).view(np.int64)
        )
        word_codes = word_hashes.astype(np.int32)

        def slice_context(starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
            counts = np.where(is_oversized, 0, ends - starts)
            return pa.ListArray.from_arrays(
                counts_to_offsets(counts), word_codes[expand_ranges(starts, counts)[1]]
            )

        doc_start = words.firsts[minimisers.row[minimiser_idx]]
        return _build_record_batch(
            docs,
            minimisers.row[minimiser_idx],
            position=word_idx - doc_start,
            start=start - doc_start,
            end=end - doc_start,
            bucket=pa.array(minimisers.bucket[minimiser_idx], mask=is_oversized),
            identity=hash_prefix_sums[end - self.min_words + 1]
            - hash_prefix_sums[start],
            left=slice_context(start, word_idx),
            right=slice_context(word_idx + self.key_words, end),
        )

    def _extend(self, suffixes: pa.RecordBatch) -> pa.RecordBatch:
        """Return the spans that suffixes share with earlier ones, given sorted, complete buckets."""
        max_context = self.min_words - self.key_words
        n_suffixes = len(suffixes)
        right, n_right = _to_padded_matrix(
            suffixes["right"], max_context, backwards=False
        )
        left, n_left = _to_padded_matrix(suffixes["left"], max_context, backwards=True)
        n_matching = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(
            axis=1
        )
        common_prefix_len = np.append(
            0, np.minimum(n_matching, np.minimum(n_right[1:], n_right[:-1]))
        )
        common_prefix_len[run_start_mask(suffixes["bucket"].to_numpy())] = -1

        position = suffixes["position"].to_numpy()
        corpus_order = np.lexsort((position, suffixes["version"], suffixes["doc_id"]))
        left_extent = np.full(n_suffixes, -1)
        right_extent = np.full(n_suffixes, -1)
        left_hash = np.zeros(n_suffixes, np.uint64)
        for left_len in range(max_context + 1):
            right_len = max_context - left_len
            run_ids = np.cumsum(common_prefix_len < right_len, dtype=np.uint64)
            eligible = corpus_order[
                ((n_left >= left_len) & (n_right >= right_len))[corpus_order]
            ]
            _, first_idx = np.unique((run_ids + left_hash)[eligible], return_index=True)
            duplicates = np.delete(eligible, first_idx)
            left_extent[duplicates], right_extent[duplicates] = left_len, np.maximum(
                right_extent[duplicates], right_len
            )
            if right_len:
                left_hash = mix_hash64(left_hash + left[:, left_len])

        # A duplicate input row emits the same suffix twice; exclude these self-matches.
        location_columns = (
            suffixes[name].to_numpy()[corpus_order]
            for name in ("doc_id", "version", "position")
        )
        left_extent[corpus_order[~run_start_mask(*location_columns)]] = -1
        rows = np.flatnonzero(left_extent >= 0)
        start = position - left_extent
        end = position + self.key_words + right_extent
        return _build_record_batch(suffixes, rows, start=start[rows], end=end[rows])


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _build_record_batch(
    docs: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: docs[name].take(rows) for name in ("doc_id", "version")} | columns
    )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _to_padded_matrix(
    lists: pa.ListArray, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of word codes to a zero-padded matrix; return it with the list lengths."""
    lengths = lists.value_lengths().to_numpy()
    row, column = expand_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lists), width), np.uint32)
    matrix[row, lengths[row] - 1 - column if backwards else column] = (
        lists.flatten().to_numpy()
    )
    return matrix, lengths


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no bucket is split across batches."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        buffered = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from buffered


def _cut(texts: pa.Array, edits: pa.ListArray) -> pa.StructArray:
    """Merge overlapping or adjacent word spans and remove them from each text."""
    has_no_edits = edits.is_null().to_numpy(zero_copy_only=False)
    words = WordBatch.of(texts.take(pa.array(np.arange(len(texts)), mask=has_no_edits)))
    spans, rows = edits.flatten(), _parent_indices(edits)
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = words.firsts + np.arange(len(words.firsts))
    starts, ends = (
        padded_offsets[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    starts, ends = find_true_runs(interval_mask(starts, ends, padded_offsets[-1]))
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    byte_spans = np.stack(
        [words.starts[starts - rows], words.ends[ends - rows - 1]], axis=1
    )

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    deduplicated_texts = []
    for row in np.unique(rows):
        span_bounds = byte_spans[span_offsets[row] : span_offsets[row + 1]].ravel()
        retained_ranges = list(
            pairwise([words.bounds[row], *span_bounds, words.bounds[row + 1] - 1])
        )[::2]
        deduplicated_texts.append(
            b"".join(words.data[a:b] for a, b in retained_ranges).decode(
                errors="replace"
            )
        )

    continuation_idx = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts = words.bounds[rows, None]
    code_point_spans = (
        byte_spans
        - text_starts
        - (
            np.searchsorted(continuation_idx, byte_spans)
            - np.searchsorted(continuation_idx, text_starts)
        )
    )
    return as_struct(
        text=replace_rows(texts, np.unique(rows), deduplicated_texts),
        n_removed_words=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        removed_spans=pa.ListArray.from_arrays(
            span_offsets,
            as_struct(start=code_point_spans[:, 0], end=code_point_spans[:, 1]),
        ),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus from every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = PassageDeduplicator().remove(docs)
    return deduplicated.withColumn("has_repeats", col("n_removed_words") > 0)
