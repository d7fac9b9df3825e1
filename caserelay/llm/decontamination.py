"""Detect benchmark passages in documents by approximate matching with a q-gram filter.

A passage of w characters and a copy with at most e edits share at least w + 1 - q(e + 1) q-grams
(the q-gram lemma), all on e + 1 adjacent diagonals. Diagonals are grouped into bands that overlap
by e, so a single band contains them all. Candidate regions with that many hits are verified by
banded alignment. The filter has no false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram
filters for finding all epsilon-matches over a given length", 2006).

The corpus is scanned once and never shuffled. If the benchmark's measured size fits in one shard,
its index is broadcast. A larger benchmark is written to shared scratch storage, and each task
buffers a bounded amount of text while it reads, indexes and searches the shards one at a time.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array, struct

from caserelay.llm.arrays import (
    SPACE,
    NormalizedTextBatch,
    as_strings,
    counts_to_offsets,
    expand_ranges,
    run_start_mask,
    hash_to_slots,
    rolling_hashes,
)
from caserelay.llm.corpus import (
    SLICE_BYTES,
    filter_by_ids,
    map_texts,
    read_corpus,
    iter_batch_slices,
    store,
    make_text_udf,
)
from caserelay.shipping import ship_library

_log = logging.getLogger(__name__)

_LEAK_SCHEMA = "doc_id long, item_id long, start long, end long, edits long"
_TABLE_BITS = 22
_BAND_WIDTH = 16
_HITS_PER_BATCH = 1 << 19
_REGIONS_PER_BATCH = 1 << 11
_ITEMS_PER_BATCH = 1 << 8


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents that contain an approximate match for a window of a benchmark item.

    Texts are lowercased, and each run of characters other than letters, marks and digits is
    collapsed to one space. An item's windows are every ``window_words`` consecutive words, the
    whole item, and character windows of length ``window_chars``. Character windows start every
    ``stride`` characters, with the last aligned to the item's end, and also cover scripts written
    without spaces. A window's edit budget (insertions, deletions and substitutions) is
    ``error_rate`` times its length, capped so that ``q + 1`` q-grams stay intact. Items under
    ``2 * q`` characters match by chance, so they are searched only with ``verbatim_short_items``,
    as exact whole-word matches. Otherwise their count is logged as a warning, and ``short_items``
    lists them.

    A single changed word can affect every window of an item under ``2 * window_words`` words. Such
    an item also matches with any one word substituted, deleted or inserted, provided its remaining
    words have more than ``4 * q`` characters.

    An index covers at most ``shard_chars`` characters, or a single item. With multiple shards, a
    task searches ``held_bytes`` of text, or a single document, per index it builds. It reads the
    shards through Arrow, so scratch storage must be a mounted disk, HDFS or a cloud object store.
    """

    window_chars: int = 80
    stride: int = 20
    error_rate: float = 0.075
    q: int = 10
    shard_chars: int = 2_000_000
    window_words: int = 13
    verbatim_short_items: bool = False
    held_bytes: int = 64 << 20

    def leaks(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return one row for each matching pair of document row and benchmark item.

        ``start`` and ``end`` are code point offsets spanning the matches, accurate to within the
        edit budget. ``edits`` is the edit distance of the closest matching window, or the length of
        the changed word if no window matches. Null and empty texts on either side never match. Ids
        are passed through unchanged, including nulls and duplicates.
        """
        texts_df = docs_df.select(col("doc_id").cast("long"), "text")
        items_df = benchmark_df.select(col("item_id").cast("long"), "text").dropna(
            subset="text"
        )
        total_chars = items_df.agg(F.sum(F.length("text") + 1)).first()[0]
        if total_chars is None:
            return docs_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)
        search = (
            self._search_at_once
            if total_chars <= self.shard_chars
            else self._search_in_turns
        )
        return search(texts_df, items_df)

    def report(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and a possibly empty ``leaks`` array for each row.

        Texts are never truncated, and items that match equally well are all listed. Rows with a
        duplicate id share their leaks; a null id, or a null or empty text, produces none. Other
        columns are ignored. An empty corpus returns no rows, and an empty benchmark leaves every
        document clean.
        """
        leak = struct("item_id", "start", "end", "edits")
        leaks_by_doc = self.leaks(docs_df, benchmark_df).groupBy("doc_id")
        leaks_by_doc = leaks_by_doc.agg(collect_set(leak).alias("leaks"))
        return (
            docs_df.select("doc_id")
            .join(leaks_by_doc, "doc_id", "left")
            .select(
                "doc_id",
                col("leaks").isNotNull().alias("contaminated"),
                coalesce(sort_array("leaks"), array()).alias("leaks"),
            )
        )

    def drop(self, docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Drop the rows that ``report`` flags as contaminated, preserving all columns."""
        return filter_by_ids(docs_df, self.leaks(docs_df, benchmark_df), "left_anti")

    def short_items(self, benchmark_df: DataFrame) -> DataFrame:
        """Return the benchmark rows that are too short for the filter, including empty ones."""
        normalized_length = make_text_udf(
            lambda texts: pa.array(
                np.diff(NormalizedTextBatch.of(as_strings(texts), "LMN").bounds) - 2
            ),
            "long",
        )
        return benchmark_df.filter(normalized_length("text") < 2 * self.q)

    def budget(self, length: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each window length."""
        return np.minimum(
            (self.error_rate * length + 1e-9).astype(int), length // self.q - 2
        )

    def is_implied(self, length: np.ndarray) -> np.ndarray:
        """Return whether a passage match of each length implies a character window match."""
        spacing = -(-self.window_chars // self.stride) * self.stride
        n_windows = (length - self.stride + 1) // spacing
        return n_windows * (self.budget(np.array(self.window_chars)) + 1) > self.budget(
            length
        )

    def _search_at_once(self, texts_df: DataFrame, items_df: DataFrame) -> DataFrame:
        index = _QGramIndex(self, items_df.collect())
        self._warn_of_short_items(len(index.short))
        broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)
        leaks_df = store(
            map_texts(
                texts_df,
                lambda batch: broadcast_index.value.search(batch),
                _LEAK_SCHEMA,
            ),
            "leaks",
        )
        broadcast_index.destroy()
        return leaks_df

    def _search_in_turns(self, texts_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Search shard by shard. Tasks build each index, as it is much larger than its items."""
        items_df = store(items_df, "benchmark")
        self._warn_of_short_items(self.short_items(items_df).count())
        files = items_df.inputFiles()

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES)
            )
            for buffered_slices in _batch_by_size(
                slices, lambda batch: batch.nbytes, self.held_bytes
            ):
                items = _read_benchmark_items(files)
                for shard in _batch_by_size(
                    items, lambda item: len(item.text) + 1, self.shard_chars
                ):
                    yield from map(_QGramIndex(self, shard).search, buffered_slices)

        ship_library(texts_df.sparkSession)
        return store(texts_df.mapInArrow(search_partition, _LEAK_SCHEMA), "leaks")

    def _warn_of_short_items(self, count: int) -> None:
        if count and not self.verbatim_short_items:
            _log.warning("%d benchmark texts are too short to be searched", count)


def _batch_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield batches with a total size of at most ``max_size``. Oversized items get their own."""
    batch, total = [], 0
    for item in items:
        if batch and total + get_size(item) > max_size:
            yield batch
            batch, total = [], 0
        batch.append(item)
        total += get_size(item)
    if batch:
        yield batch


def _read_benchmark_items(files: list[str]) -> Iterator[Row]:
    # Import lazily so that workers using a broadcast index spend no memory on the file readers.
    from pyarrow.fs import FileSystem
    from pyarrow.parquet import ParquetFile

    for file in files:
        filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
        with ParquetFile(path, filesystem=filesystem) as parquet_file:
            for batch in parquet_file.iter_batches(_ITEMS_PER_BATCH):
                yield from (Row(**item) for item in batch.to_pylist())


class _QGramIndex:
    """A positional q-gram index over benchmark items and their match windows."""

    def __init__(self, settings: Decontaminator, items: list[Row]) -> None:
        self.q = settings.q
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        normalized = NormalizedTextBatch.of([item.text for item in items], "LMN")
        self.points = normalized.points
        item_starts = normalized.bounds[:-1] + 1
        lengths = np.diff(normalized.bounds) - 2
        is_indexable = lengths >= 2 * self.q
        self.searches_short = settings.verbatim_short_items
        self.short = defaultdict(list)
        for item in np.flatnonzero(~is_indexable & (lengths > 0)).tolist():
            self.short[
                tuple(_words(self.points[item_starts[item] :][: lengths[item]]))
            ].append(item)

        max_offset = np.maximum(lengths - settings.window_chars, 0)
        item, step = expand_ranges(
            np.zeros_like(max_offset),
            is_indexable * (-(-max_offset // settings.stride) + 1),
        )
        start = item_starts[item] + np.minimum(step * settings.stride, max_offset[item])
        char_windows = np.stack([item, start, (lengths - max_offset)[item]])

        spaces = np.flatnonzero(self.points == SPACE)
        space_before = spaces[: -settings.window_words]
        space_after = spaces[settings.window_words :]
        word_windows = np.stack(
            [
                normalized.owners(space_before),
                space_before + 1,
                space_after - space_before - 1,
            ]
        )
        word_windows = word_windows[
            :,
            (word_windows[0] == normalized.owners(space_after))
            & (word_windows[2] >= 2 * self.q),
        ]
        item_windows = np.stack([np.arange(len(items)), item_starts, lengths])
        n_words = np.bincount(normalized.owners(spaces), minlength=len(items)) - 1

        # Starts and ends are both sorted within each group. The last group is compared by word.
        window_groups = [
            char_windows,
            word_windows[:, ~settings.is_implied(word_windows[2])],
            item_windows[:, (max_offset > 0) & ~settings.is_implied(lengths)],
            item_windows[
                :, (n_words < 2 * settings.window_words) & (lengths > 4 * self.q)
            ],
        ]
        self.kinds = counts_to_offsets([group.shape[1] for group in window_groups])
        self.item, self.start, self.length = np.hstack(window_groups)
        self.by_words = np.arange(len(self.item)) >= self.kinds[-2]
        self.last_gram = self.start + self.length - self.q
        # One side of a changed word has at least 2q intact characters.
        filter_length = np.where(self.by_words, 2 * self.q, self.length)
        self.budget = settings.budget(filter_length)
        self.needed = filter_length + 1 - self.q * (self.budget + 1)
        self.fewest = int(self.needed.min(initial=settings.window_chars))
        self.slack = int(self.budget.max(initial=0))
        self.reach = int(filter_length.max(initial=settings.window_chars)) + self.slack
        self.band = max(_BAND_WIDTH, self.slack)

        positions = expand_ranges(item_starts, is_indexable * (lengths - self.q + 1))[1]
        gram_hashes = rolling_hashes(self.points, self.q)[positions]
        order = np.argsort(gram_hashes)
        self.grams = gram_hashes[order]
        self.places = positions[order]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[hash_to_slots(gram_hashes, _TABLE_BITS)] = True

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Find the benchmark leaks in a batch of documents."""
        texts = NormalizedTextBatch.of(as_strings(docs["text"]), "LMN")
        regions = [
            self._regions(texts, text_pos, item_pos)
            for text_pos, item_pos in self._hits(texts)
        ]
        regions = np.unique(np.hstack([np.empty((3, 0), int), *regions]), axis=1)
        is_word_level = self.by_words[regions[1]]
        matches = self._close_windows(texts, regions[:, ~is_word_level])
        matched_pairs = set(zip(matches[0].tolist(), self.item[matches[1]].tolist()))
        matches = np.column_stack(
            [matches, *self._reworded(texts, regions[:, is_word_level], matched_pairs)]
        )
        matches[1] = self.item[matches[1]]
        matches = np.column_stack(
            [matches, *(self._verbatim(texts) if self.searches_short else ())]
        )

        row, item, start, end, edits = matches[:, np.lexsort(matches[1::-1])]
        group_starts = np.flatnonzero(run_start_mask(row, item))
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(row[group_starts]),
                "item_id": self.item_ids.take(item[group_starts]),
                "start": texts.original(np.minimum.reduceat(start, group_starts)),
                "end": texts.original(np.maximum.reduceat(end, group_starts) - 1) + 1,
                "edits": np.minimum.reduceat(edits, group_starts),
            }
        )

    def _verbatim(self, texts: NormalizedTextBatch) -> Iterator[tuple]:
        """Yield (row, item, start, end, edits) for exact matches of short items; edits is 0."""
        spaces = np.flatnonzero(texts.points == SPACE)
        words = _words(texts.points)[1:]
        for size in set(map(len, self.short)):
            for pos, ngram in enumerate(
                zip(*(words[offset:] for offset in range(size)))
            ):
                for item in self.short.get(ngram, ()):
                    yield texts.owners(spaces[pos]), item, spaces[pos] + 1, spaces[
                        pos + size
                    ], 0

    def _close_windows(
        self, texts: NormalizedTextBatch, regions: np.ndarray
    ) -> np.ndarray:
        """Return (row, window, start, end, edits) for the regions within their edit budget."""
        matches = []
        for batch in np.array_split(
            regions, regions.shape[1] // _REGIONS_PER_BATCH + 1, axis=1
        ):
            row, window, diagonal = batch
            edits, end = self._align(texts, row, window, diagonal)
            end = np.minimum(end, texts.bounds[row + 1] - 1)
            start = np.maximum(end - self.length[window], texts.bounds[row] + 1)
            within_budget = edits <= self.budget[window]
            matches.append(np.stack([row, window, start, end, edits])[:, within_budget])
        return np.hstack(matches)

    def _reworded(
        self, texts: NormalizedTextBatch, regions: np.ndarray, matched_pairs: set
    ) -> Iterator[tuple]:
        """Yield (row, window, start, end, edits) for one-word edits, skipping ``matched_pairs``."""
        spaces = np.flatnonzero(texts.points == SPACE)
        for row, window, diagonal in regions.T.tolist():
            if (row, self.item[window]) in matched_pairs:
                continue
            start = self.start[window]
            length = self.length[window]
            item_words = _words(self.points[start : start + length])
            search_range = (
                start + diagonal + np.array([0, length + self.band + self.slack])
            )
            search_range = np.searchsorted(spaces, search_range) + [
                -len(item_words) - 2,
                len(item_words) + 2,
            ]
            doc_range = np.searchsorted(
                spaces, [texts.bounds[row], texts.bounds[row + 1] - 1]
            )
            first, last = search_range.clip(*doc_range)
            context_words = _words(texts.points[spaces[first] + 1 : spaces[last]])
            for begin, end, edits in _find_one_word_edits(
                item_words, context_words, 4 * self.q
            ):
                yield row, window, spaces[first + begin] + 1, spaces[first + end], edits

    def _hits(
        self, texts: NormalizedTextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of shared q-grams in batches of bounded size.

        Text spans with too few hits to match any window are pruned before the hits are expanded.
        Batches overlap by the maximum match length, so each match is fully contained in one batch.
        """
        gram_hashes = rolling_hashes(texts.points, self.q)
        text_pos = np.flatnonzero(
            self.present.take(hash_to_slots(gram_hashes, _TABLE_BITS))
        )
        span_ends = text_pos[self.fewest - 1 :]
        is_dense = span_ends - text_pos[: len(span_ends)] <= self.reach - self.q
        if not is_dense.any():
            return
        text_pos = text_pos[np.convolve(is_dense, np.ones(self.fewest)) > 0]
        first, last = (
            np.searchsorted(self.grams, gram_hashes[text_pos], side)
            for side in ("left", "right")
        )
        batch_starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(last - first)[:-1] // _HITS_PER_BATCH)
        )
        for start, end in pairwise([*batch_starts, len(text_pos)]):
            batch_slice = slice(
                start, np.searchsorted(text_pos, text_pos[end - 1] + self.reach)
            )
            hit_idx, entry_idx = expand_ranges(
                first[batch_slice], (last - first)[batch_slice]
            )
            yield text_pos[batch_slice][hit_idx], self.places[entry_idx]

    def _regions(
        self, texts: NormalizedTextBatch, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return (row, window, first diagonal) for each band meeting the q-gram lemma threshold."""
        diagonal = text_pos - item_pos
        overlapping = np.flatnonzero(diagonal % self.band < self.slack)
        band = np.append(diagonal // self.band, diagonal[overlapping] // self.band - 1)
        text_pos = np.append(text_pos, text_pos[overlapping])
        item_pos = np.append(item_pos, item_pos[overlapping])
        min_band = band.min(initial=0)
        has_enough_hits = np.bincount(band - min_band)[band - min_band] >= self.fewest
        text_pos = text_pos[has_enough_hits]
        item_pos = item_pos[has_enough_hits]
        band = band[has_enough_hits]

        hit_windows = []
        for low, high in pairwise(self.kinds):
            first_window = np.searchsorted(self.last_gram[low:high], item_pos)
            end_window = np.searchsorted(self.start[low:high], item_pos, "right")
            hit_windows.append(
                np.stack(
                    expand_ranges(
                        low + first_window, np.maximum(end_window - first_window, 0)
                    )
                )
            )
        hit, window = np.hstack(hit_windows)
        votes = np.stack([texts.owners(text_pos)[hit], window, band[hit] * self.band])
        votes = votes[:, np.lexsort(votes)]
        group_starts = np.flatnonzero(run_start_mask(*votes))
        return votes[
            :,
            group_starts[
                np.diff(group_starts, append=len(hit))
                >= self.needed[votes[1, group_starts]]
            ],
        ]

    def _align(
        self,
        texts: NormalizedTextBatch,
        row: np.ndarray,
        window: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum edit distance within its band, and the match end position.

        The alignment is vectorized across regions and advances one character at a time. A region
        stops early once it exceeds its edit budget.
        """
        band_offsets = np.arange(self.band + self.slack, dtype=np.int16)
        start = self.start[window]
        length = self.length[window]
        origin = (start + diagonal)[:, None]
        positions = origin + np.arange(length.max(initial=0) + len(band_offsets))
        in_bounds = (positions >= texts.bounds[row, None]) & (
            positions < texts.bounds[row + 1, None]
        )
        text_spans = texts.points.take(positions, mode="clip") * in_bounds

        costs = np.zeros((len(window), len(band_offsets)), np.int16)
        active = np.arange(len(window))
        budget = self.budget[window]
        char_idx = 0
        while len(active):
            prev_costs = costs[active]
            expected = self.points[start[active] + char_idx, None]
            new_costs = prev_costs + (
                text_spans[active, char_idx : char_idx + len(band_offsets)] != expected
            )
            new_costs[:, :-1] = np.minimum(new_costs[:, :-1], prev_costs[:, 1:] + 1)
            costs[active] = (
                np.minimum.accumulate(new_costs - band_offsets, axis=1) + band_offsets
            )
            char_idx += 1
            active = active[
                (char_idx < length[active]) & (new_costs.min(axis=1) <= budget[active])
            ]
        return costs.min(axis=1).astype(np.int64), origin[:, 0] + length + costs.argmin(
            axis=1
        )


def _words(code_points: np.ndarray) -> list[str]:
    return code_points.astype("<u4").tobytes().decode("utf-32-le").split(" ")


def _find_one_word_edits(
    item_words: list[str], text_words: list[str], char_threshold: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (begin, end, edits) for each word span that matches the item within one word edit.

    ``edits`` is the length of the changed word or its replacement, whichever is longer. The
    unchanged words must have more than ``char_threshold`` characters.
    """
    for begin in range(len(text_words)):
        prefix_len = sum(takewhile(bool, map(eq, item_words, text_words[begin:])))
        edit_pos = begin + prefix_len
        for deleted, inserted in ((1, 1), (1, 0), (0, 1)):
            suffix = item_words[prefix_len + deleted :]
            end = edit_pos + inserted + len(suffix)
            suffix_matches = (
                end <= len(text_words)
                and text_words[edit_pos + inserted : end] == suffix
            )
            if (
                suffix_matches
                and len(" ".join(item_words[:prefix_len] + suffix)) > char_threshold
            ):
                changed_words = (
                    item_words[prefix_len : prefix_len + deleted]
                    + text_words[edit_pos : edit_pos + inserted]
                )
                yield begin, end, max(map(len, changed_words), default=0)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs_df, benchmark_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return Decontaminator().report(docs_df, benchmark_df)
