"""Deduplicate blocks of lines across documents using pairwise alignment.

Each document containing a shared line is paired with the earliest document containing it (its
partner). Rare lines therefore identify documents that really overlap, even a very frequent line
adds only one partner per document, and pairs never outnumber lines. Each pair is aligned by
patience diff on line hashes, and only aligned blocks are removed from the later document. Texts
are shuffled only once, when the edits are applied.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_set,
    explode,
    expr,
    inline_outer,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    transform,
    xxhash64,
)

from caserelay.llm.arrays import as_strings, as_struct, replace_rows
from caserelay.llm.corpus import (
    apply_edits,
    read_corpus,
    store,
    make_text_udf,
    get_versioned_texts,
)
from caserelay.operators.skew import (
    HotKeySalter,
    broadcast_keys_if_small,
    join_with_summary,
)

_PADDING = " \t\v\f\r"
_BLOCK_TYPE = pa.struct([("start", pa.int32()), ("size", pa.int32())])
_DEDUP_RESULT_SCHEMA = "text string, n_removed_lines long, aligned_with array<long>"


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes blocks of lines that also appear in an earlier document.

    Documents are ordered by ``doc_id``. Lines are split on ``\\n`` and trimmed before comparison.
    Blank lines are ignored when matching, and removed if the lines on both sides are. An aligned
    block is removed if it has at least ``min_block_chars`` characters, so a lone brace or a
    coincidental match is kept. A line is assumed to occur by chance in two rows or ``chance_share``
    of all rows, whichever is greater. A line with a letter or digit that occurs n times as often
    is weighted by n, so short boilerplate is removed too.
    """

    min_block_chars: int = 20
    chance_share: float = 0.001

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate blocks from ``text``, preserving all rows and columns.

        The resulting text may be empty. Adds or overwrites ``n_removed_lines`` and
        ``aligned_with``, the ids of the partners containing the removed blocks. Rows with a null
        id, or null or blank text, are unchanged; long texts are aligned in full. Rows with the same
        id are not deduplicated against each other. Empty input yields an empty DataFrame.
        """
        trimmed = transform(
            split("text", "\n"), lambda line: btrim(line, lit(_PADDING))
        )
        hashes = transform(array_remove(trimmed, ""), lambda line: xxhash64(line))
        hashed_docs = store(
            get_versioned_texts(docs).withColumn("lines", hashes).drop("text"),
            "outlines",
        )
        baseline_freq = max(2, self.chance_share * hashed_docs.count())
        remove_blocks_udf = make_text_udf(
            partial(self._cut, baseline_freq), _DEDUP_RESULT_SCHEMA
        )
        return apply_edits(
            docs, _align_blocks(hashed_docs, baseline_freq), remove_blocks_udf
        )

    def _cut(
        self, baseline_freq: float, texts: pa.Array, edits: pa.ListArray
    ) -> pa.StructArray:
        edited_rows = pc.indices_nonzero(edits.is_valid()).to_numpy()
        deduped_texts = []
        removed_counts = [0] * len(texts)
        partner_ids = [[]] * len(texts)
        for row, text in zip(edited_rows.tolist(), as_strings(texts.take(edited_rows))):
            lines = text.split("\n")
            removed_indices, partner_ids[row] = self._lines_to_cut(
                lines, edits[row].as_py(), baseline_freq
            )
            deduped_texts.append(
                "\n".join(
                    line for idx, line in enumerate(lines) if idx not in removed_indices
                )
            )
            removed_counts[row] = len(removed_indices)
        return as_struct(
            text=replace_rows(texts, edited_rows, deduped_texts),
            n_removed_lines=removed_counts,
            aligned_with=pa.array(partner_ids, pa.list_(pa.int64())),
        )

    def _lines_to_cut(
        self, lines: list[str], edits: list[dict], baseline_freq: float
    ) -> tuple[set[int], list[int]]:
        """Return the indices of the lines to remove and the ids of the partners they align with."""
        nonblank_indices = [
            idx for idx, line in enumerate(lines) if line.strip(_PADDING)
        ]
        weights = [
            len(lines[idx].strip(_PADDING)) * baseline_freq for idx in nonblank_indices
        ]
        for line in (edit for edit in edits if edit["holders"]):
            text = lines[nonblank_indices[line["start"]]].strip(_PADDING)
            if any(map(str.isalnum, text)):
                weights[line["start"]] = len(text) * line["holders"]

        prefix_sums = list(accumulate(weights, initial=0))
        aligned = set()
        partner_ids = set()
        for block in (edit for edit in edits if edit["size"]):
            start = block["start"]
            end = block["start"] + block["size"]
            if (
                round((prefix_sums[end] - prefix_sums[start]) / baseline_freq, 6)
                >= self.min_block_chars
            ):
                aligned.update(nonblank_indices[start:end])
                partner_ids.add(block["partner"])
        if aligned.issuperset(nonblank_indices):
            return set(range(len(lines))), sorted(partner_ids)
        blank_ranges = (
            range(*bounds)
            for bounds in pairwise(nonblank_indices)
            if aligned.issuperset(bounds)
        )
        return aligned.union(*blank_ranges), sorted(partner_ids)


def find_original_documents(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the originals that match a deduplicated document's id and contain its first line."""
    first_line_hash = xxhash64(regexp_extract("text", r"[^\n]+", 0)).alias("first_line")
    keys = store(
        docs.select(col("doc_id").alias("cut_id"), first_line_hash), "first-lines"
    )
    broadcast_keys = broadcast_keys_if_small(keys, keys.columns)
    line_hashes = transform(split(originals.text, "\n"), lambda line: xxhash64(line))
    join_condition = (originals.doc_id == keys.cut_id) & array_contains(
        line_hashes, keys.first_line
    )
    return originals.join(
        keys.hint("shuffle_hash") if broadcast_keys is None else broadcast_keys,
        join_condition,
        "left_semi",
    )


def _align_blocks(hashed_docs: DataFrame, baseline_freq: float) -> DataFrame:
    """Collect each document's aligned blocks and its frequent lines' frequencies (``holders``)."""
    doc_lines = hashed_docs.select(
        "doc_id", explode(array_distinct("lines")).alias("line")
    )
    shared_lines = doc_lines.groupBy("line").agg(
        F.min("doc_id").alias("partner"), expr("count(*) holders")
    )
    shared_lines = store(shared_lines.filter("holders > 1"), "shared-lines")
    lines = hashed_docs.select(
        "doc_id", "version", posexplode("lines").alias("start", "line")
    )
    duplicate_lines = join_with_summary(lines, shared_lines, "line", ["doc_id"])
    duplicate_lines = store(
        duplicate_lines.filter("partner < doc_id").drop("line"), "seen-lines"
    )

    pairs = store(
        duplicate_lines.select("doc_id", "version", "partner").distinct(), "pairs"
    )
    frequent_lines = duplicate_lines.filter(col("holders") > baseline_freq).drop(
        "partner"
    )
    blocks = _align(pairs, hashed_docs).unionByName(
        frequent_lines, allowMissingColumns=True
    )
    edits = collect_set(struct("start", "size", "partner", "holders")).alias("edits")
    return store(blocks.groupBy("doc_id", "version").agg(edits), "blocks")


def _align(pairs: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    """Return each pair's shared blocks as ``start`` and ``size`` in the later document."""

    @arrow_udf("array<struct<start: int, size: int>>")
    def align_pairs(earlier: pa.Array, later: pa.Array) -> pa.Array:
        alignments = (
            find_shared_blocks(a.as_py(), b.as_py()) for a, b in zip(earlier, later)
        )
        return pa.array(
            [[block[1:] for block in blocks] for blocks in alignments],
            pa.list_(_BLOCK_TYPE),
        )

    hashed_docs = hashed_docs.dropDuplicates(["doc_id", "version"])
    earlier = hashed_docs.select(
        col("doc_id").alias("partner"), col("lines").alias("earlier")
    )
    # Join the partner last, so a frequently copied document is not shuffled once per pair.
    later = pairs.join(hashed_docs, ["doc_id", "version"])
    joined = HotKeySalter.find(pairs, ["partner"]).join(
        later, earlier, ["partner"], ["doc_id"], "inner"
    )
    aligned = joined.withColumn("blocks", align_pairs("earlier", "lines"))
    return aligned.select(
        "doc_id", "version", "partner", inline_outer("blocks")
    ).dropna()


def find_shared_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Repeat ``patience_diff`` until the blocks cover every line of ``b`` that occurs in ``a``.

    A single diff preserves order and matches each line of ``a`` at most once, so moved blocks are
    found in later passes. Repeats of a block in ``b`` are matched in the same pass, which avoids
    running one diff per copy.
    """
    blocks, unmatched, a_lines = [], list(b), set(a)
    while not a_lines.isdisjoint(unmatched) and (
        matches := patience_diff(a, unmatched)
    ):
        line_positions = defaultdict(list)
        for idx, line in enumerate(unmatched):
            line_positions[line].append(idx)
        block_starts = {
            tuple(a[a_start : a_start + size]): a_start for a_start, _, size in matches
        }
        candidate_copies = (
            (block_starts[block], idx, len(block))
            for block in sorted(block_starts, key=len, reverse=True)
            for idx in line_positions[block[0]]
        )
        for a_start, idx, size in chain(matches, candidate_copies):
            if unmatched[idx : idx + size] == list(a[a_start : a_start + size]):
                blocks.append((a_start, idx, size))
                unmatched[idx : idx + size] = [None] * size
    return blocks


def patience_diff(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the blocks matched by patience diff as ordered ``(a_start, b_start, size)`` tuples.

    Each region's common prefix and suffix are matched first. The longest common subsequence of the
    remaining lines that are unique on both sides then provides anchors that split the region.
    If no common line is unique, the first occurrence of each line is used instead.
    """
    matches, regions = [], [(0, len(a), 0, len(b))]
    while regions:
        a_start, a_end, b_start, b_end = regions.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            matches.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a_start == a_end or b_start == b_end:
            continue
        a_positions, b_positions = _unique_lines(a, a_start, a_end), _unique_lines(
            b, b_start, b_end
        )
        if a_positions.keys().isdisjoint(b_positions):
            a_positions, b_positions = _first_occurrences(
                a, a_start, a_end
            ), _first_occurrences(b, b_start, b_end)
        anchors = _longest_increasing_subsequence(
            [
                (idx, b_positions[line])
                for line, idx in a_positions.items()
                if line in b_positions
            ]
        )
        for a_idx, b_idx in anchors:
            regions.append((a_start, a_idx, b_start, b_idx))
            a_start, b_start = a_idx + 1, b_idx + 1
        if anchors:
            matches += anchors
            regions.append((a_start, a_end, b_start, b_end))

    blocks = []
    for a_idx, b_idx in sorted(matches):
        if blocks and a_idx - blocks[-1][0] == b_idx - blocks[-1][1] == blocks[-1][2]:
            blocks[-1][2] += 1
        else:
            blocks.append([a_idx, b_idx, 1])
    return list(map(tuple, blocks))


def _unique_lines(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:end])
    return {lines[idx]: idx for idx in range(start, end) if counts[lines[idx]] == 1}


def _first_occurrences(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    first_positions = {}
    for idx in range(start, end):
        first_positions.setdefault(lines[idx], idx)
    return first_positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence with increasing second values, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document from every corpus document."""
    return LineDeduplicator().remove(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
