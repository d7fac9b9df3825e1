"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. All shingles are hashed with one function; a document's sketch is its k smallest hashes.
2. Documents with identical shingle sets are linked to the one with the lowest id, and only that
   one goes on to candidate generation.
3. Prefix filtering: similar documents must share a minimum number of sketch values, so each is
   added to the posting lists of just enough of its rarest values to produce a match. Boilerplate
   shared by many unrelated documents is therefore rarely indexed.
4. Posting lists with the same pivot (their most representative document) are merged and split into
   tiles of bounded size. Within a tile, candidate pairs are filtered by their union sketch estimate
   and verified on the full shingle sets. Only edges that merge two components are emitted.
5. The pivot is replicated to every tile, so a large cluster of near duplicates is already one
   component. In lists that span several tiles, documents outside the largest component are then
   compared with the whole list, unless they have too few common shingles to reach the threshold,
   as with templated pages. Those are compared only via the short lists of their rare shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caserelay.llm.arrays import (
    WordBatch,
    as_struct,
    mix_hash64,
    counts_to_offsets,
    expand_ranges,
    run_start_mask,
    rolling_hashes,
)
from caserelay.llm.corpus import filter_by_ids, read_corpus, store, make_text_udf
from caserelay.operators.components import connected_components
from caserelay.operators.skew import join_with_summary

_DOC_FREQUENCY_SQL = "count(*) AS holders"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hash. Every
    match is verified. The false negative probability is below ``miss_chance``, and is zero for
    documents whose shingle sets are not much larger than a sketch. A tile holds about
    ``tile_documents`` documents, or fewer if their total size would exceed ``tile_shingles``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9
    tile_documents: int = 128
    tile_shingles: int = 1 << 20

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

        The component id is the lowest ``doc_id`` in the connected component, and that document is
        kept. A null or blank text has no shingles and forms its own component. A row with a null
        id is never matched, has a null component and is kept. Rows with the same id are treated as
        one document, but all are returned. Long texts are not truncated, and the threshold is
        inclusive. Other columns are ignored. Empty input produces empty output.
        """
        sketch_udf = make_text_udf(
            self._sketch, "n_shingles long, digest binary, sketch array<long>"
        )
        sketches = docs.select(
            col("doc_id").cast("long"), sketch_udf("text").alias("found")
        )
        sketches = store(sketches.select("doc_id", "found.*"), "sketches")
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        duplicate_edges = _link_identical_shingle_sets(valid_sketches)
        members = _merge_posting_lists(
            self._list_entries(valid_sketches, duplicate_edges)
        )

        shingle_udf = make_text_udf(
            lambda texts: _to_list_array(self._sets(texts)), "array<long>"
        )
        shingle_sets = filter_by_ids(
            docs.select("doc_id", "text"), members, "left_semi"
        )
        shingle_sets = store(
            shingle_sets.select("doc_id", shingle_udf("text").alias("shingles")),
            "shingles",
        )
        min_ids = _get_component_min_ids(
            self._components(members, shingle_sets, duplicate_edges)
        )

        component_id = coalesce("least", "doc_id")
        return sketches.join(min_ids, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, returning the rows that ``groups`` keeps with all their columns."""
        return filter_by_ids(docs, self.groups(docs).filter("NOT kept"), "left_anti")

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = WordBatch.of(pc.ascii_lower(texts))
        width = self.shingle_words
        word_hashes = words.hashes()
        shingles = mix_hash64(rolling_hashes(word_hashes, width))
        shingle_sets = []
        for start, end in pairwise(words.firsts.tolist()):
            if end - start >= width:
                doc_shingles = shingles[start : end - width + 1]
            else:
                doc_shingles = mix_hash64(
                    rolling_hashes(word_hashes[start:end], max(end - start, 1))
                )
            doc_shingles = np.sort(doc_shingles.view(np.int64))
            shingle_sets.append(doc_shingles[run_start_mask(doc_shingles)])
        return shingle_sets

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self._sets(texts)
        return as_struct(
            n_shingles=[len(hashes) for hashes in shingle_sets],
            digest=[xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            sketch=_to_list_array(
                [hashes[: self.sketch_size] for hashes in shingle_sets]
            ),
        )

    @cached_property
    def _likely_overlap(self) -> int:
        """Lower bound on a matching pair's overlap in a full union sketch, at ``miss_chance``."""
        k = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            comb(k, n) * threshold**n * (1 - threshold) ** (k - n) for n in range(k + 1)
        )
        return max(
            1, sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))
        )

    def _needed_overlap(self, set_size: Column) -> Column:
        """Return the minimum union sketch overlap for a shingle set of this size to match."""
        small_set_overlap = ceil(set_size * self.percent / 100)
        guaranteed_overlap = self.sketch_size - floor(
            set_size * (100 - self.percent) / self.percent
        )
        return least(
            small_set_overlap, greatest(guaranteed_overlap, lit(self._likely_overlap))
        ).cast("int")

    def _list_entries(
        self, sketches: DataFrame, duplicate_edges: DataFrame
    ) -> DataFrame:
        """Build prefix-filtered postings in which matching documents share at least one value.

        Values unique to one document sort first by frequency and need no posting list.
        """
        sketch_values = sketches.select(
            "doc_id", "n_shingles", explode("sketch").alias("value")
        )
        doc_frequencies = sketch_values.groupBy("value").agg(expr(_DOC_FREQUENCY_SQL))
        shared_values = store(doc_frequencies.filter("holders > 1"), "values")
        values_by_frequency = sort_array(collect_set(struct("holders", "value")))[
            "value"
        ]
        doc_values = (
            join_with_summary(
                sketch_values, shared_values.hint("shuffle_hash"), "value", ["doc_id"]
            )
            .groupBy("doc_id", "n_shingles")
            .agg(values_by_frequency.alias("values"))
            .withColumn(
                "spare", size("values") - self._needed_overlap(col("n_shingles"))
            )
            .filter("spare >= 0")
            .join(
                duplicate_edges.select(col("b").alias("doc_id")), "doc_id", "left_anti"
            )
        )
        prefix_value = explode(F.slice("values", 1, col("spare") + 1)).alias("value")
        weight = greatest(
            col("n_shingles") / self.tile_shingles, lit(1 / self.tile_documents)
        )
        postings = doc_values.select(
            "doc_id", "spare", weight.alias("weight"), prefix_value
        )
        return store(postings, "entries")

    def _components(
        self, members: DataFrame, shingle_sets: DataFrame, duplicate_edges: DataFrame
    ) -> DataFrame:
        """Compute connected components from matches within tiles, then across tiles if needed."""
        list_sizes = members.groupBy("pivot").agg(
            expr(_DOC_FREQUENCY_SQL), expr("ceil(sum(weight)) AS tiles")
        )
        oversized_lists = store(list_sizes.filter("tiles > 1"), "crowded")
        members = join_with_summary(
            members, oversized_lists, "pivot", ["doc_id"], "left"
        ).drop("holders")
        tile_ids = when(
            col("doc_id") == col("pivot"), _all_partitions("tiles")
        ).otherwise(_assigned_partition("tiles"))
        tile_members = members.fillna(1, ["tiles"]).select(
            explode(tile_ids).alias("row"),
            lit(0).alias("column"),
            "pivot",
            "doc_id",
            col("doc_id").alias("component"),
            lit(True).alias("asks"),
        )
        labels = connected_components(
            self._links(tile_members, shingle_sets).unionByName(duplicate_edges)
        )
        if oversized_lists.isEmpty():
            return labels
        second_pass_tiles = self._further_tiles(
            members.filter("tiles > 1"), shingle_sets, labels
        )
        cross_tile_edges = store(self._links(second_pass_tiles, shingle_sets), "links")
        if cross_tile_edges.isEmpty():
            return labels
        return connected_components(labels.toDF("a", "b").unionByName(cross_tile_edges))

    def _further_tiles(
        self, members: DataFrame, shingle_sets: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Build tiles covering every pair in a posting list that could still merge two components.

        A shingle is rare if the documents containing it fit in one tile; they get a tile if they
        span several components. A pair that shares no such tile shares no rare shingles, so those
        count toward its union but not its intersection. This gives an exact similarity upper bound.
        """
        members = members.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.withColumn("component", coalesce("component", "doc_id"))
        members = store(members.drop("tiles"), "members")
        docs = members.drop("pivot").distinct().join(shingle_sets, "doc_id")
        docs = docs.withColumn("version", xxhash64("shingles"))
        rare_lists = _get_rare_posting_lists(docs)
        rare_tiles = rare_lists.filter(
            "size(array_distinct(docs.component)) > 1"
        ).selectExpr(
            "-1 AS row",
            "0 AS column",
            "xxhash64(docs) AS pivot",
            "true AS asks",
            "inline(docs)",
        )

        rare_by_doc = rare_lists.select(inline("docs"), "count").groupBy(
            "doc_id", "version"
        )
        doc_sizes = docs.select("doc_id", "version", size("shingles").alias("size"))
        doc_sizes = doc_sizes.join(
            rare_by_doc.agg(F.sum("count").alias("rare")), ["doc_id", "version"], "left"
        )
        members = store(
            members.join(doc_sizes.fillna(0, ["rare"]), "doc_id"), "rare-counts"
        )
        min_rare_counts = members.groupBy("pivot").agg(
            F.min("rare").alias("fewest"), expr(_DOC_FREQUENCY_SQL)
        )
        member_stats = join_with_summary(
            members, store(min_rare_counts, "fewest"), "pivot", ["doc_id"]
        )
        candidates = member_stats.filter(
            f"100 * (size - rare) >= {self.percent} * (size + fewest)"
        )
        candidates = candidates.select(
            "pivot", "doc_id", "weight", "component"
        ).distinct()
        return rare_tiles.drop("version").unionByName(
            _build_outlier_tiles(store(candidates, "hopeful"))
        )

    def _links(self, tile_members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        min_overlap = self._needed_overlap(size("shingles").cast("long"))
        tiles = tile_members.join(
            shingle_sets.filter("size(shingles) > 0"), "doc_id"
        ).withColumn("needed", min_overlap)
        return tiles.groupBy("pivot", "row", "column").applyInArrow(
            lambda tile: self._link_tile(tile), "a long, b long"
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Probe the tile with each ``asks`` document and return the edges that merge components."""
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        offsets = counts_to_offsets(sizes)
        min_overlap = tile["needed"].to_numpy()
        unique_hashes, ranks = np.unique(
            shingles.flatten().to_numpy(), return_inverse=True
        )
        positions = np.arange(self.sketch_size)
        sketches = ranks.take(offsets[:-1, None] + positions, mode="clip")
        sketches[positions >= sizes[:, None]] = len(unique_hashes)

        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        unvisited = np.ones(len(tile), bool)
        in_probe = np.zeros(len(unique_hashes) + 1, bool)
        for probe in np.flatnonzero(tile["asks"].to_numpy()):
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[probe]))
            if not len(candidates):
                continue
            probe_ranks = ranks[offsets[probe] : offsets[probe + 1]]
            overlap = union_sketch_overlap(
                probe_ranks[: self.sketch_size], sketches[candidates]
            )
            candidates = candidates[
                overlap >= np.maximum(min_overlap[candidates], min_overlap[probe])
            ]

            in_probe[probe_ranks] = True
            candidate_idx, shingle_idx = expand_ranges(
                offsets[candidates], sizes[candidates]
            )
            n_shared = np.bincount(
                candidate_idx[in_probe[ranks[shingle_idx]]], minlength=len(candidates)
            )
            in_probe[probe_ranks] = False
            is_match = 100 * n_shared >= self.percent * (
                sizes[probe] + sizes[candidates] - n_shared
            )
            labels_to_merge = np.append(labels[candidates[is_match]], labels[probe])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table(
            {
                "a": labels[labels != initial_labels],
                "b": initial_labels[labels != initial_labels],
            }
        )


def union_sketch_overlap(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count, per candidate, how many of the union's k smallest values are in both sketches.

    Each candidate is a row of k ascending values. The count over k estimates Jaccard similarity.
    """
    k = candidates.shape[1]
    n_smaller = np.searchsorted(sketch, candidates)
    is_shared = sketch.take(n_smaller, mode="clip") == candidates
    union_rank = np.arange(k) + n_smaller - (np.cumsum(is_shared, axis=1) - is_shared)
    return (is_shared & (union_rank < k)).sum(axis=1)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )


def _assigned_partition(count_col: str) -> Column:
    return array(pmod(xxhash64("doc_id"), col(count_col)))


def _all_partitions(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return edges from the lowest id ``a`` of each shingle set to its exact duplicates ``b``."""
    canonical_docs = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("a"), expr(_DOC_FREQUENCY_SQL)
    )
    canonical_docs = store(canonical_docs.filter("holders > 1"), "originals")
    doc_digests = sketches.select("digest", col("doc_id").alias("b"))
    edges = join_with_summary(doc_digests, canonical_docs, "digest", ["b"])
    return store(edges.filter("a != b").select("a", "b"), "copies")


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge posting lists that have the same ``pivot``, skipping single-document lists.

    Near duplicates co-occur in dozens of lists, so merging avoids repeated comparisons. The pivot
    is the document with the most shared values: in a cluster of edited copies, the least edited.
    """
    pivot = F.min(struct(-col("spare"), "doc_id"))["doc_id"].alias("pivot")
    posting_lists = (
        postings.groupBy("value")
        .agg(pivot, expr(_DOC_FREQUENCY_SQL))
        .filter("holders > 1")
    )
    members = join_with_summary(
        postings, store(posting_lists, "lists"), "value", ["doc_id"]
    )
    return store(members.select("pivot", "doc_id", "weight").distinct(), "members")


def _get_rare_posting_lists(docs: DataFrame) -> DataFrame:
    """Return each distinct posting list (``docs``) that fits a tile, with its shingle ``count``.

    Common shingles, the majority in a near-duplicate cluster, are dropped before collecting lists.
    """
    doc = struct("doc_id", "version", "component").alias("doc")
    postings = docs.select(doc, "weight", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum("weight").alias("tiles"), expr(_DOC_FREQUENCY_SQL)
    )
    common_shingles = store(shingle_stats.filter("tiles > 1"), "common-shingles")
    rare_by_shingle = join_with_summary(
        postings, common_shingles, "shingle", ["doc"], "left_anti"
    ).groupBy("shingle")
    posting_lists = (
        rare_by_shingle.agg(sort_array(collect_set("doc")).alias("docs"))
        .groupBy("docs")
        .count()
    )
    return store(posting_lists, "rare-lists")


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each member outside its list's largest component with the whole list."""
    component_sizes = members.groupBy("pivot", "component").agg(
        expr("sum(weight) AS w"), expr(_DOC_FREQUENCY_SQL)
    )
    list_stats = component_sizes.groupBy("pivot").agg(
        expr("max(struct(w, component)).component AS largest"),
        expr("ceil(sum(w)) AS tiles"),
        expr("ceil(sum(w) - max(w)) AS stray_tiles"),
        expr("sum(holders) AS holders"),
    )
    list_stats = store(list_stats.filter("stray_tiles > 0"), "divided")
    members = join_with_summary(members, list_stats, "pivot", ["doc_id"])

    def assign_tiles(
        df: DataFrame, tile_rows: Column, tile_columns: Column, is_probe: bool
    ) -> DataFrame:
        df = df.withColumn("row", explode(tile_rows)).withColumn(
            "column", explode(tile_columns)
        )
        return df.select(
            "row", "column", "pivot", "doc_id", "component", lit(is_probe).alias("asks")
        )

    outliers = members.filter("component != largest")
    probes = assign_tiles(
        outliers, _all_partitions("tiles"), _assigned_partition("stray_tiles"), True
    )
    return probes.unionByName(
        assign_tiles(
            members, _assigned_partition("tiles"), _all_partitions("stray_tiles"), False
        )
    )


def _get_component_min_ids(labels: DataFrame) -> DataFrame:
    min_ids = labels.groupBy("component").agg(
        F.min("node").alias("least"), expr(_DOC_FREQUENCY_SQL)
    )
    labels_with_min_id = join_with_summary(
        labels, store(min_ids, "least"), "component", ["node"]
    )
    return labels_with_min_id.select(col("node").alias("doc_id"), "least")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    return NearDuplicateDetector(shingle_words=4).groups(
        read_corpus(spark, data_dir, "documents")
    )
