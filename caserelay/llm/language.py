"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the distinct character n-grams (up to length four) shared by two texts, divided
by the geometric mean of their n-gram counts. A few training texts serve as Nyström landmarks,
and one ridge regression per language is fitted on the kernel values against them. Tasks
accumulate the normal equations, whose size depends only on the landmarks. N-grams are stored as
sets of 64-bit hashes, so even long texts avoid collisions with n-grams from other scripts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    xxhash64,
)

from caserelay.llm.arrays import (
    NormalizedTextBatch,
    as_strings,
    as_struct,
    mix_hash64,
    run_start_mask,
    rolling_hashes,
)
from caserelay.llm.corpus import (
    read_corpus,
    iter_batch_slices,
    store,
    make_text_udf,
    uniform,
    with_fields,
)

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4

_MATRIX_ROWS = 64
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight per language and n-gram in the landmark ``vocabulary``.

    The kernel is an inner product of binary presence vectors, so the weights are precomputed from
    the landmarks and their coefficients. Scoring a batch of texts is then a single matrix product.
    """

    languages: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 8_000,
        max_landmarks: int = 256,
        ridge: float = 0.05,
        max_landmark_ngrams: int = 4_096,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` rows.

        Examples and landmarks are split evenly across languages and sampled by a hash of
        ``doc_id``. Rows with no language or no letters are ignored; if none remain, the model is
        empty. If languages outnumber landmarks, only the most frequent are learned. Each landmark
        keeps its ``max_landmark_ngrams`` shortest n-grams, which bounds the model size.
        """
        examples = _sample_balanced_examples(labelled, max_examples, max_landmarks)
        landmark_ids = (
            examples.orderBy("rank", "lang").select("example").limit(max_landmarks)
        )
        landmark_rows = examples.join(broadcast(landmark_ids), "example")

        def encode_shortest_ngrams(texts: pa.Array) -> pa.Array:
            ngram_sets = extract_ngram_sets(as_strings(texts))
            return pa.array(
                [ngrams[:max_landmark_ngrams].tobytes() for ngrams in ngram_sets]
            )

        landmark_rows = sorted(
            landmark_rows.select(
                "lang", make_text_udf(encode_shortest_ngrams, "binary")("text")
            ).collect()
        )
        if not landmark_rows:
            return cls((), np.zeros(1, np.uint64), np.zeros((1, 0), np.float32))
        languages = tuple(dict.fromkeys(lang for lang, _ in landmark_rows))
        landmarks = Landmarks(
            [np.frombuffer(ngrams, np.uint64) for _, ngrams in landmark_rows]
        )
        equations = _normal_equations(examples, landmarks, languages)
        gram_matrix, rhs = np.hsplit(equations, [len(landmark_rows)])
        regularised = gram_matrix + ridge * landmarks.kernel(landmarks.sets)
        coefficients = np.linalg.lstsq(regularised, rhs, rcond=1e-10)[0]
        weights = np.zeros((len(landmarks.vocabulary), len(languages)), np.float32)
        for ngrams, landmark_coefs in zip(landmarks.sets, coefficients):
            weights[
                _lookup_vocabulary_indices(landmarks.vocabulary, ngrams)
            ] += landmark_coefs / np.sqrt(len(ngrams))
        return cls(languages, landmarks.vocabulary, weights)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, using the full ``text`` as the only input.

        The score is the top language's share of the positive regression outputs, with ties broken
        alphabetically. Null texts and texts with no letters get ``und`` with score 0, as do all
        texts if the model is empty. Existing ``lang_pred`` and ``score`` columns are overwritten.
        All other columns and all rows, including duplicates, are preserved. Empty input yields an
        empty DataFrame.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        classify_udf = make_text_udf(
            lambda texts: broadcast_model.value._classify(texts),
            "lang_pred string, score double",
        )
        return with_fields(docs, classify_udf("text"))

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter ``predict`` output by ``min_score`` and ``languages`` (default: all learned)."""
        is_target_language = col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        return self.predict(docs).filter(
            is_target_language & (col("score") >= min_score)
        )

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        batches = batched(extract_ngram_sets(as_strings(texts)), _MATRIX_ROWS)
        outputs = np.concatenate(list(map(self._outputs, batches)))
        # Skip dividing by the text's norm: it affects neither the prediction nor the score.
        positive = np.maximum(outputs, 0).astype(np.float64)
        score = positive.max(axis=1, initial=0) / np.maximum(
            positive.sum(axis=1), 1e-12
        )
        predictions = [
            self.languages[row.argmax()] if row.any() else UNDETERMINED_LANGUAGE
            for row in outputs
        ]
        return as_struct(lang_pred=predictions, score=score.round(4))

    def _outputs(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return regression outputs: the presence matrix times weights, skipping zero columns."""
        presence = np.zeros((len(ngram_sets), len(self.vocabulary)), bool)
        for row, ngrams in zip(presence, ngram_sets):
            row[_lookup_vocabulary_indices(self.vocabulary, ngrams)] = True
        active_columns = np.flatnonzero(presence.any(axis=0))
        return (
            presence.take(active_columns, axis=1).astype(np.float32)
            @ self.weights[active_columns]
        )


def extract_ngram_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Yield each text's distinct n-grams of letters and word separators, shortest first.

    Each n-gram is a hash with its length encoded in the top two bits. Texts with no letters yield
    an empty array.
    """
    normalized = NormalizedTextBatch.of(texts, "LM")
    char_hashes = mix_hash64(normalized.points.astype(np.uint64))
    hashes = {
        n: rolling_hashes(char_hashes, n + 1) >> 2 | n << 62
        for n in range(MAX_NGRAM_LENGTH)
    }
    for text, (start, end) in zip(texts, pairwise(normalized.bounds.tolist())):
        if any(map(str.isalpha, text)):
            ngrams = np.sort(
                np.concatenate([hashes[n][start : end - n] for n in hashes])
            )
            yield ngrams[run_start_mask(ngrams)]
        else:
            yield char_hashes[:0]


class Landmarks:
    """Landmark n-gram sets, with a membership bitmap for each n-gram in their ``vocabulary``."""

    def __init__(self, ngram_sets: list[np.ndarray]) -> None:
        self.sets = ngram_sets
        self.vocabulary = np.unique(np.concatenate(ngram_sets))
        self._holders = np.zeros(
            (len(self.vocabulary), -(-len(ngram_sets) // 8)), np.uint8
        )
        for idx, ngrams in enumerate(ngram_sets):
            self._holders[
                _lookup_vocabulary_indices(self.vocabulary, ngrams), idx // 8
            ] |= (0x80 >> idx % 8)

    def kernel(self, ngram_sets: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the normalised kernel matrix: one row per input set, one column per landmark."""
        rows = []
        for ngrams in ngram_sets:
            bitmaps = self._holders[_lookup_vocabulary_indices(self.vocabulary, ngrams)]
            shared_counts = np.unpackbits(bitmaps, axis=1, count=len(self.sets)).sum(
                axis=0, dtype=np.uint32
            )
            rows.append(shared_counts / np.sqrt(len(ngrams)))
        return np.array(rows) / np.sqrt(list(map(len, self.sets)))


def _lookup_vocabulary_indices(
    vocabulary: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(vocabulary, ngrams)
    return indices[vocabulary.take(indices, mode="clip") == ngrams]


def _sample_balanced_examples(
    labelled: DataFrame, max_examples: int, max_languages: int
) -> DataFrame:
    """Sample full texts containing letters evenly by language, adding a per-language ``rank``."""
    labelled = labelled.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    entries = (lit(value) for row in lang_counts for value in row)
    count_by_lang = create_map(*entries).cast("map<string,long>")
    sample_key = uniform("doc_id") * count_by_lang[col("lang")] * len(lang_counts)
    sampled = labelled.select("lang", "text", sample_key.alias("draw")).filter(
        col("draw") < max_examples
    )
    examples = sampled.filter(col("text").rlike(r"\pL")).repartition(_TRAINING_TASKS)
    id_columns = {"version": xxhash64("text"), "example": monotonically_increasing_id()}
    examples = store(examples.withColumns(id_columns), "language-examples")

    # Send only the sample keys to a single task, to avoid shuffling the texts.
    keys = examples.drop("text").orderBy("draw", "lang", "version").limit(max_examples)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "version"))
    ranks = store(keys.select("example", rank.alias("rank")), "language-ranks")
    return examples.join(broadcast(ranks), "example")


def _normal_equations(
    examples: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``[K.T @ K | K.T @ Y]`` for the landmark kernel matrix K and one-vs-rest targets Y."""
    n_landmarks = len(landmarks.sets)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"], 1 << 20)
        ):
            kernel_matrix = landmarks.kernel(
                extract_ngram_sets(as_strings(rows["text"]))
            )
            targets = np.equal.outer(rows["lang"].to_pylist(), languages)
            total += kernel_matrix.T @ np.hstack([kernel_matrix, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.coalesce(_TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        n_landmarks, -1
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")
