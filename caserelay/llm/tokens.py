"""Tokenize and chunk documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from caserelay.llm.arrays import as_strings, counts_to_offsets, expand_ranges
from caserelay.llm.corpus import map_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 10_000
_REMEMBERED_BYTES = 32 << 20


def tokenize_and_chunk(
    docs: DataFrame,
    chunk_size: int,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into chunks of up to ``chunk_size``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, the chunk's ``start`` and ``length``
    in tokens, and its ``ids`` as little-endian unsigned 32-bit integers. Null or empty text
    produces only the EOS token.

    The tokenizer file defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR`` and does not need to
    exist on the executors. Set ``word_by_word`` if the tokenizer splits on whitespace and discards
    it: each distinct word is then encoded once per worker and cached, which produces the same ids
    many times faster.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _get_encoder(tokenizer_json_bc.value)
        ids, offsets = (encoder.by_word if word_by_word else encoder.whole)(
            batch["text"]
        )
        ids, doc_lengths = (
            np.insert(ids, offsets[1:], eos_token_id).astype("<u4"),
            np.diff(offsets) + 1,
        )
        row_indices, chunk_indices = expand_ranges(
            np.zeros_like(doc_lengths), -(-doc_lengths // chunk_size)
        )
        chunk_lengths = np.minimum(
            doc_lengths[row_indices] - chunk_indices * chunk_size, chunk_size
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * chunk_size,
                "length": chunk_lengths,
                "ids": [
                    chunk.tobytes()
                    for chunk in np.split(ids, counts_to_offsets(chunk_lengths)[1:-1])
                ],
            }
        )

    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        tokenize_batch,
        _CHUNK_SCHEMA,
        _SLICE_BYTES,
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and the offsets that delimit each text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._counts = np.empty(0, int)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in a single tokenizer call."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in as_strings(texts)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), counts_to_offsets(
            [len(token_ids) for token_ids in ids]
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts using the word cache, calling the tokenizer only for cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_half()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(
                words.dictionary.take(cache_misses[start : start + _WORDS_PER_CALL])
            )
        # Arrow's memory pool would otherwise retain the memory of old copies of the word array.
        pa.default_memory_pool().release_unused()

        word_indices = words.indices.to_numpy()
        counts = self._counts[cache_indices][word_indices]
        ids = self._ids[
            expand_ranges(
                counts_to_offsets(self._counts)[cache_indices][word_indices], counts
            )[1]
        ]
        return (
            ids,
            counts_to_offsets(counts)[
                counts_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _learn(self, words: pa.Array) -> None:
        encoding = self._tokenizer.encode(
            as_strings(words), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.append(self._ids, np.array(encoding.ids, np.uint32))
        self._counts = np.append(self._counts, counts)

    def _forget_half(self) -> None:
        """Evict the newer half of the cache, since words seen first tend to be more frequent."""
        n_retained = len(self._words) // 2
        self._words, self._counts = self._words[:n_retained], self._counts[:n_retained]
        self._ids = self._ids[: self._counts.sum()]


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _Encoder:
    return _Encoder(tokenizer_json)
