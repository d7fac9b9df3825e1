"""Test chunking against the reference tokenizer, and packing with round-trip and lower-bound checks."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caserelay.llm import tokens
from caserelay.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    chunk_with_defaults,
)
from caserelay.llm.tokens import DEFAULT_TOKENIZER, tokenize_and_chunk
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 'll ΟΔΟΣ İstanbul e\u0301 \u0301x a\u2003b\x85c\x1cd 1234,5 <|endoftext|>x \u00a0",
    "so.\u0301 a.,b it's. x...y e.g., end",
    ". after a letter",
    generate_prose(1, 9_000, "de"),
    *(generate_prose(n, 7 * n, "ru") for n in range(30)),
]


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(filename: str) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    )
    return [np.array([*ids, 1], "<u4").tobytes() for ids in encoded]


def get_bin_loads(placements: list, capacity: int) -> list[int]:
    loads = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return list(loads.values())


@given(st.lists(st.integers(1, 20), max_size=40))
def test_assigns_each_item_to_fullest_bin_that_fits(lengths):
    loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, 20)[:2]):
        assert offset == max(
            (load for load in loads.values() if load + length <= 20), default=0
        )
        assert offset == loads[bin_id]
        loads[bin_id] += length


def test_chunk_token_ids_match_reference_tokenizer(spark, tmp_path):
    docs = with_conflicting_columns(table(spark, enumerate(TEXTS)), "length offset")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placements = pack_documents(spark, str(tmp_path)).collect()
    expected = [
        (
            doc_id,
            chunk_index,
            byte_offset // 4,
            len(ids[byte_offset : byte_offset + 16_384]) // 4,
            zlib.crc32(ids[byte_offset : byte_offset + 16_384]),
        )
        for doc_id, ids in enumerate(reference_token_ids(DEFAULT_TOKENIZER))
        for chunk_index, byte_offset in enumerate(range(0, len(ids), 16_384))
    ]
    assert sorted(row[:5] for row in placements) == expected
    loads = get_bin_loads(placements, 4_096)
    assert len(loads) == ceil(sum(loads) / 4_096)


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    encoder = tokens._Encoder(
        Path(get_tokenizer_path(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    )
    for text, expected in zip(TEXTS, reference_token_ids(DEFAULT_TOKENIZER)):
        assert (
            encoder.by_word(pa.array([text], pa.string()))[0].tobytes() == expected[:-4]
        )


def test_documents_round_trip_through_packed_sequences(spark):
    chunks_df = tokenize_and_chunk(
        table(spark, enumerate(TEXTS)), 256, 1, get_tokenizer_path("byte_bpe_50k.json")
    )
    packed_df = BestFitPacker(256, group_items=20).pack(chunks_df)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    documents = [b""] * len(TEXTS)
    for row in sorted(packed_df.collect()):
        documents[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert documents == reference_token_ids("byte_bpe_50k.json")


def test_merging_underfull_bins_limits_fragmentation_from_small_groups(spark):
    rows = [(n or None, 0, Random(n).randint(1, 12)) for n in range(1_500)] + [
        (7, 0, 5)
    ] * 3
    chunks_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long"), "item"
    )
    placements = BestFitPacker(1_000, group_items=10).pack(chunks_df).collect()
    loads = get_bin_loads(placements, 1_000)
    assert len(placements) == len(rows) and len(loads) <= 1.5 * ceil(sum(loads) / 1_000)


def test_terminates_on_unmergeable_bins_and_rejects_oversized_chunks(spark):
    chunks_df = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "60L AS length"
    )
    assert (
        get_bin_loads(BestFitPacker(100, group_items=10).pack(chunks_df).collect(), 100)
        == [60] * 200
    )
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFitPacker(50).pack(chunks_df)


def test_handles_empty_input(spark):
    assert BestFitPacker().pack(chunk_with_defaults(table(spark, []))).collect() == []
