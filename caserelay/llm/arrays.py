"""Vectorized NumPy and Arrow helpers for processing batches of text within a task."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
NEWLINE = ord("\n")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - counts_to_offsets(counts)[:-1])[range_idx],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of consecutive True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the True values between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that gives 64-bit values a pseudorandom order."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash per window of ``width`` unsigned values, in log(width) passes."""
    if width == 1:
        return values
    half = width // 2
    count = max(len(values) - width + 1, 0)
    modulus = 1 << 8 * values.itemsize
    half_hashes = rolling_hashes(values, half)
    hashes = (
        half_hashes[:count] * pow(_GOLDEN, half, modulus)
        + half_hashes[half : half + count]
    )
    return hashes * (_GOLDEN % modulus) + values[width - 1 :] if width % 2 else hashes


def hash_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 32-bit hashes to slots in a hash table of size ``2 ** bits``."""
    return (hashes * (_GOLDEN >> 32)) >> (32 - bits)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating null as empty and replacing invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_struct(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def replace_rows(
    texts: pa.Array, row_indices: np.ndarray, new_texts: list[str]
) -> pa.Array:
    """Return ``texts`` with the values at ``row_indices`` replaced by ``new_texts``."""
    take_indices = np.arange(len(texts))
    take_indices[row_indices] = len(texts) + np.arange(len(row_indices))
    return pa.concat_arrays([texts, pa.array(new_texts, texts.type)]).take(take_indices)


@dataclass(frozen=True)
class WordBatch:
    """Newline-terminated texts in a single UTF-8 buffer, tokenized on ASCII whitespace.

    Text ``i`` starts at byte offset ``bounds[i]`` and word index ``firsts[i]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize texts into a word batch."""
        encoded = as_bytes(texts)
        # Pad with spaces so that ``span_hashes`` can read eight bytes from any position.
        data = np.frombuffer(b"\n".join([*encoded, b" " * 8]), np.uint8)
        bounds = counts_to_offsets([len(text) + 1 for text in encoded])
        starts, ends = find_true_runs((data != SPACE) & ((data < 0x09) | (data > 0x0D)))
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every ``width``-word window within a single text."""
        return expand_ranges(
            self.firsts[:-1], np.maximum(np.diff(self.firsts) - width + 1, 0)
        )[1]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span, computed in eight-byte chunks."""
        chunks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = ends - starts

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix_hash64(
                mix_hash64(chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_idx, chunk_idx = expand_ranges(np.ones_like(long_spans), tail_counts)
        tail_hashes = hash_chunks(
            starts[long_spans][span_idx] + 8 * chunk_idx,
            lengths[long_spans][span_idx] - 8 * chunk_idx,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    """Map code points in the given Unicode major categories to lowercase, and others to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    all_chars = map(chr, range(len(table)))
    allowed_chars = [
        char for char in all_chars if unicodedata.category(char)[0] in categories
    ]
    table[list(map(ord, allowed_chars))] = [
        ord(char.lower()[0]) for char in allowed_chars
    ]
    return table


@dataclass(frozen=True)
class NormalizedTextBatch:
    """Texts as one array of lowercase code points, with each separator run collapsed to a space.

    Text ``i`` starts at ``bounds[i]`` and has a leading and a trailing space. A text with no
    retained characters is a single space.
    """

    points: np.ndarray
    bounds: np.ndarray
    kept: np.ndarray

    @classmethod
    def of(cls, texts: list[str], categories: str) -> NormalizedTextBatch:
        """Normalize texts, keeping the given Unicode major categories, such as ``"LN"``."""
        padded = "".join(f" {text} " for text in texts).encode("utf-32-le")
        code_points = _build_normalization_table(categories).take(
            np.frombuffer(padded, "<u4")
        )
        bounds = counts_to_offsets([len(text) + 2 for text in texts])
        keep_mask = code_points != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[bounds[:-1]] = True
        kept_indices = np.flatnonzero(keep_mask)
        return cls(
            code_points.take(kept_indices),
            np.searchsorted(kept_indices, bounds),
            kept_indices,
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def original(self, positions: np.ndarray) -> np.ndarray:
        """Map normalized positions back to code point offsets in their original texts."""
        return self.kept[positions] - self.kept[self.bounds[self.owners(positions)]] - 1
