"""Dropping the rows whose key is not in a set, at the scan and so before any shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, get
from pyspark.sql.types import ArrayType

from caserelay.functions.quoting import name_sql
from caserelay.operators.skew import MAX_BROADCAST_BYTES, MAX_BROADCAST_KEYS
from caserelay.schema import BIGINT, build_schema
from caserelay.session import create_small_df

BITS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over integer keys, in built-in functions only.

    All bits of a key lie in one 64-bit word, so building the filter is a ``bit_or`` aggregate and
    a probe is one array access in generated code. With ``BITS_PER_KEY``, about one foreign key in
    200 gets through, and with a quarter of that one in six. A key of the set always does.
    """

    words: Column
    word_count: int
    probes: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, most_bytes: int) -> BloomFilter | None:
        """A filter of about ``count`` keys; ``None`` if ``most_bytes`` are too few to help."""
        word_count = min(ceil(max(count, 1) * BITS_PER_KEY / 64), most_bytes // 8)
        probes = min(5, round(0.4 * 64 * word_count / max(count, 1)))
        if not probes:
            return None
        word, mask = _get_word_and_mask(*keys.columns, word_count, probes)
        places, masks = keys.groupBy(word).agg(bit_or(mask)).toArrow().columns
        words = np.zeros(word_count, np.int64)
        words[places.to_numpy()] = masks.to_numpy()
        held = create_small_df(
            keys.sparkSession, [(words,)], build_schema(words=ArrayType(BIGINT))
        )
        return cls(held.scalar(), word_count, probes)

    def might_hold(self, key: str) -> Column:
        """False only for a key that is not in the set."""
        word, mask = _get_word_and_mask(key, self.word_count, self.probes)
        return get(self.words, word).bitwiseAND(mask) == mask


def _get_word_and_mask(key: str, word_count: int, probes: int) -> tuple[Column, Column]:
    """A key's word, from the upper half of its hash, and its bits there, from the lower half."""
    hashed = f"xxhash64(bigint({name_sql(key)}))"
    bits = (
        f"shiftleft(1L, int(shiftright({hashed}, {6 * n}) & 63))" for n in range(probes)
    )
    return expr(f"int(shiftrightunsigned({hashed}, 32) % {word_count})"), expr(
        " | ".join(bits)
    )


@dataclass(frozen=True)
class JoinKeyPrefilter:
    """Cuts a large table down to about the rows that an exact join on some keys will want.

    Up to ``broadcast_keys`` keys are sent to the scan as they are, and more as a Bloom filter of
    at most ``bloom_bytes``. Beyond some 400 million keys that lets everything through and is left
    out. No wanted row is ever dropped, so the join's result is the same in every case.
    """

    broadcast_keys: int = MAX_BROADCAST_KEYS
    bloom_bytes: int = MAX_BROADCAST_BYTES

    def of(self, keys: DataFrame, count: int) -> Callable[[DataFrame], DataFrame]:
        """A step for tables with the one column of ``keys``, which has ``count`` rows."""
        [key] = keys.columns
        if count <= self.broadcast_keys:
            return lambda rows: rows.join(broadcast(keys), key, "left_semi")
        bloom = BloomFilter.of(keys, count, self.bloom_bytes)
        return lambda rows: (
            rows if bloom is None else rows.filter(bloom.might_hold(key))
        )
