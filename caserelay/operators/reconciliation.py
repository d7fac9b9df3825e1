"""Find the IDs that differ between two tables, using sketches sized to the difference.

Each side builds an invertible Bloom lookup table (Eppstein, Goodrich, Uyeda and Varghese,
"What's the difference?"). A row hashes to four cells, each storing a count and the XOR of its rows'
IDs and hashes. Subtracting the sketches cancels all common rows. A pure cell (one with a single row
left) reveals that row's ID, and peeling the row exposes more pure cells. Sketches are split by ID
into size-bounded shards, so they can be decoded in parallel however large the difference is.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, explode

from caserelay.shipping import ship_library
from caserelay.storage.scratch import materialize

INITIAL_CELLS = 1_024
CELLS_PER_SHARD = 16_384

_NUM_SUBTABLES = 4
# Decoding needs 1.3 cells per row of the symmetric difference. The rest covers estimation error.
_CELLS_PER_ROW = 2
_MAX_ATTEMPTS = 8
_LOW_BITS_MASK = 0x7FFFFFFF
_XOR_COLUMNS = ("id", "hash", "seal")


class SketchDecodeError(RuntimeError):
    """Raised when every sketch size fails to decode, as happens if one side has duplicate rows."""


@dataclass(frozen=True)
class SketchLayout:
    """Sketch parameters that must match on both sides: approximate cell count and hash seed."""

    cells: int
    seed: int = 0

    @property
    def shards(self) -> int:
        """The number of independent shards in the sketch."""
        return ceil(self.cells / CELLS_PER_SHARD)

    @property
    def width(self) -> int:
        """The number of cells in each of a shard's four subtables. A row maps to one in each."""
        return ceil(self.cells / self.shards / _NUM_SUBTABLES)


@dataclass(frozen=True)
class ReconciliationResult:
    """The distinct differing ``ids`` and the layouts attempted, the last of which succeeded."""

    ids: DataFrame
    attempts: tuple[SketchLayout, ...]


def find_differing_ids(
    left: DataFrame, right: DataFrame, initial_cells: int = INITIAL_CELLS
) -> ReconciliationResult:
    """Compare two tables by their unique ``id`` and a ``fingerprint`` of the other columns.

    Only the sketches are shuffled. An undersized sketch still estimates the size of the
    difference, so two attempts are usually enough.
    """
    attempts = [SketchLayout(initial_cells)]
    while len(attempts) <= _MAX_ATTEMPTS:
        layout = attempts[-1]
        shards = decode(build_sketch(left, layout), build_sketch(right, layout), layout)
        shards = materialize(shards, "difference")
        decode_failed, estimated_diff = shards.agg(
            bool_or("is_stuck"), F.sum("estimate")
        ).first()
        if not decode_failed:
            return ReconciliationResult(
                shards.select(explode("ids").alias("id")), tuple(attempts)
            )
        num_cells = max(2 * layout.cells, ceil(_CELLS_PER_ROW * estimated_diff))
        attempts.append(SketchLayout(num_cells, layout.seed + 1))
    raise SketchDecodeError(f"{layout.cells} cells do not decode; are the ids unique?")


def build_sketch(df: DataFrame, layout: SketchLayout) -> DataFrame:
    """Build a table's non-empty sketch cells, which store only counts and XORed IDs and hashes."""
    cell_exprs = (
        f"{subtable * layout.width} + (shiftright(hash, {16 * subtable}) & 65535) % {layout.width}"
        for subtable in range(_NUM_SUBTABLES)
    )
    hashed = df.selectExpr("id", f"xxhash64({layout.seed}, id, fingerprint) AS hash")
    return _aggregate_cells(
        hashed.selectExpr(
            f"pmod(xxhash64(id), {layout.shards}) AS shard",
            f"explode(array({', '.join(cell_exprs)})) AS cell",
            "1L AS rows",
            "id",
            "hash",
            f"(hash & {_LOW_BITS_MASK}) * (shiftright(hash, 32) & {_LOW_BITS_MASK}) AS seal",
        )
    )


def decode(left: DataFrame, right: DataFrame, layout: SketchLayout) -> DataFrame:
    """Subtract two sketches and return the recovered ``ids`` for each shard that differs.

    If ``is_stuck`` is true, the IDs are incomplete. ``estimate`` approximates the size of the
    shard's symmetric difference from the variance of its cell counts.
    """
    ship_library(left.sparkSession)
    cells = _aggregate_cells(left.unionByName(right.withColumn("rows", -col("rows"))))
    shards = cells.filter("rows != 0 OR hash != 0").groupBy("shard")
    width = layout.width
    return shards.applyInArrow(
        lambda shard: _decode_shard(shard, width),
        "ids array<bigint>, is_stuck boolean, estimate double",
    )


def _aggregate_cells(cells: DataFrame) -> DataFrame:
    xor_aggs = (bit_xor(name).alias(name) for name in _XOR_COLUMNS)
    return cells.groupBy("shard", "cell").agg(F.sum("rows").alias("rows"), *xor_aggs)


def _decode_shard(shard: pa.Table, width: int) -> pa.Table:
    cells = np.zeros((1 + len(_XOR_COLUMNS), _NUM_SUBTABLES * width), np.int64)
    cells[:, shard["cell"].to_numpy()] = [
        shard[name].to_numpy() for name in ("rows", *_XOR_COLUMNS)
    ]
    counts, ids, hashes, checksums = cells
    estimated_diff = counts.var() * width

    decoded_ids = []
    while len(decoded_ids) <= len(counts):
        # Multiplication does not distribute over XOR, so the checksum matches only in pure cells.
        checksum_matches = checksums == (hashes & _LOW_BITS_MASK) * (
            hashes >> 32 & _LOW_BITS_MASK
        )
        pure_cells = np.flatnonzero((np.abs(counts) == 1) & checksum_matches)
        if not len(pure_cells):
            break
        signs, pure_ids, pure_hashes, pure_checksums = np.unique(
            cells[:, pure_cells], axis=1
        )
        decoded_ids += pure_ids.tolist()
        for subtable in range(_NUM_SUBTABLES):
            indices = subtable * width + (pure_hashes >> 16 * subtable & 65535) % width
            np.subtract.at(counts, indices, signs)
            for xor_sums, values in (
                (ids, pure_ids),
                (hashes, pure_hashes),
                (checksums, pure_checksums),
            ):
                np.bitwise_xor.at(xor_sums, indices, values)
    distinct_ids = np.unique(np.array(decoded_ids, np.int64))
    return pa.table(
        {"ids": [distinct_ids], "is_stuck": [cells.any()], "estimate": [estimated_diff]}
    )
