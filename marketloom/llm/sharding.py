"""Deterministic shuffling into balanced shards, using a Feistel permutation of the row numbers.

Rows are numbered in key order, and row ``i`` of ``n`` moves to position ``permute(i)``. Positions
are assigned round-robin: position ``p`` is slot ``p // n_shards`` of shard ``p % n_shards``. The
mapping is plain arithmetic in both directions, so a training job can look up a row's slot, or a
slot's row, without an index.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from marketloom.llm.frames import add_row_numbers
from marketloom.llm.words import splitmix64_finalize, seeded_keys

# Four rounds make a Feistel network pseudo-random; small domains mix better with a few more.
_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1``.

    The network's domain is ``size`` rounded up to a power of four. Outputs at or above ``size`` are
    permuted again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def apply(self, values: Sequence[int]) -> np.ndarray:
        """Apply the permutation to ``values``."""
        return self._walk(values, seeded_keys(self.seed, _STEPS))

    def invert(self, values: Sequence[int]) -> np.ndarray:
        """Apply the inverse permutation to ``values``."""
        return self._walk(values, seeded_keys(self.seed, _STEPS)[::-1])

    def _walk(self, values: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        shift = np.uint64(half_bits)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> shift, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64_finalize(right + key) & mask)
        # The final swap makes the network invertible by reversing the round keys.
        return (right << shift) | left


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``. Slots are contiguous from 0; shard sizes differ by at most one.

    The result depends on the data and the seed, not on file layout, row order or partitioning.
    Every row gets a unique slot: null keys are numbered first, ties are broken by row hash, and
    duplicate rows are numbered consecutively. Text is not inspected. Empty input stays empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    numbered, n_rows = add_row_numbers(df, order_by, "slot")
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    return numbered.withColumn("slot", permute("slot")).withColumns(
        {
            "shard": (col("slot") % n_shards).cast("int"),
            "slot": expr(f"slot DIV {n_shards}"),
        }
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to new ``<path>/shard=<n>`` partitions.

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
