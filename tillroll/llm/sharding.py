"""A reproducible shuffle of a corpus into equal-sized shards.

Rows are numbered in a given sort order, permuted with a seeded permutation, and assigned to shards
round-robin. The seed and row count are enough to map a row number to its slot, or a slot back to its
row number, without a lookup table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import splitmix64
from tillroll.llm.documents import pack_documents, unpack_documents
from tillroll.operators.running import with_global_running_sums
from tillroll.session import materialize

FEISTEL_STEPS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of `range(size)`.

    A Feistel network permutes integers of an even bit width. Cycle walking reapplies the network until
    the result is below `size`, which takes fewer than four passes on average (Black and Rogaway,
    "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map `indices` to their permuted positions."""
        return self._walk(indices, lambda values: self._network(values, self._keys()))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted `positions` back to their original indices."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, FEISTEL_STEPS + 1, dtype=np.uint64)
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ splitmix64(right + key) & mask
        return right << half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(values, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers below {self.size} are permuted.")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    Row n (zero-based, sorted by `order` with nulls first) maps to position p of the `FeistelPermutation`,
    which is slot `p // num_shards` of shard `p % num_shards`. The assignment is independent of input
    partitioning. Rows that tie on `order`, including duplicates, each get their own slot, and only
    tied rows may swap between runs. Existing `shard` or `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    # Sort only the keys. A materialized row id spreads ties across tasks and is the join key back to the row.
    packed = materialize(
        pack_documents(
            df,
            F.struct(*order).alias("key"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    ranked = with_global_running_sums(
        packed.select("key", "serial"), ["key", "serial"], {"rank": F.lit(1)}
    )
    permutation = FeistelPermutation(packed.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    with_positions = packed.join(
        ranked.select("serial", permute(F.col("rank") - 1).alias("position")), "serial"
    )
    return unpack_documents(
        with_positions,
        shard=F.expr(f"int(position % {num_shards})"),
        slot=F.expr(f"position DIV {num_shards}"),
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Write Parquet to a new directory, partitioned as `shard=<n>`, with each shard's files in slot order."""
    sharded = assign_shards(df, num_shards, seed, order).repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
