"""Stream stored rows in ordered, size-limited micro-batches.

Spark's file source orders files by modification time, which is unrelated to row order. Rows are
therefore written once, partitioned by batch, and released to the stream one folder at a time. This
requires no sort, shuffle or per-file operation.
"""

import math
from collections import deque
from collections.abc import Callable
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.folders import Folder

# Batch boundaries are approximate percentiles. Targeting this fraction of the batch limit leaves
# headroom for the approximation error at both boundaries.
BATCH_FILL_RATIO = 0.95
_RANK_ERROR = 0.01
# Each file is read by one task. Smaller files aren't worth the task overhead.
MIN_FILE_ROWS = 4_000
MAX_FILE_ROWS = 500_000
_LONG_MAX = 2**63 - 1


def compute_batch_bounds(
    df: DataFrame, position: Column, batch_limit: int
) -> list[int]:
    """Return sorted, inclusive upper bounds that split `df` into batches. Equal positions share a batch."""
    count = df.count()
    step = max(int(batch_limit * BATCH_FILL_RATIO), 1)
    if count <= batch_limit:
        return []
    percentiles = F.expr(
        f"array({', '.join(f'{(rank - 0.5) / count}D' for rank in range(step, count, step))})"
    )
    accuracy = math.ceil(count / (batch_limit * _RANK_ERROR))
    bounds = set()
    for estimate in df.agg(
        F.percentile_approx(position.cast("double"), percentiles, accuracy)
    ).first()[0]:
        # Very large positions lose precision as doubles, so split the rounding error range at fixed intervals.
        margin = int(math.ulp(estimate))
        bounds.update(
            range(
                int(estimate) - margin,
                int(estimate) + margin + batch_limit,
                batch_limit,
            )
        )
    return sorted(bound for bound in bounds if abs(bound) <= _LONG_MAX)


def _find_batch_number(position: Column, bounds: list[int]) -> Column:
    """Return the number of bounds less than `position`, using binary search."""
    bounds_array = F.expr(
        f"array({', '.join(f'{bound}L' for bound in [*bounds, _LONG_MAX])})"
    )
    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return index + F.when(
            F.get(bounds_array, index + step - 1) < position, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance_index)


class Feed:
    """A source for one checkpointed query, with batches sized by `batch_limit` and ordered by integer `position`.

    `get_delivery(n)` returns the rows of delivery n (zero-based), or None if it hasn't arrived yet.
    Progress is persisted under `path`, with one folder per batch ID. A retried batch therefore
    reads the same rows and releases at most one subsequent batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        get_delivery: Callable[[int], DataFrame | None],
        position: Column,
        batch_limit: int,
    ):
        self._folder = Folder(spark, path)
        self._schema = schema
        self._delivery = get_delivery
        self._position = position
        self._batch_limit = batch_limit
        self._lock = RLock()
        for subfolder in ("waiting", "open", "done"):
            self._folder.make(subfolder)
        self._next_batch = max(map(int, self._folder.names("open")), default=0)
        self._last_cut = max(map(int, self._folder.names("waiting")), default=-1)
        self._waiting = self._slices()
        self._uncounted = max(self._last_cut - 1, 0)
        self._unread = 0

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame. The query must be started with options that reference this feed."""
        self.offer()
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.options(recursiveFileLookup=True, maxFileAge="100000d").parquet(
            self._folder / "open"
        )

    def offer(self) -> bool:
        """Release the next batch to the stream unless already released. Return False if none is available."""
        with self._lock:
            batch_folder = f"open/{self._next_batch}"
            if self._folder.exists(f"{batch_folder}/rows"):
                return True
            self._folder.make(batch_folder)
            if not self.has_more():
                return False
            self._folder.move(self._waiting.popleft(), f"{batch_folder}/rows")
            return True

    def advance(self, finished_batch_id: int) -> None:
        """Advance past a written batch. The previous batch is committed, so archive it out of the file listing."""
        with self._lock:
            if self._folder.exists(committed_folder := f"open/{finished_batch_id - 1}"):
                self._folder.move(committed_folder, f"done/{finished_batch_id - 1}")
            self._next_batch = finished_batch_id + 1
            self.offer()

    def has_more(self) -> bool:
        """Return whether any rows have yet to be released to the stream."""
        with self._lock:
            while (
                not self._waiting
                and (delivery_df := self._delivery(self._last_cut + 1)) is not None
            ):
                self._cut(delivery_df)
            return bool(self._waiting)

    def backlog(self, rows_read: int, last_position: int) -> int:
        """Return the unread row count after a batch. Call once per batch; each delivery is counted only once."""
        self._unread = max(self._unread - rows_read, 0)
        while (delivery_df := self._delivery(self._uncounted)) is not None:
            self._unread += delivery_df.filter(self._position > last_position).count()
            self._uncounted += 1
        return self._unread

    def _cut(self, df: DataFrame) -> None:
        batch_number = _find_batch_number(
            self._position, compute_batch_bounds(df, self._position, self._batch_limit)
        )
        rows_per_core = math.ceil(
            self._batch_limit / df.sparkSession.sparkContext.defaultParallelism
        )
        writer = df.select(
            *self._schema.names, batch_number.alias("slice")
        ).write.partitionBy("slice")
        writer.option(
            "maxRecordsPerFile", min(max(rows_per_core, MIN_FILE_ROWS), MAX_FILE_ROWS)
        )
        self._folder.write_draft(writer).publish_as(f"waiting/{self._last_cut + 1}")
        self._last_cut += 1
        self._waiting = self._slices()

    def _slices(self) -> deque[str]:
        names = (
            name
            for name in self._folder.names(f"waiting/{self._last_cut}")
            if name.startswith("slice=")
        )
        return deque(
            f"waiting/{self._last_cut}/{name}"
            for name in sorted(names, key=lambda name: (len(name), name))
        )
