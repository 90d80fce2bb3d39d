"""Spark session setup, shared working folders and lineage truncation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column would take longer than a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch of the load job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Sorting or grouping this many narrow rows takes at most a few hundred MB.
ROWS_PER_TASK = 250_000

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_SETTING, None) is None:
        # A stream commits one state store per shuffle partition; the default of 200 would overload one machine.
        spark.conf.set(SHUFFLE_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    return folder


def allocate_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for the tables and checkpoints of one run.

    These paths are not cleaned up, because results are read from them lazily. They are grouped
    by application ID and can be deleted once the application has finished.
    """
    return f"{get_shared_folder(spark)}/tillroll/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so the result survives executor loss.

    This also prepares the small side of a join. Spark knows the written table's actual size and
    broadcasts it only below the broadcast threshold. Otherwise both sides get a new shuffle, which
    lets adaptive query execution split a skewed key across tasks.
    """
    spark = rows.sparkSession
    path = allocate_work_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition `df` across all cores ahead of an expensive per-row transformation.

    A DataFrame with at least one partition per core, as any large table has, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *columns)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def tasks_sized_for(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> Iterator[None]:
    """Scale scan and shuffle partition counts with `row_count` inside the block, to limit task size.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory usage for narrow rows.
    """
    num_partitions = str(
        max(spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task))
    )
    settings = {
        SHUFFLE_SETTING: num_partitions,
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs don't queue behind each other.

    Waits for all actions to finish before returning or raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
