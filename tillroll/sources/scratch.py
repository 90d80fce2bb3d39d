"""Temporary tables for intermediate results, deleted once the job no longer needs them."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import session_settings, allocate_work_folder
from tillroll.sources.folders import Draft, Folder

# Shuffle files aren't reused once a step is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class Scratch:
    """Temporary tables in the shared folder that survive executor loss and are deleted when the `with` block exits.

    Results read after the block must not depend on these tables; call `materialize` inside the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[Draft] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        while self._written:
            self._written.pop().discard()

    def table(self, df: DataFrame, **options: str) -> DataFrame:
        """Write `df` to a temporary table and read it back. `options` are passed to the Parquet writer."""
        path = allocate_work_folder(self.spark, "scratch")
        parent, _, name = path.rpartition("/")
        with session_settings(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            draft = Folder(self.spark, parent).write_draft(
                df.write.options(**_COMPRESSION_OPTIONS, **options)
            )
        self._written.append(draft)
        draft.publish_as(name)
        return self.spark.read.schema(df.schema).parquet(path)
