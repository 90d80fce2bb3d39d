"""Read CSV exports into raw records, which `operators.csv_records` parses into invoice lines.

Files are UTF-8, with or without a byte order mark. Their arrival order is determined by
modification time, then by file name.

Quoted fields may contain line breaks, so Spark's CSV source reads each multiline file in a single
task. This reader instead splits files of any size into chunks of lines, and merges chunks only
where a record spans the boundary between them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.csv_text import (
    has_unclosed_quote,
    first_record,
    split_fields,
    split_records,
)
from tillroll.operators.csv_records import parse_header_layout
from tillroll.session import materialize

# A prime, so that records with a fixed number of lines don't span every chunk boundary.
CHUNK_LINES = 9973
# Maximum number of lines merged in one task when quoted fields span consecutive chunk boundaries.
MAX_JOINED_LINES = 1_000_000

_FILE_KEY = ["file_id", "file_name"]
_CHUNK_KEY = [*_FILE_KEY, "place"]


def read_records(
    spark: SparkSession, path: str, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Read CSV records from a file, folder or glob. `record_no` increases within a file and may have gaps.

    An unclosed quote turns the rest of its file into one field. If that exceeds `MAX_JOINED_LINES`,
    the job fails with the file name and line number before any task merges the text.
    """
    chunks_df = materialize(
        _merge_split_records(
            _build_chunks(spark.read.text(path, lineSep="\n"), chunk_lines)
        )
    )
    layouts_df = (
        chunks_df.withColumn("header", first_record(F.col("text")))
        .filter("header <> ''")
        .groupBy(_FILE_KEY)
        .agg(
            F.min("lines_before").alias("header_no"),
            F.min_by("header", "lines_before").alias("header"),
        )
        .withColumn("names", split_fields(F.col("header")))
        .select(
            *_FILE_KEY, "header_no", parse_header_layout(F.col("names")).alias("layout")
        )
    )
    return (
        chunks_df.join(materialize(layouts_df), _FILE_KEY)
        .select(
            "*", F.posexplode(split_records(F.col("text"))).alias("number", "record")
        )
        .selectExpr(
            *_FILE_KEY,
            "layout",
            "lines_before + number - header_no AS record_no",
            "record",
        )
        .filter("record_no > 0")
    )


def _concat_in_order(place: str) -> Column:
    """Return an aggregate that concatenates a group's `text` values, ordered by the column named by `place`."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(place, "text")))["text"], ""
    ).alias("text")


def _build_chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Group lines into chunks of at most `chunk_lines`, each with its `text` and file position (`place`)."""
    return (
        lines.selectExpr(
            "unix_micros(_metadata.file_modification_time) AS file_id",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
            r"value || '\n' AS text",
        )
        .groupBy(
            *_FILE_KEY,
            F.expr(f"struct(block, line DIV {chunk_lines:d} AS chunk) AS place"),
        )
        .agg(F.count("*").alias("lines"), _concat_in_order("line"))
    )


def _merge_split_records(chunks_df: DataFrame) -> DataFrame:
    """Merge each chunk that starts inside a quoted field into the previous one, and compute `lines_before`.

    Each chunk is scanned twice, once assuming it starts outside quotes and once inside. It either
    resets the quote state (both scans end in the same state), preserves it or toggles it. The actual
    state follows from the last reset and the toggles since, so the per-file window needs no text.
    """
    text = F.col("text")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    running_window = (
        Window.partitionBy(_FILE_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding = running_window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + F.col("flips")),
        ignorenulls=True,
    )
    starts_unquoted = (
        F.zeroifnull(last_reset.over(preceding))
        + F.zeroifnull(F.max("flips").over(preceding))
    ) % 2 == 0
    error_message = "printf('A quote after line %d of %s seems never to be closed.', lines_before, file_name)"
    offsets_df = (
        chunks_df.withColumn("opens", has_unclosed_quote(text))
        .withColumn("stays_open", has_unclosed_quote(F.concat(F.lit('"'), text)))
        .withColumn("flips", F.count_if(opens & ~stays_open).over(running_window))
        .withColumn(
            "start",
            F.when(starts_unquoted, F.zeroifnull(F.sum("lines").over(preceding))),
        )
        .withColumn("lines_before", F.max("start").over(running_window))
        .withColumn(
            "runs_away",
            F.sum("lines").over(preceding) - F.col("lines_before") > MAX_JOINED_LINES,
        )
        .selectExpr(
            *_CHUNK_KEY,
            f"IF(runs_away, raise_error({error_message}), lines_before) AS lines_before",
        )
    )
    return (
        chunks_df.join(offsets_df, _CHUNK_KEY)
        .groupBy(*_FILE_KEY, "lines_before")
        .agg(_concat_in_order("place"))
    )
