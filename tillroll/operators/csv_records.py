"""Parse CSV exports into invoice lines, using each file's own header.

Spark's CSV source applies one column order to all files and can't tell a short record from one
with empty fields, so records are split with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import first_record, split_fields, split_records
from tillroll.functions.fields import strip_white_space
from tillroll.schemas import FIELDS, WIRE_NAMES
from tillroll.session import materialize

RECORD_ORDER = ["file_id", "file_name", "record_no"]

# Default values for columns missing from a file; all other fields default to an empty string.
MISSING_COLUMN_DEFAULTS = {"quantity": "0", "unit_price": "0"}


def parse_header_layout(header_names: Column) -> Column:
    """Return a header's column count (`width`) and the zero-based positions of the eight fields (`places`).

    If a column name is duplicated, its last occurrence is used.
    """
    reverse_positions = (
        F.array_position(F.reverse(header_names), name).cast("int")
        for name in WIRE_NAMES.values()
    )
    positions = (
        F.size(header_names) - F.nullifzero(position) for position in reverse_positions
    )
    return F.struct(
        F.size(header_names).alias("width"), F.array(*positions).alias("places")
    )


def split_csv_records(files: DataFrame) -> DataFrame:
    """Explode each `csv_text` into one row per data `record`, numbered from 1, with its file's `layout`."""
    text = F.col("csv_text")
    return (
        files.withColumn("names", split_fields(first_record(text)))
        .withColumn("layout", parse_header_layout(F.col("names")))
        .select(
            "file_id",
            "file_name",
            "layout",
            F.posexplode(split_records(text)).alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("record_no", F.col("record_no").cast("long"))
        # File sizes are skewed, so repartition the records before parsing their fields.
        .repartition("file_id", "record_no")
    )


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse each record into its eight fields, stripping surrounding whitespace.

    If a record has fewer fields than its header, its raw text is stored in `short_record`, which is
    null otherwise. Extra fields and unknown columns are ignored.
    """

    def extract_field(index: int, name: str) -> Column:
        value = strip_white_space(f"get(fields, layout.places[{index}])")
        return F.coalesce(value, F.lit(MISSING_COLUMN_DEFAULTS.get(name, ""))).alias(
            name
        )

    return records.withColumn("fields", split_fields(F.col("record"))).select(
        *RECORD_ORDER,
        F.expr("CASE WHEN size(fields) < layout.width THEN record END AS short_record"),
        *(extract_field(index, name) for index, name in enumerate(FIELDS)),
    )


def audit_csv_files(files: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, short and long record counts, and which file it duplicates."""
    header_names = F.col("names")
    expected_names = F.lit(list(WIRE_NAMES.values()))
    header = first_record(F.col("csv_text"))
    headers = materialize(
        files.withColumn(
            "names", F.when(header != "", split_fields(header)).otherwise(F.array())
        ).select(
            "file_id",
            "file_name",
            F.array_except(expected_names, header_names).alias("missing_columns"),
            F.array_except(header_names, expected_names).alias("unknown_columns"),
            F.sha2("csv_text", 256).alias("digest"),
        )
    )
    original_files = materialize(
        headers.groupBy("digest").agg(F.min("file_id").alias("original"))
    )
    field_count_diff = F.size(split_fields(F.col("record"))) - F.col("layout.width")
    count_exprs = {
        "record_count": F.count("*"),
        "short_records": F.count_if(F.col("surplus") < 0),
        "long_records": F.count_if(F.col("surplus") > 0),
    }
    record_counts = (
        split_csv_records(files)
        .withColumn("surplus", field_count_diff)
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        headers.join(original_files, "digest")
        .join(record_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop("digest", "original")
    )
