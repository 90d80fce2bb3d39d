"""Data quality checks on the raw feed, before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import ASCII_WHITE_SPACE, FIELD_PARSERS
from tillroll.operators.cleaning import HAS_KEY
from tillroll.schemas import FIELDS, LINE_KEY
from tillroll.session import materialize


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each raw field: null, blank, padded, unparseable and distinct counts, and max length.

    Rows are grouped by value first, so each distinct value is checked only once.
    """
    name, value = F.col("field_name"), F.col("value")
    value_counts = (
        lines.unpivot([], list(FIELDS), "field_name", "value")
        .groupBy(name, value)
        .count()
    )
    all_fields = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(FIELDS))).alias("field_name")
    )
    trimmed = F.btrim(value, F.lit(ASCII_WHITE_SPACE))
    is_unparseable = F.coalesce(
        *(
            F.when(name == field, parser("value").isNull())
            for field, parser in FIELD_PARSERS.items()
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            count_lines_where(value.isNull()).alias("null_count"),
            count_lines_where(trimmed == "").alias("blank_count"),
            count_lines_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            count_lines_where((trimmed != "") & is_unparseable).alias(
                "unreadable_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_duplicate_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per duplicate business key, with its version count and conflicting fields."""
    non_key_cols = sorted(set(FIELDS) - set(LINE_KEY))
    hashed_lines = lines.filter(HAS_KEY).withColumn("key_hash", F.xxhash64(*LINE_KEY))
    # Duplicates are rare, so prefiltering by key hash keeps the other rows' strings out of the
    # aggregations. The final filter removes false positives from hash collisions.
    duplicate_hashes = materialize(
        hashed_lines.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    versions = (
        hashed_lines.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*LINE_KEY, *non_key_cols)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.min("received_at").alias("earliest"),
            F.max("received_at").alias("latest"),
        )
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        versions.groupBy(LINE_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("first_line_id").alias("first_line_id"),
            F.max("last_line_id").alias("last_line_id"),
            F.count("*").alias("version_count"),
            F.concat_ws(",", *map(get_name_if_conflicting, non_key_cols)).alias(
                "differing_fields"
            ),
            (F.max("latest") - F.min("earliest")).cast("long").alias("span_seconds"),
        )
        .filter(F.col("line_count") > 1)
    )
