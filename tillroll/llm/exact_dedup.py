"""Skew-resistant exact deduplication, using only Spark SQL functions.

Texts are compared after collapsing each run of ASCII whitespace to one space; null counts as empty.
Misra-Gries summaries find candidate heavy hitters, and an exact count verifies them and picks the id
to keep for each. The heavy hitters are broadcast, so their duplicates are resolved without a shuffle.
Each remaining digest covers at most `1 / (counters + 1)` of the rows and is shuffled as usual.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.llm.documents import pack_documents, unpack_documents, text_or_empty
from tillroll.session import materialize

# Bounds the broadcast size. With one counter per shuffle partition, no shuffled group exceeds an average partition.
MISRA_GRIES_COUNTERS = 4096
_CHUNK_ROWS = 1 << 18
# Single spaces are not matched, which avoids nearly all replacements.
_WHITE_SPACE = r"\s{2,}|[\x09-\x0D]"


def mark_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return each row's `doc_id`, the `keep_id` and `group_size` of its text, `kept` and `text_sha256`.

    Exactly one row per text is kept: the one with the smallest id, with null ids last and ties
    broken arbitrarily. Other columns are ignored.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    rows = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    group_window = _dedup_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled = rows.filter(~_is_known_duplicate()).withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(_dedup_window()) == 1,
        }
    )
    known_duplicates = rows.filter(_is_known_duplicate()).withColumn(
        "kept", F.lit(False)
    )
    return shuffled.unionByName(known_duplicates).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the full rows that `mark_exact_duplicates` keeps, without shuffling duplicates of frequent texts."""
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select("doc_id", _text_digest())), counters
    )
    rows = pack_documents(docs, F.col("doc_id"), _text_digest()).join(
        F.broadcast(heavy_hitters), "text_sha256", "left"
    )
    return unpack_documents(
        rows.filter(~_is_known_duplicate())
        .withColumn("place", F.row_number().over(_dedup_window()))
        .filter("place = 1")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Find the duplicated digests that cover more than `1 / (counters + 1)` of the rows.

    Returns at most `counters` digests, each with its exact `group_size` and its smallest id as `keep_id`.
    """
    if counters < 1:
        raise ValueError("A summary needs at least one counter.")
    rows = digests.withColumn("key", F.xxhash64("text_sha256"))
    candidates = rows.join(
        F.broadcast(_misra_gries(rows, counters)), "key", "left_semi"
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return materialize(
        groups.filter(F.col("group_size") > max(digests.count() // (counters + 1), 1))
    )


def _misra_gries(rows: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` values of `key`, including all that cover over `1 / (counters + 1)` of the rows.

    Keys are counted per bounded chunk, and each count is decremented by the largest count outside the
    top `counters`. These summaries merge by addition (Agarwal et al., "Mergeable summaries", 2012).
    """
    chunks = rows.selectExpr(
        "key", f"monotonically_increasing_id() DIV {_CHUNK_ROWS} AS chunk"
    )
    run_ends = "filter(sequence(1, size(keys)), at -> keys[at - 1] IS DISTINCT FROM get(keys, at))"
    run_lengths = "transform(ends, (at, run) -> (at - coalesce(get(ends, run - 1), 0) AS seen, keys[at - 1] AS key))"
    summaries = (
        chunks.groupBy("chunk")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .selectExpr("keys", f"{run_ends} AS ends")
        .selectExpr(f"sort_array({run_lengths}, false) AS runs")
        .selectExpr(
            f"coalesce(get(runs, {counters}).seen, 0) AS lowered",
            f"slice(runs, 1, {counters}) AS counted",
        )
        .selectExpr("lowered", "inline_outer(counted)")
        .filter("seen > lowered")
    )
    merged = summaries.groupBy("key").agg(F.expr("sum(seen - lowered) AS seen"))
    return merged.orderBy(F.desc("seen"), "key").limit(counters).select("key")


def _text_digest() -> Column:
    return F.sha2(F.regexp_replace(text_or_empty(), _WHITE_SPACE, " "), 256).alias(
        "text_sha256"
    )


def _dedup_window() -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(F.asc_nulls_last("doc_id"))


def _is_known_duplicate() -> Column:
    """Flag heavy-hitter rows whose id is not `keep_id`. Rows with that id may repeat, so they still need deduplication."""
    return F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
