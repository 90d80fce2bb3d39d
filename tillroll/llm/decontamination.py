"""Find and remove benchmark passages in training documents, using only Spark SQL functions.

The benchmark windows are broadcast as a hash table. Every position of every document is probed
against it without a shuffle, and hash matches are verified against the words to rule out collisions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window
is `window_words` consecutive words of an item; a shorter item with at least one word is one window.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from tillroll.session import materialize

WINDOW_WORDS = 13
# A document is contaminated if benchmark windows cover at least this percentage of its words.
CONTAMINATED_PERCENT = 5
# If the benchmark windows exceed this size, they are broadcast in slices of this size, with one scan per slice.
BROADCAST_BYTES = 256 << 20
_WINDOW_OVERHEAD_BYTES = 96
# Positions are probed in chunks, so that the exploded per-word rows never reference a whole long document.
_RUN_WORDS = 256
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report how much of each document is covered by windows of `benchmark` (`item_id`, `text`).

    Returns one row per input row: `doc_id`, `n_words`, `n_hit` (words inside any matching window),
    the `item_ids` of those windows as sorted strings, and a `contaminated` flag.
    Null texts have no words, in either table. An item with a null id still matches but is not listed.
    Duplicate rows and null ids are reported like any others, and other columns are ignored.
    """
    return (
        _compute_contamination(docs, benchmark, window_words)
        .select(
            "identity.doc_id",
            "n_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            "item_ids",
            "contaminated",
            F.explode(F.sequence(F.lit(1), "repeats")).alias("repeat"),
        )
        .drop("repeat")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated_keys = materialize(
        _compute_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select("identity")
    )
    return unpack_documents(
        pack_documents(docs, document_key()).join(
            contaminated_keys, "identity", "left_anti"
        )
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every matched word and its trailing separators from `text`, keeping all rows."""
    matches = (
        _compute_contamination(docs, benchmark, window_words)
        .filter("size(hit_words) > 0")
        .select("identity", "hit_words")
    )
    # The first segment is whatever precedes the first word, so word n is segment n + 1.
    segments = F.regexp_extract_all(
        F.concat(F.lit(" "), "row.text"), F.lit(f"[^{_SEPARATORS}]*[{_SEPARATORS}]*"), 0
    )
    rows = pack_documents(docs, document_key()).join(
        materialize(matches), "identity", "left"
    )
    rows = rows.withColumn("pieces", F.when(F.col("hit_words").isNotNull(), segments))
    unmatched_positions = "array_except(sequence(-1, size(pieces) - 2), hit_words)"
    cleaned_text = F.expr(
        f"substring(array_join(transform({unmatched_positions}, word -> pieces[word + 1]), ''), 2)"
    )
    return unpack_documents(rows, text=F.coalesce(cleaned_text, "row.text"))


def _tokenize() -> Column:
    # `lower` would also lowercase non-ASCII letters, and `translate` is several times slower than this.
    lowercased = reduce(
        lambda text, letter: F.replace(text, F.lit(letter), F.lit(letter.lower())),
        string.ascii_uppercase,
        text_or_empty(),
    )
    return F.array_remove(F.split(lowercased, f"[{_SEPARATORS}]"), "").alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct `window` as text, with its first `word`, its `width` in words and its `item_ids`."""
    items = benchmark.select(F.col("item_id").cast("string"), _tokenize()).filter(
        "size(words) > 0"
    )
    starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    windows = items.selectExpr(
        "item_id",
        f"explode(transform({starts}, at -> slice(words, at, {window_words}))) words",
    )
    return windows.groupBy(
        F.expr("concat_ws(' ', words) AS window"),
        F.expr("words[0] AS word"),
        F.expr("size(words) AS width"),
    ).agg(F.collect_set("item_id").alias("item_ids"))


def _match_windows(docs: DataFrame, windows: DataFrame, window_words: int) -> DataFrame:
    """Return one row per window match, plus a sentinel row with a null `start` for each document."""
    chunks = docs.select(document_key(), _tokenize()).selectExpr(
        "identity",
        "words",
        f"explode(sequence(-{_RUN_WORDS}, size(words) - 1, {_RUN_WORDS})) AS offset",
    )
    positions = chunks.selectExpr(
        "identity",
        "bigint(size(words)) AS n_words",
        "offset",
        f"IF(offset < 0, NULL, slice(words, offset + 1, {_RUN_WORDS + window_words - 1})) AS run",
    ).selectExpr("*", f"posexplode_outer(slice(run, 1, {_RUN_WORDS})) AS (place, word)")
    # Only probe the widths of windows that start with this word; most words have none.
    candidates = positions.join(
        F.broadcast(windows.select("word", "width").distinct()), "word", "left"
    )
    candidates = candidates.filter("width IS NOT NULL OR place IS NULL")
    candidates = candidates.withColumn(
        "seen", F.expr("concat_ws(' ', slice(run, place + 1, width))")
    )
    hashed_windows = windows.select(
        F.xxhash64("window").alias("hash"), "window", "item_ids"
    )
    return (
        candidates.join(
            F.broadcast(hashed_windows), F.xxhash64("seen") == F.col("hash"), "left"
        )
        .filter("seen = window OR place IS NULL")
        .selectExpr(
            "identity", "n_words", "offset + place AS start", "width", "item_ids"
        )
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Compute `repeats`, `n_words`, `hit_words` (positions), `item_ids` and `contaminated` per `identity`."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    size_expr = f"octet_length(window) + octet_length(to_json(item_ids)) + 16 * size(item_ids) + {_WINDOW_OVERHEAD_BYTES}"
    n_slices = math.ceil(
        (windows.selectExpr(f"sum({size_expr})").first()[0] or 1) / BROADCAST_BYTES
    )
    slice_id = F.pmod(F.xxhash64("window"), F.lit(n_slices))
    slice_matches = (
        _match_windows(docs, windows.filter(slice_id == i), window_words)
        for i in range(n_slices)
    )
    doc_matches = (
        reduce(DataFrame.union, slice_matches)
        .groupBy("identity", "n_words")
        .agg(
            F.expr(f"count_if(start IS NULL) DIV {n_slices} AS repeats"),
            F.expr(
                "array_distinct(flatten(collect_set(sequence(start, start + width - 1)))) AS hit_words"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
    is_contaminated = f"size(hit_words) > 0 AND 100L * size(hit_words) >= {CONTAMINATED_PERCENT} * n_words"
    return doc_matches.withColumn("contaminated", F.expr(is_contaminated))
