"""Detect and mask credentials in documents using only Spark SQL functions.

Three regex patterns match secrets with a known format. Any other long token is reported as a secret of
kind `random` unless the tests in `randomness` detect structure in it. Secrets are never written to an
intermediate table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from tillroll.llm.randomness import filter_random_tokens, with_p_values
from tillroll.session import materialize

FALSE_DISCOVERY_RATE = 0.01


class SecretRule(NamedTuple):
    """A detection rule in which capture `group` of `pattern` is the secret.

    The group must end where the match ends. Secrets shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RANDOM_TOKEN_KIND = "random"
# Values assigned to a name such as "password", cloud access key ids, hex keys, and candidate random tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
    SecretRule(RANDOM_TOKEN_KIND, "[A-Za-z0-9+/_-]{20,}"),
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`), sorted by start, then `SECRET_RULES` order.

    Offsets are zero-based code point positions with an exclusive end. Spans of the same kind never
    overlap, but spans of different kinds may. A random token contained in another span is omitted. Null
    or empty text has no spans. Duplicate rows and null ids are reported like any other row, and other
    columns are ignored. A span covers only the secret, unless `whole_matches` is set, in which case it
    also covers the name the secret is assigned to.
    """
    docs_with_spans = docs.select(document_key()).join(
        _find_secret_spans(docs, false_discovery_rate, whole_matches),
        "identity",
        "left",
    )
    return docs_with_spans.select(
        "identity.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return all rows, replacing each range of `text` covered by `find_secrets` spans with `mask`."""
    docs_with_spans = pack_documents(docs, document_key()).join(
        _find_secret_spans(docs, false_discovery_rate), "identity", "left"
    )
    docs_with_spans = docs_with_spans.withColumn(
        "letters", F.when(F.col("spans").isNotNull(), F.split("row.text", ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice("letters", start + 1, end - start), "")

    gap_texts = F.transform("gaps", lambda gap: slice_text(gap["start"], gap["end"]))
    unmasked_parts = F.array_append(
        gap_texts, slice_text(F.array_max("spans.end"), F.size("letters"))
    )
    return unpack_documents(
        docs_with_spans, text=F.coalesce(F.array_join(unmasked_parts, mask), "row.text")
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's secret, length, and end offset relative to the end of the previous match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_match_struct(gap: Column, match: Column) -> Column:
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        width = F.length(match)
        return F.struct(
            (F.length(gap) + width).alias("advance"),
            width.alias("width"),
            secret.alias("token"),
        )

    gaps = F.split(text, pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    return F.when(F.rlike(text, pattern), F.zip_with(gaps, matches, to_match_struct))


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return matches that meet the minimum length, with offsets and, for candidate random tokens, p-values."""
    matches_by_rule = docs.select(document_key(), text_or_empty().alias("text")).select(
        "identity",
        F.posexplode(F.array(*map(_extract_matches, SECRET_RULES))).alias(
            "rule", "matches"
        ),
    )
    matches = matches_by_rule.select(
        "identity", "rule", F.posexplode("matches").alias("number", "match")
    )
    token = F.col("match.token")
    kind = F.lit([rule.kind for rule in SECRET_RULES])[F.col("rule")]
    # Exclude numbers and plain words of any length, since keys are not encoded that way.
    has_mixed_chars = token.rlike("[A-Za-z]") & token.rlike("[0-9]|[a-z][A-Z]")
    match_window = Window.partitionBy("identity", "rule").orderBy("number")
    matches_with_offsets = (
        matches.filter(token.isNotNull())
        .distinct()
        .select(
            "identity",
            "rule",
            kind.alias("kind"),
            F.sum("match.advance").over(match_window).cast("int").alias("end"),
            "match.width",
            F.length(token).alias("length"),
            F.when((kind == RANDOM_TOKEN_KIND) & has_mixed_chars, token).alias("token"),
        )
        .filter(
            F.col("length")
            >= F.lit([rule.min_length for rule in SECRET_RULES])[F.col("rule")]
        )
    )
    return (
        with_p_values(matches_with_offsets)
        .withColumn("token_hash", F.xxhash64("token"))
        .drop("token")
    )


def _find_secret_spans(
    docs: DataFrame, false_discovery_rate: float, whole_matches: bool = False
) -> DataFrame:
    """Return the `spans` and the `gaps` of non-secret text before them for each `identity` with secrets."""
    candidates = materialize(_find_candidates(docs))
    is_known_format = F.col("kind") != RANDOM_TOKEN_KIND
    spans = candidates.filter(is_known_format).union(
        filter_random_tokens(candidates, false_discovery_rate)
    )
    preceding_window = (
        Window.partitionBy("identity")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        spans.withColumn(
            "start", F.col("end") - F.col("width" if whole_matches else "length")
        )
        .withColumn("covered", F.max("end").over(preceding_window))
        .filter(is_known_format | F.expr("covered IS NULL OR covered < end"))
    )
    gap_expr = "IF(covered IS NULL OR covered < start, (coalesce(covered, 0) AS start, start AS end), NULL)"
    sorted_spans_expr = "sort_array(collect_list((start, rule, kind, end)))"
    return materialize(
        spans.groupBy("identity").agg(
            F.expr(
                f"transform({sorted_spans_expr}, span -> (span.kind, span.start, span.end)) AS spans"
            ),
            F.expr(f"sort_array(collect_list({gap_expr})) AS gaps"),
        )
    )
