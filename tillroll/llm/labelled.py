"""Bounded sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.portions import valid_utf8_text
from tillroll.sources.scratch import Scratch


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the document count and total text bytes of a classifier's training sample."""

    documents: int = 10_000
    text_bytes: int = 48 << 20


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds, scratch: Scratch
) -> DataFrame:
    """Sample full texts with their `doc_id` and the matching `label` (0 to 1) from `labels`.

    Documents are taken in order of their hashed id until a bound is reached, so the sample doesn't
    depend on input order or partitioning. Texts over a quarter of the byte limit are skipped, as are
    null ids and null labels. Multiple labels for an id are averaged; if an id has multiple texts,
    the first in code point order is used.
    """
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    matched_labels = mean_labels.filter("label IS NOT NULL").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = scratch.table(
        matched_labels.orderBy(*sort_keys).limit(bounds.documents)
    )
    texts = scratch.table(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(valid_utf8_text()).alias("text"))
        .filter(F.octet_length("text") <= bounds.text_bytes // 4)
    )
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    cumulative_sizes = sizes.withColumn(
        "filled", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    return texts.join(
        F.broadcast(cumulative_sizes.filter(F.col("filled") <= bounds.text_bytes)),
        "doc_id",
        "left_semi",
    )
