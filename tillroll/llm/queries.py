"""Predefined corpus reports, each applying one operator to all documents in a data directory.

The directory contains `documents.parquet` (doc_id, text) and, for reports that need them,
`benchmark.parquet` (item_id, text) and `labels.parquet` (doc_id, quality, toxic).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.attention import Weights
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.documents import text_or_empty
from tillroll.llm.exact_dedup import mark_exact_duplicates
from tillroll.llm.jaccard_join import cluster_near_duplicates
from tillroll.llm.language_model import score_documents
from tillroll.llm.line_dedup import drop_duplicate_lines
from tillroll.llm.quality import MIN_QUALITY, fit_quality, score_quality
from tillroll.llm.secret_scan import RANDOM_TOKEN_KIND, SECRET_RULES, find_secrets
from tillroll.llm.sentence_pieces import PieceModel, encode_and_decode
from tillroll.llm.sharding import assign_shards
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.session import ensure_parallelism

MIN_TOXICITY = 0.5
SHARDS = 24
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return PieceModel(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> Weights:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    return fit_quality(
        read_table(spark, data_dir), _read_training_labels(spark, data_dir, "quality")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven corpus folds."""
    return score_documents(
        _read_repartitioned_docs(spark, data_dir), held_out=_in_fold(2, 7)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        _read_repartitioned_docs(spark, data_dir), shingle_words=3, threshold=0.9
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within two edits of an earlier line in the corpus."""
    return drop_duplicate_lines(read_table(spark, data_dir).select("doc_id", "text"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and a digest of the known-format spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            count_spans(rule.kind)
            for rule in SECRET_RULES
            if rule.kind != RANDOM_TOKEN_KIND
        ),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != RANDOM_TOKEN_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_TOKEN_KIND),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and decoded text."""
    return encode_and_decode(
        _read_repartitioned_docs(spark, data_dir), load_piece_model()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels to evaluate the classifier."""
    return _scores_to_predictions(
        score_quality(
            _read_repartitioned_docs(spark, data_dir),
            train_quality_model(spark, data_dir),
        ),
        MIN_QUALITY,
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first member and size of each document's exact-duplicate group, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, data_dir))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, checksum and stored size (the text plus an 8-byte id)."""
    text = text_or_empty().cast("binary")
    records = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    # Shards are balanced by row count. Adding a shard redistributes all rows, so `grown_shard` is null.
    return assign_shards(records, SHARDS, order=records.columns).selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels to evaluate the classifier."""
    model = fit_toxicity(
        read_table(spark, data_dir), _read_training_labels(spark, data_dir, "toxic")
    )
    return _scores_to_predictions(
        score_toxicity(_read_repartitioned_docs(spark, data_dir), model), MIN_TOXICITY
    )


REPORTS = (
    language_model_scores,
    benchmark_contamination,
    near_copy_classes,
    deduplicated_lines,
    secret_spans,
    piece_digests,
    quality_scores,
    exact_copy_groups,
    shard_placement,
    toxicity_scores,
)


def _read_repartitioned_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _has_held_out_label() -> Column:
    return _in_fold(0, 5)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_has_held_out_label())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )
