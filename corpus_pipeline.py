"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the data directory, from which it reads any other
inputs. All stages but the last only filter rows and preserve every column. Null and empty texts are
scored like any other text and count as duplicates of each other, so at most one is retained, encoded
as a single EOS id. Duplicate rows are reduced to one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import load_piece_model, train_quality_model, read_table
from tillroll.llm.sentence_pieces import encode
from tillroll.session import materialize, ensure_parallelism
from tillroll.sources.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, SentencePiece `ids` (including EOS) and token count, `n_tokens`."""
    return encode(docs, load_piece_model()).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = ensure_parallelism(read_table(spark, sf_dir))
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
