"""Tests for the corpus reports, run on the shared test tables."""

import hashlib
import os
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.llm.corpora import documents, tokenize_words
from tillroll.llm import __main__ as command
from tillroll.llm import decontamination, exact_dedup, queries, secret_scan, statements
from tillroll.session import materialize


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def rows(small_data):
    return (
        connect_duckdb(small_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.near_copy_classes, statements.NEAR_COPY_CLASSES),
        (queries.exact_copy_groups, statements.EXACT_COPY_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    assert_matches_sql(query(spark, medium_data), sql, medium_data)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.secret_spans, queries.exact_copy_groups],
)
def test_sql_only_report_plans_have_no_python_operators(
    spark, small_data, query, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (decontamination, exact_dedup, secret_scan):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    query(spark, small_data).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "EvalPython|InArrow|InPandas|RDD|Cartesian", plans
    )


def test_cli_writes_report(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda name, master: spark)
    command.main(["exact_copy_groups", small_data, f"{tmp_path}/groups"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/groups"),
        statements.EXACT_COPY_GROUPS,
        small_data,
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_data, rows
):
    scores_df = queries.language_model_scores(spark, small_data)
    token_counts = {doc_id: len(tokenize_words(text)) + 1 for doc_id, text in rows}
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id, 7) != 2
    )
    expected = [
        (doc_id, assign_fold(doc_id, 7) == 2, count, train_tokens)
        for doc_id, count in token_counts.items()
    ]
    assert_rows_equal(
        scores_df.select("doc_id", "held_out", "n_tokens", "train_tokens"), expected
    )
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    texts = [
        '\U0001f600 Token = "0123456789abcdef"',
        "password: only.eleven",
        "apikey:AKIAXXXXXXXXXXXXXX",
    ]
    documents(spark, list(enumerate(texts))).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (0, 1, 0, 1, "assign:2:27,hex:11:27"),
        (1, 0, 0, 0, ""),
        (2, 1, 1, 0, "assign:0:25,access:7:25"),
    ]
    spans_df = queries.secret_spans(spark, str(tmp_path))
    assert_rows_equal(
        spans_df, [(*counts, sha256(spans), spans, 0) for *counts, spans in expected]
    )


def test_piece_digests(spark, small_data, rows):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    encoded = [(doc_id, tokenizer.encode(text, add_eos=True)) for doc_id, text in rows]
    expected = [
        (n, len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids)))
        for n, ids in encoded
    ]
    assert_rows_equal(queries.piece_digests(spark, small_data), expected)


def test_removes_duplicate_lines(spark, small_data, rows):
    deduped_rows = queries.deduplicated_lines(spark, small_data).collect()
    lines = [
        line for row in deduped_rows for line in row.text.split("\n") if line.strip()
    ]
    distinct = {line for _, text in rows for line in text.split("\n")}
    assert len(deduped_rows) == len(rows) and 0.9 * len(distinct) < len(lines) == len(
        distinct.intersection(lines)
    )


def test_shard_placement(spark, small_data, rows):
    shards_df = queries.shard_placement(spark, small_data)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert_rows_equal(shards_df.drop("shard", "slot"), expected)
    assert_rows_equal(
        shards_df.select("slot", "shard"),
        [divmod(position, 24) for position in range(len(rows))],
    )


@pytest.mark.parametrize(
    "query, label, recalls",
    [
        (queries.quality_scores, "quality", (0.97, 0.99)),
        (queries.toxicity_scores, "toxic", (0.99, 0.93)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_data, query, label, recalls
):
    predictions = (
        query(spark, large_data)
        .join(queries.read_table(spark, large_data, "labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    for class_id, min_recall in enumerate(recalls):
        is_correct = [
            row.predicted == class_id
            for row in predictions
            if row.held_out and row[label] == class_id
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
