"""Per-stage and end-to-end tests for the pipeline from documents to token IDs."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.llm.corpora import documents, collect_ids_and_texts, edge_case_rows
from tests.llm.test_jaccard_join import reference_clusters
from tillroll.llm import statements
from tillroll.llm.queries import load_piece_model
from tillroll.llm.sentence_pieces import decode
from tillroll.session import materialize


def stage_outputs(spark, docs, data_dir):
    """Run the stages in order and return the materialized output of each."""
    return [
        docs := materialize(stage(spark, docs, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def good_texts(small_data):
    """Return texts labelled high quality that have no benchmark overlap and no near-duplicates."""
    clusters = reference_clusters(
        connect_duckdb(small_data).sql("SELECT doc_id, text FROM documents").fetchall(),
        5,
        80,
    )
    singleton_ids = {doc_id for doc_id, *_, n_links in clusters if not n_links}
    sql = f"""SELECT doc_id, text FROM documents JOIN labels USING (doc_id)
        JOIN ({statements.BENCHMARK_CONTAMINATION}) USING (doc_id)
        WHERE quality = 1 AND n_hit = 0 AND n_words BETWEEN 100 AND 250 ORDER BY doc_id"""
    return [
        text
        for doc_id, text in connect_duckdb(small_data).sql(sql).fetchall()
        if doc_id in singleton_ids
    ]


def test_each_stage_drops_its_injected_document(spark, medium_data, good_texts):
    [(benchmark_text,)] = (
        connect_duckdb(medium_data)
        .sql("SELECT max_by(text, length(text)) FROM benchmark")
        .fetchall()
    )
    clean_rows = list(enumerate(good_texts[1:]))
    # Synthetic rows in stage order: low-quality text, an exact duplicate, a near-duplicate and a benchmark leak.
    injected_rows = [
        (100, good_texts[0].upper().replace(" ", "!! ")),
        (101, good_texts[1].replace(" ", "  ")),
        (102, f"{good_texts[2]} the end"),
        (103, f"{good_texts[0]}\n{benchmark_text}"),
    ]
    *filtered_dfs, encoded_df = stage_outputs(
        spark, documents(spark, injected_rows + clean_rows), medium_data
    )
    for stages_run, docs in enumerate(filtered_dfs, 1):
        assert_rows_equal(
            collect_ids_and_texts(docs), clean_rows + injected_rows[stages_run:]
        )
    assert_rows_equal(decode(encoded_df, load_piece_model()), clean_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, small_data, good_texts, stage):
    docs = documents(spark, [(1, good_texts[0]), *edge_case_rows()])
    ids = [row.doc_id for row in stage(spark, docs, small_data).collect()]
    assert ids.count(1) == 1 and len(ids) <= len(edge_case_rows()) + 1
    assert stage(spark, documents(spark, []), small_data).collect() == []


def test_pipeline_keeps_clean_documents_without_duplicates(
    spark, small_data, good_texts
):
    texts = [
        row.text
        for row in decode(
            corpus_pipeline.run(spark, small_data), load_piece_model()
        ).collect()
    ]
    assert set(good_texts) < set(texts) and len(texts) == len(
        {" ".join(text.split()) for text in texts}
    )


def test_tasks_run_without_package_installed_on_workers(small_data, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tillroll.llm.queries import piece_digests
from tillroll.session import build_session
spark = build_session(master="local[1]", settings={{"spark.checkpoint.dir": {str(tmp_path)!r}}})
assert piece_digests(spark, {small_data!r}).first().n_tokens > 0
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
