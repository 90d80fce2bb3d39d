"""Operators must return the same rows when tasks are retried, and must clean up their intermediate data."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.llm.corpora import documents, random_text
from tillroll.llm.language_model import score_documents
from tillroll.session import allocate_work_folder


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    texts = [random_text(rng, 60) for _ in range(20)]
    return documents(
        spark, [(n, rng.choice(texts) + rng.choice(["", " more"])) for n in range(90)]
    )


def test_cleans_up_intermediate_counts_and_blocks(spark, docs):
    shared_dir = Path(allocate_work_folder(spark, "none")).parent
    existing_paths = set(shared_dir.glob("*"))
    scores_df = score_documents(docs, F.lit(False), order=2)
    assert (
        len(set(shared_dir.glob("*")) - existing_paths) == 1 and scores_df.count() == 90
    )
