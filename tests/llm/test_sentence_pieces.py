"""Tests that per-word encoding matches running SentencePiece on the full text."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows
from tillroll.llm import sentence_pieces
from tillroll.llm.queries import PIECE_MODEL_FILE, load_piece_model
from tillroll.llm.sentence_pieces import (
    PieceModel,
    decode,
    encode,
    encode_and_decode,
    build_word_lookup,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    fragments = [" ", " ", "  ", " " * 17, "▁", "\n", "\t"]
    fragments += ["the", "ing", "É", "字", "\U0001f9ff", "12", "<s>", "<0x0A>", "▂"]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(500)
    ] + edge_case_rows()


@pytest.mark.parametrize("table_words", [sentence_pieces.TABLE_WORDS, 50, 0])
def test_ids_match_full_text_encoding_for_any_lookup_size(
    spark, library, rows, monkeypatch, table_words
):
    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", table_words)
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    actual_df = encode_and_decode(documents(spark, rows), load_piece_model())
    assert_rows_equal(
        actual_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected]
    )


def test_encode_decode_round_trip(spark, rows):
    model = load_piece_model()
    encoded_df = encode(documents(spark, rows), model, add_start=True, add_end=False)
    assert encoded_df.filter(
        f"ids[0] != {model.start_id} OR array_contains(ids, {model.end_id})"
    ).isEmpty()
    assert_rows_equal(
        decode(encoded_df, model),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decode_skips_null_ids(spark, library):
    id_rows = [(1, None), (2, []), (3, [None, *library.encode("a b")])]
    decoded_df = decode(
        spark.createDataFrame(id_rows, "doc_id LONG, ids ARRAY<INT>"),
        load_piece_model(),
    )
    assert_rows_equal(decoded_df, [(1, None), (2, ""), (3, "a b")])


def test_word_lookup_holds_most_frequent_words_without_duplicates(spark, monkeypatch):
    docs = documents(
        spark,
        [(n, f"always {'often' if n < 9 else 'rarely'} once{n}") for n in range(12)],
    )
    monkeypatch.setattr(sentence_pieces, "TABLE_WORDS", 2)
    assert sorted(build_word_lookup(docs, load_piece_model())["word"].to_pylist()) == [
        "▁always".encode(),
        "▁often".encode(),
    ]


def test_rejects_model_with_pieces_spanning_words(library, tmp_path):
    piece = "of▁the".encode()
    extra_piece_proto = bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    (tmp_path / "model").write_bytes(
        library.serialized_model_proto() + extra_piece_proto
    )
    with pytest.raises(ValueError, match="span two"):
        PieceModel(str(tmp_path / "model"))


def test_encode_handles_empty_input_and_null_or_empty_text(spark):
    model = load_piece_model()
    assert encode(documents(spark, []), model).isEmpty()
    assert_rows_equal(
        encode(documents(spark, [(1, None), (2, "")]), model),
        [(1, [model.end_id]), (2, [model.end_id])],
    )
