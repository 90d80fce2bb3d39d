"""Test the vectorised helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import brute_force_components, tokenize_words
from tillroll.llm.arrays import (
    code_points,
    from_varints,
    slice_by_weight,
    split_words,
    to_varints,
)
from tillroll.llm.tiles import find_local_roots

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    data, offsets = to_varints(np.array(values, np.int64))
    assert from_varints(data).tolist() == values
    assert (
        from_varints(data[offsets[len(values) // 2] :]).tolist()
        == values[len(values) // 2 :]
    )


@hypothesis_settings
@given(
    st.lists(
        st.text("ab é\U0001f600\t\n\x0b\x0c\r\x1c\x85\N{NO-BREAK SPACE}"), min_size=1
    )
)
def test_splits_sliced_array_into_words_and_code_points(texts):
    sliced = pa.array(["skipped text", *texts])[1:]
    words, counts = split_words(sliced)
    assert words.to_pylist() == [
        word for text in texts for word in tokenize_words(text)
    ]
    assert counts.tolist() == [len(tokenize_words(text)) for text in texts]
    characters, lengths = code_points(sliced)
    assert "".join(map(chr, characters)) == "".join(texts) and lengths.tolist() == list(
        map(len, texts)
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_slices_cover_input_and_respect_weight_limit(weights, limit):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, np.int64), limit)
    ]
    assert sum(chunks, []) == weights and all(
        chunk and sum(chunk[:-1]) < limit for chunk in chunks
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40))
def test_local_root_is_smallest_node_in_component(edges):
    components = brute_force_components(
        range(25), lambda u, v: (u, v) in edges or (v, u) in edges
    )
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(25, left, right).tolist() == [
        min(components[node]) for node in range(25)
    ]
