"""Small vectorised helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive runs, its place in its run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. Without its last item, each weighs less than `limit`."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def count_distinct_pairs(
    owners: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of 31-bit numbers, sorted, and how often each occurs."""
    pairs, counts = np.unique(
        owners.astype(np.int64) << 32 | values.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The constants are those of SplitMix64."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that can't overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets that divide them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between `offsets` as binary values, without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts end to end, and the length of each text."""
    joined = to_byte_buffer(texts)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all texts end to end, and how many each text has."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    owners = pieces.value_parent_indices().filter(is_word).to_numpy()
    return pieces.flatten().filter(is_word), np.bincount(owners, minlength=len(texts))


def hash_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each distinct word, and the place of every word among those."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64),
        encoded.indices.to_numpy(),
    )


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers in seven bits to a byte, and the offsets that divide the bytes."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    at = offsets[:-1]
    while len(values):
        goes_on = values > 127
        data[at] = values.astype(np.uint8) & 127 | goes_on.view(np.uint8) << 7
        values, at = values[goes_on] >> 7, at[goes_on] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """The numbers that `to_varints` wrote."""
    at = np.flatnonzero(data < 128)
    values = data[at].astype(np.int64)
    unfinished = np.arange(len(at))
    while len(at):
        goes_on = data[at - 1] > 127
        unfinished = unfinished[goes_on]
        at = at[goes_on] - 1
        values[unfinished] = values[unfinished] << 7 | data[at] & 127
    return values
