"""Flat NumPy views of Arrow columns. A ragged array is a (values, offsets) pair whose offsets mark row boundaries."""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

Ragged = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def take_rows(ragged: Ragged, row_indices: np.ndarray) -> Ragged:
    """Return the rows at `row_indices`, in the given order."""
    values, offsets = ragged
    starts = offsets[row_indices]
    lengths = offsets[1:][row_indices] - starts
    new_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
        ],
        new_offsets,
    )


def get_raw_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a string or binary column, which must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def iter_row_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most `max_size` values each. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts or lists, so working memory does not grow with the Arrow batch size."""
    is_list = pa.types.is_list(values.type)
    offsets = (
        values.offsets.to_numpy().astype(np.int64)
        if is_list
        else get_raw_bytes(values)[1]
    )
    for start, end in iter_row_ranges(offsets, max_size):
        yield values[start:end]
        # Otherwise Arrow's memory pool retains the slice's memory for the worker's lifetime, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def to_code_points(texts: pa.Array) -> Ragged:
    concatenated = str(get_raw_bytes(texts)[0], "utf-8")
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def translate(
    code_points: np.ndarray, replace_char: Callable[[str], str]
) -> np.ndarray:
    """Replace every code point, calling `replace_char` once per distinct value."""
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        ord(replace_char(chr(code_point))) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


def normalize_letters(texts: pa.Array) -> Ragged:
    """Lowercase the texts and replace everything except letters and combining marks with spaces.

    An extra space is inserted before each text and after the last one, so character `i` is at `offset + 1 + i`.
    """
    code_points, offsets = to_code_points(texts)
    letters = translate(
        code_points,
        lambda char: char.lower()[0] if unicodedata.category(char)[0] in "LM" else " ",
    )
    return np.insert(letters, offsets, ord(" ")), offsets + np.arange(len(offsets))
