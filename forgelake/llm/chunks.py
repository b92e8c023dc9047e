"""Chunk-level deduplication, so each distinct word in a batch is tokenized only once.

Byte-level tokenizers pre-tokenize text with `SPLIT_PATTERN` and encode each match separately. Some match
boundaries can be detected from just two bytes. Splitting at those boundaries produces chunks, mostly single words,
whose token ids do not depend on the surrounding text.
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from forgelake.llm.arrays import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    get_raw_bytes,
    iter_slices,
    take_rows,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 32 * 2**20
_DISTINCT_BYTES = 2**18

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BYTES = np.arange(256)
_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, _SPACE_LEAD_BYTES)
_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(_BYTES, list(f"{string.punctuation}\n".encode()))


def encode_in_chunks(
    texts: pa.Array,
    encode: Callable[[pa.Array], Ragged],
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Ragged]:
    """Yield token ids for consecutive slices of `texts`, with the same results as calling `encode` directly.

    Chunks are deduplicated within each `block_bytes` of text, so larger blocks are faster but use more memory.
    """
    for block in iter_slices(texts, block_bytes):
        chunks, text_offsets_by_slice = zip(
            *map(_split_into_chunks, iter_slices(block))
        )
        indices, distinct_chunks = _dictionary_encode(chunks)
        slice_offsets = lengths_to_offsets([len(part) for part in chunks])
        del chunks
        encoded_parts = [
            encode(part) for part in iter_slices(distinct_chunks, _DISTINCT_BYTES)
        ]
        lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded_parts])
        encoded_chunks = np.concatenate(
            [ids for ids, _ in encoded_parts]
        ), lengths_to_offsets(lengths)
        for start, end, text_offsets in zip(
            slice_offsets, slice_offsets[1:], text_offsets_by_slice
        ):
            ids, offsets = take_rows(encoded_chunks, indices[start:end].to_numpy())
            yield ids, offsets[text_offsets]


def to_token_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Convert token ids to an Arrow list array or, if `packed` is set, a binary array of little-endian uint32s."""
    if packed:
        return to_binary_array(ids.astype("<u4"), offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))


def token_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and the offsets that delimit each text's chunks."""
    data, offsets = get_raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _NEVER_SPACE.take(data[1:])
    is_boundary[1:-1] |= _LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _dictionary_encode(
    chunks: tuple[pa.Array, ...],
) -> tuple[pa.ChunkedArray, pa.Array]:
    """Return dictionary indices and distinct chunks. An empty chunk is appended so the dictionary is never empty."""
    parts = pa.chunked_array([*chunks, pa.array([b""])]).dictionary_encode().chunks
    return pa.chunked_array([part.indices for part in parts]), parts[
        -1
    ].dictionary.cast(pa.string())
