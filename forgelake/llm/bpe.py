"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorized across pieces using NumPy."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from forgelake.llm.arrays import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    get_raw_bytes,
    take_rows,
)
from forgelake.llm.batches import with_computed_columns, with_generated_columns
from forgelake.llm.chunks import (
    SPLIT_PATTERN,
    encode_in_chunks,
    to_token_array,
    token_type,
)
from forgelake.llm.columns import sanitize_text

# Pieces are bucketed by the smallest width that fits, so at most a third of each row is padding.
WIDTHS = (2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
MATRIX_CELLS = 2**18
BLOCK_BYTES = 2**23
PAD = -1
NO_MERGE = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, adding `token_ids` and `n_tokens`. Special tokens are neither recognised nor added.

    If `packed` is set, ids are stored as a binary value of little-endian uint32s instead of an array.
    If `round_trip` is set, the same task also decodes the ids into a binary `decoded` column. Null or empty text
    produces no ids, long text is never truncated, and duplicate rows are preserved. No shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> Iterator[list]:
        for ids, offsets in encode_in_chunks(texts, vocabulary.encode, BLOCK_BYTES):
            columns = [to_token_array(ids, offsets, packed), np.diff(offsets)]
            yield [*columns, vocabulary.decode(ids, offsets)] if round_trip else columns

    schema = f"token_ids {token_type(packed)}, n_tokens long" + (
        ", decoded binary" if round_trip else ""
    )
    return with_generated_columns(docs, sanitize_text(text_col), encode_batch, schema)


def decode_documents(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or unpacked token ids into a binary `decoded` column.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    packed = docs.schema[token_ids_col].dataType == BinaryType()

    def decode_batch(id_lists: pa.Array) -> list:
        if packed:
            data, offsets = get_raw_bytes(id_lists)
            return [vocabulary.decode(data.view("<u4"), offsets // 4)]
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return [
            vocabulary.decode(id_lists.flatten().fill_null(PAD).to_numpy(), offsets)
        ]

    return with_computed_columns(
        docs,
        F.coalesce(token_ids_col, F.lit(b"") if packed else F.array()),
        decode_batch,
        "decoded binary",
    )


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every byte; it lacks {missing}"
            )
        self.tokens = pa.array(list(ranks), pa.binary())
        self.ranks = pa.array(list(ranks.values()), pa.int32())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.unknown = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.spellings = get_raw_bytes(
            pa.array(
                [
                    tokens_by_rank.get(rank, "\ufffd".encode())
                    for rank in range(self.unknown + 1)
                ]
            )
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        self.pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> Ragged:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = pa.array(
            [pretokenize(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        ids, offsets = self._encode_pieces(pieces.values.cast(pa.binary()))
        return ids, offsets[pieces.offsets.to_numpy()]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = take_rows(
            self.spellings,
            np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown),
        )
        return to_binary_array(data, byte_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode pieces in a buffer with one slot per byte, left-aligning each piece's ids and then dropping padding."""
        data, offsets = get_raw_bytes(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = self.byte_ids.take(data)
        exact_match_ids = (
            self.ranks.take(pc.index_in(pieces, self.tokens)).fill_null(PAD).to_numpy()
        )
        is_token = exact_match_ids != PAD
        ids[np.repeat(is_token, lengths)] = PAD
        ids[starts[is_token]] = exact_match_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(WIDTHS, lengths))
        for bucket, width in enumerate(WIDTHS):
            bucket_rows = np.flatnonzero(buckets == bucket)
            batch_size = MATRIX_CELLS // width
            for batch_start in range(0, len(bucket_rows), batch_size):
                rows = bucket_rows[batch_start : batch_start + batch_size, None]
                positions = starts[rows] + np.arange(width)
                valid_mask = np.arange(width) < lengths[rows]
                merged = merge_rows(
                    np.where(valid_mask, ids.take(positions, mode="clip"), PAD),
                    self.pairs,
                )
                ids[positions[valid_mask]] = merged[valid_mask]
        for row in np.flatnonzero(buckets == len(WIDTHS)):
            piece_slice = slice(offsets[row], offsets[row + 1])
            ids[piece_slice] = merge_long_row(ids[piece_slice], self.pairs)
        return ids[ids != PAD], lengths_to_offsets(ids != PAD)[offsets]


def merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Apply BPE merges to a padded matrix until none remain. Each pass merges each row's leftmost lowest-rank pair.

    The matrix shrinks by one column per pass, and finished rows are dropped. Only the two pairs adjacent to a
    new token are looked up again.
    """
    tokens = np.pad(tokens, ((0, 0), (1, 1)), constant_values=PAD)
    merged = np.full_like(tokens, PAD)
    rows = np.arange(len(tokens))
    ranks = pair_table.find(tokens[:, :-1], tokens[:, 1:])
    while rows.size:
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), merge_pos]
        active = min_ranks != NO_MERGE
        if not active.all():
            merged[rows[~active], : tokens.shape[1]] = tokens[~active]
            rows = rows[active]
            tokens = tokens[active]
            ranks = ranks[active]
            merge_pos = merge_pos[active]
            min_ranks = min_ranks[active]
        prefix_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
        tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        tokens[row_idx, merge_pos] = min_ranks
        ranks[row_idx, merge_pos - 1] = pair_table.find(
            tokens[row_idx, merge_pos - 1], min_ranks
        )
        ranks[row_idx, merge_pos] = pair_table.find(
            min_ranks, tokens[row_idx, merge_pos + 1]
        )
    return merged[:, 1:-1]


def merge_long_row(row: np.ndarray, pair_table: PairTable) -> list[int]:
    """Apply BPE merges to one oversized piece using a heap, avoiding the quadratic cost of `merge_rows`."""
    tokens = [PAD, *row.tolist(), PAD]
    prev_idx = list(range(-1, len(tokens)))
    next_idx = list(range(1, len(tokens) + 1))
    heap = []

    def push_candidate(left: int) -> None:
        pair = tokens[left], tokens[next_idx[left]]
        if (rank := pair_table.find_one(*pair)) != NO_MERGE:
            heapq.heappush(heap, (rank, left, pair))

    for left in range(1, len(row)):
        push_candidate(left)
    while heap:
        rank, left, pair = heapq.heappop(heap)
        right = next_idx[left]
        if (tokens[left], tokens[right]) == pair:
            tokens[left], tokens[right] = rank, PAD
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return tokens[1:-1]


class PairTable:
    """An open-addressing hash table that maps a pair of adjacent token ids to its merge rank."""

    _MULTIPLIER = 0x9E3779B97F4A7C15

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        bits = (3 * len(ranks) + 1).bit_length()
        self.shift, self.mask = 64 - bits, 2**bits - 1
        self.keys = np.zeros(2**bits, np.int64)
        self.ranks = np.full(2**bits, NO_MERGE, np.int32)
        keys, slots = self._address(left, right)
        while keys.size:
            insert_idx = np.unique(slots, return_index=True)[1]
            insert_idx = insert_idx[self.ranks[slots[insert_idx]] == NO_MERGE]
            self.keys[slots[insert_idx]], self.ranks[slots[insert_idx]] = (
                keys[insert_idx],
                ranks[insert_idx],
            )
            keys, ranks, slots = (
                np.delete(values, insert_idx)
                for values in (keys, ranks, (slots + 1) & self.mask)
            )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._address(left.ravel(), right.ravel())
        ranks = self.ranks[slots]
        collisions = np.flatnonzero((ranks != NO_MERGE) & (self.keys[slots] != keys))
        while collisions.size:
            next_slots = slots[collisions] = (slots[collisions] + 1) & self.mask
            probed_ranks = ranks[collisions] = self.ranks[next_slots]
            collisions = collisions[
                (probed_ranks != NO_MERGE) & (self.keys[next_slots] != keys[collisions])
            ]
        return ranks.reshape(left.shape)

    def find_one(self, left: int, right: int) -> int:
        key = (left << 32) + right
        slot = (key * self._MULTIPLIER % 2**64) >> self.shift
        while (rank := self.ranks.item(slot)) != NO_MERGE and self.keys.item(
            slot
        ) != key:
            slot = (slot + 1) & self.mask
        return rank

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32) + right
        return keys, (
            keys.view(np.uint64) * np.uint64(self._MULTIPLIER) >> np.uint64(self.shift)
        ).view(np.int64)
