"""Read and write token files in the Zstandard seekable format.

    frame ... frame | document index | seek table

Each frame is compressed independently and holds whole documents as little-endian token ids. The index and the seek
table are skippable frames, so any Zstandard decoder can decompress a file to the raw token id stream. The seek table
stores each frame's compressed and decompressed sizes and the low 32 bits of the XXH64 of its content.
"""

from collections.abc import Iterable, Iterator
from struct import calcsize, pack, unpack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from forgelake.llm.arrays import lengths_to_offsets, iter_row_ranges, take_rows

FRAME_TOKENS = 2**15

_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_SKIPPABLE = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptShardError(ValueError):
    pass


class Documents(NamedTuple):
    doc_ids: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def iter_file_blocks(
    batches: Iterable[Documents], id_bytes: int, frame_tokens: int = FRAME_TOKENS
) -> Iterator[bytes]:
    """Serialize `batches` in order as byte blocks. A document longer than `frame_tokens` gets its own frame."""
    compressor = zstandard.ZstdCompressor()
    seek_entries = []
    index_parts = [bytes([id_bytes])]
    for doc_ids, token_ids, offsets in batches:
        index_parts.append(
            np.column_stack([doc_ids, np.diff(offsets)]).astype("<i8").tobytes()
        )
        for start, end in iter_row_ranges(offsets, frame_tokens):
            content = (
                token_ids[offsets[start] : offsets[end]]
                .astype(f"<u{id_bytes}")
                .tobytes()
            )
            frame = compressor.compress(content)
            seek_entries.append(
                pack(_ENTRY, len(frame), len(content), _checksum(content))
            )
            yield frame
    index_payload = b"".join(index_parts)
    yield (
        frame := _pack_skippable_frame(
            _INDEX_MAGIC, xxhash.xxh64_digest(index_payload) + index_payload
        )
    )
    seek_entries.append(pack(_ENTRY, len(frame), 0, _checksum(b"")))
    yield _pack_skippable_frame(
        _TABLE_MAGIC,
        b"".join(seek_entries)
        + pack(_FOOTER, len(seek_entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC),
    )


class ShardReader:
    """Random-access reader for one shard. `starts` holds each document's token offset, then the total token count."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        footer_offset = file.size() - calcsize(_FOOTER)
        num_frames, flags, magic = unpack(
            _FOOTER, self._read(footer_offset, file.size())
        )
        if (flags, magic) != (_WITH_CHECKSUMS, _SEEKABLE_MAGIC) or not num_frames:
            raise CorruptShardError("the file does not end in a seek table")
        seek_table = np.frombuffer(
            self._read(footer_offset - num_frames * calcsize(_ENTRY), footer_offset),
            "<u4",
        )
        compressed_sizes, content_sizes, self.checksums = seek_table.reshape(-1, 3).T
        self.frame_offsets = lengths_to_offsets(compressed_sizes)

        index = self._read(
            self.frame_offsets[-2] + calcsize(_SKIPPABLE), self.frame_offsets[-1]
        )
        digest, index_payload = index[:8], index[8:]
        if xxhash.xxh64_digest(index_payload) != digest:
            raise CorruptShardError("the document index fails its checksum")
        self.id_bytes = index_payload[0]
        self.doc_ids, lengths = np.frombuffer(index_payload[1:], "<i8").reshape(-1, 2).T
        self.starts = lengths_to_offsets(lengths)
        self.frame_starts = lengths_to_offsets(content_sizes[:-1]) // self.id_bytes

    def read(
        self, requested_ids: np.ndarray | None = None
    ) -> Iterator[tuple[Documents, np.ndarray]]:
        """Yield the requested documents (all by default) with their token offsets, reading only the frames needed."""
        rows = (
            np.arange(len(self.doc_ids))
            if requested_ids is None
            else np.flatnonzero(np.isin(self.doc_ids, requested_ids))
        )
        frame_indices = (
            np.searchsorted(self.frame_starts, self.starts[rows], "right") - 1
        )
        frames_to_read, group_starts = np.unique(frame_indices, return_index=True)
        for frame_index, frame_rows in zip(
            frames_to_read, np.split(rows, group_starts[1:])
        ):
            offsets = (
                self.starts[frame_rows[0] : frame_rows[-1] + 2]
                - self.frame_starts[frame_index]
            )
            selected = take_rows(
                (self._frame(frame_index), offsets), frame_rows - frame_rows[0]
            )
            yield Documents(self.doc_ids[frame_rows], *selected), self.starts[
                frame_rows
            ]

    def _frame(self, frame_index: int) -> np.ndarray:
        try:
            content = zstandard.decompress(
                self._read(*self.frame_offsets[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(content) != self.checksums[frame_index]:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(content, f"<u{self.id_bytes}")

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self.file.size():
            raise CorruptShardError("the file is shorter than its seek table says")
        return self.file.read_at(int(end - start), int(start))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return pack(_SKIPPABLE, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
