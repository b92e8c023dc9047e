"""Executor-side helpers for copying archives and validating their gzip content.

Files are streamed in blocks, so memory use is independent of file size. This module imports nothing else
from the package and is pickled by value, so it does not need to be installed on the executors.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**20
_RESULT_BATCH_ROWS = 4096
_GZIP_WINDOW = 16 + zlib.MAX_WBITS

SOUND = "sound"
UNFINISHED = "unfinished"
CORRUPT = "corrupt"


class GzipStats(NamedTuple):
    """Validation state and text statistics for a gzip stream. `ends_mid_line` is None if it has no text."""

    state: str
    text_bytes: int = 0
    line_feeds: int = 0
    ends_mid_line: bool | None = None


def map_records(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, converting between Arrow batches and row dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in batch.to_pylist())
        while records := list(islice(results, _RESULT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def read_blocks(uri: str, timeout_seconds: float | None = None) -> Iterator[bytes]:
    """Yield blocks of raw bytes from an HTTP(S) URL or file system URI, without decompressing them."""
    if uri.startswith(("http://", "https://")):
        with urlopen(
            Request(uri, headers={"User-Agent": "forgelake"}), timeout=timeout_seconds
        ) as response:
            while block := response.read(BLOCK_BYTES):
                yield block
            if response.length:
                raise ConnectionError(f"{uri} ended {response.length} bytes early")
    else:
        file_system, path = _open_file_system(uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            while block := stream.read(BLOCK_BYTES):
                yield block


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _open_file_system(uri)
    return file_system.open_input_file(path)


def write_blocks(
    blocks: Iterable[bytes], folder_uri: str, name: str, only_sound: bool = False
) -> tuple[int, str]:
    """Write `blocks` to a temporary file, rename it to `name` once complete, and return its size and SHA-256.

    With `only_sound`, an invalid archive raises OSError and leaves any existing file in place.
    """
    file_system, folder = _open_file_system(folder_uri)
    file_system.create_dir(folder)
    temp_name = f".{uuid4().hex}.draft"
    temp_path = f"{folder}/{temp_name}"
    size, digest = 0, hashlib.sha256()
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            for block in blocks:
                stream.write(block)
                digest.update(block)
                size += len(block)
        if only_sound and validated_text_size(f"{folder_uri}/{temp_name}") is None:
            raise OSError(f"{name} arrived damaged")
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{name}")
    return size, digest.hexdigest()


def validated_text_size(uri: str) -> int | None:
    """Return the uncompressed size, or None if the file is zero bytes or is not valid gzipped UTF-8 text."""
    stats = inspect_gzip(read_blocks(uri))
    return (
        stats.text_bytes
        if stats.state == SOUND and (stats.text_bytes or any(read_blocks(uri)))
        else None
    )


def inspect_gzip(blocks: Iterable[bytes]) -> GzipStats:
    """Check that the concatenated blocks are complete gzip members of UTF-8 text, and compute text statistics."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    text_bytes, line_feeds, ends_mid_line = 0, 0, None
    try:
        for text in _inflate(blocks):
            decoder.decode(text)
            text_bytes += len(text)
            line_feeds += text.count(b"\n")
            ends_mid_line = not text.endswith(b"\n")
    except EOFError:
        return GzipStats(UNFINISHED)
    except (zlib.error, UnicodeDecodeError):
        return GzipStats(CORRUPT)
    undecoded_bytes, _ = decoder.getstate()
    if undecoded_bytes:
        return GzipStats(UNFINISHED)
    return GzipStats(SOUND, text_bytes, line_feeds, ends_mid_line)


def _inflate(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield non-empty decompressed blocks. Unlike the gzip module, this rejects padding between members."""
    decompressor = None
    for compressed in blocks:
        while compressed:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW)
            if text := decompressor.decompress(compressed, BLOCK_BYTES):
                yield text
            if decompressor.eof:
                compressed = decompressor.unused_data
                decompressor = None
            else:
                compressed = decompressor.unconsumed_tail
    if decompressor:
        raise EOFError


def _open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
