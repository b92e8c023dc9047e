"""Store a corpus as shards of compressed token ids, with random access to individual documents.

A store is a folder containing `shards/`, the data files, and `manifest/`, a Parquet table that lists them in order.
Each task attempt writes to a unique file name and readers only open files listed in the manifest, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgelake.llm.arrays import Ragged, lengths_to_offsets, get_raw_bytes, iter_slices
from forgelake.llm.chunks import encode_in_chunks, to_token_array, token_type
from forgelake.llm.columns import sanitize_text
from forgelake.llm.seekable import (
    FRAME_TOKENS,
    Documents,
    ShardReader,
    iter_file_blocks,
)
from forgelake.operators.joins import lookup_join
from forgelake.sources.file_tasks import open_file, write_blocks
from forgelake.storage.folders import Folder

_SHARD_SCHEMA = "file_name string, first_doc_id long, documents long, tokens long, bytes long, sha256 string"
_CHUNKS_PER_CALL = 512


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        frame_tokens: int = FRAME_TOKENS,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Tokenize and write documents in ascending id order, appending `eos_token_id` to each. Return the manifest.

        `tokenizer_path` is a `tokenizers` JSON file; special tokens in the input are encoded as ordinary text. Each
        shuffle partition becomes one shard. Null or empty text is stored as just the EOS token, and long text is
        never truncated. Rows with duplicate ids are all stored, ordered by text. Rows with a null id are dropped, as
        they could not be looked up. Empty input produces an empty manifest. An existing store is never overwritten.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        shard_folder = (self.folder / "shards").uri

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            encoder = _Encoder(tokenizer_json, eos_token_id)
            file_name = f"{uuid4().hex}.tokens.zst"
            blocks = iter_file_blocks(
                encoder.documents(chain([first_batch], batches)),
                encoder.id_bytes,
                frame_tokens,
            )
            size, digest = write_blocks(blocks, shard_folder, file_name)
            row = (
                file_name,
                first_batch["doc_id"][0].as_py(),
                encoder.documents_seen,
                encoder.tokens_seen,
                size,
                digest,
            )
            yield pa.record_batch(
                [[value] for value in row],
                [field.split()[0] for field in _SHARD_SCHEMA.split(",")],
            )

        texts_df = docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        sorted_df = (
            texts_df.filter("doc_id IS NOT NULL")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        start_offset = F.sum("tokens").over(Window.orderBy("first_doc_id")) - F.col(
            "tokens"
        )
        manifest = sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).withColumn(
            "start", start_offset
        )
        manifest.write.parquet((self.folder / "manifest").path)
        return self.manifest()

    def manifest(self) -> DataFrame:
        """Read the manifest, one row per shard. `start` is the shard's token offset within the store."""
        return (self.folder / "manifest").read_table(f"{_SHARD_SCHEMA}, start long")

    def read(
        self, requested_ids: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Read documents as `doc_id`, `start` (the token offset within the store), `n_tokens` and `token_ids`.

        If `requested_ids` is given, only the documents in its `doc_id` column are returned and only their frames are
        decompressed. Unknown, null and duplicate ids are ignored. A corrupt frame raises `CorruptShardError`.
        """
        shard_folder = (self.folder / "shards").uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with open_file(f"{shard_folder}/{shard['file_name']}") as file:
                    for (doc_ids, token_ids, offsets), starts in ShardReader(file).read(
                        shard.get("wanted")
                    ):
                        columns = (
                            doc_ids,
                            starts + shard["start"],
                            np.diff(offsets),
                            to_token_array(token_ids, offsets, packed),
                        )
                        yield pa.record_batch(
                            list(columns), ["doc_id", "start", "n_tokens", "token_ids"]
                        )

        shards = (
            self.manifest() if requested_ids is None else self._requests(requested_ids)
        )
        schema = (
            f"doc_id long, start long, n_tokens long, token_ids {token_type(packed)}"
        )
        return shards.repartition(max(self.manifest().count(), 1)).mapInArrow(
            read_shards, schema
        )

    def _requests(self, requested_ids: DataFrame) -> DataFrame:
        """Group the requested ids by the shard that may contain them, in batches of at most 65,536."""
        first_doc_ids = np.sort(
            self.manifest().select("first_doc_id").toArrow()["first_doc_id"].to_numpy()
        )
        if not first_doc_ids.size:
            return self.manifest()

        def find_shard_keys(doc_ids: pa.Array) -> pa.Array:
            return pa.array(
                first_doc_ids[
                    np.searchsorted(first_doc_ids, doc_ids.to_numpy(), "right") - 1
                ]
            )

        non_null_ids = requested_ids.select(F.col("doc_id").cast("long")).dropna()
        shard_key = F.arrow_udf(find_shard_keys, "long")(
            F.nvl("doc_id", F.lit(0))
        ).alias("first_doc_id")
        id_batches = non_null_ids.groupBy(shard_key, F.shiftright("doc_id", 16)).agg(
            F.collect_set("doc_id").alias("wanted")
        )
        return lookup_join(id_batches, self.manifest(), "first_doc_id").select(
            "file_name", "start", "wanted"
        )


class _Encoder:
    """A per-task tokenizer that counts the documents and tokens it encodes."""

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        # A task has one core, but by default the library starts one thread per machine core, each with its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = eos_token_id
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(
            max(*vocabulary.values(), eos_token_id) + 1, np.int64
        )
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_bytes = 2 if len(self.token_bytes) <= 2**16 else 4
        self.by_chunks = _is_plain_byte_level(json.loads(tokenizer_json))
        if self.by_chunks:
            # Disable the word cache: deduplicated chunks never hit it, and it outlives the tokenizer in reused workers.
            self.tokenizer.model._resize_cache(0)
        self.documents_seen = self.tokens_seen = 0

    def documents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Documents]:
        for batch in batches:
            texts = batch["text"]
            doc_ids = batch["doc_id"].to_numpy()
            encoded_slices = (
                encode_in_chunks(texts, self._chunk_ids)
                if self.by_chunks
                else map(self._text_ids, iter_slices(texts))
            )
            for token_ids, offsets in encoded_slices:
                slice_doc_ids, doc_ids = np.split(doc_ids, [len(offsets) - 1])
                self.documents_seen += len(slice_doc_ids)
                self.tokens_seen += len(token_ids) + len(slice_doc_ids)
                yield Documents(
                    slice_doc_ids,
                    np.insert(token_ids, offsets[1:], self.end_id),
                    offsets + np.arange(len(offsets)),
                )

    def _text_ids(self, texts: pa.Array) -> Ragged:
        return self._encode(texts.to_pylist(), is_pretokenized=False)

    def _chunk_ids(self, chunks: pa.Array) -> Ragged:
        """Encode chunks in batches, then recover the chunk boundaries from the token lengths.

        This works because a byte-level token has one character per input byte.
        """
        words = chunks.to_pylist()
        batches = [
            words[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(words), _CHUNKS_PER_CALL)
        ]
        token_ids, _ = self._encode(batches, is_pretokenized=True)
        return token_ids, np.searchsorted(
            lengths_to_offsets(self.token_bytes[token_ids]), get_raw_bytes(chunks)[1]
        )

    def _encode(self, inputs: list, is_pretokenized: bool) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return token_ids, lengths_to_offsets([len(encoding) for encoding in encodings])


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the default split regex and no other preprocessing."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
    adds_only_special_tokens = all(token["special"] for token in config["added_tokens"])
    is_plain_bpe = config["model"].get("type") == "BPE" and not config["normalizer"]
    return (
        expected.items() <= pre_tokenizer.items()
        and adds_only_special_tokens
        and is_plain_bpe
    )
