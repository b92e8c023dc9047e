import io
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from forgelake.llm.queries import get_tokenizer_path
from forgelake.llm.seekable import (
    CorruptShardError,
    Documents,
    ShardReader,
    iter_file_blocks,
)
from forgelake.llm.token_shards import TokenStore
from forgelake.session import scoped_settings
from tests.comparison import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEN_DOCUMENTS = Documents(np.arange(10), np.arange(1000) * 70, np.arange(11) * 100)
SHARD = b"".join(iter_file_blocks([TEN_DOCUMENTS], id_bytes=4, frame_tokens=250))


def read(content: bytes, doc_ids=None) -> list[int]:
    return [
        token
        for batch, _ in ShardReader(pa.BufferReader(content)).read(doc_ids)
        for token in batch.ids.tolist()
    ]


def corrupt_shard_at(offset: int) -> bytes:
    return SHARD[:offset] + bytes([SHARD[offset] ^ 1]) + SHARD[offset + 1 :]


def test_shard_is_readable_by_standard_zstd_decoder():
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(SHARD), read_across_frames=True)
        .read()
    )
    assert (
        np.frombuffer(decompressed, "<u4").tolist()
        == read(SHARD)
        == TEN_DOCUMENTS.ids.tolist()
    )


def test_reader_reads_only_required_frames():
    # The first frame is deliberately corrupted for this test.
    assert read(corrupt_shard_at(300), [9, 4]) == [
        *range(28000, 35000, 70),
        *range(63000, 70000, 70),
    ]
    with pytest.raises(CorruptShardError, match="frame 0"):
        read(corrupt_shard_at(300), [1])


@pytest.mark.parametrize(
    "content",
    [SHARD[:-1], SHARD[:4], SHARD[200:], corrupt_shard_at(len(SHARD) - 120)],
    ids=range(4),
)
def test_truncated_file_or_corrupt_index_raises(content):
    with pytest.raises(CorruptShardError):
        read(content)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_tokens_match_tokenizer_in_doc_id_order(spark, tmp_path, name):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randrange(200), "south") for _ in range(60)],
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    expected = list(
        zip(
            range(len(encoded_docs)),
            accumulate(map(len, encoded_docs), initial=0),
            map(len, encoded_docs),
            encoded_docs,
        )
    )

    store = TokenStore(spark, str(tmp_path / "token store"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = store.write(
            documents(spark, texts).orderBy("text"),
            get_tokenizer_path(name),
            2,
            frame_tokens=500,
        )
    (Path(store.path) / "shards" / "left-by-a-lost-task.tokens.zst").write_bytes(SHARD)

    assert manifest_df.count() > 1
    assert sorted(collect_tuples(store.read())) == expected
    requested_ids_df = spark.createDataFrame(
        [(70,), (0,), (70,), (None,), (-4,), (999,)], "doc_id long"
    )
    assert sorted(collect_tuples(store.read(requested_ids_df))) == [
        expected[0],
        expected[70],
    ]


def test_store_handles_duplicate_ids_null_ids_and_empty_input(spark, tmp_path):
    df = spark.createDataFrame(
        [(5, "b"), (None, "c"), (5, "a"), (5, "a")], "doc_id long, text string"
    )
    store = TokenStore(spark, str(tmp_path / "some"))
    empty_store = TokenStore(spark, str(tmp_path / "none"))
    store.write(df, get_tokenizer_path("byte_bpe_50k.json"), 70_000)
    empty_store.write(df.limit(0), get_tokenizer_path("byte_bpe_50k.json"), 2)
    assert sorted(collect_tuples(store.read())) == [
        (5, 0, 2, [64, 70_000]),
        (5, 2, 2, [64, 70_000]),
        (5, 4, 2, [65, 70_000]),
    ]
    assert empty_store.read().isEmpty() and empty_store.read(df).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(df, get_tokenizer_path("byte_bpe_50k.json"), 2)
