"""Compare report queries on a full sample table against tokenizer libraries and pure Python references."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from forgelake.llm import queries
from forgelake.llm.chunks import SPLIT_PATTERN
from forgelake.llm.personal_data import KINDS
from tests.comparison import collect_tuples
from tests.llm.corpus import collect_column_by_doc_id
from tests.llm.test_personal_data import reference_pii_spans


@pytest.fixture(scope="module")
def texts(spark, medium_sample):
    return collect_column_by_doc_id(queries.read_table(spark, medium_sample), "text")


def packed(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def collect_sorted_by_id(df) -> list[tuple]:
    return [row[1:] for row in sorted(collect_tuples(df))]


def test_stored_tokens(spark, medium_sample, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    expected = zip(
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        [zlib.crc32(packed(token_ids)) for token_ids in encoded_docs],
    )
    assert collect_sorted_by_id(queries.stored_tokens(spark, medium_sample)) == list(
        expected
    )


def test_token_round_trip(spark, medium_sample, texts):
    lines = (
        Path(queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_docs = map(reference_tokenizer.encode_ordinary, texts)
    expected = [
        (len(token_ids), sha256(packed(token_ids)), sha256(text.encode()))
        for token_ids, text in zip(encoded_docs, texts)
    ]
    assert (
        collect_sorted_by_id(queries.token_round_trip(spark, medium_sample)) == expected
    )


def test_personal_data_findings(spark, medium_sample, texts):
    def build_expected_row(text: str) -> tuple:
        spans = sorted(
            reference_pii_spans(text), key=lambda span: (span[1], KINDS.index(span[0]))
        )
        counts = Counter(kind for kind, _, _ in spans)
        return *[counts[kind] for kind in KINDS], sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        )

    assert collect_sorted_by_id(
        queries.personal_data_findings(spark, medium_sample).drop("spans")
    ) == list(map(build_expected_row, texts))


def test_source_mix(spark, medium_sample, texts):
    rows = sorted(queries.source_mix(spark, medium_sample).collect())
    assert [row.size for row in rows] == [
        len(re.findall(r"[^ \t-\r]+", text)) for text in texts
    ]
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
