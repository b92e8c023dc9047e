from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.bpe import Vocabulary, decode_documents, encode_documents
from forgelake.llm.chunks import SPLIT_PATTERN, encode_in_chunks
from forgelake.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "É",
    ",",
    "!?",
    "7",
]
TEXT_FRAGMENTS += ["日本", "😀", "«", "ção", "́", "½"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(
        dict(zip(vocabulary.tokens.to_pylist(), vocabulary.ranks.to_pylist()))
    )


def build_tiktoken_encoding(ranks: dict) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    chunks = encode_in_chunks(pa.array(texts), vocabulary.encode)
    return [
        doc_tokens.tolist()
        for token_ids, offsets in chunks
        for doc_tokens in np.split(token_ids, offsets[1:-1])
    ]


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    assert encode(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_merges_match_tiktoken_across_pretoken_lengths(vocabulary, library):
    rng = Random(1)
    alphabets = ("a", "ab", "etaoiné")
    texts = [
        "".join(rng.choices(letters, k=size))
        for letters in alphabets
        for size in range(1, 700, 7)
    ]
    assert encode(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_tied_and_out_of_order_ranks_merge_leftmost_first():
    merged_tokens = [b"aaab", b"ba", b"aab", b"aa", b"abab", b"bb", b"bbbbb"]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([byte]) for byte in range(256)] + merged_tokens
        )
    }
    rng = Random(2)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in [*range(1, 12)] * 40 + [600, 900]
    ]
    assert encode(Vocabulary(ranks), texts) == [
        build_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, vocabulary, library, packed):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(3), 300_000, "south")]
    encoded = encode_documents(
        documents(spark, texts).coalesce(2), vocabulary, packed=packed, round_trip=True
    ).cache()
    token_ids = [
        np.frombuffer(doc_tokens, "<u4").tolist() if packed else doc_tokens
        for doc_tokens in collect_column_by_doc_id(encoded, "token_ids")
    ]
    assert token_ids == [library.encode_ordinary(text or "") for text in texts]
    assert collect_column_by_doc_id(encoded, "n_tokens") == list(map(len, token_ids))
    originals = [(text or "").encode() for text in texts]
    assert (
        collect_column_by_doc_id(encoded, "decoded")
        == collect_column_by_doc_id(decode_documents(encoded, vocabulary), "decoded")
        == originals
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary):
    encoded = spark.createDataFrame(
        [(0, None), (1, [None, -5, 10**6])], "doc_id long, token_ids array<int>"
    )
    assert collect_column_by_doc_id(
        decode_documents(encoded, vocabulary), "decoded"
    ) == [b"", "�".encode() * 3]
