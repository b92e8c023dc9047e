"""Word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.arrays import Ragged, lengths_to_offsets, get_raw_bytes, iter_slices
from forgelake.llm.batches import with_computed_columns
from forgelake.llm.columns import sanitize_text
from forgelake.operators.joins import with_group_size

SHINGLE_WORDS = 5
BUCKET_SHINGLES = 2**20
# Above this, a text block has under 40 shingles per bucket, and packing them costs more than one row per shingle.
MAX_BUCKETS = 2**15

_BLOCK_BYTES = 2**23
_BUCKETS_PER_TALLY = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's distinct `width`-word shingles after ASCII lowercasing. Shorter texts yield one shingle."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = np.diff(get_raw_bytes(split.values)[1]) > 0
    word_counts = np.diff(lengths_to_offsets(is_word)[split.offsets.to_numpy()])
    words = split.values.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(hashes, np.repeat(np.cumsum(word_counts), width), 0)
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        shingles = (shingles + padded[shift : shift + len(shingles)]) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    groups = (
        shingles[start : start + size]
        for start, size in zip(
            lengths_to_offsets(word_counts + width).tolist(), sizes.tolist()
        )
    )
    sorted_shingles = np.concatenate(
        [np.sort(group.view(np.int64)) for group in groups]
    )
    offsets = lengths_to_offsets(sizes)
    is_first = np.ones(len(sorted_shingles) + 1, bool)
    is_first[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[offsets] = True
    return sorted_shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_shingle_sets(
    docs: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, the `size` and `digest` of its shingle set, and optionally the `shingles`."""

    def compute_columns(texts: pa.Array) -> list:
        shingles, offsets = build_shingle_sets(texts, width)
        digests = [
            blake2b(shingle_set, digest_size=16).digest()
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        columns = [np.diff(offsets), digests]
        return (
            [*columns, pa.ListArray.from_arrays(offsets.astype(np.int32), shingles)]
            if with_shingles
            else columns
        )

    schema = "size long, digest binary" + (
        ", shingles array<long>" if with_shingles else ""
    )
    return with_computed_columns(
        docs.select("doc_id", "text"), sanitize_text("text"), compute_columns, schema
    ).drop("text")


def count_shared_shingles(
    docs: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return an upper bound per `doc_id` on the number of shingles `shared` with another row, omitting zeros.

    This is the only step that shuffles every shingle in the corpus. Shingles are packed into one row per text block
    and bucket, as long as each row holds enough of them. Block and bucket counts both grow with the corpus, so above
    `MAX_BUCKETS` this falls back to one row per shingle to keep the cost linear.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    num_buckets = total_shingles // BUCKET_SHINGLES + 1
    if num_buckets <= MAX_BUCKETS:
        return _count_shared_by_bucket(texts_df, width, num_buckets)
    postings = compute_shingle_sets(texts_df, width, with_shingles=True).select(
        "doc_id", F.explode("shingles").alias("key")
    )
    return (
        with_group_size(postings, "key", "holders", at_least=2)
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"))
    )


def _count_shared_by_bucket(docs: DataFrame, width: int, num_buckets: int) -> DataFrame:
    """Count shared shingles, shuffling about five bytes each: a 32-bit fingerprint and the compressed document id.

    The remaining hash bits select one of many small buckets, where a rare collision can only overcount. Shingles
    duplicated within a text block are counted map-side and shuffled once, so even a shingle present in every document
    does not skew its bucket. The document ids of shared shingles are also packed for the final count by id.
    """

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for block in iter_slices(batch["text"], _BLOCK_BYTES):
                block_doc_ids, doc_ids = np.split(doc_ids, [len(block)])
                sets = [
                    build_shingle_sets(texts, width) for texts in iter_slices(block)
                ]
                shingle_doc_ids = np.repeat(
                    block_doc_ids,
                    np.concatenate([np.diff(offsets) for _, offsets in sets]),
                )
                if shingle_doc_ids.size:
                    yield _pack_buckets(
                        np.concatenate([shingles for shingles, _ in sets]),
                        shingle_doc_ids,
                        num_buckets,
                    )

    def partition_shared_doc_ids(bucket_rows: pa.Table) -> pa.Table:
        doc_ids = np.sort(_find_shared_doc_ids(bucket_rows))
        partition_keys = (
            doc_ids.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
        ) % np.uint64(num_buckets // _BUCKETS_PER_TALLY + 1)
        rows = [
            {"tally": key, "owners": _pack_ids(doc_ids[indices])}
            for key, indices in _group_indices(partition_keys)
        ]
        return pa.Table.from_pylist(
            rows, pa.schema({"tally": pa.int64(), "owners": pa.binary()})
        )

    packed_shingles = docs.mapInArrow(
        pack_shingles,
        "bucket long, lone binary, owners binary, repeated binary, credited binary",
    )
    packed_doc_ids = packed_shingles.groupBy("bucket").applyInArrow(
        partition_shared_doc_ids, "tally long, owners binary"
    )
    return packed_doc_ids.groupBy("tally").applyInArrow(
        _count_shared_per_doc, "doc_id long, shared long"
    )


def _pack_buckets(
    shingles: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack shingle fingerprints into one row per bucket.

    `lone` holds the fingerprints that occur once, with their document ids in `owners`. `repeated` holds each
    duplicated fingerprint once, with the document id of every occurrence in `credited`.
    """
    rows = []
    for bucket, indices in _group_indices((shingles >> 32) % num_buckets):
        fingerprints = shingles[indices].astype(np.uint32)
        bucket_doc_ids = doc_ids[indices]
        is_duplicate = _duplicate_mask(fingerprints)
        rows.append(
            {
                "bucket": bucket,
                "lone": fingerprints[~is_duplicate].tobytes(),
                "owners": _pack_ids(bucket_doc_ids[~is_duplicate]),
                "repeated": np.unique(fingerprints[is_duplicate]).tobytes(),
                "credited": _pack_ids(bucket_doc_ids[is_duplicate]),
            }
        )
    return pa.RecordBatch.from_pylist(rows)


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    distinct_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(distinct_keys.tolist(), np.split(order, group_starts[1:]))


def _find_shared_doc_ids(bucket_rows: pa.Table) -> np.ndarray:
    """Return one document id for each occurrence of a shared shingle in a bucket."""
    fingerprints = np.frombuffer(
        b"".join(bucket_rows["lone"].to_pylist() + bucket_rows["repeated"].to_pylist()),
        np.uint32,
    )
    doc_ids = _unpack_ids(bucket_rows["owners"])
    return np.concatenate(
        [
            doc_ids[_duplicate_mask(fingerprints)[: len(doc_ids)]],
            _unpack_ids(bucket_rows["credited"]),
        ]
    )


def _count_shared_per_doc(credits: pa.Table) -> pa.Table:
    return pa.table(
        list(np.unique(_unpack_ids(credits["owners"]), return_counts=True)),
        ["doc_id", "shared"],
    )


def _duplicate_mask(fingerprints: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the fingerprints that occur more than once."""
    sorted_keys = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    pair_starts = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    is_duplicate = np.zeros(len(fingerprints), bool)
    is_duplicate[
        sorted_keys[np.concatenate([pair_starts, pair_starts + 1])] & 0xFFFFFFFF
    ] = True
    return is_duplicate


def _pack_ids(ids: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(ids, prepend=0).tobytes(), 1)


def _unpack_ids(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [
            np.frombuffer(zstandard.decompress(ids), np.int64).cumsum()
            for ids in packed.to_pylist()
        ]
    )
