from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgelake.llm.fingerprints import (
    EditEmbedding,
    edit_clusters,
    fingerprint,
    fingerprint_similarity,
    is_within_edit_distance,
)
from tests.llm.corpus import (
    collect_column_by_doc_id,
    documents,
    generate_text,
    mutate_words,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, x in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@settings(max_examples=800, deadline=None)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14))
def test_edit_distance_check_matches_reference(left, right):
    distance = edit_distance(left, right)
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_vectorized_random_walks_match_scalar_reference():
    embedding = EditEmbedding(walks=3, samples=8)
    rng = Random(15)
    texts = ["", "x", *[generate_text(rng, size, "south") for size in (3, 150, 20)]]
    random_bits = np.unpackbits(
        np.random.PCG64(0).random_raw(60_000).view(np.uint8)
    ).reshape(-1, 3, 256)
    schedule = embedding._schedule()
    expected = np.zeros((len(texts), 3, 8), np.uint8)
    for row, walk in np.ndindex(len(texts), 3):
        position = step = 0
        while position < len(texts[row]):
            symbol = ord(texts[row][position])
            for _, slot, salt in (
                entry for entry in schedule.get(step, ()) if entry[0] == walk
            ):
                expected[row, walk, slot] = symbol ^ salt
            position, step = position + int(random_bits[step, walk, symbol]), step + 1
    assert np.array_equal(
        embedding.sample(pa.array(texts)), expected.reshape(len(texts), -1)
    )


def test_similarity_decreases_with_edits_at_any_position(spark):
    rng = Random(16)
    text = generate_text(rng, 20_000)
    other_text = generate_text(rng, 20_000)
    docs = documents(
        spark, [text, "x" + text, text[:90_000] + other_text[90_000:], other_text, None]
    )
    fingerprints = docs.select("doc_id", fingerprint("text").alias("own"))
    similarities = fingerprints.withColumn(
        "near",
        fingerprint_similarity(
            "own", F.lit(collect_column_by_doc_id(fingerprints, "own")[0])
        ),
    )
    identical, shifted, new_suffix, unrelated, empty = collect_column_by_doc_id(
        similarities, "near"
    )
    # With a ten-character alphabet, random walks over unrelated texts emit the same character about 20% of the time.
    assert (
        identical == 1
        and shifted > 0.9
        and 0.6 < new_suffix < 0.9
        and unrelated < 0.3
        and empty < 0.05
    )


def test_lsh_banding_recalls_at_least_90_percent_of_near_duplicates(spark):
    rng = Random(21)
    originals = [generate_text(rng, 200, "south") for _ in range(100)]
    docs = documents(
        spark, originals + [mutate_words(rng, text, 4) for text in originals]
    )
    cluster_ids = collect_column_by_doc_id(edit_clusters(docs), "cluster_id")
    assert all(
        cluster_id in (doc_id, doc_id - 100)
        for doc_id, cluster_id in enumerate(cluster_ids)
    )
    assert len(set(cluster_ids)) <= 110


def test_clusters_near_duplicates_but_not_texts_sharing_only_a_prefix(spark):
    rng = Random(17)
    originals = [generate_text(rng, 150) for _ in range(3)]

    def apply_random_edit(text: str) -> str:
        position = rng.randrange(len(text))
        return text[:position] + rng.choice(["", "Q", "QZ"]) + text[position + 1 :]

    texts = [
        *originals,
        *[apply_random_edit(originals[0]) for _ in range(60)],
        apply_random_edit(originals[1]),
        *[originals[2]] * 30,
    ]
    texts += [originals[1][:700] + generate_text(rng, 35, "east"), None, ""]
    expected = [0, 1, 2, *[0] * 60, 1, *[2] * 30, 94, 95, 95]
    assert (
        collect_column_by_doc_id(edit_clusters(documents(spark, texts)), "cluster_id")
        == expected
    )
