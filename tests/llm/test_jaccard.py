import re
from itertools import combinations
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F
from forgelake.llm import jaccard, linking, shingles
from forgelake.llm.jaccard import (
    SimilarityConfig,
    choose_size_cutoff,
    jaccard_components,
    find_jaccard_links,
)
from tests.comparison import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    mutate_words,
    reference_component_labels,
)
from tests.test_plans import get_formatted_plan


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def generate_similar_texts() -> list[str | None]:
    """Generate groups of texts of varied length near the similarity threshold, a transitive chain and short texts."""
    rng = Random(18)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        "É",
        "é",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "a b c d e f",
    ]
    for size in (7, 8, 12, 20, 40, 80, 200):
        base = generate_text(rng, size)
        texts += [
            base,
            base,
            *[
                mutate_words(rng, base, rng.randint(1, size // 25 + 1))
                for _ in range(22)
            ],
        ]
        texts += [" ".join(base.split()[offset:]) for offset in range(1, 6)]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    rng.shuffle(texts)
    return texts


TEXTS = generate_similar_texts()
SHINGLE_SETS = list(map(shingle_set, TEXTS))


def expected_similar_pairs(threshold_percent: int) -> list[tuple]:
    pairs = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(SHINGLE_SETS), 2)
        if x and y
    ]
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(boundary=36, crowd=3)],
    ids=["by cost", "crowded"],
)
def test_components_match_brute_force(spark, similarity):
    components = jaccard_components(documents(spark, TEXTS), similarity)
    assert collect_column_by_doc_id(components, "n_shingles") == list(
        map(len, SHINGLE_SETS)
    )
    assert collect_column_by_doc_id(
        components, "component_id"
    ) == reference_component_labels(
        len(TEXTS), [pair[:2] for pair in expected_similar_pairs(75)]
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(boundary=0),
        SimilarityConfig(boundary=10**6),
        SimilarityConfig(subset_size=3, boundary=34),
        SimilarityConfig(50),
    ],
    ids=["only lists", "only subsets", "triples", "half"],
)
def test_finds_all_similar_pairs_on_both_sides_of_size_cutoff(spark, similarity):
    links, members = find_jaccard_links(documents(spark, TEXTS), similarity)
    representatives = {
        doc_id: SHINGLE_SETS.index(doc_shingles)
        for doc_id, doc_shingles in enumerate(SHINGLE_SETS)
        if doc_shingles
    }
    assert dict(members.collect()) == representatives
    expected_links = [
        pair
        for pair in expected_similar_pairs(similarity.percent)
        if {*pair[:2]} <= {*representatives.values()}
    ]
    assert sorted(collect_tuples(links)) == expected_links


@pytest.mark.parametrize("buckets, in_parcels", [(300, True), (10**7, False)])
def test_shared_shingles_are_counted_across_tasks_and_buckets(
    spark, buckets, in_parcels
):
    counts = shingles.count_shared_shingles(
        documents(spark, TEXTS).repartition(7), 5, buckets * shingles.BUCKET_SHINGLES
    )
    assert ("MapInArrow" in get_formatted_plan(counts)) == in_parcels
    expected = {
        i: len(
            doc_shingles & frozenset().union(*SHINGLE_SETS[:i], *SHINGLE_SETS[i + 1 :])
        )
        for i, doc_shingles in enumerate(SHINGLE_SETS)
    }
    assert dict(counts.collect()) == {
        doc_id: count for doc_id, count in expected.items() if count
    }


def test_size_cutoff_increases_with_posting_list_length(spark):
    def get_cutoff(list_length: int) -> int:
        set_sizes = spark.createDataFrame(
            [(8,), (40,), (400,)], "size long"
        ).withColumn("doc_id", F.col("size"))
        postings = set_sizes.selectExpr(
            "*", "explode(sequence(0, size div 4))", "true is_outsider", "1 outsiders"
        )
        return choose_size_cutoff(postings.withColumn("members", F.lit(list_length)), 2)

    assert [get_cutoff(length) for length in (2, 20, 100, 10_000)] == [0, 8, 40, 400]


def test_near_duplicates_and_templated_texts_avoid_quadratic_candidate_pairs(
    spark, monkeypatch
):
    rng = Random(19)
    candidate_counts = []
    generate_candidates = linking.meetings
    base = generate_text(rng, 150)
    template = generate_text(rng, 100)
    texts = [mutate_words(rng, base, 1) for _ in range(1500)]
    texts += [f"{template} {i} {generate_text(rng, 20 + i % 40)}" for i in range(1500)]

    def generate_and_count_candidates(postings):
        candidate_counts.append(generate_candidates(postings).count())
        return generate_candidates(postings)

    monkeypatch.setattr(linking, "meetings", generate_and_count_candidates)
    assert collect_column_by_doc_id(
        jaccard_components(documents(spark, texts)), "component_id"
    ) == [0] * 1500 + [*range(1500, 3000)]
    assert sum(candidate_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b", "x"),
        (1, "A b", "y"),
        (1, "A b", "y"),
        (7, None, "z"),
        (8, None, "z"),
        (None, "a b", "n"),
    ]
    deduplicated = jaccard.drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, size string")
    )
    assert sorted(collect_tuples(deduplicated), key=repr) == [rows[1], *rows[3:]]


def test_deduplication_avoids_shuffle_when_retained_ids_are_unique(spark):
    docs = documents(spark, ["a b", "A b", "c d"])
    deduplicated = jaccard.drop_near_duplicates(docs.union(docs.filter("doc_id = 1")))
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]
    assert "ShuffleQueryStage" not in get_formatted_plan(deduplicated)
