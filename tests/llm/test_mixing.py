from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from forgelake.llm.mixing import MixConfig, _sampling_key, build_mix, plan_mix
from tests.llm.corpus import collect_column_by_doc_id, documents

RECIPE = MixConfig((5, 2, 1))


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(5)
    sources = ["hot"] * 3000 + ["Tiny"] * 20 + ["b"] * 900 + [None] * 600 + ["void"] * 3
    texts = [
        None if source == "void" else "w " * rng.randrange(30) for source in sources
    ]
    return documents(spark, texts, sources=sources)


@pytest.fixture(scope="module")
def plan(docs):
    return (
        plan_mix(docs, RECIPE)
        .join(docs.select("doc_id", _sampling_key(RECIPE).alias("key")), "doc_id")
        .collect()
    )


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(plan):
    sizes = {row.source: row.source_size for row in plan}
    unit_budget = (sum(sizes.values()) - 3 * sizes["Tiny"]) / (2 + 1 + 2)
    expected = {
        "Tiny": 3 * sizes["Tiny"],
        "b": 2 * unit_budget,
        "hot": unit_budget,
        "void": 0,
        None: 2 * unit_budget,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(expected)


@pytest.mark.parametrize("source", ["Tiny", "b", "hot", None])
def test_selection_matches_sort_and_cumulative_sum_reference(plan, source):
    rows = sorted(
        (row for row in plan if row.source == source), key=lambda row: row.key
    )
    epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
    for row in rows:
        assert row.taken == row.size * (epochs + (row.size / 2 <= remaining_budget))
        remaining_budget -= row.size
    assert abs(sum(row.taken for row in rows) - rows[0].target) <= 15


def test_mix_repeats_rows_as_planned_under_any_partitioning(docs, plan):
    mixed = build_mix(docs.repartition(5), RECIPE)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +Counter(
        {row.doc_id: row.copies for row in plan}
    )


def test_sampling_probability_scales_with_quality_weight(spark):
    docs = documents(
        spark, ["word"] * 30_000, sources=["a", "a", "a", "unlisted"] * 7500
    )
    quality = F.array(F.lit(1.0), F.lit(4.0), F.lit(None), F.lit(9.0))[
        (F.col("doc_id") % 4).cast("int")
    ]
    config = MixConfig(
        spark.createDataFrame([("a", 1)], "source string, weight int"),
        budget_share=0.05,
        quality=quality,
    )
    copies = collect_column_by_doc_id(plan_mix(docs, config), "copies")
    low_quality, high_quality, null_quality, unlisted = (
        sum(copies[group::4]) for group in range(4)
    )
    assert (low_quality + high_quality, null_quality, unlisted) == (
        1500,
        0,
        0,
    ) and 3.2 < high_quality / low_quality < 4.5
