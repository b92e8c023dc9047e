"""Mix sources to target weights, using full epochs of each source and a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Every document gets an exponential random key divided by its
quality weight. Taking documents in key order is then weighted sampling without replacement, and a cumulative
sum of their sizes determines the budget cutoff.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column
from forgelake.llm.columns import (
    WORD_PATTERN,
    matches,
    deterministic_uniform,
    temp_column_name,
    sanitize_text,
)
from forgelake.operators.ranking import with_position
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

_QUALITY_RANGE = 1e-12, 1e12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix. Sizes are measured in words.

    `weights` is a DataFrame of `source` and `weight`, or a list assigned cyclically to the sources in code point
    order, nulls last. Sources without a positive weight are not sampled. The total budget is `budget_share` times
    the corpus size. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the other
    sources by weight. `quality` is the per-document sampling weight: documents where it is null, NaN or not
    positive are sampled last. If it is omitted, sampling is uniform.
    """

    weights: DataFrame | Sequence[float]
    budget_share: float = 1.0
    max_epochs: float = 3
    quality: ColumnOrName | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, source `target`, `copies` and words `taken`.

    Each source ends up within half a document of its target. A null source is treated as a regular source, and null
    or empty text has size 0. Sampling keys hash only id, text and seed, so results are independent of partitioning,
    and rows with the same id and text are sampled together. Other columns are ignored. Empty input gives empty output.
    """
    keyed_docs, quotas = _compute_keys_and_quotas(docs, config, None)
    plan = _with_copies(
        keyed_docs, F.col("key"), quotas, "copies", "source_size", "target"
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def build_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row of `docs` once per copy with all its columns."""
    with scratch_folder(docs.sparkSession) as scratch:
        _, quotas = _compute_keys_and_quotas(docs, config, scratch)
    copies_col = temp_column_name()
    plan = _with_copies(docs, _sampling_key(config), quotas, copies_col)
    return plan.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int")))
    ).drop(copies_col)


def _sampling_key(config: MixConfig) -> Column:
    """Return the log of the exponential key, which preserves order and has a spread independent of quality scale."""
    quality = (
        F.lit(1.0)
        if config.quality is None
        else F.nanvl(to_column(config.quality).cast("double"), F.lit(0.0))
    )
    lower, upper = map(F.lit, _QUALITY_RANGE)
    return F.log(
        -F.log(deterministic_uniform(F.lit(config.seed), "doc_id", "text"))
        / F.least(F.greatest(quality, lower), upper)
    )


def _compute_keys_and_quotas(
    docs: DataFrame, config: MixConfig, scratch: Folder | None
) -> tuple[DataFrame, DataFrame]:
    """Return each document's size and key, and each source's `epochs` and inclusive `last_key` for an extra copy.

    Keys are sorted in two levels, first by narrow range and then within each range, so that a task sorts only about
    the square root of a source's row count, however large the source.
    """
    doc_stats = docs.select(
        "doc_id",
        "source",
        matches(sanitize_text("text"), WORD_PATTERN).alias("size"),
        _sampling_key(config).alias("key"),
    )
    keyed_docs, metrics = materialize_with_metrics(
        doc_stats, scratch, draws=F.count("*")
    )
    bucketed = keyed_docs.withColumn(
        "range", F.floor(F.col("key") * (math.isqrt(metrics["draws"]) // 8 + 1))
    )
    range_sizes = bucketed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - F.col("words")

    with scratch_folder(docs.sparkSession) as temp_folder:
        targets = _allocate_targets(
            keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size")),
            config,
            temp_folder,
        )
        epochs = F.nvl(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        remainder = F.col("target") - epochs * F.col("source_size")
        range_budgets = _join_on_source(
            range_sizes.withColumn("before", preceding_words), targets
        ).select("source", "range", (remainder - F.col("before")).alias("room"))
        key_window = Window.partitionBy("source", "range").orderBy("key")
        midpoint = (
            F.sum("size").over(key_window)
            - F.sum("size").over(key_window.rangeBetween(0, 0)) / 2
        )
        candidates = _join_on_source(
            bucketed, range_budgets.filter("room > 0"), "range"
        ).withColumn("midpoint", midpoint)
        cutoffs = (
            candidates.filter("midpoint <= room")
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        quotas = _join_on_source(
            targets.withColumn("epochs", epochs), cutoffs, how="left"
        )
        return keyed_docs, materialize(quotas)


def _allocate_targets(
    sources: DataFrame, config: MixConfig, scratch: Folder
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no new source is capped."""
    if isinstance(config.weights, DataFrame):
        weights = config.weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted = _join_on_source(sources, weights, how="left")
    else:
        weight_cycle = F.lit([float(weight) for weight in config.weights])
        weighted = with_position(sources, [F.asc_nulls_last("source")], scratch)
        weighted = weighted.withColumn(
            "weight",
            weight_cycle[((F.col("position") - 1) % len(config.weights)).cast("int")],
        )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * float(config.max_epochs)
    weighted, totals = materialize_with_metrics(
        weighted, scratch, words=F.sum("source_size"), weight=F.sum(weight)
    )

    budget = config.budget_share * (totals["words"] or 0)
    rate = 0.0
    capped_words = 0.0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (next_rate := (budget - (capped_words or 0)) / uncapped_weight) > rate
    ):
        rate = next_rate
        is_capped = weight * rate > limit
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        ).first()
    return weighted.select(
        "source", "source_size", F.least(weight * rate, limit).alias("target")
    )


def _with_copies(
    df: DataFrame, key: Column, quotas: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Add each row's copy count. `quotas` is materialized, one row per source, so Spark broadcasts it if it fits."""
    quota_col = temp_column_name()
    quota = F.col(quota_col)
    joined = _join_on_source(
        df,
        quotas.select(
            "source", *extra_cols, F.struct("epochs", "last_key").alias(quota_col)
        ),
    )
    return joined.withColumn(
        output_col, quota.epochs + F.when(key <= quota.last_key, 1).otherwise(0)
    ).drop(quota_col)


def _join_on_source(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on `source` and any `extra_keys` using null-safe equality."""
    key_aliases = {key: temp_column_name() for key in ("source", *extra_keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
