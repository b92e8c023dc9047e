"""Word log-odds with Dirichlet priors: how much more likely a word is in toxic documents than in clean ones.

A word's prior is the estimate for its stem, and a stem's prior is the toxic base rate across all words.
Rare and unseen forms of a word therefore back off to the estimate from its other forms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import sum_columns
from forgelake.llm.arrays import normalize_letters
from forgelake.llm.batches import with_computed_columns
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import top_per_group
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, materialize_with_metrics

STEM_LETTERS = 5
PRIOR_STRENGTH = 2.0
MIN_LOG_ODDS = 2.5
# Minimum log-likelihood ratio for a word or stem. About one term in 30,000 reaches it by chance.
MIN_SUPPORT = 8.0
TOP_STEMS_PER_DOCUMENT = 4
MAX_TERMS = 100_000
_MIN_NEUTRAL_COST = 0.01


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded lowercase words. `offsets` delimits each text's words, and `numbers` indexes `distinct`."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        letters, text_offsets = normalize_letters(texts)
        starts, ends = np.flatnonzero(np.diff(letters != ord(" "))).reshape(-1, 2).T
        offsets = np.searchsorted(starts, text_offsets)
        concatenated = pa.array([str(letters, "utf-32-le").strip(" ")])
        words = (
            pc.ascii_split_whitespace(concatenated)
            .values[: len(starts)]
            .dictionary_encode()
        )
        shift = np.repeat(text_offsets[:-1], np.diff(offsets))
        return TokenizedTexts(
            words.dictionary,
            words.indices.to_numpy(),
            offsets,
            starts - shift,
            ends - shift,
        )


@dataclass(frozen=True)
class Lexicon:
    """Log-odds lookup by word, falling back to the stem and then to the pooled, negative `neutral` value."""

    words: pa.Table
    stems: pa.Table
    neutral: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        word_scores = self.words["log_odds"].take(
            pc.index_in(words, self.words["word"])
        )
        stems = pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)
        stem_scores = self.stems["log_odds"].take(
            pc.index_in(stems, self.stems["stem"])
        )
        scores = pc.coalesce(word_scores, stem_scores, 0.0).to_numpy()
        return np.where(scores >= MIN_LOG_ODDS, scores, self.neutral)


def learn_lexicon(
    examples: DataFrame, scratch: Folder, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Build a lexicon of up to `max_terms` words, ranked by support, from rows of `example`, `text` and `is_toxic`."""
    word_counts = (
        _explode_distinct_words(examples)
        .groupBy("word")
        .agg(F.count_if("is_toxic").alias("toxic"), F.count("*").alias("seen"))
    )
    counts, totals = materialize_with_metrics(
        word_counts, scratch, toxic=F.sum("toxic"), seen=F.sum("seen")
    )
    toxic_count = (totals["toxic"] or 0) + 1
    total_count = (totals["seen"] or 0) + 2
    words = materialize(
        _select_supported_words(counts, toxic_count / total_count), scratch
    )
    top_stem_words = words.join(_select_top_stems(examples, words), "stem", "semi")
    terms = (
        top_stem_words.orderBy(F.desc("support"), F.desc("seen"), "word")
        .limit(max_terms)
        .toArrow()
    )

    toxic_mass = (
        pc.sum(
            terms.filter(pc.field("log_odds") >= MIN_LOG_ODDS)["toxic"], min_count=0
        ).as_py()
        / toxic_count
    )
    stem_scores = (
        terms.select(["stem", "stem_log_odds"])
        .drop_null()
        .rename_columns(["stem", "log_odds"])
    )
    return Lexicon(
        terms.select(["word", "log_odds"]),
        stem_scores,
        min(math.log1p(-toxic_mass), -_MIN_NEUTRAL_COST),
    )


def _select_supported_words(counts: DataFrame, base_rate: float) -> DataFrame:
    """Select toxic words, plus non-toxic forms of toxic stems so that they do not inherit the stem's score."""

    def smoothed_rate(prior: Column) -> Column:
        return (F.col("toxic") + PRIOR_STRENGTH * prior) / (
            F.col("seen") + PRIOR_STRENGTH
        )

    def log_odds(estimate: Column) -> Column:
        return F.log(estimate / (1 - estimate)) - math.log(base_rate / (1 - base_rate))

    words = counts.withColumn("stem", F.left("word", F.lit(STEM_LETTERS)))
    stems = (
        words.groupBy("stem")
        .agg(*sum_columns("toxic", "seen"))
        .select(
            "stem",
            smoothed_rate(F.lit(base_rate)).alias("prior"),
            _log_likelihood_ratio(base_rate).alias("stem_support"),
        )
        .withColumn("stem_log_odds", log_odds(F.col("prior")))
        .filter(
            (F.col("stem_log_odds") >= MIN_LOG_ODDS)
            & (F.col("stem_support") >= MIN_SUPPORT)
        )
    )
    return (
        lookup_join(words, stems, "stem", how="left")
        .withColumn(
            "log_odds", log_odds(smoothed_rate(F.nvl("prior", F.lit(base_rate))))
        )
        .withColumn(
            "support", F.greatest(_log_likelihood_ratio(base_rate), "stem_support")
        )
        .filter(
            (F.col("support") >= MIN_SUPPORT)
            & ((F.col("log_odds") >= MIN_LOG_ODDS) | F.isnotnull("prior"))
        )
    )


def _select_top_stems(examples: DataFrame, words: DataFrame) -> DataFrame:
    """Select the stems that rank among the highest-scoring in at least one toxic document.

    Labels are document-level and do not identify which words are toxic. Without this filter, every word of a heavily
    duplicated toxic text would be scored as toxic.
    """
    candidates = lookup_join(
        _explode_distinct_words(examples.filter("is_toxic")),
        words.filter(F.col("log_odds") >= MIN_LOG_ODDS),
        "word",
    )
    stem_scores = candidates.groupBy("example", "stem").agg(
        F.max("log_odds").alias("strength")
    )
    return (
        top_per_group(
            stem_scores,
            ["example"],
            [F.desc("strength"), "stem"],
            TOP_STEMS_PER_DOCUMENT,
        )
        .select("stem")
        .distinct()
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against `base_rate`."""
    outcomes = (F.col("toxic"), base_rate), (
        F.col("seen") - F.col("toxic"),
        1 - base_rate,
    )
    return sum(
        F.nvl(count * F.log(count / F.col("seen") / rate), F.lit(0.0))
        for count, rate in outcomes
    )


def _explode_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per example and distinct `word`, so that a word counts only once per example."""

    def extract_distinct_words(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts.of(texts)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        pairs = np.sort(row_indices << 32 | words.numbers)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return [
            pa.ListArray.from_arrays(offsets, words.distinct.take(pairs & 0xFFFFFFFF))
        ]

    tokenized = with_computed_columns(
        examples, F.col("text"), extract_distinct_words, "words array<string>"
    )
    return tokenized.select("example", "is_toxic", F.explode("words").alias("word"))
