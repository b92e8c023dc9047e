"""Detect toxic passages as maximal-scoring segments of word log-odds, and use them to score documents.

In clean text, the number of segments reaching a given score decays exponentially with the score and grows linearly
with text length (Karlin and Altschul, 1990), so the maximum score follows a Gumbel distribution. Fitting it on clean
documents gives each passage a p-value adjusted for document length. As a result, short passages are not diluted in
long documents, and long documents are not flagged because of chance matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.batches import with_computed_columns
from forgelake.llm.columns import temp_column_name, sanitize_text
from forgelake.llm.lexicon import (
    MAX_TERMS,
    MIN_LOG_ODDS,
    Lexicon,
    TokenizedTexts,
    learn_lexicon,
)
from forgelake.llm.segments import find_maximal_segments
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

MAX_EXAMPLES = 200_000
THRESHOLD = 0.3
SIGNIFICANCE = 0.05

# Limit the influence of a single mislabelled document on the tail distribution and the calibration curve.
_MAX_EXCESS, _MAX_EVIDENCE = 20.0, 50.0


class TailDistribution(NamedTuple):
    """Null model for clean text: `rate` segments per word, scoring on average `1 / decay` above the minimum."""

    rate: float
    decay: float


@dataclass(frozen=True)
class ToxicityModel:
    """Models toxicity probability as a logistic function of a document's evidence score, equal to 0.5 at `midpoint`."""

    lexicon: Lexicon
    tail: TailDistribution
    slope: float
    midpoint: float


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `toxicity`, the probability that the document is toxic, and its significant `toxic_passages`.

    Each passage has a `start` and an exclusive `end` in code points, a `log_odds` score and a `p_value`. Null or
    empty text has no passages and the minimum toxicity. Long text is never truncated, and duplicate rows are
    preserved. Does not shuffle.
    """
    segments_col = temp_column_name()
    passages = _score_passages(F.col(segments_col), model.tail)
    significant = F.filter(passages, lambda passage: passage.p_value <= SIGNIFICANCE)
    segmented_df = _with_segments(docs, model.lexicon, text, segments_col)
    return segmented_df.withColumns(
        {
            "toxicity": _toxicity_probability(passages, model),
            "toxic_passages": significant,
        }
    ).drop(segments_col)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, preserving the input schema."""
    segments_col = temp_column_name()
    toxicity = _toxicity_probability(
        _score_passages(F.col(segments_col), model.tail), model
    )
    return (
        _with_segments(docs, model.lexicon, text, segments_col)
        .filter(toxicity < threshold)
        .drop(segments_col)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on the `text` of up to `max_examples` documents, sampled by hash from `labels` (`doc_id`, `toxic`).

    Null labels are ignored. Identical texts are deduplicated and treated as toxic if any of their labels is toxic.
    Calibration is fitted on a held-out third of the examples, using a lexicon trained on the rest; the final lexicon
    is trained on all examples. Unless both classes are present, no word is considered toxic.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        examples = _sample_training_examples(docs, labels, max_examples, scratch)
        is_holdout = F.pmod("example", F.lit(3)) == 0
        calibration_lexicon = learn_lexicon(
            examples.filter(~is_holdout), scratch, max_terms
        )
        holdout_df = _with_segments(
            examples.filter(is_holdout), calibration_lexicon, "text", "found"
        )
        holdout_df = materialize(holdout_df.select("is_toxic", "found"), scratch)
        tail = _fit_tail_distribution(
            holdout_df.filter("NOT is_toxic").select("found.*")
        )
        evidence = F.round(
            F.least(
                _evidence_score(_score_passages(F.col("found"), tail)),
                F.lit(_MAX_EVIDENCE),
            ),
            1,
        )
        histogram = (
            holdout_df.select(evidence.alias("evidence"), "is_toxic")
            .groupBy("evidence", "is_toxic")
            .count()
        )
        slope, midpoint = _fit_logistic_curve(sorted(histogram.collect()))
        return ToxicityModel(
            learn_lexicon(examples, scratch, max_terms), tail, slope, midpoint
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: Folder
) -> DataFrame:
    """Sample labelled documents and deduplicate them by text.

    Broadcast joins avoid shuffling the text; both broadcast tables have at most `max_examples` rows.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", sanitize_text("text").alias("text")).withColumn(
        "example", F.xxhash64("text")
    )
    deduped_df = texts_df.join(F.broadcast(sampled_labels), "doc_id").groupBy("example")
    deduped_df = materialize(
        deduped_df.agg(
            F.min("doc_id").alias("doc_id"), F.max("is_toxic").alias("is_toxic")
        ),
        scratch,
    )
    return (
        texts_df.drop("example").join(F.broadcast(deduped_df), "doc_id").drop("doc_id")
    )


def _with_segments(
    docs: DataFrame, lexicon: Lexicon, text: str, output_col: str
) -> DataFrame:
    """Add a struct column with the number of `words` and all maximal-scoring `segments`."""

    def scan(texts: pa.Array) -> list[list]:
        words = TokenizedTexts.of(texts)
        scores = lexicon.log_odds(words.distinct)[words.numbers]
        hits = np.flatnonzero(scores > 0)
        hits_by_doc = np.split(hits, np.searchsorted(hits, words.offsets[1:-1]))

        def find_segments(doc_hits: np.ndarray) -> list[tuple]:
            # Collapse the neutral words before each hit into one summed score, so hit `i` is at position `2 * i + 1`.
            score_pairs = np.column_stack(
                [
                    (np.diff(doc_hits, prepend=doc_hits[0] - 1) - 1) * lexicon.neutral,
                    scores[doc_hits],
                ]
            )
            segments = find_maximal_segments(score_pairs.ravel().tolist())
            return [
                (
                    words.starts[doc_hits[first // 2]],
                    words.ends[doc_hits[last // 2]],
                    score,
                )
                for first, last, score in segments
            ]

        return [
            [
                (count, find_segments(doc_hits) if doc_hits.size else [])
                for count, doc_hits in zip(np.diff(words.offsets), hits_by_doc)
            ]
        ]

    schema = f"{output_col} struct<words long, segments array<struct<start int, end int, log_odds double>>>"
    return with_computed_columns(docs, sanitize_text(text), scan, schema)


def _score_passages(scan_result: Column, tail: TailDistribution) -> Column:
    """Add each segment's `p_value`: the probability that equally long clean text has one scoring at least as high."""

    def with_p_value(segment: Column) -> Column:
        expected_count = (
            tail.rate
            * scan_result.words
            * F.exp(-tail.decay * (segment.log_odds - MIN_LOG_ODDS))
        )
        return segment.withField(
            "p_value", F.greatest(-F.expm1(-expected_count), F.lit(1e-300))
        )

    return F.transform(scan_result.segments, with_p_value)


def _evidence_score(passages: Column) -> Column:
    """Return the total surprisal (-ln p) of the significant passages, or the maximum if none is significant."""
    surprisals = F.transform(passages.p_value, lambda p: -F.log(p))
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE)
    )
    total = F.aggregate(significant, F.lit(0.0), lambda acc, surprisal: acc + surprisal)
    return F.greatest(total, F.array_max(surprisals))


def _toxicity_probability(passages: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(model.slope * (model.midpoint - _evidence_score(passages))))


def _fit_tail_distribution(clean_df: DataFrame) -> TailDistribution:
    """Fit by maximum likelihood, smoothed with one pseudo-segment at decay 1 (the theoretical value for true log-odds)."""
    excess = F.aggregate(
        "segments.log_odds",
        F.lit(0.0),
        lambda acc, score: acc + F.least(score - MIN_LOG_ODDS, F.lit(_MAX_EXCESS)),
    )
    totals = clean_df.agg(
        F.sum("words"), F.sum(F.size("segments")), F.sum(excess.cast("decimal(28, 6)"))
    ).first()
    num_words, num_segments, total_excess = (float(total or 0) + 1 for total in totals)
    return TailDistribution(num_segments / num_words, num_segments / total_excess)


def _fit_logistic_curve(
    histogram: list[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit the slope and midpoint by grid search. A weak prior regularizes small or perfectly separable samples."""
    evidence, is_toxic, counts = np.array(histogram, float).reshape(-1, 3).T

    def loss(params: tuple[float, float]) -> float:
        slope, midpoint = params
        margins = slope * (evidence - midpoint) * (2 * is_toxic - 1)
        return (
            counts @ np.logaddexp(0, -margins)
            + math.log(slope) ** 2
            + math.log(midpoint / 5) ** 2
        )

    return min(
        product(
            np.geomspace(0.1, 10, 41).tolist(),
            np.geomspace(0.5, _MAX_EVIDENCE, 81).tolist(),
        ),
        key=loss,
    )
