"""Language identification: a linear softmax over the average of hashed subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.arrays import (
    Ragged,
    to_binary_array,
    get_raw_bytes,
    normalize_letters,
)
from forgelake.llm.batches import with_computed_columns
from forgelake.llm.columns import deterministic_uniform, sanitize_text

UNDETERMINED = "und"
MAX_EXAMPLES = 20_000
MAX_LANGUAGES = 2_000

SUBWORD_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 17
DIMENSIONS = 16
SAMPLES_PER_LENGTH = 64

_BATCH, _EPOCHS, _MIN_STEPS = 32, 5, 1500
_LEARNING_RATE = 1.0
_CALIBRATION_SHARE = 8
# Training and calibration subsample each example's subwords to simulate short texts.
_SUBSAMPLE_SIZES = (8, 32, 128)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language (`lang_pred`), its calibrated probability (`score`) and an `accepted` flag.

    Null texts and texts without letters are labelled `und` with score 0 and are not accepted. The same applies to
    all texts if the model has no languages. Ties are broken by language name. Texts are never truncated, and
    duplicate rows are preserved. Does not shuffle.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text),
        model.predict,
        "lang_pred string, score double, accepted boolean",
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    precision: float = 0.99,
    seed: int = 0,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train on at most `max_examples` distinct texts, sampled by hash with an equal quota per language.

    Executors reduce each text to 256 evenly spaced subwords, so the sample takes 1 KB per example. Rows without
    a language label or any letters are ignored. One eighth of the sample is held out to calibrate the scores
    and to find the lowest score threshold at which predictions reach `precision`.
    """
    labelled = docs.select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
    ).dropna(subset="lang")
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([max_examples / len(counts) / count for count in counts.values()]),
    )
    sampled = labelled.withColumn("draw", deterministic_uniform(F.lit(seed), "text"))
    sampled = sampled.filter(
        F.col("draw") < fractions.cast("map<string, double>")[F.col("lang")]
    )
    sampled = with_computed_columns(
        sampled.filter(F.col("text").rlike(r"\p{L}")),
        sanitize_text("text"),
        _sample_subwords,
        "subwords binary",
    )
    sample_table = (
        sampled.select("draw", "lang", "subwords")
        .distinct()
        .orderBy("draw", "lang")
        .limit(max_examples)
        .toArrow()
    )

    languages, labels = np.unique(sample_table["lang"].to_pylist(), return_inverse=True)
    subword_bytes, _ = get_raw_bytes(sample_table["subwords"].combine_chunks())
    examples = subword_bytes.view(np.uint32).reshape(
        -1, SAMPLES_PER_LENGTH * len(SUBWORD_LENGTHS)
    )
    held_out = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        held_out[
            np.flatnonzero(labels == language)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True
    rng = np.random.default_rng(seed)
    embeddings, weights = _train_sgd(
        examples[~held_out], labels[~held_out], len(languages), rng
    )
    model = LanguageModel(tuple(languages.tolist()), embeddings, weights)
    return (
        _calibrate(model, examples[held_out], labels[held_out], precision, rng)
        if held_out.any()
        else model
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Unseen subwords have zero embeddings, so an unknown script scores low and is rejected."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float = 0.5

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        probabilities = _softmax(self._logits(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scores = np.where(has_letter, probabilities.max(axis=1), 0.0)
        predictions = np.where(
            has_letter,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions, scores, scores > self.min_score

    def _logits(self, texts: pa.Array) -> np.ndarray:
        """Compute logits. Mean pooling commutes with the linear layer, so pool on the side with fewer dimensions."""
        if len(self.languages) < DIMENSIONS:
            return _mean_pool(self.weights.T @ self.embeddings.T, texts)
        return _mean_pool(self.embeddings.T.copy(), texts) @ self.weights


def subwords(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's hashed letter n-grams by length. N-grams may include word boundaries but never span words."""
    letters, offsets = normalize_letters(texts)
    is_letter = letters != ord(" ")
    hashes = np.ones_like(letters)
    within_word = is_letter
    for length in SUBWORD_LENGTHS:
        last_chars = letters[length - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * np.uint32(0x9E3779B1)
        if length == 2:
            within_word = is_letter[:-1] | is_letter[1:]
        elif length > 2:
            within_word = within_word[:-1] & is_letter[length - 2 : -1]
        starts = np.flatnonzero(within_word)
        yield hashes[starts] >> np.uint32(32 - BUCKET_BITS), np.searchsorted(
            starts, offsets
        )


def _mean_pool(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Average each row of `table` over the subwords of each text."""
    sums = np.zeros((len(table), len(texts)))
    counts = np.zeros(len(texts))
    for buckets, offsets in subwords(texts):
        buckets = buckets.astype(np.intp)
        non_empty = np.diff(offsets) > 0
        counts += np.diff(offsets)
        for total, row in zip(sums, table):
            total[non_empty] += np.add.reduceat(
                row.take(buckets), offsets[:-1][non_empty], dtype=np.float64
            )
    return (sums / np.maximum(counts, 1)).T


def _sample_subwords(texts: pa.Array) -> list[pa.Array]:
    """Sample evenly spaced subwords of each length, falling back to shorter ones if a text has none of that length."""
    samples = [np.zeros((len(texts), SAMPLES_PER_LENGTH), np.uint32)]
    for buckets, offsets in subwords(texts):
        counts = np.diff(offsets)[:, None]
        indices = offsets[:-1, None] + counts * (
            2 * np.arange(SAMPLES_PER_LENGTH) + 1
        ) // (2 * SAMPLES_PER_LENGTH)
        samples.append(
            np.where(counts > 0, np.append(buckets, np.uint32(0))[indices], samples[-1])
        )
    matrix = np.hstack(samples[1:])
    return [
        to_binary_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
    ]


def _train_sgd(
    examples: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights by SGD on the cross-entropy loss, with linear learning rate decay."""
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, num_languages)).astype(
        np.float32
    )
    steps = max(_EPOCHS * len(labels) // _BATCH, _MIN_STEPS) if num_languages > 1 else 0
    for step in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        batch = _subsample(
            examples[batch_indices], _SUBSAMPLE_SIZES[step % len(_SUBSAMPLE_SIZES)], rng
        )
        hidden = embeddings[batch].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH), labels[batch_indices]] -= 1
        errors *= _LEARNING_RATE * (1 - step / steps)
        flat_indices = batch[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        updates = np.repeat(errors @ weights.T / batch.shape[1], batch.shape[1], axis=0)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ errors / _BATCH**2
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    examples: np.ndarray,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Apply temperature scaling to maximise the held-out likelihood, then set the rejection threshold."""
    hidden = np.vstack(
        [
            model.embeddings[_subsample(examples, size, rng)].mean(axis=1)
            for size in _SUBSAMPLE_SIZES
        ]
    )
    logits = (hidden @ model.weights).astype(float)
    targets = np.tile(labels, len(_SUBSAMPLE_SIZES))
    scale = max(
        np.geomspace(1 / 4, 4, 33).tolist(),
        key=lambda factor: np.log(
            _softmax(factor * logits)[np.arange(len(targets)), targets] + 1e-9
        ).sum(),
    )
    scores = _softmax(scale * logits).max(axis=1)
    order = np.argsort(-scores)
    running_precision = np.cumsum(
        logits.argmax(axis=1)[order] == targets[order]
    ) / np.arange(1, len(order) + 1)
    threshold = scores[order][running_precision >= precision].min(initial=1.0)
    return replace(
        model,
        weights=model.weights * scale,
        min_score=float(np.clip(threshold, model.min_score, precision)),
    )


def _subsample(examples: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    return examples[:, rng.integers(examples.shape[1], size=size)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
