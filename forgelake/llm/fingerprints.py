"""Fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and that character decides whether it advances. All texts use the same bits, so two walks misaligned
by an edit drift until they resynchronize, and match from then on. A fingerprint samples the output of several walks.
As in EmbedJoin (Zhang and Zhang, 2017), LSH bands generate candidate pairs, which are verified by edit distance.

Walks need about k² steps to recover from a shift of k characters. The method therefore finds texts with a few
edits or a changed suffix, but has lower recall for texts with many scattered insertions.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName
from forgelake.llm import linking
from forgelake.llm.arrays import to_code_points, lengths_to_offsets, iter_slices
from forgelake.llm.columns import sanitize_text, with_struct_fields
from forgelake.operators.joins import lookup_join
from forgelake.storage.scratch import materialize, scratch_folder

_STEPS_PER_DRAW = 128


@dataclass(frozen=True)
class EditEmbedding:
    """A CGK embedding. Fingerprints are comparable only if `walks`, `samples` (per walk) and `seed` all match."""

    walks: int = 6
    samples: int = 32
    seed: int = 0

    def sample(self, texts: pa.Array) -> np.ndarray:
        """Sample all walks over all texts in lockstep. A text stays active until all its walks have passed its end."""
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        symbols = np.concatenate(
            [
                *(
                    _to_byte_symbols(to_code_points(part)[0])
                    for part in iter_slices(texts)
                ),
                np.zeros(1, np.uint8),
            ]
        )
        sampled = np.zeros((self.walks, self.samples, len(texts)), np.uint8)
        rows = np.arange(len(texts))
        ends = offsets[1:]
        positions = np.tile(offsets[:-1], (self.walks, 1))
        bit_generator = np.random.PCG64(self.seed)
        schedule = self._schedule()
        step = 0
        while (active := (positions < ends).any(axis=0)).any():
            rows = rows[active]
            ends = ends[active]
            positions = positions.compress(active, axis=1)
            bit_offsets = np.repeat(256 * np.arange(self.walks), len(rows)).reshape(
                positions.shape
            )
            random_bytes = (
                bit_generator.random_raw(_STEPS_PER_DRAW * self.walks * 4)
                .astype("<u8")
                .view(np.uint8)
            )
            for advance_bits in np.unpackbits(random_bytes).reshape(
                _STEPS_PER_DRAW, -1
            ):
                emitted = symbols.take(positions, mode="clip")
                for walk, slot, salt in schedule.get(step, ()):
                    in_bounds = positions[walk] < ends
                    sampled[walk, slot, rows[in_bounds]] = (
                        emitted[walk, in_bounds] ^ salt
                    )
                positions += advance_bits.take(bit_offsets + emitted)
                step += 1
        return sampled.reshape(self.walks * self.samples, -1).T

    def _schedule(self) -> dict[int, list[tuple[int, int, int]]]:
        """Map each step to the samples it updates, as (walk, slot, salt) tuples. The salt distinguishes steps.

        Each sample is a size-1 reservoir: step `t` replaces it with probability `1 / (t + 1)`. The sampled step is
        uniform over a walk of any length, and usually the same for two walks of similar length.
        """
        rng = Random(self.seed)
        schedule = defaultdict(list)
        for walk, slot in np.ndindex(self.walks, self.samples):
            step = 0
            while step < 2**34:
                schedule[step].append((walk, slot, rng.getrandbits(8)))
                step = int((step + 1) / (1 - rng.random()))
        return schedule


def fingerprint(
    text: ColumnOrName, embedding: EditEmbedding = EditEmbedding()
) -> Column:
    """Compute a hex fingerprint of the full text, one byte per sample. Null or empty text produces all zeros."""

    def edit_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes().hex() for row in embedding.sample(texts)], pa.string()
        )

    return F.arrow_udf(edit_fingerprint, "string")(sanitize_text(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, and up to 0.2 by chance for unrelated ones."""
    samples = [F.regexp_extract_all(col, F.lit(".."), 0) for col in (left, right)]
    return (
        2
        * F.size(F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False))
        / F.length(left)
    )


def edit_clusters(
    docs: DataFrame,
    max_edit_share: float = 0.05,
    band_samples: int = 8,
    embedding: EditEmbedding = EditEmbedding(walks=24),
) -> DataFrame:
    """Cluster near-duplicates, returning each `doc_id` with `cluster_id`, the smallest id in its connected component.

    Two texts are linked if they match on a band of `band_samples` samples and their edit distance is at most
    `max_edit_share` times the longer length. There are no false positives, and identical texts are always linked,
    including null and empty ones. A true link is missed if no band matches, which is more likely with more edits
    and less likely with more walks. Rows with the same id are treated as one document, and rows with a null id are
    dropped. Other columns are ignored.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).withColumn(
        "digest", F.sha2("text", 256)
    )
    bands = F.regexp_extract_all(
        fingerprint("text", embedding), F.lit(f".{{{2 * band_samples}}}"), 0
    )
    with scratch_folder(docs.sparkSession) as scratch:
        members = linking.group_exact_duplicates(texts.drop("text"), scratch)
        leaders = members.filter("doc_id = leader").select("doc_id", "digest")
        distinct_texts = (
            lookup_join(texts, leaders, "doc_id", "digest", how="semi")
            .select("doc_id", "text")
            .distinct()
        )
        distinct_texts = materialize(distinct_texts, scratch)
        banded = distinct_texts.select(
            "doc_id", F.posexplode(bands).alias("band", "samples")
        )
        postings = materialize(
            banded.select("doc_id", F.xxhash64("band", "samples").alias("key")), scratch
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            max_edits = F.floor(
                max_edit_share * F.greatest(F.length("text_a"), F.length("text_b"))
            )
            is_match = F.arrow_udf(_is_within_edit_distance_batch, "boolean")(
                "text_a", "text_b", max_edits
            )
            flagged_pairs = with_struct_fields(
                linking.join_pair_attributes(pairs, distinct_texts),
                F.struct(is_match.alias("close")),
                ["close"],
            )
            return materialize(flagged_pairs.filter("close").select("a", "b"), scratch)

        pivot_links = verify_pairs(linking.build_pivot_pairs(postings, F.lit(0)))
        unresolved = linking.get_unresolved_buckets(
            linking.with_cluster(postings, linking.find_clusters(pivot_links, scratch))
        )
        candidates = linking.meetings(materialize(unresolved, scratch)).select(
            *linking.canonical_pair("doc_id_x", "doc_id_y")
        )
        clusters = linking.find_clusters(
            pivot_links.union(verify_pairs(candidates.distinct())), scratch
        )
        labeled_members = linking.with_cluster(members, clusters, "leader")
        return materialize(
            labeled_members.select("doc_id", F.col("cluster").alias("cluster_id"))
        )


def is_within_edit_distance(text_a: str, text_b: str, allowed: int) -> bool:
    """Check whether the edit distance is at most `allowed`, using Ukkonen's diagonal transition algorithm.

    For a distance of d, this takes about d² steps plus one pass over the texts.
    """
    if abs(len(text_a) - len(text_b)) > allowed:
        return False
    # Distinct sentinels never match, so every run stops at the end of either text.
    left = np.append(np.frombuffer(text_a.encode("utf-32-le"), "<i4"), -1)
    right = np.append(np.frombuffer(text_b.encode("utf-32-le"), "<i4"), -2)
    target_diagonal = len(text_b) - len(text_a)
    frontier = np.zeros(1, np.int64)
    for edits in range(allowed + 1):
        diagonals = np.arange(-edits, edits + 1)
        frontier = np.minimum(
            frontier, np.minimum(len(text_a), len(text_b) - diagonals)
        )
        active = np.flatnonzero((frontier >= 0) & (frontier + diagonals >= 0))
        stride = 1
        while active.size:
            positions = frontier[active, None] + np.arange(stride)
            is_equal = left.take(positions, mode="clip") == right.take(
                positions + diagonals[active, None], mode="clip"
            )
            frontier[active] += np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
            active = active[is_equal.all(axis=1)]
            stride = min(4 * stride, 1024)
        if abs(target_diagonal) <= edits and frontier[target_diagonal + edits] == len(
            text_a
        ):
            return True
        prev_frontier = np.pad(frontier, 2, constant_values=-2)
        frontier = np.maximum(
            prev_frontier[:-2], np.maximum(prev_frontier[1:-1], prev_frontier[2:]) + 1
        )
    return False


def _is_within_edit_distance_batch(
    ones: pa.Array, others: pa.Array, allowed: pa.Array
) -> pa.Array:
    return pa.array(
        [
            is_within_edit_distance(*(value.as_py() for value in row))
            for row in zip(ones, others, allowed)
        ],
        pa.bool_(),
    )


def _to_byte_symbols(code_points: np.ndarray) -> np.ndarray:
    """Hash code points to bytes, with no collisions within a 256-character block and thus within most alphabets."""
    return (code_points + (code_points >> 8) * 167).astype(np.uint8)
