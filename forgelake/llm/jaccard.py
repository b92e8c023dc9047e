"""Exact Jaccard similarity self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

1. Deduplicate identical sets to one representative, the leader. Prune sets that share too few shingles with the rest
   of the corpus to match anything.
2. Sort each remaining set by ascending document frequency. Two similar sets then have at least `subset_size`
   shingles in common within their prefixes.
3. Generate candidate pairs. Small sets enumerate all prefix subsets of that size and join on them. Large sets, which
   would have too many subsets, scan the posting list of each prefix shingle and count co-occurrences. The size
   cutoff between the two is chosen to minimize total cost.
4. Verify each candidate pair by comparing the full sets.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm import linking
from forgelake.llm.columns import temp_column_name
from forgelake.llm.shingles import (
    SHINGLE_WORDS,
    compute_shingle_sets,
    count_shared_shingles,
)
from forgelake.operators.joins import lookup_join, with_group_size
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

# Cost of a subset relative to a posting: subsets are shuffled several times, while postings are only scanned in a join.
SUBSET_COST = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Sets of `width`-word shingles are linked if their Jaccard similarity is at least `percent` / 100.

    The other fields affect only performance. Sets with at most `boundary` shingles are treated as small; if unset,
    the cutoff is chosen by estimated cost. Posting lists longer than `crowd` are first clustered around a pivot.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS
    subset_size: int = 2
    boundary: int | None = None
    crowd: int = linking.LARGE_BUCKET_THRESHOLD

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1 or self.subset_size < 1:
            raise ValueError(
                "percent must be 1 to 100, and width and subset_size positive"
            )

    @property
    def common(self) -> int:
        """The effective subset size, capped at the minimum overlap of any two distinct linked sets."""
        return min(
            self.subset_size, math.ceil(self.percent / max(100 - self.percent, 1))
        )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Text that is null or has no words produces no shingles and is never linked. Long text is never truncated.
    Rows with the same id are treated as one document, with one of their texts chosen deterministically. Rows with a
    null id are dropped. Other columns are ignored, and empty input produces empty output.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        pivot_links = join.verified(
            linking.build_pivot_pairs(join.prefixes, F.col("novelty"), similarity.crowd)
        )
        clustered_postings = linking.with_cluster(
            join.prefixes, linking.find_clusters(pivot_links, scratch)
        )
        clusters = linking.find_clusters(
            pivot_links.union(join.verified(join.candidates(clustered_postings))),
            scratch,
        )
        component_id = (
            F.when(F.col("size") > 0, F.col("cluster"))
            .otherwise(F.col("doc_id"))
            .alias("component_id")
        )
        labeled_members = linking.with_cluster(join.members, clusters, "leader")
        return materialize(
            labeled_members.select(
                "doc_id", F.col("size").alias("n_shingles"), component_id
            )
        )


def find_jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping from documents to their leaders.

    Each link is a pair of leaders `a` < `b` with their `intersection` and `union` sizes. The second DataFrame gives
    the `leader` of each `doc_id` with at least one word. Input rows are handled as in `jaccard_components`. Most pairs
    in a near-duplicate group are linked, so prefer `jaccard_components` if you only need the groups.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, scratch)
        links = join.verified(
            join.candidates(join.prefixes.withColumn("cluster", F.col("doc_id")))
        )
        return materialize(links), materialize(
            join.members.filter("size > 0").select("doc_id", "leader")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each component. All rows with a null id are kept.

    The ids to drop are materialized. If Spark can broadcast them, only rows with duplicate ids are shuffled.
    """
    near_duplicate_ids = (
        jaccard_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    repeated_ids = materialize(repeated_ids.join(near_duplicate_ids, "doc_id", "anti"))
    row_col = temp_column_name()
    rows = docs.select("doc_id", F.struct("*").alias(row_col))
    passthrough_rows = lookup_join(
        rows, materialize(near_duplicate_ids.union(repeated_ids)), "doc_id", how="anti"
    )
    repeated_id_rows = lookup_join(rows, repeated_ids, "doc_id", how="semi")
    deduplicated_rows = repeated_id_rows.groupBy("doc_id").agg(
        F.min_by(row_col, F.xxhash64(F.to_json(row_col))).alias(row_col)
    )
    return passthrough_rows.union(deduplicated_rows).select(f"{row_col}.*")


def choose_size_cutoff(postings: DataFrame, subset_size: int) -> int:
    """Return the set size cutoff between subset enumeration and posting list scans that minimizes total cost."""
    scan_cost = F.when(F.col("is_outsider"), F.col("members")).otherwise(
        F.col("outsiders")
    )
    set_stats = postings.groupBy("doc_id", "size").agg(
        F.count("*").alias("prefix"), F.sum(scan_cost).alias("scanned")
    )
    subset_count = math.prod(
        F.greatest(F.col("prefix") - i, F.lit(0)) / (i + 1) for i in range(subset_size)
    )
    # Four bins per doubling of the size limit the collected result to 128 rows.
    size_bins = set_stats.groupBy(F.ceil(4 * F.log2("size")))
    size_bins = size_bins.agg(
        F.max("size"), F.sum(SUBSET_COST * subset_count - F.col("scanned"))
    )
    best, extra_cost = (0.0, 0), 0.0
    for _, size, cost_delta in sorted(size_bins.collect()):
        extra_cost += cost_delta
        best = min(best, (extra_cost, size))
    return best[1]


class _SimilarityJoin:
    """Intermediate join tables: `members` (document to leader), `sets` (leader shingles) and `prefixes` (postings).

    A posting's `rest` is the length of the sorted set's suffix starting at that shingle. A set's `novelty` is the
    fraction of its shingles that appear in no other set.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, scratch: Folder):
        self.similarity = similarity
        self.scratch = scratch
        docs = docs.select("doc_id", "text")
        self.members = linking.group_exact_duplicates(
            compute_shingle_sets(docs, similarity.width), scratch
        )
        self.sets = materialize(self._hopeful_sets(docs), scratch)
        self.prefixes = materialize(
            self._viable(materialize(self._prefix_postings(), scratch)), scratch
        )

    def candidates(self, clustered_postings: DataFrame) -> DataFrame:
        """Generate all candidate pairs of documents from different clusters."""
        unresolved = materialize(
            linking.get_unresolved_buckets(clustered_postings.drop("novelty")),
            self.scratch,
        )
        subset_size = self.similarity.common
        size_cutoff = self.similarity.boundary
        if size_cutoff is None:
            size_cutoff = choose_size_cutoff(unresolved, subset_size)
        pair_cols = linking.canonical_pair("doc_id_x", "doc_id_y")

        size_filtered = unresolved.filter(
            100 * F.col("size") > self.similarity.percent * size_cutoff
        )
        cooccurrences = linking.meetings(size_filtered).filter(
            (F.greatest("size_x", "size_y") > size_cutoff) & self._may_link()
        )
        large_set_pairs = (
            cooccurrences.groupBy(*pair_cols)
            .count()
            .filter(F.col("count") >= subset_size)
            .drop("count")
        )

        subsets = linking.get_unresolved_buckets(
            self._subsets(unresolved.filter(F.col("size") <= size_cutoff))
        )
        small_set_pairs = (
            linking.meetings(materialize(subsets, self.scratch))
            .filter(self._may_link())
            .select(*pair_cols)
            .distinct()
        )
        return large_set_pairs.union(small_set_pairs)

    def verified(self, pairs: DataFrame) -> DataFrame:
        intersection = (
            F.size(F.array_intersect("shingles_a", "shingles_b"))
            .cast("long")
            .alias("intersection")
        )
        overlaps = linking.join_pair_attributes(pairs, self.sets).select(
            "a", "b", "size_a", "size_b", intersection
        )
        overlaps = overlaps.selectExpr(
            "a", "b", "intersection", "size_a + size_b - intersection AS `union`"
        )
        is_link = 100 * F.col("intersection") >= self.similarity.percent * F.col(
            "union"
        )
        return materialize(overlaps.filter(is_link), self.scratch)

    def _hopeful_sets(self, docs: DataFrame) -> DataFrame:
        """Return the sets of leaders with enough shared shingles. Recomputing them is cheaper than storing every set."""
        width = self.similarity.width
        shared_counts = count_shared_shingles(
            docs, width, self.members.agg(F.sum("size")).first()[0] or 0
        )
        eligible_leaders = (
            self.members.filter("doc_id = leader")
            .join(shared_counts, "doc_id")
            .filter(self._shares_enough())
        )
        eligible_leaders = materialize(
            eligible_leaders.select("doc_id", "digest"), self.scratch
        )
        sets = compute_shingle_sets(
            lookup_join(docs, eligible_leaders, "doc_id", how="semi"),
            width,
            with_shingles=True,
        )
        return (
            sets.join(eligible_leaders, ["doc_id", "digest"], "semi")
            .dropDuplicates(["doc_id"])
            .drop("digest")
        )

    def _prefix_postings(self) -> DataFrame:
        """Build prefix postings. Shingles unique to one set sort first and never match, so they are counted but omitted."""
        size, shared = F.col("size"), F.col("shared")
        postings = with_group_size(
            self.sets.withColumn("key", F.explode("shingles")),
            "key",
            "holders",
            at_least=2,
        )
        keys_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "key"))).key
        sorted_sets = postings.groupBy("doc_id", "size").agg(
            keys_by_frequency.alias("keys"), F.count("*").alias("shared")
        )
        prefix_length = (
            shared
            - F.ceil(self.similarity.percent * size / 100)
            + self.similarity.common
        )
        prefix = F.posexplode(F.slice("keys", 1, prefix_length.cast("int"))).alias(
            "position", "key"
        )
        suffix_length = (shared - F.col("position")).alias("rest")
        novelty = (1 - shared / size).alias("novelty")
        return (
            sorted_sets.filter(self._shares_enough())
            .select("*", prefix)
            .select("key", "doc_id", "size", suffix_length, novelty)
        )

    def _viable(self, postings: DataFrame) -> DataFrame:
        """Keep postings that occur early enough in their set to allow a link with the smallest set in their posting list.

        Without this filter, texts that share a template but fall below the threshold would all be paired needlessly.
        """
        list_stats = postings.groupBy("key").agg(
            F.min("size").alias("smallest"), F.count("*").alias("members")
        )
        postings_with_stats = lookup_join(
            postings, list_stats.filter("members > 1"), "key"
        )
        max_overlap = F.col("rest") + self.similarity.common - 1
        return postings_with_stats.filter(
            self._links(max_overlap, F.col("size") + F.col("smallest"))
        ).select(postings.columns)

    def _links(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.similarity.percent * (total_size - overlap)

    def _shares_enough(self) -> Column:
        return 100 * F.col("shared") >= self.similarity.percent * F.col("size")

    def _may_link(self) -> Column:
        """Check whether both suffixes are long enough to link, assuming this is among the first `common` shared shingles."""
        max_overlap = F.least(
            F.least("rest_x", "rest_y") + self.similarity.common - 1, "size_x", "size_y"
        )
        return self._links(max_overlap, F.col("size_x") + F.col("size_y"))

    def _subsets(self, small_set_postings: DataFrame) -> DataFrame:
        """Return one posting per prefix subset of each set, with `rest` taken from the subset's last shingle."""
        prefix = F.sort_array(F.collect_list(F.struct("rest", "key")), asc=False).alias(
            "later"
        )
        subsets = (
            small_set_postings.groupBy("doc_id", "size", "cluster")
            .agg(prefix)
            .withColumn("key", F.lit(0))
        )
        for _ in range(self.similarity.common):
            exploded = subsets.select(
                "*", F.posexplode("later").alias("position", "next")
            )
            subsets = exploded.withColumns(
                {
                    "key": F.xxhash64("key", "next.key"),
                    "rest": F.col("next.rest"),
                    "later": F.slice("later", F.col("position") + 2, F.size("later")),
                }
            ).drop("position", "next")
        return subsets.drop("later")
