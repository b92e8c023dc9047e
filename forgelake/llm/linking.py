"""Exact clustering of documents from candidate buckets, without all-pairs comparison of near-duplicates.

A posting is a row with a bucket `key`, a `doc_id` and optional extra columns. A pair is a row of ids `a` < `b`.

The members of a large bucket are first compared with a single pivot, which merges most near-duplicates in linear
time. After that only cross-cluster pairs need comparing, because an edge within a cluster does not change the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.graph.components import compute_component_mapping
from forgelake.operators.frames import suffix_columns
from forgelake.operators.joins import lookup_join, tiled_join
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize

LARGE_BUCKET_THRESHOLD = 16


def build_pivot_pairs(
    postings: DataFrame, distance: Column, crowd: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """In buckets larger than `crowd`, pair each member with the pivot, the member with the smallest `distance`."""
    pivot = F.min_by("doc_id", F.struct(distance, "doc_id")).alias("pivot")
    pivots = (
        postings.groupBy("key")
        .agg(pivot, F.count("*").alias("members"))
        .filter(F.col("members") > crowd)
    )
    return (
        lookup_join(postings, pivots, "key")
        .filter("doc_id != pivot")
        .select(*canonical_pair("doc_id", "pivot"))
        .distinct()
    )


def find_clusters(links: DataFrame, scratch: Folder) -> DataFrame:
    """Map each linked `doc_id` to its `cluster`, the smallest id in its connected component."""
    components = materialize(
        compute_component_mapping(links.select("a", "b"), scratch), scratch
    )
    cluster_ids = components.groupBy("target").agg(F.min("node").alias("cluster"))
    return materialize(
        lookup_join(components, cluster_ids, "target").select(
            F.col("node").alias("doc_id"), "cluster"
        ),
        scratch,
    )


def with_cluster(rows: DataFrame, clusters: DataFrame, by: str = "doc_id") -> DataFrame:
    """Add the `cluster` of the id in column `by`. An id without links forms a singleton cluster."""
    joined = lookup_join(rows, clusters.withColumnRenamed("doc_id", by), by, how="left")
    return joined.withColumn("cluster", F.coalesce("cluster", by))


def get_unresolved_buckets(postings: DataFrame) -> DataFrame:
    """Return the postings of buckets that span multiple clusters.

    Adds the bucket size (`members`), the count outside its largest cluster (`outsiders`) and an `is_outsider` flag.
    """
    buckets = postings.groupBy("key", "cluster").count().groupBy("key")
    buckets = buckets.agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max_by("cluster", F.struct("count", "cluster")).alias("largest"),
    )
    unresolved = lookup_join(postings, buckets.filter("outsiders > 0"), "key")
    return unresolved.withColumn(
        "is_outsider", F.col("cluster") != F.col("largest")
    ).drop("largest")


def meetings(opened: DataFrame) -> DataFrame:
    """Return each cross-cluster pair of postings in an unresolved bucket once, with column suffixes `_x` and `_y`."""
    probes = suffix_columns(
        opened.filter("is_outsider"), "x", "key", "members", "outsiders"
    )
    members = suffix_columns(opened, "y", "key", "members", "outsiders")
    pairs = tiled_join(probes, members, ["key"], "members", left_size="outsiders")
    return pairs.filter("NOT is_outsider_y OR cluster_x < cluster_y")


def join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` to both documents of each pair, with column suffixes `_a` and `_b`."""
    for side in "ab":
        pairs = lookup_join(
            pairs,
            suffix_columns(attributes.withColumnRenamed("doc_id", side), side, side),
            side,
        )
    return pairs


def canonical_pair(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def group_exact_duplicates(digests: DataFrame, scratch: Folder) -> DataFrame:
    """Return one row per non-null `doc_id` with its `leader`, the smallest id that has the same `digest`.

    Rows that share an id are deduplicated by keeping the row with the smallest digest.
    """
    value_columns = [
        "digest",
        *[name for name in digests.columns if name not in ("doc_id", "digest")],
    ]
    deduplicated = (
        digests.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(*value_columns)).alias("chosen"))
    )
    documents = materialize(deduplicated.select("doc_id", "chosen.*"), scratch)
    canonical_ids = documents.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    return materialize(lookup_join(documents, canonical_ids, "digest"), scratch)
