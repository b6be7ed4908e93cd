"""Cluster near-duplicate documents using MinHash LSH with tensored banding."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from offercast.llm.batches import (
    boundaries,
    frugally,
    map_batches,
    splitmix64,
    iter_text_blocks,
)
from offercast.llm.components import connected_components, relabel
from offercast.llm.expressions import text_hash
from offercast.llm.relations import filter_groups, filter_documents
from offercast.llm.shingles import (
    SimilarityConfig,
    verify_candidate_pairs,
    find_cross_group_candidates,
    hash_shingles,
)
from offercast.sizing import prepare_lookup_table
from offercast.sources.folders import stage


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding with `collections` half-keys, each a hash of `minhashes` MinHash values, and one table per pair.

    By default, 60 MinHash values yield 190 tables with a band size of six; standard banding would need 1,140.
    """

    collections: int = 20
    minhashes: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.collections < 2 or self.minhashes < 1:
            raise ValueError("there must be at least two collections of one minhash")

    @property
    def tables(self) -> int:
        return math.comb(self.collections, 2)

    def miss_chance(self, jaccard: float) -> float:
        """Return the false negative probability: by default, 1 in 77,000 at Jaccard 0.8 and 1 in 10^9 at 0.9."""
        collision_prob = jaccard**self.minhashes
        return (1 - collision_prob) ** (self.collections - 1) * (
            1 - collision_prob + self.collections * collision_prob
        )

    def half_keys(self, hashes: np.ndarray, start_offsets: np.ndarray) -> np.ndarray:
        """Return one row of half-keys per set of hashes, given each set's start offset. Sets must be non-empty."""
        shape = self.collections, self.minhashes
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        ) | np.uint64(1)
        keys = np.zeros((self.collections, len(start_offsets)), np.uint64)
        for key, collection in zip(keys, multipliers, strict=True):
            for multiplier in collection:
                key[:] = splitmix64(
                    key
                    + multiplier
                    + np.minimum.reduceat(hashes * multiplier, start_offsets)
                )
        return keys.T


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, where each
    is compared with the bucket's most central member. Buckets that still contain multiple clusters are resolved
    exactly by `find_cross_group_candidates`. No bucket is capped or expanded into all pairs, so a large cluster
    costs only a few comparisons per document. Every edge is verified against the full shingle sets.

    Returns for each `doc_id`: `n_shingles`, `component_id` (the smallest id in its cluster), `kept` (whether that is
    its own id), `n_rows` and `text_hash`. Null and blank texts have no shingles and remain singletons. Texts are
    never truncated. Rows that share an id count as one document, using the text with the most shingles; rows with a
    null id are excluded. Extra columns are ignored, and empty input produces empty output.
    """
    with frugally(docs.sparkSession):
        sketches = stage(_compute_sketches(docs, similarity, bands))
        representative = F.min(
            struct("doc_id", "text_hash", "n_shingles", "half_keys")
        ).alias("first")
        digest_groups = (
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(representative, count("*").alias("copies"))
        )
        distinct_sketches = stage(digest_groups.select("digest", "copies", "first.*"))

        clusters = distinct_sketches.select(
            "digest", "copies", "doc_id", col("doc_id").alias("group")
        )
        for labels in _build_cluster_lookups(docs, distinct_sketches, similarity):
            clusters = relabel(clusters, "group", labels)
        duplicates = clusters.filter(
            (col("copies") > 1) | (col("group") != col("doc_id"))
        )
        clustered_sketches = sketches.join(
            prepare_lookup_table(duplicates.select("digest", "group")), "digest", "left"
        )

    component_id = coalesce("group", "doc_id")
    cluster_cols = component_id.alias("component_id"), (
        component_id == col("doc_id")
    ).alias("kept")
    return clustered_sketches.select(
        "doc_id", "n_shingles", *cluster_cols, "n_rows", "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Keep one row per `find_near_duplicates` cluster and all rows with a null id, preserving all columns."""
    assignments = find_near_duplicates(docs, similarity, bands)
    duplicate_lookup = prepare_lookup_table(
        assignments.filter(~col("kept") | (col("n_rows") > 1))
    )
    unique_docs = docs.join(duplicate_lookup, "doc_id", "left_anti").select(docs["*"])
    retained_duplicate_ids = duplicate_lookup.filter("kept")
    if retained_duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_documents(docs, retained_duplicate_ids).dropDuplicates(["doc_id"])
    )


def _compute_sketches(
    docs: DataFrame, similarity: SimilarityConfig, bands: TensoredBands
) -> DataFrame:
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    texts = docs_with_id.select(col("doc_id").cast("long"), text_hash(), "text")
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, half_keys array<long>"
    sketches = map_batches(texts, _sketch_batches, schema, similarity.width, bands)
    max_by_shingles = F.max(
        struct("n_shingles", "text_hash", "digest", "half_keys")
    ).alias("fullest")
    return (
        sketches.groupBy("doc_id")
        .agg(max_by_shingles, count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "fullest.*")
    )


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int, bands: TensoredBands
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes=1 << 19):
        hashes, shingle_counts = hash_shingles(block, width)
        offsets = boundaries(shingle_counts)
        half_keys = (
            bands.half_keys(hashes, offsets[:-1][shingle_counts > 0])
            .ravel()
            .view(np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "text_hash": block.rows["text_hash"],
                "n_shingles": shingle_counts,
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets)
                ],
                "half_keys": pa.ListArray.from_arrays(
                    boundaries(shingle_counts > 0) * bands.collections, half_keys
                ),
            }
        )


def _build_cluster_lookups(
    docs: DataFrame, distinct_sketches: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield lookup tables that, applied in order, map each distinct set's id to the smallest id in its cluster."""
    candidates = stage(_with_shared_half_keys(distinct_sketches))
    memberships = stage(_assign_bucket_hubs(candidates))
    candidate_docs = filter_documents(docs, candidates).select(
        col("doc_id").cast("long"), "text"
    )
    texts = stage(candidate_docs.dropDuplicates(["doc_id"]))

    shingle_counts = col("n_shingles"), col("hub.n_shingles")
    size_filtered = memberships.filter(
        100 * least(*shingle_counts) >= similarity.percent * greatest(*shingle_counts)
    )
    hub_pairs = size_filtered.select(
        col("doc_id").alias("left"), col("hub.doc_id").alias("right")
    ).distinct()
    labels = connected_components(verify_candidate_pairs(hub_pairs, texts, similarity))
    yield labels

    large_bucket_members = memberships.filter(col("members") > 2).select(
        "bucket", "doc_id", col("doc_id").alias("group")
    )
    min_max_aggs = {"lowest": (F.min, col("group")), "highest": (F.max, col("group"))}
    multi_cluster_buckets = filter_groups(
        relabel(large_bucket_members, "group", labels),
        "bucket",
        expr("lowest < highest"),
        **min_max_aggs
    )
    unresolved_docs = stage(
        texts.join(
            multi_cluster_buckets.groupBy("doc_id").agg(F.min("group").alias("group")),
            "doc_id",
        )
    )
    if not unresolved_docs.isEmpty():
        edges = verify_candidate_pairs(
            find_cross_group_candidates(unresolved_docs, similarity),
            unresolved_docs,
            similarity,
        )
        yield connected_components(
            relabel(relabel(edges, "left", labels), "right", labels)
        )


def _with_shared_half_keys(distinct_sketches: DataFrame) -> DataFrame:
    """Keep only the half-keys shared with another sketch, since only those can produce a bucket collision.

    `pull` is the sum of their frequencies, which is highest for the most central document in a cluster.
    """
    doc_cols = ["doc_id", "text_hash", "n_shingles"]
    exploded_keys = distinct_sketches.select(
        *doc_cols, explode("half_keys").alias("half")
    )
    shared_keys = filter_groups(
        exploded_keys, "half", col("holders") > 1, holders=(F.sum, lit(1))
    )
    sorted_keys = sort_array(collect_list("half")).alias("half_keys")
    return (
        shared_keys.groupBy(*doc_cols)
        .agg(sorted_keys, F.sum("holders").alias("pull"))
        .filter(size("half_keys") > 1)
    )


def _assign_bucket_hubs(candidates: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's `hub`. The hub's own row is excluded."""
    exploded_keys = candidates.select(
        "*", posexplode("half_keys").alias("index", "first")
    )
    key_pairs = exploded_keys.withColumn(
        "second", explode(F.slice("half_keys", 1, col("index")))
    )
    bucket_entries = key_pairs.select(
        xxhash64("first", "second").alias("bucket"), "doc_id", "n_shingles", "pull"
    )
    bucket_aggs = {
        "members": (F.sum, lit(1)),
        "hub": (F.max, struct("pull", "doc_id", "n_shingles")),
    }
    memberships = filter_groups(
        bucket_entries, "bucket", col("members") > 1, **bucket_aggs
    )
    return memberships.filter(col("doc_id") != col("hub.doc_id")).drop("pull")
