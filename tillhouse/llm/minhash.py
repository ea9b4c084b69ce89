"""Near-duplicate detection with circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import buckets
from tillhouse.llm.batches import (
    Columns,
    map_partitions,
    matrix_to_list_array,
    make_text_udf,
    slice_batches,
)
from tillhouse.llm.columns import select_id_and_text, named
from tillhouse.llm.shingles import (
    shingle_lists,
    shingle_sets,
    are_similar_pairs,
    cluster_similar_sets,
)
from tillhouse.llm.words import ngram_hashes, mix64
from tillhouse.operators.skew import distinct_keys, aggregate_for_skew_join
from tillhouse.session import materialise

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024

# Counting a text's shingles shuffles about as much data as replicating the text to this many tiles.
_LARGE_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search settings for near-duplicate detection.

    ``miss_rate`` is the probability that a pair at exactly ``min_percent`` shares no band; more similar pairs are
    missed far less often. ``block_shingles`` and ``block_documents`` size the blocks that a task compares pairwise.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 500_000
    block_documents: int = 256

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


class CirculantMinHash:
    """Computes MinHash signatures of any length from just two permutations of the shingle hash universe.

    The first permutation removes any structure in the input sets. Coordinate ``k`` is then a set's minimum under the
    second, shifted circularly by ``k``. All shifts of one element can therefore be fetched in one contiguous read.
    """

    def __init__(self, num_hashes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._initial, circulant = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )
        self._shifts = sliding_window_view(
            np.resize(circulant, _UNIVERSE_SIZE + num_hashes - 1), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        elements = self._initial[shingles % _UNIVERSE_SIZE]
        min_hashes = np.full(self._shifts.shape[1], _UNIVERSE_SIZE, np.uint32)
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[elements[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least ``min_percent``.
    ``component_id`` is the lowest id in the connected component, and only that document is ``kept``. Rows with no
    words or a null id have no edges and are always kept. Rows that share an id are a single node in the graph.
    """
    texts = select_id_and_text(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    signatures = materialise(
        map_partitions(
            texts, lambda batches: _compute_signatures(batches, config), schema
        )
    )
    # Search only one representative of each group of documents with identical shingle sets.
    exact_groups = buckets.with_representatives(signatures)
    representatives = exact_groups.filter("doc_id = representative AND n_shingles > 0")
    collisions = buckets.colliding_buckets(
        representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    )

    candidate_ids = materialise(distinct_keys(collisions, ["doc_id"]))
    contents = materialise(
        texts.join(candidate_ids, "doc_id")
        .withColumnRenamed("text", "content")
        .distinct()
    )
    shingle_counts = aggregate_for_skew_join(
        signatures,
        ["doc_id"],
        F.max("n_shingles").alias("n_shingles"),
        F.min("n_shingles").alias("fewest"),
    )
    edges = _find_verified_edges(collisions, contents, shingle_counts, config)
    return buckets.with_components(
        exact_groups.select("doc_id", "n_shingles", "representative"), edges
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group, unchanged. Also deduplicate on ``doc_id`` and ``text``."""
    groups = near_duplicate_groups(docs, config)
    status_by_id = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = materialise(status_by_id.filter("NOT kept OR rows > 1"))
    deduplicated_docs = docs.join(
        affected_ids.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    retained_docs = docs.join(affected_ids, "doc_id", "left_anti")
    if not affected_ids.filter("kept").isEmpty():
        retained_docs = retained_docs.union(deduplicated_docs)
    return retained_docs.select(*map(named, docs.columns))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[Columns]:
    minhash = CirculantMinHash(config.bands * config.band_rows)
    band_seeds = mix64(np.arange(config.bands, dtype=np.uint64))
    for batch in slice_batches(batches):
        sets = list(shingle_sets(batch["text"], config.shingle_words))
        signatures = np.stack([minhash.signature(shingles) for shingles in sets])
        band_hashes = ngram_hashes(
            signatures.reshape(len(sets), -1, config.band_rows), config.band_rows
        )
        yield {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "buckets": matrix_to_list_array(
                (band_hashes[..., 0] ^ band_seeds).view(np.int64)
            ),
        }


def _find_verified_edges(
    collisions: DataFrame,
    contents: DataFrame,
    shingle_counts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return enough verified edges to produce the same components as an all-pairs comparison within each bucket."""
    is_similar_udf = F.arrow_udf(
        lambda a, b: are_similar_pairs(a, b, config.shingle_words, config.min_percent),
        "boolean",
    )
    edges = buckets.pivot_links(collisions, contents, is_similar_udf)
    unresolved = materialise(
        buckets.unresolved_members(collisions, edges).join(shingle_counts, "doc_id")
    )

    large_buckets = buckets.oversized_buckets(
        unresolved, _LARGE_BUCKET_BLOCKS * config.block_documents
    )
    if not large_buckets.isEmpty():
        candidates = _prune_candidates(
            unresolved.join(large_buckets, "bucket"), contents, config
        )
        pruned_collisions = buckets.colliding_buckets(
            candidates, "exclusive", "n_shingles"
        )
        edges = buckets.flatten_links(
            edges.union(
                buckets.pivot_links(pruned_collisions, contents, is_similar_udf)
            )
        )
        collisions = collisions.join(large_buckets, "bucket", "left_anti").unionByName(
            pruned_collisions
        )
        unresolved = materialise(
            buckets.unresolved_members(collisions, edges).join(shingle_counts, "doc_id")
        )
    return edges.union(_find_remaining_edges(unresolved, contents, config))


def _prune_candidates(
    members: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match a document from another component in the same bucket.

    Shingles exclusive to either document count towards the pair's union but not its intersection, which gives an
    upper bound on the Jaccard similarity.
    """
    shingles_udf = make_text_udf(
        lambda texts: shingle_lists(texts, config.shingle_words), "array<bigint>"
    )
    member_counts = buckets.with_exclusive_count(members, contents, shingles_udf)
    bucket_minimums = aggregate_for_skew_join(
        member_counts,
        ["bucket"],
        F.min("fewest").alias("smallest"),
        F.min("exclusive").alias("plainest"),
    )
    max_intersection = F.col("n_shingles") - F.col("exclusive")
    min_union = F.greatest(
        F.col("n_shingles") + F.col("plainest"), F.col("smallest") + F.col("exclusive")
    )
    return materialise(
        member_counts.join(bucket_minimums, "bucket").filter(
            100 * max_intersection >= config.min_percent * min_union
        )
    )


def _find_remaining_edges(
    unresolved: DataFrame, contents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each tile's non-majority members against all its members, emitting only a spanning forest per tile."""
    block_fraction = F.col("n_shingles") / config.block_shingles
    tile_assignments = buckets.in_tiles(
        unresolved, F.greatest(block_fraction, F.lit(1 / config.block_documents))
    ).drop("leader")

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in _rebatch_by_tile(batches):
            sets = list(shingle_sets(tile["content"], config.shingle_words))
            doc_ids = tile["doc_id"].to_numpy()
            probe_mask = ~tile["in_majority"].to_numpy(zero_copy_only=False)
            root_ids = doc_ids[
                cluster_similar_sets(sets, probe_mask, config.min_percent)
            ]
            if (is_non_root := root_ids != doc_ids).any():
                yield {"a": root_ids[is_non_root], "b": doc_ids[is_non_root]}

    # Range partitioning balances row counts; hash partitioning would sometimes send several full tiles to one task.
    tiles = (
        tile_assignments.join(contents, "doc_id")
        .repartitionByRange("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return map_partitions(tiles, find_tile_edges, "a bigint, b bigint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into one batch per tile. The input must be sorted by ``tile``."""

    def split_at_tile_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    return (
        pa.concat_batches(list(chunks))
        for _, chunks in groupby(
            split_at_tile_boundaries(), lambda chunk: chunk["tile"][0].as_py()
        )
    )
