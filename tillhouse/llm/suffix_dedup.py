"""Substring deduplication that keeps the first occurrence of a repeated passage, using sparse suffix arrays.

Only suffixes that start at an anchor are indexed, about one in twenty. Each shard sorts its suffixes, computes the
longest common prefix (LCP) of adjacent ones, and then extends those matches to the left.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns
from tillhouse.llm.excerpts import MAX_ANCHOR_EXCERPTS, Excerpts, covered_ranges
from tillhouse.llm.words import Words

_MATCHES_SCHEMA = "digest binary, start int, end int, original struct<id: bigint, key: bigint, offset: int>"


def remove_later_repeats(
    docs: DataFrame, min_words: int = 50, max_anchor_excerpts: int = MAX_ANCHOR_EXCERPTS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that already occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Different texts with the same id
    are ordered by hash. Rows with the same id and text tie: they count as repeated but cause no removals in each other.

    Other columns are preserved, and ``text`` is replaced by ``kept_text`` (the remaining text verbatim, or null for
    null input), ``n_words``, ``n_repeated`` (words in repeated passages, including first occurrences), ``n_removed``
    and ``removed_spans`` (zero-based, end-exclusive word offsets).

    ``max_anchor_excerpts`` limits shard size and does not affect the result; see :class:`Excerpts`.
    """
    excerpts = Excerpts(docs, min_words, max_anchor_excerpts)
    location = F.struct("id", "key", F.col("offsets")[0].alias("offset"))
    spans = excerpts.search(
        lambda shard: _find_repeated_ranges(shard, min_words),
        _MATCHES_SCHEMA,
        F.min(location).alias("earliest"),
    )
    return excerpts.cut(spans, spare_first=location.eqNullSafe(F.col("original")))


def _find_repeated_ranges(shard: pa.RecordBatch, window: int) -> Columns:
    """Find the repeated ranges in a shard.

    ``original`` is the excerpt's earliest location, or null if the range occurs earlier in another excerpt.
    """
    words = Words(shard["text"])
    location_fields = [field.to_numpy() for field in shard["earliest"].flatten()]
    ranks = np.argsort(np.lexsort(location_fields[::-1]))
    anchors = words.bounds[:-1] + shard["anchor_at"].to_numpy()
    is_repeated, is_first = _extend_matches(
        words, anchors, shard["copies"].to_numpy(), ranks, window
    )

    first_ranges, later_ranges = (
        covered_ranges(shard, words, mask, window)
        for mask in (is_repeated & is_first, is_repeated & ~is_first)
    )
    first_locations = shard["earliest"].take(
        pc.index_in(first_ranges["digest"], shard["digest"])
    )
    null_locations = pa.nulls(len(later_ranges["digest"]), first_locations.type)
    batches = [
        pa.record_batch({**first_ranges, "original": first_locations}),
        pa.record_batch({**later_ranges, "original": null_locations}),
    ]
    return pa.concat_batches(batches)


def _extend_matches(
    words: Words,
    anchors: np.ndarray,
    copy_counts: np.ndarray,
    ranks: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two word masks: the starts of repeated windows, and the start of each window's first occurrence by rank.

    Suffixes with a common prefix of ``window - left_length`` words are contiguous in the suffix array. Those in such a
    run that also match on ``left_length`` words to the left share a window, even if other suffixes sort between them.
    """
    symbols = words.symbols()

    def get_context(offsets: np.ndarray) -> np.ndarray:
        """Return the symbols at ``offsets`` from each anchor, padded outside the excerpt with its unique sentinel."""
        positions = anchors[:, None] + offsets
        in_bounds = (positions >= words.bounds[:-1, None]) & (
            positions < words.bounds[1:, None]
        )
        return np.where(
            in_bounds,
            symbols.take(positions, mode="clip"),
            len(symbols) + np.arange(len(anchors))[:, None],
        )

    right = get_context(np.arange(window))
    suffix_order = np.lexsort(right.T[::-1])
    right = right[suffix_order]
    left = get_context(-1 - np.arange(window))[suffix_order]
    lcp = np.append(
        0, np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
    )
    max_left = (anchors - words.bounds[:-1])[suffix_order]
    max_right = (words.bounds[1:] - anchors)[suffix_order]

    is_repeated, is_first = np.zeros((2, len(words)), bool)
    left_group_ids = np.zeros(len(anchors), np.int64)
    for left_length in range(max_left.max(initial=0) + 1):
        right_group_ids = np.cumsum(lcp < window - left_length)
        window_fits = (max_left >= left_length) & (max_right >= window - left_length)
        group_keys, group_ids = np.unique(
            (right_group_ids << 32 | left_group_ids)[window_fits], return_inverse=True
        )
        excerpt_indices = suffix_order[window_fits]
        min_ranks = np.full(len(group_keys), len(anchors))
        np.minimum.at(min_ranks, group_ids, ranks[excerpt_indices])
        is_repeated[anchors[excerpt_indices] - left_length] = (
            np.bincount(group_ids, copy_counts[excerpt_indices])[group_ids] > 1
        )
        is_first[anchors[excerpt_indices] - left_length] = (
            min_ranks[group_ids] == ranks[excerpt_indices]
        )
        left_group_ids = np.unique(
            left_group_ids << 32 | left[:, left_length], return_inverse=True
        )[1]
    return is_repeated, is_first
