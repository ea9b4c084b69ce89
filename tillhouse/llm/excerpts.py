"""Shard a corpus to co-locate identical word windows, then remove the matched spans from the documents.

A window's *anchor* is its minimiser: the word 8-gram with the lowest hash, taking the leftmost on ties
(Roberts et al., 2004). Identical windows have the same anchor at the same offset, so a window with a unique anchor
cannot be a duplicate. Consecutive windows that share an anchor form an *excerpt*, which is shorter than two windows.
Excerpts with repeated anchors are sharded by anchor and deduplicated. Hashes are only used for partitioning: shards
compare the actual words, so a collision adds work but does not affect correctness.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    lists,
    map_partitions,
    map_slices,
    buffers_to_strings,
    concat_ranges,
    find_true_runs,
    slice_batches,
)
from tillhouse.llm.columns import columns_except, text_or_empty
from tillhouse.llm.words import Words, ngram_hashes
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise

SHARD_EXCERPTS = 4096
MAX_ANCHOR_EXCERPTS = SHARD_EXCERPTS // 2

_ANCHOR_WORDS = 8
_POSITION_BITS = np.uint64(0xFFFFFFFF)
_RESULT = """kept_text string, n_words bigint, n_repeated bigint, n_removed bigint,
    removed_spans array<struct<start: int, end: int>>"""


class Excerpts:
    """Candidate excerpts of ``docs`` that may contain a duplicate window of ``window`` words.

    An anchor with more than ``max_anchor_excerpts`` excerpts is treated as a skewed key. Each of its windows becomes
    its own excerpt, partitioned by its full text, which keeps results exact and spreads the load across shards.
    """

    def __init__(
        self,
        docs: DataFrame,
        window: int,
        max_anchor_excerpts: int = MAX_ANCHOR_EXCERPTS,
    ):
        if window < 2:
            raise ValueError("a window needs at least two words")
        self._result = StructType.fromDDL(_RESULT)
        passthrough_cols = columns_except(docs, ["text", *self._result.names])
        # Every consumer selects all these columns, so Spark reuses one shuffle of the texts for all joins on ``key``.
        self._docs = docs.select(
            F.xxhash64("doc_id", text_or_empty()).alias("key"),
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
            F.col("text").cast("string").alias("text"),
            F.struct(*passthrough_cols).alias("others"),
        )
        self._window = window
        self._anchors = materialise(self._repeated_anchors(max_anchor_excerpts))

    def search(
        self,
        find_spans: Callable[[pa.RecordBatch], Columns],
        schema: str,
        *agg_exprs: Column
    ) -> DataFrame:
        """Run ``find_spans`` on each shard and join the matches back to every document containing the excerpt.

        A shard has one row per distinct excerpt: ``digest``, ``text``, ``anchor_at``, ``copies`` and ``agg_exprs``
        aggregated over its occurrences. The output of ``find_spans`` must match ``schema``, which begins with
        ``digest`` and a word range within the excerpt, ``start`` and ``end``. An occurrence row holds a document's
        ``id`` and ``key`` and the excerpt's ascending ``offsets`` in that document.
        """

        def deduplicate(excerpts: DataFrame) -> DataFrame:
            copies = F.sum(F.size("offsets")).alias("copies")
            return excerpts.groupBy("route", "anchor_at", "text").agg(
                copies, *agg_exprs
            )

        # Only skewed windows can have too many occurrences for one task, so only they are aggregated before the shuffle.
        regular = self._holders("usual")
        skewed = self._holders("crowded")
        partitioned = (
            deduplicate(regular.repartition("route"))
            .union(deduplicate(skewed))
            .sortWithinPartitions("route")
        )
        digest = F.unhex(F.md5("text")).alias("digest")
        matches = map_partitions(
            partitioned.select("*", digest),
            lambda batches: map(find_spans, _iter_shards(batches)),
            schema,
        )
        return (
            regular.union(skewed)
            .select(digest, "key", "id", "offsets")
            .join(matches, "digest")
        )

    def cut(self, spans: DataFrame, spare_first: Column) -> DataFrame:
        """Remove the ``spans`` found by :meth:`search`, keeping a span's first offset where ``spare_first`` is true."""
        span = F.struct(
            "id", "offsets", "start", "end", spare_first.alias("spare_first")
        )
        docs_with_spans = self._docs.join(
            aggregate_for_skew_join(spans, ["key"], F.collect_set(span).alias("spans")),
            "key",
            "left",
        )
        schema = StructType([self._docs.schema["others"], *self._result])
        return map_slices(docs_with_spans, _remove_marked_words, schema).select(
            "others.*", *self._result.names
        )

    def _holders(self, kind: str) -> DataFrame:
        anchors = self._anchors.select("key", F.col(kind).alias("anchors")).filter(
            "size(anchors) > 0"
        )
        extract_excerpts = partial(
            _iter_excerpts, window=self._window, single_windows=kind == "crowded"
        )
        occurrences = map_partitions(
            self._docs.join(anchors, "key"),
            lambda batches: chain.from_iterable(
                map(extract_excerpts, slice_batches(batches))
            ),
            "key bigint, id bigint, offsets array<int>, anchor bigint, anchor_at int, text string",
        )
        return occurrences.withColumn(
            "route", F.xxhash64("text") if kind == "crowded" else F.col("anchor")
        )

    def _repeated_anchors(self, max_anchor_excerpts: int) -> DataFrame:
        """Return the repeated anchors of each document that has any, split into ``usual`` and ``crowded`` (skewed)."""
        texts = self._docs.select("key", "text")
        anchors = map_slices(
            texts,
            partial(_anchors, window=self._window),
            "key bigint, anchor bigint, uses int",
        )
        repeated = aggregate_for_skew_join(
            anchors, ["anchor"], F.sum("uses").alias("total")
        ).filter("total > 1")
        return aggregate_for_skew_join(
            anchors.join(repeated, "anchor"),
            ["key"],
            F.collect_set(
                F.when(F.col("total") <= max_anchor_excerpts, F.col("anchor"))
            ).alias("usual"),
            F.collect_set(
                F.when(F.col("total") > max_anchor_excerpts, F.col("anchor"))
            ).alias("crowded"),
        )


def covered_ranges(
    shard: pa.RecordBatch, words: Words, is_window_start: np.ndarray, window: int
) -> Columns:
    """Return the word ranges covered by the flagged windows, in the format :meth:`Excerpts.search` expects."""
    starts, ends = find_true_runs(is_window_start)
    excerpt_idx = words.text_of(starts)
    base_offsets = words.bounds[excerpt_idx]
    return {
        "digest": shard["digest"].take(excerpt_idx),
        "start": starts - base_offsets,
        "end": ends - base_offsets + window - 1,
    }


def _minimisers(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, anchor position and anchor hash of every window."""
    anchor_words = min(_ANCHOR_WORDS, window)
    hashes = ngram_hashes(words.hashes(), anchor_words)
    rolling_min = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    starts = words.window_starts(window)
    anchor_positions = (rolling_min[starts] & _POSITION_BITS).astype(np.int64)
    return starts, anchor_positions, hashes[anchor_positions].view(np.int64)


def _anchors(rows: pa.RecordBatch, window: int) -> Columns:
    """Return each text's anchors, run-length encoded so that consecutive repeats produce a single row."""
    words = Words(rows["text"])
    _, anchor_positions, anchors = _minimisers(words, window)
    is_new_position = np.diff(anchor_positions, prepend=-1) != 0
    text_idx = words.text_of(anchor_positions[is_new_position])
    anchors = anchors[is_new_position]
    run_starts = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(anchors, prepend=0) != 0)
    )
    run_lengths = np.diff(run_starts, append=len(anchors))
    return {
        "key": rows["key"].take(text_idx[run_starts]),
        "anchor": anchors[run_starts],
        "uses": run_lengths,
    }


def _iter_excerpts(
    rows: pa.RecordBatch, window: int, single_windows: bool
) -> Iterator[Columns]:
    """Yield the excerpts for the ``anchors`` column in shard-sized chunks, since they are much larger than the text.

    Within a chunk, an excerpt that repeats in the same text produces a single row.
    """
    words = Words(rows["text"])
    window_starts, anchor_positions, anchors = _minimisers(words, window)
    first_windows = np.flatnonzero(
        (np.diff(anchor_positions, prepend=-1) != 0) | single_windows
    )
    selected = np.flatnonzero(
        np.isin(anchors[first_windows], rows["anchors"].flatten().to_numpy())
    )
    word_strings = words.strings()
    lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
    for chunk in (
        selected[i : i + SHARD_EXCERPTS]
        for i in range(0, len(selected), SHARD_EXCERPTS)
    ):
        starts = window_starts[first_windows[chunk]]
        text_idx = words.text_of(starts)
        excerpts = pc.binary_join(
            lists(
                word_strings.take(concat_ranges(starts, lengths[chunk])),
                lengths_to_offsets(lengths[chunk]),
            ),
            " ",
        )
        dedup_keys = (
            text_idx * len(excerpts) + excerpts.dictionary_encode().indices.to_numpy()
        )
        _, unique_idx, counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        yield {
            "key": rows["key"].take(text_idx[unique_idx]),
            "id": rows["id"].take(text_idx[unique_idx]),
            "offsets": lists(
                (starts - words.bounds[text_idx])[
                    np.argsort(dedup_keys, kind="stable")
                ],
                lengths_to_offsets(counts),
            ),
            "anchor": anchors[first_windows[chunk[unique_idx]]],
            "anchor_at": anchor_positions[first_windows[chunk[unique_idx]]]
            - starts[unique_idx],
            "text": excerpts.take(unique_idx),
        }


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch excerpts sorted by ``route`` into shards of ``SHARD_EXCERPTS`` rows, extended so no route is split."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > SHARD_EXCERPTS:
            routes = pending["route"].to_numpy()
            stop = int(
                np.searchsorted(routes, routes[SHARD_EXCERPTS - 1], side="right")
            )
            if stop == len(pending):
                break
            yield pending[:stop]
            pending = pending[stop:]
    if pending is not None:
        yield pending


def _remove_marked_words(rows: pa.RecordBatch) -> Columns:
    """Remove the marked words and their trailing whitespace from each text."""
    words = Words(rows["text"])
    spans = rows["spans"].flatten()
    span_idx = pc.list_parent_indices(spans.field("offsets")).to_numpy()
    text_idx = pc.list_parent_indices(rows["spans"]).to_numpy()[span_idx]
    offsets = spans.field("offsets").flatten().to_numpy()
    ids, starts, ends, spare_first = (
        spans.field(name).to_numpy(zero_copy_only=False)[span_idx]
        for name in ("id", "start", "end", "spare_first")
    )
    starts = starts + offsets
    ends = ends + offsets
    should_remove = ~spare_first | (np.diff(span_idx, prepend=-1) == 0)
    # Filter by id, because documents with colliding join keys receive each other's spans.
    id_matches = ids == rows["id"].to_numpy()[text_idx]
    repeated_text_idx, repeated_starts, repeated_ends = _merge_ranges(
        words, text_idx[id_matches], starts[id_matches], ends[id_matches]
    )
    text_idx, starts, ends = _merge_ranges(
        words,
        text_idx[id_matches & should_remove],
        starts[id_matches & should_remove],
        ends[id_matches & should_remove],
    )

    separator_idx = words.text_bounds[1:] - 1
    byte_starts = words.starts[words.bounds[text_idx] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.bounds[text_idx] + ends],
        separator_idx[text_idx],
    )
    delete_idx = np.sort(
        np.concatenate(
            [concat_ranges(byte_starts, byte_ends - byte_starts), separator_idx]
        ),
        kind="stable",
    )
    kept_texts = buffers_to_strings(
        np.delete(words.data, delete_idx),
        words.text_bounds - np.searchsorted(delete_idx, words.text_bounds),
    )
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "others": rows["others"],
        "kept_text": pc.if_else(rows["text"].is_valid(), kept_texts, None),
        "n_words": words.counts,
        "n_repeated": np.bincount(
            repeated_text_idx, repeated_ends - repeated_starts, len(rows)
        ).astype(np.int64),
        "n_removed": np.bincount(text_idx, ends - starts, len(rows)).astype(np.int64),
        "removed_spans": lists(
            removed_spans, np.searchsorted(text_idx, np.arange(len(rows) + 1))
        ),
    }


def _merge_ranges(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word ranges within each text and return them sorted."""
    # Pad each text by one position so its last range cannot merge with the next text's first.
    base_offsets = words.bounds + np.arange(len(words.bounds))
    start_counts, end_counts = (
        np.bincount(base_offsets[text_idx] + edges, minlength=base_offsets[-1])
        for edges in (starts, ends)
    )
    starts, ends = find_true_runs(np.cumsum(start_counts - end_counts) > 0)
    text_idx = np.searchsorted(base_offsets, starts, side="right") - 1
    return text_idx, starts - base_offsets[text_idx], ends - base_offsets[text_idx]
