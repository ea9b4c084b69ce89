"""Substring deduplication that removes every occurrence of a repeated passage, using one FM-index per shard."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns
from tillhouse.llm.excerpts import MAX_ANCHOR_EXCERPTS, Excerpts, covered_ranges
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.words import Words


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, max_anchor_excerpts: int = MAX_ANCHOR_EXCERPTS
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are compared exactly, ignoring the whitespace between them, and duplicates are detected on the original
    input. Texts shorter than a window are left unchanged. Duplicate rows count as repeats of each other.

    Other columns are preserved, and ``text`` is replaced by ``kept_text`` (the remaining text verbatim, or null for
    null input), ``n_words``, ``n_repeated`` and ``n_removed`` (always equal here), and ``removed_spans`` (zero-based,
    end-exclusive word offsets).

    ``max_anchor_excerpts`` limits shard size and does not affect the result; see :class:`Excerpts`.
    """

    def find_repeated_ranges(shard: pa.RecordBatch) -> Columns:
        words = Words(shard["text"])
        symbols = words.symbols()
        index = FMIndex(symbols, words.bounds, shard["copies"].to_numpy())
        # Every excerpt matches itself in the index, so a duplicate needs at least two occurrences.
        match_lengths = index.matching_statistics(
            symbols, words.bounds, min_occurrences=2
        )
        return covered_ranges(shard, words, match_lengths >= window, window)

    excerpts = Excerpts(docs, window, max_anchor_excerpts)
    return excerpts.cut(
        excerpts.search(find_repeated_ranges, "digest binary, start int, end int"),
        spare_first=F.lit(False),
    )
