"""Document scoring with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per document. The most frequent words have their own symbols in
the network. Every other word is hashed to a suffix bucket by its last two bytes, and gets a share of that bucket's
probability proportional to its add-one smoothed count. Each bucket reserves one pseudocount for unseen words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    lists,
    map_slices,
    slice_batches,
    sum_over_partitions,
    text_slices,
)
from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.gru import END, GRU, NUM_SYMBOLS
from tillhouse.llm.network import Adam
from tillhouse.llm.words import Words, mix64
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise

_NUM_SUFFIX_BUCKETS = 512
_NUM_WORD_SYMBOLS = NUM_SYMBOLS - _NUM_SUFFIX_BUCKETS - 1
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words and their counts, in descending order of count. Only these are sent to every task."""

    words: pa.Array
    counts: np.ndarray

    def look_up(self, texts: pa.Array) -> "Tokens":
        distinct_words, indices, lengths = _dictionary_encode_words(texts)
        ranks = pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < _NUM_WORD_SYMBOLS),
            ranks + 1,
            _suffix_symbols(distinct_words),
        ).astype(np.int16)
        terminated_symbols = np.insert(symbols[indices], np.cumsum(lengths), END)
        return Tokens(
            distinct_words,
            np.append(self.counts, 0)[ranks],
            indices,
            lengths,
            terminated_symbols,
        )


@dataclass(frozen=True)
class Tokens:
    """Tokenised texts, encoded as ``indices`` into the ``distinct`` words and as ``END``-terminated ``symbols``.

    ``lengths`` is the word count of each text. ``counts`` is aligned with ``distinct`` and is 0 for uncommon words.
    """

    distinct: pa.Array
    counts: np.ndarray
    indices: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Network ``weights`` and training counts. ``word_counts`` remains a DataFrame, so it can be any size."""

    word_counts: DataFrame
    common: CommonWords
    symbol_shares: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int
    units: int
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    units: int = 16,
    window: int = 16,
    learning_rate: float = 0.02,
    merges: int = 2,
    max_common_words: int = 200_000,
) -> LanguageModel:
    """Count the tokens in ``docs`` and train a GRU with ``units`` hidden units on them for one epoch.

    Documents are split by hash into ``merges`` shards. For each shard in turn, every partition trains its own replica
    with backpropagation truncated to ``window`` steps, and the replicas are averaged, weighted by token count
    (McDonald, Hall and Mann, 2010). At most ``max_common_words`` word counts are broadcast; the rest are joined.
    Empty input yields a model with an empty vocabulary.
    """
    texts = select_id_and_text(docs)
    partial_counts = map_slices(
        texts.select("text"),
        _count_words,
        "word string, symbol int, count bigint",
        _SLICE_BYTES,
    )
    word_counts = materialise(
        partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    )
    symbol_stats = (
        word_counts.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    )
    n_tokens, n_distinct_tokens = (
        sum(row[column] for row in symbol_stats) for column in (1, 2)
    )
    n_documents = sum(count for symbol, count, _ in symbol_stats if symbol == END)

    candidates = word_counts.filter(
        (F.col("symbol") != END)
        & (F.col("count") > n_tokens // (64 * max_common_words))
    )
    top_words = (
        candidates.orderBy(F.desc("count"), "word").limit(max_common_words).toArrow()
    )
    common_words = CommonWords(
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
    )
    symbol_counts = _smoothed_symbol_counts(
        {symbol: count + n_distinct for symbol, count, n_distinct in symbol_stats},
        common_words,
    )

    weights = GRU.of_frequencies(units, symbol_counts).weights
    for shard in range(merges):
        shard_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id", F.octet_length("text")), merges) == shard
        ).select("text")
        weights = _train_and_average(
            shard_texts,
            common_words,
            GRU(units, weights),
            window,
            learning_rate / (1 + shard),
        )
    return LanguageModel(
        word_counts,
        common_words,
        symbol_counts,
        n_documents,
        n_tokens,
        n_distinct_tokens,
        units,
        weights,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the whole text, including its end token. ``base_score`` is the unigram
    baseline with add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or empty text is scored
    as a single end token.
    """
    common_words = model.common
    symbol_counts = model.symbol_shares
    units = model.units
    weights = model.weights
    schema = "doc_id bigint, words bigint, known bigint, log_counts double, lift double, uncommon array<string>"
    scored = map_slices(
        select_id_and_text(docs),
        lambda rows: _score_batch(
            rows, common_words, symbol_counts, GRU(units, weights)
        ),
        schema,
        _SLICE_BYTES,
    )
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()))

    uncommon_counts = scored.select("row", F.explode("uncommon").alias("word")).join(
        model.word_counts, "word"
    )
    uncommon_stats = aggregate_for_skew_join(
        uncommon_counts,
        ["row"],
        F.count("*").alias("rest"),
        F.expr("sum(log10(count + 1)) AS rest_logs"),
    )
    n_tokens = F.col("words") + 1
    log_counts = (
        F.col("log_counts")
        + F.coalesce("rest_logs", F.lit(0.0))
        + math.log10(model.documents + 1)
    )
    return scored.join(uncommon_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            F.col("known") + F.coalesce("rest", F.lit(0)) + int(model.documents > 0)
        ).alias("n_known"),
        (
            log_counts - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + F.col("lift")).alias("score"),
    )


def _score_batch(
    rows: pa.RecordBatch,
    common_words: CommonWords,
    symbol_counts: np.ndarray,
    network: GRU,
) -> Columns:
    """Score a batch in log10 space, where P(token) = (count + 1) * lift and lift = P(symbol) / smoothed symbol count."""
    tokens = common_words.look_up(rows["text"])
    log_lifts = (
        network.log_probabilities(tokens.symbols, tokens.lengths + 1)
        - np.log(symbol_counts)[tokens.symbols]
    )
    row_indices = np.repeat(np.arange(len(rows)), tokens.lengths)
    uncommon_positions = np.flatnonzero((tokens.counts == 0)[tokens.indices])
    uncommon_per_text = np.bincount(
        row_indices[uncommon_positions], minlength=len(rows)
    )
    return {
        "doc_id": rows["doc_id"],
        "words": tokens.lengths,
        "known": tokens.lengths - uncommon_per_text,
        "log_counts": np.bincount(
            row_indices, np.log10(tokens.counts + 1)[tokens.indices], len(rows)
        ),
        "lift": np.add.reduceat(log_lifts, lengths_to_offsets(tokens.lengths + 1)[:-1])
        / math.log(10),
        "uncommon": lists(
            tokens.distinct.take(tokens.indices[uncommon_positions]),
            lengths_to_offsets(uncommon_per_text),
        ),
    }


def _train_and_average(
    texts: DataFrame,
    common_words: CommonWords,
    initial_network: GRU,
    window: int,
    learning_rate: float,
) -> np.ndarray:
    units = initial_network.units
    weights = initial_network.weights

    def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network = GRU(units, weights.copy())
        optimiser, n_tokens = Adam(network.weights), 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            symbols = common_words.look_up(batch["text"]).symbols
            network.train(symbols, optimiser, learning_rate, window)
            n_tokens += len(symbols)
        return np.append(network.weights - weights, 1) * n_tokens

    total = sum_over_partitions(texts, compute_weighted_update, len(weights) + 1)
    return (weights + total[:-1] / max(total[-1], 1)).astype(np.float32)


def _smoothed_symbol_counts(
    counts_by_suffix: dict[int, int], common_words: CommonWords
) -> np.ndarray:
    """Return, for each symbol, the sum of the add-one smoothed counts of the tokens that map to it."""
    symbol_counts = np.full(NUM_SYMBOLS, 1e-6)
    symbol_counts[END], symbol_counts[-_NUM_SUFFIX_BUCKETS:] = 1, 1
    for symbol, count in counts_by_suffix.items():
        symbol_counts[symbol] = count + (symbol != END)
    top_word_counts = common_words.counts[:_NUM_WORD_SYMBOLS] + 1
    symbol_counts[1 : len(top_word_counts) + 1] = top_word_counts
    np.subtract.at(
        symbol_counts,
        _suffix_symbols(common_words.words[:_NUM_WORD_SYMBOLS]),
        top_word_counts,
    )
    return symbol_counts


def _count_words(rows: pa.RecordBatch) -> Columns:
    """Count the words in a batch, representing the end token as the empty string."""
    distinct_words, indices, _ = _dictionary_encode_words(rows["text"])
    return {
        "word": pa.concat_arrays([distinct_words, pa.array([""])]),
        "symbol": np.append(_suffix_symbols(distinct_words), END),
        "count": np.append(np.bincount(indices), len(rows)),
    }


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct words, each word's index into it, and the number of words per text."""
    chunks = (Words(texts[rows], fold_case=True) for rows in text_slices(texts))
    strings, lengths = zip(*((words.strings(), words.counts) for words in chunks))
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(lengths)


def _suffix_symbols(distinct_words: pa.Array) -> np.ndarray:
    words = Words(distinct_words)
    suffixes = (
        words.data[words.ends - 2].astype(np.uint64) << 8 | words.data[words.ends - 1]
    )
    return NUM_SYMBOLS - 1 - (mix64(suffixes) % _NUM_SUFFIX_BUCKETS).astype(np.int64)
