"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and per-document pooling.

Every word has a fixed sparse index vector with random entries of +1 and -1. A word's embedding is the sum of its
neighbours' index vectors over the whole corpus, so words that occur in similar contexts get similar embeddings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    lengths_to_offsets,
    sum_and_finalise_partitions,
    slice_batches,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.words import Words

EMBEDDING_DIM = 32
NUM_FEATURES = 2 * EMBEDDING_DIM + 2
DEFAULT_SLOTS = 1 << 18

_ENTRIES_PER_SIDE = 2

# Words are hashed to table slots and can only collide with words of the same shape, defined by the classes of
# the first and last byte. There are these four byte classes, plus one for all other bytes.
_BYTE_CLASSES = (
    bytes([*range(0x61, 0x7B), *range(0x80, 0x100)]),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,;:",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(k for k, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class)
        for byte in range(256)
    ]
)

# Slots are allocated by weight: 1 per shape, except for these examples' shapes, which make up most of a vocabulary.
_COMMON_SHAPES = {b"word": 74, b"Word": 16, b"word.": 16}
_SHAPE_SLOT_WEIGHTS = np.ones((_NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES), np.int64)
for _example, _parts in _COMMON_SHAPES.items():
    _SHAPE_SLOT_WEIGHTS[_BYTE_TO_CLASS[_example[0]], _BYTE_TO_CLASS[_example[-1]]] = (
        _parts
    )


def learn_word_vectors(docs: DataFrame, slots: int = DEFAULT_SLOTS) -> np.ndarray:
    """Build a table of ``slots`` unit-length word vectors from all pairs of adjacent words in ``docs``.

    Words that hash to the same slot share a vector, so increase ``slots`` for larger vocabularies. Lower-case words get
    58% of the slots. Each slot takes 128 bytes in the table, and several times that per task during training.
    """
    if slots < _SHAPE_SLOT_WEIGHTS.sum():
        raise ValueError(f"there must be at least {_SHAPE_SLOT_WEIGHTS.sum()} slots")
    texts = docs.select(text_or_empty().alias("text"))
    sum_contexts = partial(_sum_context_vectors, slots=slots)
    return sum_and_finalise_partitions(
        texts, sum_contexts, _normalise_vectors, slots * EMBEDDING_DIM
    ).reshape(slots, -1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per text, all 0 if the text has no words.

    The features are the mean and standard deviation of the text's word vectors, the log word count, and the log
    of the average number of occurrences per distinct slot.
    """
    words, num_slots = Words(texts), len(vectors)
    text_slot_keys, counts = np.unique(
        words.text_of() * num_slots + _hash_to_slots(words, words.hashes(), num_slots),
        return_counts=True,
    )
    offsets = np.searchsorted(text_slot_keys, np.arange(len(texts) + 1) * num_slots)
    slot_ids = text_slot_keys % num_slots
    weights = (counts / words.counts[text_slot_keys // num_slots]).astype(np.float32)
    means, mean_squares = np.zeros((2, len(texts), EMBEDDING_DIM))
    for i, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        embeddings = vectors.take(slot_ids[start:stop], axis=0)
        means[i], mean_squares[i] = weights[start:stop] @ embeddings, weights[
            start:stop
        ] @ (embeddings * embeddings)
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    log_lengths = np.log1p(words.counts)
    return np.column_stack(
        [means, std_devs, log_lengths, log_lengths - np.log1p(np.diff(offsets))]
    ).astype(np.float32)


def _normalise_vectors(sums: np.ndarray) -> np.ndarray:
    vectors = sums.reshape(-1, EMBEDDING_DIM)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _hash_to_slots(words: Words, hashes: np.ndarray, slots: int) -> np.ndarray:
    shape_ids = (
        _BYTE_TO_CLASS[words.data[words.starts]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[words.data[words.ends - 1]]
    )
    offsets = (
        lengths_to_offsets(_SHAPE_SLOT_WEIGHTS.ravel())
        * slots
        // _SHAPE_SLOT_WEIGHTS.sum()
    )
    return (
        offsets[shape_ids]
        + (hashes >> 32).astype(np.int64) % np.diff(offsets)[shape_ids]
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch], slots: int) -> np.ndarray:
    """Sum the index vectors of each word's neighbours into that word's slot.

    A word has separate index vectors as a left and as a right neighbour. Each entry comes from one byte of its hash.
    """
    sums = np.zeros(slots * EMBEDDING_DIM, np.int64)
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes()
        row_offsets = _hash_to_slots(words, hashes, slots) * EMBEDDING_DIM
        left = words.window_starts(2)
        for side, (targets, neighbours) in enumerate(
            [(left, left + 1), (left + 1, left)]
        ):
            target_offsets = row_offsets[targets]
            hash_bytes = hashes[neighbours].view(np.int8).reshape(-1, 8)
            for entry in hash_bytes.T[
                side * _ENTRIES_PER_SIDE : (side + 1) * _ENTRIES_PER_SIDE
            ]:
                np.add.at(
                    sums,
                    target_offsets + (entry & (EMBEDDING_DIM - 1)),
                    ((entry >> 7) | 1).astype(np.int64),
                )
    return sums
