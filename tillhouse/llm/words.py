"""Vectorised word tokenisation and hashing for batches of texts, backed by NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import (
    strings_to_buffers,
    buffers_to_strings,
    concat_ranges,
    find_true_runs,
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """A batch of ``texts`` split on ASCII whitespace, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words, starting at word ``bounds[t]``.
    Its bytes start at ``text_bounds[t]`` in ``data``, with one space appended. ``fold_case`` lowercases ASCII only.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, self.text_bounds = strings_to_buffers(
            pc.ascii_lower(texts) if fold_case else texts
        )
        self.starts, self.ends = find_true_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, positions: np.ndarray | None = None) -> np.ndarray:
        """Return the index of the text containing each word in ``positions`` (all words by default)."""
        if positions is None:
            return np.repeat(np.arange(len(self.counts)), self.counts)
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def strings(self) -> pa.Array:
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            buffers_to_strings(self.data, offsets)
            .take(np.arange(1, 2 * len(self), 2))
            .cast(pa.string())
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer ids, one per distinct word."""
        return self.strings().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches. Short words are hashed eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        seeds = lengths.astype(np.uint64) * _ODD_MULTIPLIER
        hashes = mix64(
            seeds
            ^ (uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            chunks = (
                uint64_view[self.starts[remaining] + offset]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunks)
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` values along the last axis of ``hashes``."""
    ngram_count = max(hashes.shape[-1] - length + 1, 0)
    combined = hashes[..., :ngram_count].astype(np.uint64)
    for offset in range(1, length):
        combined *= _ODD_MULTIPLIER
        combined += hashes[..., offset : offset + ngram_count]
    return mix64(combined)
