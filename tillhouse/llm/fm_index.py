"""FM-index: a compressed full-text index over integer sequences (Ferragina and Manzini, 2000).

All operations are vectorised, so the searches for an entire shard run as one batch.
"""

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, concat_ranges

_LOWER_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOWER_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A pointerless, level-wise wavelet tree that stores a sequence as one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            bits = (symbols >> level) & 1 == 1
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the entries smaller than each symbol, plus the equal entries before its position.

        Traversing from the least significant bit puts the leaves in sorted order, so no count table is needed.
        Returns 0 at every position for a symbol with more bits than the tree has levels.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + ((symbols >> level) & 1) * (bits.zeros + ones - zeros)
        return positions * (symbols >> len(self._levels) == 0)


class FMIndex:
    """An index over the sequences ``symbols[offsets[i]:offsets[i + 1]]``, each counted ``copies[i]`` times.

    Stores the Burrows-Wheeler transform in a wavelet tree, plus the longest common prefix (LCP) array used to
    shorten matches. The text and suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        lengths = np.diff(offsets)
        # Terminate each sequence with a 0 sentinel.
        text = np.zeros(len(symbols) + len(lengths), np.int32)
        text[concat_ranges(offsets[:-1] + np.arange(len(lengths)), lengths)] = (
            symbols + 1
        )
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._occurrences_before = lengths_to_offsets(
            np.repeat(copies, lengths + 1)[suffix_array]
        )
        next_smaller = self._size - _previous_smaller_indices(self._shared[::-1])[::-1]
        self._enclosing = np.stack(
            [_previous_smaller_indices(self._shared), next_smaller]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match from each query position that occurs at least ``min_occurrences`` times.

        Uses backward search. When a match cannot be extended to the left, it is truncated on the right to its
        parent LCP interval and retried (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        match_length = np.zeros(len(start), np.int64)
        interval = np.stack([match_length, match_length + self._size])
        while len(active := np.flatnonzero(position >= start)):
            start = start[active]
            position = position[active]
            match_length = match_length[active]
            low, high = interval = interval.take(active, axis=1)
            extended = self._preceding.sorted_rank(
                symbols[position].astype(np.int64) + 1, interval
            )
            found = (
                self._occurrences_before[extended[1]]
                - self._occurrences_before[extended[0]]
                >= min_occurrences
            )
            should_advance = found | (match_length == 0)
            boundary = np.where(self._shared[low] >= self._shared[high], low, high)
            interval = np.where(found, extended, self._enclosing.take(boundary, axis=1))
            match_length = np.where(found, match_length + 1, self._shared[boundary])
            statistics[position] = match_length
            position = position - should_advance
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with each suffix's LCP length with its predecessor.

    Sentinels are treated as distinct, so a common prefix never crosses a sequence boundary.
    """
    size = len(text)
    ranks = [
        np.where(text == 0, np.cumsum(text == 0) - 1, text + np.int64(size)).astype(
            np.int32
        )
    ]
    while True:
        width = 1 << (len(ranks) - 1)
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-width] += ranks[-1][width:]
        suffix_array = np.argsort(rank_pairs)
        is_new_rank = np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        if is_new_rank.all():
            break
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_rank)

    lcp = np.zeros(size + 1, np.int64)
    inner_lcp = lcp[1:-1]
    for level in reversed(range(len(ranks))):
        inner_lcp += (
            ranks[level][suffix_array[:-1] + inner_lcp]
            == ranks[level][suffix_array[1:] + inner_lcp]
        ) * (1 << level)
    return suffix_array, lcp.astype(np.min_scalar_type(lcp.max()))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none. ``values`` must start with 0."""
    nearest = np.where(values > 0, np.arange(len(values)) - 1, 0)
    active = np.flatnonzero(values)
    while len(active := active[values[nearest[active]] >= values[active]]):
        nearest[active] = nearest[nearest[active]]
    return nearest
