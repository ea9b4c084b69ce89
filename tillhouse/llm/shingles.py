"""Word shingling and exact Jaccard comparison of shingle sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import lengths_to_offsets, lists, text_slices
from tillhouse.llm.words import Words, ngram_hashes

_BLOCK_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_words`` words produces a single shingle, or none if it has no words.
    """
    for row_slice in text_slices(texts):
        words = Words(texts[row_slice], fold_case=True)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_words)
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : start + count - shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield ngram_hashes(hashes[start : start + count], max(count, 1))


def shingle_lists(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the output of :func:`shingle_sets` as an Arrow list array."""
    sets = list(shingle_sets(texts, shingle_words))
    return lists(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def meets_jaccard_threshold(intersection_size, size_sum, min_percent: int):
    """Return whether two sets whose sizes total ``size_sum`` have a Jaccard similarity of at least ``min_percent``."""
    return 100 * intersection_size >= min_percent * (size_sum - intersection_size)


def are_similar_pairs(
    left: pa.Array, right: pa.Array, shingle_words: int, min_percent: int
) -> pa.Array:
    """Return whether the full shingle sets of each pair of texts meet the Jaccard threshold."""
    pairs = zip(
        shingle_sets(left, shingle_words),
        shingle_sets(right, shingle_words),
        strict=True,
    )
    is_similar = [
        meets_jaccard_threshold(
            len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), min_percent
        )
        for a, b in pairs
    ]
    return pa.array(is_similar, pa.bool_())


def cluster_similar_sets(
    sets: list[np.ndarray], probe_mask: np.ndarray, min_percent: int
) -> np.ndarray:
    """Compare the sets selected by ``probe_mask`` against all sets and return the lowest index in each set's component.

    Intersection sizes are computed by blockwise multiplication of the set-by-shingle incidence matrix.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    # Prune unshared shingles, and sets with too few shared shingles to match. Each filter lets the other prune more.
    for _ in range(2):
        _, shingles, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingles] > 1
        is_candidate = (
            100 * np.bincount(set_ids[is_shared], minlength=len(sets))
            >= min_percent * sizes
        )
        keep_mask = is_shared & is_candidate[set_ids]
        set_ids, shingles = set_ids[keep_mask], shingles[keep_mask]

    candidates, set_ids = np.unique(set_ids, return_inverse=True)
    shingles = np.unique(shingles, return_inverse=True)[1]
    order = np.argsort(shingles)
    blocks = np.split(
        order,
        np.searchsorted(
            shingles[order],
            np.arange(_BLOCK_SIZE, shingles.max(initial=0) + 1, _BLOCK_SIZE),
        ),
    )
    adjacency = np.zeros((len(candidates), len(candidates)), bool)
    probe_indices = np.flatnonzero(probe_mask[candidates])
    for rows in np.split(
        probe_indices, range(_BLOCK_SIZE, len(probe_indices), _BLOCK_SIZE)
    ):
        intersection_sizes = np.zeros((len(rows), len(candidates)))
        for block in blocks:
            incidence = np.zeros((len(candidates), _BLOCK_SIZE), np.float32)
            incidence[set_ids[block], shingles[block] % _BLOCK_SIZE] = 1
            intersection_sizes += incidence[rows] @ incidence.T
        adjacency[rows] = meets_jaccard_threshold(
            intersection_sizes,
            sizes[candidates[rows], None] + sizes[candidates],
            min_percent,
        )

    roots = np.arange(len(sets))
    roots[candidates] = candidates[_min_reachable_indices(adjacency | adjacency.T)]
    return roots


def _min_reachable_indices(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
