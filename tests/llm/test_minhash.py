import random
from collections.abc import Sequence

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    replace_random_words,
    make_docs_df,
    brute_force_components,
    prose,
    words,
)
from tests.support import row_multiset, rows
from tillhouse.llm import buckets
from tillhouse.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillhouse.llm.shingles import cluster_similar_sets


def near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold, a chain of successive edits, exact duplicates and unrelated texts."""
    rng = random.Random(1)
    base, chain = prose(rng, 120), [prose(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(80)]
    texts += [
        *chain,
        *texts[:5],
        texts[0].upper(),
        *(prose(rng, 60) for _ in range(10)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return rng.sample(texts, len(texts))


def templated_pages(
    count: int, suffix_lengths: Sequence[int] = range(10, 61)
) -> list[str]:
    """Generate pages with a shared 150-word template and random suffixes. Every tenth has a near-duplicate one word longer."""
    rng = random.Random(2)
    template = prose(rng, 150)
    pages = [
        f"{template} {prose(rng, rng.choice(suffix_lengths))}" for _ in range(count)
    ]
    pages += [f"{page} more" for page in pages[::10]]
    return rng.sample(pages, len(pages))


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, bool(tokens)))
    }


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the output row count of each call to `buckets.in_tiles`."""
    counts, in_tiles = [], buckets.in_tiles

    def in_tiles_spy(*args):
        tiled_df = in_tiles(*args)
        counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(buckets, "in_tiles", in_tiles_spy)
    return counts


@pytest.mark.parametrize(
    "texts, similarity",
    [
        (near_duplicate_texts(), SimilarityConfig()),
        (near_duplicate_texts(), SimilarityConfig(3, 85)),
        (near_duplicate_texts(), SimilarityConfig(3, 85, block_documents=7)),
        (near_duplicate_texts(), SimilarityConfig(3, 85, block_documents=1)),
        (templated_pages(200), SimilarityConfig(block_documents=2)),
    ],
)
def test_groups_match_brute_force(spark, many_tasks, texts, similarity):
    sets = [shingles(text, similarity.shingle_words) for text in texts]

    def is_similar(a: int, b: int) -> bool:
        return bool(sets[a]) and 100 * len(
            sets[a] & sets[b]
        ) >= similarity.min_percent * len(sets[a] | sets[b])

    component_ids = brute_force_components(len(texts), is_similar)
    expected = [
        (doc_id, len(sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(component_ids)
    ]
    assert (
        sorted(rows(near_duplicate_groups(make_docs_df(spark, texts), similarity)))
        == expected
    )


def test_prunes_templated_pages_far_from_threshold(spark, tile_rows):
    # The shortest pages match pages with a suffix of up to 26 words.
    pages = templated_pages(1000, [*range(10, 27), *range(33, 61)])
    near_duplicate_groups(
        make_docs_df(spark, pages), SimilarityConfig(block_documents=1)
    )
    assert tile_rows[0] < len(pages)


def test_skewed_bucket_preserves_matches_at_threshold_and_for_duplicate_ids(spark):
    def make_page(name: str, suffix_length: int) -> str:
        return " ".join(
            [*map(str, range(80)), *(f"{name}.{i}" for i in range(suffix_length))]
        )

    texts = [
        *(make_page(f"p{n}", 15) for n in range(40)),
        make_page("a", 10),
        make_page("b", 10),
        make_page("c", 11),
        make_page("d", 15),
    ]
    docs = make_docs_df(spark, texts, [*range(43), 41])
    groups_df = near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=1, block_documents=1)
    )
    assert (
        rows(groups_df.filter("NOT kept"), "doc_id", "component_id") == [(41, 40)] * 2
    )


def test_deduplicates_rows_before_tiling(spark, tile_rows):
    pages = templated_pages(20)
    for repeats in (0, 300):
        near_duplicate_groups(
            make_docs_df(
                spark,
                pages + [pages[7]] * repeats,
                [*range(len(pages)), *[7] * repeats],
            )
        )
    assert tile_rows[0] == tile_rows[1] > 0


def test_similarity_threshold_is_inclusive(spark):
    numbers = [str(number) for number in range(100)]
    texts = [
        " ".join(numbers[:20]),
        " ".join(numbers[:17]),
        " ".join(numbers[50:70]),
        " ".join(numbers[50:66]),
    ]
    groups_df = near_duplicate_groups(
        make_docs_df(spark, texts), SimilarityConfig(shingle_words=1, min_percent=85)
    )
    assert sorted(rows(groups_df, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**63, 3000).astype(np.uint64)
    minhash = CirculantMinHash(2000)
    agreement = np.mean(
        minhash.signature(elements[:2000]) == minhash.signature(elements[500:])
    )
    assert agreement == pytest.approx(0.5, abs=0.04)


def test_clustering_only_links_pairs_containing_a_probe():
    sets = [
        np.arange(start, start + 3000, dtype=np.uint64)
        for start in (0, 200, 400, 9000, 9001)
    ]
    assert cluster_similar_sets(
        sets, np.array([False, True, False, False, False]), 80
    ).tolist() == [0, 0, 0, 3, 4]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = ["a b", "A  b", "c", "c", "c", None, None, "a b", "d"]
    docs = make_docs_df(spark, texts, [7, 3, 5, 5, 6, 1, 2, None, 5])
    assert row_multiset(drop_near_duplicates(docs)) == dict.fromkeys(
        [(3, "A  b"), (5, "c"), (5, "d"), (1, None), (2, None), (None, "a b")], 1
    )
