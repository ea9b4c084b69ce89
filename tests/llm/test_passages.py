"""Test both passage deduplication methods against a brute-force sliding-window reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_docs_df,
    prose,
    words,
)
from tests.support import row_multiset, rows
from tillhouse.llm import excerpts
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.fm_index import FMIndex
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_later_repeats

SEQUENCES = st.lists(
    st.lists(st.integers(0, 2) | st.integers(0, 40), max_size=20),
    min_size=1,
    max_size=5,
)


def overlapping_texts(window: int) -> list[str | None]:
    """Generate duplicates, edited copies, passages near the length threshold, and small-vocabulary texts that repeat by chance."""
    rng = random.Random(window)
    base = prose(rng, 400)
    passage = words(prose(rng, 2 * window))
    shared_passage_texts = [
        f"{prose(rng, rng.randint(0, 30))}\n{' '.join(passage[start : start + length])}  {prose(rng, 9)}"
        for start in (0, 1, window // 2)
        for length in (window - 1, window, window + 1, 2 * window)
    ]
    low_entropy_texts = [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(6)]
    return [
        *shared_passage_texts,
        base,
        replace_random_words(rng, base, 4),
        base,
        base.upper(),
        f"{base} {base}",
        *low_entropy_texts,
        *EDGE_CASE_TEXTS,
    ]


def expected_covered_positions(
    texts: list, window: int, keep_first: bool
) -> dict[int, set[int]]:
    occurrences_by_window = defaultdict(list)
    for doc_id, tokens in enumerate(map(words, texts)):
        for start in range(len(tokens) - window + 1):
            occurrences_by_window[tuple(tokens[start : start + window])].append(
                (doc_id, start)
            )
    covered_positions = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else []:
            covered_positions[doc_id].update(range(start, start + window))
    return covered_positions


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics(indexed, queries, min_occurrences):
    copies = [1 + i % 2 for i in range(len(indexed))]

    def count_occurrences(pattern: list[int]) -> int:
        return sum(
            n * (seq[pos : pos + len(pattern)] == pattern)
            for seq, n in zip(indexed, copies)
            for pos in range(len(seq))
        )

    def flatten(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.array(sum(sequences, []), np.int32), lengths_to_offsets(
            [len(seq) for seq in sequences]
        )

    queries = queries + indexed
    expected = [
        sum(
            count_occurrences(query[start:stop]) >= min_occurrences
            for stop in range(start + 1, len(query) + 1)
        )
        for query in queries
        for start in range(len(query))
    ]
    index = FMIndex(*flatten(indexed), np.array(copies))
    assert (
        index.matching_statistics(*flatten(queries), min_occurrences).tolist()
        == expected
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_later_repeats])
@pytest.mark.parametrize(
    "window, max_anchor_excerpts", [(2, 1000), (12, 1000), (35, 2), (50, 1000)]
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, many_tasks, monkeypatch, remove, window, max_anchor_excerpts
):
    monkeypatch.setattr(excerpts, "SHARD_EXCERPTS", 20)
    texts = overlapping_texts(window)
    results = collect_by_doc_id(
        remove(make_docs_df(spark, texts), window, max_anchor_excerpts)
    )
    repeated = expected_covered_positions(texts, window, False)
    removed = expected_covered_positions(texts, window, remove is remove_later_repeats)
    assert len(results) == len(texts)
    for doc_id, text in enumerate(texts):
        row, removed_positions = results[doc_id], removed[doc_id]
        assert {
            pos for start, end in row.removed_spans for pos in range(start, end)
        } == removed_positions
        assert (row.n_words, row.n_repeated, row.n_removed) == (
            len(words(text)),
            len(repeated[doc_id]),
            len(removed_positions),
        )
        assert words(row.kept_text) == [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]
        assert removed_positions or row.kept_text == text


def test_preserves_formatting_around_removed_spans(spark):
    texts = ["Title\n\na b  c\nEnd.\n", " a b c", "x\ta b c \n"]
    result_df = remove_repeated_windows(make_docs_df(spark, texts), window=3).orderBy(
        "doc_id"
    )
    assert rows(result_df, "kept_text") == [("Title\n\nEnd.\n",), (" ",), ("x\t",)]


def test_long_repetitive_text_keeps_first_occurrence(spark):
    result_df = remove_later_repeats(make_docs_df(spark, ["tick tock " * 500_000]))
    assert rows(result_df, "kept_text", "n_words") == [("tick tock ", 1_000_000)]


def test_handles_null_and_duplicate_ids(spark):
    docs = make_docs_df(
        spark,
        ["a b c", "a b c", "a b c", "d e f", "d e f x", "g h i"],
        [4, 4, None, None, 9, 4],
    )
    assert row_multiset(remove_repeated_windows(docs, 3), "doc_id", "kept_text") == {
        (4, ""): 2,
        (None, ""): 2,
        (9, "x"): 1,
        (4, "g h i"): 1,
    }
    assert row_multiset(
        remove_later_repeats(docs, 3), "doc_id", "kept_text", "n_repeated"
    ) == {
        (4, "a b c", 3): 2,
        (None, "", 3): 2,
        (9, "d e f x", 3): 1,
        (4, "g h i", 0): 1,
    }


def test_shuffles_texts_only_once(spark, many_tasks, capsys):
    result_df = remove_repeated_windows(make_docs_df(spark, overlapping_texts(35)))
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("AS others") == 1
