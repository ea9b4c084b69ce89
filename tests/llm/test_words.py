import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, words
from tillhouse.llm.batches import sum_over_partitions, text_slices
from tillhouse.llm.words import Words

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text() | st.text("aA \n\x00é", max_size=80),
    max_size=6,
)


@given(TEXTS, st.booleans())
def test_tokenisation_matches_regex_reference(texts, fold_case):
    expected = [words(ascii_lower(text) if fold_case else text) for text in texts]
    actual = Words(pa.array(["skipped row", *texts], pa.string())[1:], fold_case)
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    assert actual.strings().to_pylist() == [
        word for tokens in expected for word in tokens
    ]


@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    tokenised = Words(pa.array(texts + texts[::-1], pa.string()))
    pairs = set(zip(tokenised.strings().to_pylist(), tokenised.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["aaa", None, "b" * 50, "c", "d"])
    assert text_slices(texts, limit=10) == [slice(0, 3), slice(3, 5)]
    assert text_slices(texts[:0]) == []


def test_vectors_are_summed_over_partitions(spark):
    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 10, minlength=25)
                for batch in batches
            ),
            np.zeros(25),
        )

    assert (
        sum_over_partitions(
            spark.range(0, 100, 1, 7), compute_histogram, 25, block=4
        ).tolist()
        == [10] * 10 + [0] * 15
    )
