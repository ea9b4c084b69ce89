import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_docs_df,
    brute_force_components,
    prose,
    words,
)
from tests.support import rows
from tillhouse.llm.spot_signatures import (
    SpotSignatureConfig,
    is_match,
    jaccard_similarity,
    matching_groups,
    signature_set,
    with_fingerprints,
)


@pytest.mark.parametrize(
    "distance, chains",
    [(1, ["the cat sat", "a mat door", "the door"]), (2, ["the sat door", "a door"])],
)
def test_chains_follow_antecedents_and_skip_stopwords(spark, distance, chains):
    actual = signature_set(
        F.lit("The cat sat on a mat, by the DOOR. It was"),
        SpotSignatureConfig(distance=distance),
    )
    expected = [
        F.hash(F.lit(["the", "cat"])),
        *(F.hash(*map(F.lit, chain.split())) for chain in chains),
    ]
    assert spark.range(1).select(actual == F.sort_array(F.array(*expected))).first()[0]


def test_similarity_is_robust_to_navigation_boilerplate(spark):
    rng = random.Random(11)
    article = prose(rng, 300)
    unrelated_article = prose(rng, 300)
    page = f"{'Home | Sports | Weather | Shop | Login ' * 20}\n{article}"
    a, b, c = (
        signature_set(F.lit(text)) for text in (article, page, unrelated_article)
    )
    page_score, unrelated_score, *matches = (
        spark.range(1)
        .select(
            jaccard_similarity(a, b),
            jaccard_similarity(a, c),
            is_match(a, b),
            is_match(a, c),
        )
        .first()
    )
    assert page_score > 0.9 and unrelated_score < 0.05 and matches == [True, False]


def test_fingerprints_are_nonempty_and_deterministic(spark):
    results = collect_by_doc_id(
        with_fingerprints(make_docs_df(spark, EDGE_CASE_TEXTS * 2))
    )
    assert all(
        results[n].fingerprint == results[n + len(EDGE_CASE_TEXTS)].fingerprint != ""
        for n in range(len(EDGE_CASE_TEXTS))
    )
    assert results[0].fingerprint == results[1].fingerprint != results[3].fingerprint


@pytest.mark.parametrize("threshold", [0.44, 0.8, 1.0])
def test_partitioning_and_pruning_preserve_all_matches(spark, many_tasks, threshold):
    rng = random.Random(12)
    bases = [words(prose(rng, 200)) for _ in range(4)]
    texts = [
        replace_random_words(
            rng, " ".join(base[: rng.randint(30, 200)]), rng.randint(0, 30)
        )
        for base in bases * 20
    ]
    docs = make_docs_df(spark, texts + texts[:3] + EDGE_CASE_TEXTS)
    sets = {
        doc_id: set(row.signatures)
        for doc_id, row in collect_by_doc_id(with_fingerprints(docs)).items()
    }
    component_ids = brute_force_components(
        len(sets),
        lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold,
    )
    expected = [
        (doc_id, len(sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(component_ids)
    ]
    assert sorted(rows(matching_groups(docs, threshold, block_documents=3))) == expected
