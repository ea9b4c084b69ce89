"""Tests for licence detection. All documents and copyright holders are synthetic."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import collect_by_doc_id, make_docs_df, prose
from tests.support import rows
from tillhouse.llm.licence_templates import TEMPLATES, LicenceTemplate
from tillhouse.llm.licences import scan_licences

BODY = prose(random.Random(9), 300)
MIT = max(
    (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
)


def test_each_template_matches_its_licence(spark):
    result_df = scan_licences(
        make_docs_df(spark, [template.text for template in TEMPLATES])
    ).orderBy("doc_id")
    assert rows(result_df, "licence", "terms", "dice") == [
        (licence, terms, 1) for licence, terms, _ in TEMPLATES
    ]


def test_detects_licences_embedded_in_longer_texts(spark):
    mit_comment = "\n".join(
        f" * {line}" for line in MIT.replace("AUTHORS", "MAKERS").splitlines()
    )
    cases = {
        f"{BODY}\nRELEASED under the MIT licence!\n{BODY}": ["MIT"],
        f"/* Copyright 2020 Ada Example\n *{mit_comment}\n */\n{BODY}": ["MIT"],
        f"{BODY} Copyright Example Ltd. All rights reserved. More text follows.": [
            "All-Rights-Reserved"
        ],
        "All rights reserved.\nThis work is licensed under CC BY-NC-SA 4.0": [
            "CC-BY-NC-SA-4.0",
            "All-Rights-Reserved",
        ],
        "She studied at MIT and later lost her driving license, although all her rights were reserved.": [],
        BODY: [],
        "": [],
        None: [],
    }
    assert (
        dict(rows(scan_licences(make_docs_df(spark, list(cases))), "text", "licences"))
        == cases
    )


def test_detects_full_licence_text_regardless_of_line_wrapping(spark):
    cases = {
        line_break.join(
            [BODY, *textwrap.wrap(text, width, break_long_words=False), BODY]
        ): ([licence], 1)
        for licence, _, text in TEMPLATES
        if "\n" in text
        for width in (1, 30, 78, 120)
        for line_break in ("\n", "\n\n", "\n * ")
    }
    result_df = scan_licences(make_docs_df(spark, list(cases))).orderBy("doc_id")
    assert rows(result_df, "licences", "dice") == list(cases.values())


def test_detects_licences_despite_adjacent_and_repeated_lines(spark):
    lines = textwrap.wrap(MIT, 78)
    cases = {
        "\n".join([BODY, "Ada: all rights reserved.", *lines, BODY]): [
            "MIT",
            "All-Rights-Reserved",
        ],
        "\n".join([BODY, *lines, "Released under the ISC License.", BODY]): [
            "MIT",
            "ISC",
        ],
        "\n".join([BODY, *lines[:7], *["page break"] * 1000, *lines[7:], BODY]): [
            "MIT"
        ],
        "Released under the ISC License.\n" * 300: ["ISC"],
    }
    assert rows(
        scan_licences(make_docs_df(spark, list(cases))).orderBy("doc_id"), "licences"
    ) == list(zip(cases.values()))


@pytest.mark.parametrize("min_dice", [0.4, 0.8])
def test_best_line_span_matches_brute_force(spark, min_dice):
    rng = random.Random(11)
    vocabulary = ["a" * length for length in range(1, 15)]
    tokenised_templates = [
        rng.choices(vocabulary, k=rng.randint(6, 25)) for _ in range(12)
    ]

    def make_filler() -> list[str]:
        return rng.choices(vocabulary[: rng.choice([2, 14])], k=rng.randint(0, 40))

    def compute_max_dice(text: str) -> float:
        lines = text.split("\n")
        span_bigrams = [
            set(pairwise(" ".join(lines[a:b]).split()))
            for a, b in combinations(range(len(lines) + 1), 2)
        ]
        template_bigrams = [set(pairwise(tokens)) for tokens in tokenised_templates]
        return max(
            2 * len(span & template) / (len(span) + len(template))
            for span in span_bigrams
            for template in template_bigrams
        )

    tokenised_docs = [
        make_filler() + [word for word in tokens if rng.random() < 0.9] + make_filler()
        for tokens in tokenised_templates * 10
    ]
    texts = [
        "".join(word + rng.choice("  \n") for word in words) for words in tokenised_docs
    ]
    templates = [
        LicenceTemplate(f"L{i}", "any", " ".join(tokens))
        for i, tokens in enumerate(tokenised_templates)
    ]
    results = collect_by_doc_id(
        scan_licences(make_docs_df(spark, texts), templates, min_dice)
    )
    expected = [
        score if score >= min_dice else 0 for score in map(compute_max_dice, texts)
    ]
    assert [results[n].dice for n in range(len(texts))] == expected


@pytest.mark.parametrize("min_dice", [0.4, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(10)
    vocabulary = ["a" * length for length in range(1, 15)]
    tokenised_templates = [
        rng.choices(vocabulary, k=rng.randint(2, 25)) for _ in range(12)
    ]
    texts = [
        [word for word in tokens if rng.random() < 0.9]
        + rng.choices(vocabulary, k=rng.randint(0, 6))
        for tokens in tokenised_templates * 10
    ]

    def compute_dice(a: list[str], b: list[str]) -> float:
        bigrams_a = set(pairwise(a))
        bigrams_b = set(pairwise(b))
        return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))

    templates = [
        LicenceTemplate(f"L{i}", "any", " ".join(tokens))
        for i, tokens in enumerate(tokenised_templates)
    ]
    results = collect_by_doc_id(
        scan_licences(
            make_docs_df(spark, [" ".join(text) for text in texts]), templates, min_dice
        )
    )
    best_scores = [
        max(compute_dice(text, tokens) for tokens in tokenised_templates)
        for text in texts
    ]
    assert [results[n].dice for n in range(len(texts))] == [
        score if score >= min_dice else 0 for score in best_scores
    ]


def test_breaks_ties_by_licence_name(spark):
    templates = [
        LicenceTemplate("B", "any", "free to use"),
        LicenceTemplate("A", "any", "Free to use."),
    ]
    assert rows(
        scan_licences(make_docs_df(spark, ["free to use"]), templates), "licences"
    ) == [(["A"],)]
