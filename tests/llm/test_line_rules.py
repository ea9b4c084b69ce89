"""Tests for line-level cleaning rules. All sample lines are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    prose,
    spam,
    words,
)
from tests.support import rows
from tillhouse.llm.line_rules import CleaningRules, first_failed_rule, clean_lines

LINE_CASES = {
    "A plain sentence.": None,
    "He said: “Stop!” and left": None,
    "NASA and the EU agree.": None,
    "これは文です。": None,
    "  ": None,
    "Home | News | About us | Contact": "navigation",
    "Shop > Shoes > Boots.": "navigation",
    "We use COOKIES to improve this site.": "boilerplate",
    f"{'The court read it closely and ' * 4}found the privacy policy void.": None,
    "buy$$$ now### cheap.": "symbols",
    "THIS IS FAR TOO LOUD!": "capitals",
    "a heading without an end": "punctuation",
    "see example.org": "punctuation",
}


def test_reports_first_failed_rule(spark):
    result_df = make_docs_df(spark, list(LINE_CASES)).select(
        "text", first_failed_rule(F.col("text"))
    )
    assert dict(rows(result_df)) == LINE_CASES


def test_metrics_match_python_reference(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "c\n", "\n", "#", " \n"], k=60))
            for _ in range(40)
        ),
    ]
    for doc_id, row in collect_by_doc_id(
        clean_lines(make_docs_df(spark, texts))
    ).items():
        text, tokens = texts[doc_id] or "", words(texts[doc_id])
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        trigram_counts, lines = Counter(trigrams), [
            line for line in text.split("\n") if words(line)
        ]
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(tokens),
            sum(map(len, tokens)),
            len(repeated_positions),
        )
        assert (row.n_symbols, row.n_dup_lines) == (
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        assert row.base_failed == (
            len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
        )


def test_keeps_cleaned_prose_and_rejects_spam(spark):
    rng = random.Random(8)
    body = prose(rng, 200)
    texts = [
        body,
        f"Home | News | About\n{body}\n\nAll rights reserved.",
        prose(rng, 49),
        None,
    ]
    cleaned = collect_by_doc_id(
        clean_lines(make_docs_df(spark, texts + [spam(rng, 200) for _ in range(12)]))
    )
    assert [doc_id for doc_id in sorted(cleaned) if cleaned[doc_id].kept] == [0, 1]
    assert (cleaned[0].clean_text, cleaned[0].lost_share, cleaned[0].broken_rules) == (
        body,
        0,
        [],
    )
    assert (cleaned[1].clean_text, cleaned[1].broken_rules) == (
        f"{body}\n",
        ["boilerplate", "navigation"],
    )
    assert (
        cleaned[3].clean_text,
        cleaned[3].n_removed_lines,
        cleaned[3].lost_share,
    ) == ("", 0, 0)


@pytest.mark.parametrize("limit, kept", [(0.25, True), (0.24, False)])
def test_max_lost_share_is_inclusive(spark, limit, kept):
    cleaned_df = clean_lines(
        make_docs_df(spark, ["Good one.\nbad"]),
        CleaningRules(min_words=3, max_lost_share=limit),
    )
    assert rows(cleaned_df, "lost_share", "kept") == [(0.25, kept)]
