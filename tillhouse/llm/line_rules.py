"""Rule-based text cleaning: remove non-prose lines, then evaluate each document by how much was removed.

All logic uses row-level Spark expressions, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

# Web page boilerplate: consent banners, legal footers, and prompts to log in, share or subscribe.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "log in to",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "sign up for",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class CleaningRules:
    """Line-level thresholds, followed by document-level thresholds."""

    max_separators_per_word: float = 0.2
    max_symbols_per_word: float = 0.5
    max_capital_share: float = 0.6
    min_shouted_words: int = 4
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 20

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_share: float = 0.4


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add the cleaned text, quality metrics and filter result to each row.

    Columns describing the original text: ``n_words``; ``word_chars``, the number of characters in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``, the words covered by
    repeated trigrams; and ``base_failed``, whether the text is too short or too repetitive.

    Columns describing the cleaning: ``clean_text``, with blank lines preserved; ``n_removed_lines``; ``broken_rules``,
    sorted; ``lost_share``, the fraction of characters removed; and ``kept``, which is true unless ``base_failed`` or
    too much was removed. A value equal to its threshold passes. Null or empty text has zero counts and is too short.
    """
    text = text_or_empty()
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(line.alias("line"), first_failed_rule(line, rules)),
    )
    result = let(
        _compute_text_metrics(text),
        lambda metrics: let(
            lines,
            lambda checked_lines: _evaluate_document(metrics, checked_lines, rules),
        ),
    )
    return with_struct_fields(docs, result)


def first_failed_rule(line: Column, rules: CleaningRules = CleaningRules()) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes them all."""

    def apply_rules(n_words: Column) -> Column:
        phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
        has_boilerplate = let(
            F.lower(line),
            lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        exceeds_uppercase_limit = _count_matched_chars(
            line, r"\p{Lu}+"
        ) > rules.max_capital_share * (F.length(line) - n_words + 1)
        return (
            F.when(n_words == 0, None)
            .when(
                _count_matches(line, _MENU_SEPARATOR_PATTERN)
                > rules.max_separators_per_word * n_words,
                "navigation",
            )
            .when(
                (n_words <= rules.max_boilerplate_words) & has_boilerplate,
                "boilerplate",
            )
            .when(
                _count_matches(line, _SYMBOL_PATTERN)
                > rules.max_symbols_per_word * n_words,
                "symbols",
            )
            .when(
                (n_words >= rules.min_shouted_words) & exceeds_uppercase_limit,
                "capitals",
            )
            .when(~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        )

    return let(_count_matches(line, WORD_PATTERN), apply_rules).alias("rule")


def _evaluate_document(metrics: Column, lines: Column, rules: CleaningRules) -> Column:
    removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    retained_lines = F.filter(lines, lambda line: line["rule"].isNull())
    removed_fraction = _total_length(removed_lines["line"]) / F.greatest(
        _total_length(lines["line"]), F.lit(1)
    )
    is_repetitive = (
        100 * metrics["n_repeat_words"]
        > rules.max_repeated_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *(metrics[name].alias(name) for name in metric_names),
        base_failed.alias("base_failed"),
        (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        F.size(removed_lines).cast("bigint").alias("n_removed_lines"),
        F.sort_array(F.array_distinct(removed_lines["rule"])).alias("broken_rules"),
        removed_fraction.alias("lost_share"),
        F.array_join(retained_lines["line"], "\n").alias("clean_text"),
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_words(text), build_metrics)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort faster, so each n-gram is first packed as a hash (high bits)
    and a position (low bits). Only n-grams that share a hash are then sorted by their text.
    """

    def get_ngram(idx: Column) -> list[Column]:
        return [words[idx + offset] for offset in range(_REPEAT_WINDOW)]

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    )
    packed_hashes = F.transform(
        first_words, lambda _, idx: F.shiftleft(F.xxhash64(*get_ngram(idx)), 32) + idx
    )
    candidate_starts = F.transform(
        _filter_duplicate_entries(packed_hashes, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda idx: F.struct(
            F.concat_ws(" ", *get_ngram(idx)).alias("window"), idx.alias("at")
        ),
    )
    duplicate_starts = _filter_duplicate_entries(
        candidate_ngrams, lambda entry: entry["window"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    duplicate_starts,
                    lambda idx: F.sequence(idx, idx + _REPEAT_WINDOW - 1),
                )
            )
        )
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, idx - 1))) | (
                key(entry) == key(F.get(sorted_entries, idx + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), find_adjacent_duplicates)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.size(extract_words(text, pattern))


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return _total_length(extract_words(text, pattern))


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))
