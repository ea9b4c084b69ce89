"""Licence detection using the Dice coefficient between the word bigrams of text passages and licence templates.

All logic uses row-level Spark expressions, so the job is a single scan with no shuffle.
"""

import math
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    let,
    text_or_empty,
    with_struct_fields,
    word_ngrams,
    extract_words,
)
from tillhouse.llm.licence_templates import TEMPLATES, LicenceTemplate

# Maps spelling variants to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
    "v": "version",
}

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the detected ``licences``, best match first, and the best match's ``licence``, ``terms`` and ``dice``.

    A passage is any span of consecutive sentences or lines. Matching ignores case, punctuation and the variants in
    ``CANONICAL_SPELLINGS``. A passage matches its most similar template if the coefficient is at least ``min_dice``,
    unless it overlaps a better match whose template is at least as long. Ties are broken in favour of the longer
    template and then by licence name.
    A text with no match, including a null or empty one, gets an empty list, null ``licence`` and ``terms``, and a
    ``dice`` of 0.
    """
    bigram_sets = [
        sorted(set(map(" ".join, pairwise(_normalise_words(template.text)))))
        for template in templates
    ]
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("there must be templates, each of two words or more")
    template_array = F.array(
        *(
            F.struct(
                F.lit(template.licence).alias("licence"),
                F.lit(template.terms).alias("terms"),
                _bigram_array_literal(bigrams),
            )
            for template, bigrams in zip(templates, bigram_sets)
        )
    )
    prefilter_bigrams = sorted(
        {
            bigram
            for bigrams in bigram_sets
            for bigram in _select_prefilter_bigrams(bigrams, min_dice)
        }
    )

    def find_matches(sentences: Column) -> Column:
        def match_at_anchor(anchor: Column, prev_anchor: Column) -> Column:
            passages = _candidate_passages(
                sentences,
                anchor,
                F.coalesce(prev_anchor + 1, F.lit(0)),
                bigram_sets,
                min_dice,
            )
            return F.array_compact(
                F.transform(
                    passages,
                    lambda passage: _best_match(passage, template_array, min_dice),
                )
            )

        # Every match contains a prefilter bigram, so each passage is generated once, at its first anchor sentence.
        return let(
            _anchors(sentences, prefilter_bigrams),
            lambda anchors: F.flatten(
                F.transform(
                    anchors,
                    lambda anchor, idx: match_at_anchor(
                        anchor, F.get(anchors, idx - 1)
                    ),
                )
            ),
        )

    text = text_or_empty()
    matches = _drop_partial_matches(
        F.sort_array(let(_tokenize_sentences(text), find_matches))
    )
    return with_struct_fields(
        docs,
        let(
            F.when(_contains_any_bigram(text, prefilter_bigrams), matches),
            _summarise_matches,
        ),
    )


def _tokenize_sentences(text: Column) -> Column:
    """Split text at sentence and line breaks into arrays of normalised words, dropping empty arrays."""
    sentences = F.transform(
        F.split(text, _SENTENCE_BREAK_PATTERN),
        lambda sentence: F.transform(
            extract_words(F.lower(sentence), _WORD_PATTERN), _normalise_spelling
        ),
    )
    return F.filter(sentences, lambda sentence: F.size(sentence) > 0)


def _bigrams(sentences: Column, idx: Column, neighbour: int = 0) -> Column:
    """Return a sentence's bigrams, plus the one crossing into the previous (``neighbour`` -1) or next (1) sentence."""
    prev_word = (
        [F.try_element_at(F.get(sentences, idx - 1), F.lit(-1))]
        if neighbour < 0
        else []
    )
    next_word = [F.get(sentences, idx + 1)[0]] if neighbour > 0 else []
    return let(
        F.array_compact(
            F.concat(F.array(*prev_word), sentences[idx], F.array(*next_word))
        ),
        lambda words: word_ngrams(words, 2),
    )


def _anchors(sentences: Column, prefilter_bigrams: Sequence[str]) -> Column:
    """Return the indices of the sentences in which a prefilter bigram ends."""

    def has_prefilter_bigram(idx: Column) -> Column:
        return F.exists(
            _bigrams(sentences, idx, -1), lambda bigram: bigram.isin(*prefilter_bigrams)
        )

    return F.filter(F.transform(sentences, lambda _, idx: idx), has_prefilter_bigram)


def _candidate_passages(
    sentences: Column,
    anchor: Column,
    min_start: Column,
    template_bigrams: Sequence[Sequence[str]],
    min_dice: float,
) -> Column:
    """Return candidate spans (``first``, ``last``, ``bigrams``) that contain ``anchor``, from ``min_start`` onwards.

    A match shares at least ``min_dice / (2 - min_dice)`` of its own distinct bigrams with one of the templates.
    This bounds both its size and how much unrelated text it can contain.
    """
    min_overlap_ratio = min_dice / (2 - min_dice) - 1e-9
    max_template_size = max(map(len, template_bigrams))
    vocabulary = sorted(set().union(*template_bigrams))

    def within_size_limit(bigrams: Column) -> Column:
        return F.size(bigrams) * min_overlap_ratio <= max_template_size

    def build_span(end: Column, bigrams: Column) -> Column:
        return F.struct(end.alias("end"), bigrams.alias("bigrams"))

    def with_shared_count(span: Column) -> Column:
        return span.withField(
            "shared",
            F.size(F.filter(span["bigrams"], lambda bigram: bigram.isin(*vocabulary))),
        )

    def expand_from_anchor(limit: Column, step: int) -> Column:
        """Return the spans from the anchor in one direction, skipping those whose end sentence adds no new bigram."""

        def extend_spans(acc: Column, idx: Column) -> Column:
            def prepend_if_new(bigrams: Column) -> Column:
                has_new_bigrams = F.size(bigrams) > F.size(current_bigrams)
                return F.when(
                    has_new_bigrams, F.concat(F.array(build_span(idx, bigrams)), acc)
                ).otherwise(acc)

            current_bigrams = acc[0]["bigrams"]
            extended_spans = let(
                F.array_union(current_bigrams, _bigrams(sentences, idx, -step)),
                prepend_if_new,
            )
            return F.when(
                within_size_limit(current_bigrams) & (idx != anchor), extended_spans
            ).otherwise(acc)

        initial_spans = F.array(
            build_span(anchor, F.array_distinct(_bigrams(sentences, anchor)))
        )
        spans = F.aggregate(
            F.sequence(anchor, limit, F.lit(step)), initial_spans, extend_spans
        )
        return F.transform(
            F.filter(spans, lambda span: within_size_limit(span["bigrams"])),
            with_shared_count,
        )

    def combine_spans(left: Column, right_spans: Column) -> Column:
        def has_min_overlap(right: Column) -> Column:
            min_size = F.greatest(F.size(left["bigrams"]), F.size(right["bigrams"]))
            return left["shared"] + right["shared"] >= min_size * min_overlap_ratio

        def build_passage(right: Column) -> Column:
            bigrams = F.array_union(left["bigrams"], right["bigrams"])
            return F.struct(
                left["end"].alias("first"),
                right["end"].alias("last"),
                bigrams.alias("bigrams"),
            )

        return F.transform(F.filter(right_spans, has_min_overlap), build_passage)

    return let(
        expand_from_anchor(F.size(sentences) - 1, 1),
        lambda right_spans: F.flatten(
            F.transform(
                expand_from_anchor(min_start, -1),
                lambda left: combine_spans(left, right_spans),
            )
        ),
    )


def _best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the passage's best template match as a struct that sorts best first, or null if none reaches ``min_dice``."""
    bigrams = passage["bigrams"]

    def compute_dice(intersection_size: Column, template: Column) -> Column:
        return 2 * intersection_size / (F.size(bigrams) + F.size(template["bigrams"]))

    def passes_size_filter(template: Column) -> Column:
        return (
            compute_dice(
                F.least(F.size(bigrams), F.size(template["bigrams"])), template
            )
            >= min_dice
        )

    def score_template(template: Column) -> Column:
        return F.struct(
            (
                -compute_dice(
                    F.size(F.array_intersect(bigrams, template["bigrams"])), template
                )
            ).alias("minus_dice"),
            (-F.size(template["bigrams"])).alias("minus_size"),
            template["licence"].alias("licence"),
            template["terms"].alias("terms"),
            (passage["last"] - passage["first"]).alias("extent"),
            passage["first"].alias("first"),
            passage["last"].alias("last"),
        )

    matches = F.transform(F.filter(templates, passes_size_filter), score_template)
    return F.array_min(
        F.filter(matches, lambda match: -match["minus_dice"] >= min_dice)
    )


def _drop_partial_matches(matches: Column) -> Column:
    """Drop matches that overlap a better match whose template is at least as long.

    Part of a licence text can resemble another licence, such as a GPL header truncated before its version.
    """

    def append_unless_superseded(acc: Column, match: Column) -> Column:
        def supersedes_match(better: Column) -> Column:
            overlaps = (better["first"] <= match["last"]) & (
                match["first"] <= better["last"]
            )
            return overlaps & (better["minus_size"] <= match["minus_size"])

        return F.when(F.exists(acc, supersedes_match), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    return let(
        matches,
        lambda sorted_matches: F.aggregate(
            sorted_matches, F.slice(sorted_matches, 1, 0), append_unless_superseded
        ),
    )


def _summarise_matches(matches: Column) -> Column:
    best = F.get(matches, 0)
    return F.struct(
        best["licence"].alias("licence"),
        best["terms"].alias("terms"),
        F.coalesce(-best["minus_dice"], F.lit(0.0)).alias("dice"),
        F.coalesce(F.array_distinct(matches["licence"]), F.array()).alias("licences"),
    )


def _select_prefilter_bigrams(bigrams: Sequence[str], min_dice: float) -> list[str]:
    """Select enough of a template's longest bigrams that any matching passage must contain at least one.

    A match shares at least ``min_dice / (2 - min_dice)`` of the template's bigrams, regardless of passage length.
    """
    min_overlap = max(math.ceil(len(bigrams) * min_dice / (2 - min_dice) - 1e-9), 1)
    return sorted(bigrams, key=len)[min_overlap - 1 :]


def _contains_any_bigram(text: Column, bigrams: Sequence[str]) -> Column:
    """Check whether the text contains any of ``bigrams``. Testing the first word skips most concatenations."""
    first_words = {bigram.split()[0] for bigram in bigrams}
    first_words |= {
        variant for variant, word in CANONICAL_SPELLINGS.items() if word in first_words
    }

    def contains_bigram(words: Column) -> Column:
        def starts_bigram(word: Column, idx: Column) -> Column:
            bigram = F.concat_ws(
                " ",
                _normalise_spelling(word),
                _normalise_spelling(F.get(words, idx + 1)),
            )
            return word.isin(*sorted(first_words)) & bigram.isin(*bigrams)

        return F.size(F.filter(words, starts_bigram)) > 0

    return let(extract_words(F.lower(text), _WORD_PATTERN), contains_bigram)


def _normalise_spelling(word: Column) -> Column:
    spellings = F.create_map(
        *(F.lit(spelling) for pair in CANONICAL_SPELLINGS.items() for spelling in pair)
    )
    return F.coalesce(spellings[word], word)


def _normalise_words(text: str) -> list[str]:
    return [
        CANONICAL_SPELLINGS.get(word, word)
        for word in re.findall(r"[^\W_]+", text.lower())
    ]


def _bigram_array_literal(bigrams: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(bigrams)), ",").alias("bigrams")
