"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and auxiliary verbs are common in prose and rare in menus and advertisements. A spot signature is one of these
antecedents plus the chain of content words that follows it, so a document's signature set captures its main content
and ignores boilerplate. Implemented entirely with Spark expressions and joins.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import buckets
from tillhouse.llm.columns import (
    select_id_and_text,
    let,
    normalised_words,
    text_or_empty,
    with_struct_fields,
    word_ngrams,
)
from tillhouse.operators.skew import aggregate_for_skew_join
from tillhouse.session import materialise

# Minimum Jaccard similarity for two documents to match. This value performed best in the paper.
DEFAULT_THRESHOLD = 0.44

# Articles and forms of "to be", "to have" and "to do" in English, German, French and Spanish.
ANTECEDENTS = """
    a an the am is are was were be been has have had do does did
    der die das den dem des ein eine einen ist sind war hat haben wird
    le la les un une du est sont était ont
    el los las una del al es son fue han
""".split()

# Other function words in the same languages. Chains skip both these and the antecedents.
STOP_WORDS = """
    and as at by for from in it not of on or that this to with
    als auf für im mit nicht sich und von zu
    au avec dans de en et par pas pour que qui sur
    con lo no para por se su y
""".split()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: take ``chain_length`` content words after each antecedent, with a stride of ``distance``."""

    antecedents: tuple[str, ...] = tuple(ANTECEDENTS)
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 2
    distance: int = 1


def signature_set(
    text: Column, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct 32-bit hashes of a text's spot signatures.

    Chains are truncated at the end of the text. The leading words also form a chain, so short texts can still match.
    A text with no spot signatures falls back to all its word n-grams. A text with no words gets a single signature,
    the hash of the text itself. Null is treated as an empty string.
    """

    def build_signatures(words: Column) -> Column:
        leading_hash = F.when(
            F.size(words) > 0, F.hash(F.slice(words, 1, config.chain_length))
        ).otherwise(F.hash(full_text))
        ngram_hashes = F.transform(
            word_ngrams(words, config.chain_length + 1), lambda ngram: F.hash(ngram)
        )
        chain_hashes = let(
            _spot_hashes(words, config),
            lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(ngram_hashes),
        )
        return F.concat(F.array(leading_hash), chain_hashes)

    full_text = F.coalesce(text, F.lit(""))
    return F.sort_array(
        F.array_distinct(let(normalised_words(full_text), build_signatures))
    )


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of space-separated hexadecimal hashes."""
    return F.array_join(
        F.transform(
            signatures, lambda signature: F.hex(signature.bitwiseAND(0xFFFFFFFF))
        ),
        " ",
    )


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    return let(
        F.size(F.array_intersect(a, b)),
        lambda overlap: overlap / (F.size(a) + F.size(b) - overlap),
    )


def is_match(a: Column, b: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Check whether :func:`jaccard_similarity` is at least ``threshold``, pruning pairs by set size first."""
    within_one_partition = (
        F.abs(length_partition(a, threshold) - length_partition(b, threshold)) <= 1
    )
    max_similarity = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    return F.when(
        within_one_partition & (max_similarity >= threshold),
        jaccard_similarity(a, b) >= threshold,
    ).otherwise(False)


def length_partition(signatures: Column, threshold: float) -> Column:
    """Return a size-based partition number that differs by at most 1 between sets that match at ``threshold``."""
    return F.floor(F.ln(F.size(signatures)) / (1e-9 - math.log(threshold)))


def with_fingerprints(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns. Both are always populated and are equal for equal texts."""

    def to_struct(signatures: Column) -> Column:
        return F.struct(
            signatures.alias("signatures"), fingerprint(signatures).alias("fingerprint")
        )

    return with_struct_fields(
        docs, let(signature_set(text_or_empty(), config), to_struct)
    )


def matching_groups(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    block_documents: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, linking every pair with a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_signatures``, ``component_id`` and ``kept`` for each row. ``component_id`` is the lowest id
    in the connected component, and only that document is marked ``kept``. There are no false negatives.
    Null and empty texts match each other. Rows with a null id match nothing, and rows sharing an id form one node.
    ``block_documents`` controls how large buckets are split and does not affect the result.
    """
    fingerprinted = with_fingerprints(select_id_and_text(docs), config)
    fingerprinted = materialise(
        fingerprinted.selectExpr(
            "doc_id", "signatures AS content", "unhex(md5(fingerprint)) AS digest"
        )
    )
    duplicate_groups = buckets.with_representatives(fingerprinted)
    signature_sets = materialise(
        duplicate_groups.filter("doc_id = representative")
        .select("doc_id", "digest", "content")
        .distinct()
    )

    is_similar = partial(is_match, threshold=threshold)
    collisions = buckets.colliding_buckets(
        _build_prefix_index(signature_sets, threshold)
    )
    edges = buckets.pivot_links(collisions, signature_sets, is_similar)
    tiled = buckets.in_tiles(
        materialise(buckets.unresolved_members(collisions, edges)),
        F.lit(1 / block_documents),
    )
    minority_pivots = tiled.filter("NOT in_majority").selectExpr(
        "tile", "doc_id AS pivot", "leader AS pivot_leader"
    )
    candidate_pairs = minority_pivots.join(tiled, "tile").filter(
        "leader != pivot_leader AND (in_majority OR pivot < doc_id)"
    )
    edges = edges.union(
        buckets.pivot_links(candidate_pairs, signature_sets, is_similar)
    )
    return buckets.with_components(
        duplicate_groups.selectExpr(
            "doc_id", "size(content) AS n_signatures", "representative"
        ),
        edges,
    )


def _spot_hashes(words: Column, config: SpotSignatureConfig) -> Column:
    function_words = [*config.antecedents, *config.stop_words]
    content_words = F.filter(words, lambda word: ~word.isin(function_words))
    function_word_positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(function_words), pos))
    )

    def hash_chains(content_words: Column) -> Column:
        def hash_chain(pos: Column, n_prior_function_words: Column) -> Column:
            prev_content_index = pos - n_prior_function_words - 1
            chain_words = [
                F.get(content_words, prev_content_index + config.distance * k)
                for k in range(1, config.chain_length + 1)
            ]
            return F.when(
                words[pos].isin(*config.antecedents) & chain_words[0].isNotNull(),
                F.hash(words[pos], *chain_words),
            )

        return F.array_compact(F.transform(function_word_positions, hash_chain))

    return let(content_words, hash_chains)


def _build_prefix_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build a ``bucket, doc_id`` index in which any two matching sets share a bucket.

    Uses prefix filtering: with signatures sorted by ascending frequency, matching sets overlap within the first
    ``1 - threshold`` fraction of each. Only that prefix is indexed, under the set's length partition and the next.
    """
    postings = signature_sets.select(
        "doc_id", "digest", F.explode("content").alias("signature")
    )
    frequencies = aggregate_for_skew_join(
        postings, ["signature"], F.count("*").alias("frequency")
    )
    sorted_signatures = F.sort_array(
        F.collect_list(F.struct("frequency", "signature"))
    ).alias("ordered")
    sorted_sets = (
        postings.join(frequencies, "signature")
        .groupBy("doc_id", "digest")
        .agg(sorted_signatures)
    )
    prefix_length = (
        F.size("ordered") - F.ceil(threshold * F.size("ordered") - 1e-9).cast("int") + 1
    )
    partition = length_partition(F.col("ordered"), threshold).alias("partition")
    return (
        sorted_sets.select(
            "doc_id", partition, F.inline(F.slice("ordered", 1, prefix_length))
        )
        .filter("frequency > 1")
        .selectExpr(
            "doc_id",
            "stack(2, xxhash64(signature, partition), xxhash64(signature, partition + 1)) AS bucket",
        )
    )
