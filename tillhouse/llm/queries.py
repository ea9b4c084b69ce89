"""Predefined queries over an export's ``documents`` and ``labels`` tables, using standard operator settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.columns import select_id_and_text, in_fold, extract_words
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.line_rules import clean_lines
from tillhouse.llm.minhash import SimilarityConfig, near_duplicate_groups
from tillhouse.llm.mixing import Mixture, fit_domain_classifier, fit_mixture, with_rates
from tillhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_later_repeats

RANK_FILE = "byte_bpe_50k.tiktoken"

# (number of folds, index of the fold held out from training)
QUALITY_TEST_FOLD = (3, 1)
LANGUAGE_MODEL_TEST_FOLD = (7, 2)

# Target share of the training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def fit_default_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Fit a quality model on ``labels.quality``, holding out the labels in ``QUALITY_TEST_FOLD``."""
    labels = read_table(docs.sparkSession, folder, "labels").filter(
        ~in_fold(*QUALITY_TEST_FOLD)
    )
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def fit_default_mixture(docs: DataFrame, folder: str, **kwargs: float) -> Mixture:
    """Fit sampling rates for ``LANGUAGE_WEIGHTS``.

    The classifier is trained to predict ``lang`` on the documents that appear in the ``labels`` table. ``kwargs``
    are passed to :func:`fit_mixture`.
    """
    labelled_ids = read_table(docs.sparkSession, folder, "labels").select("doc_id")
    labels = docs.selectExpr("doc_id", "lang AS label").join(
        labelled_ids, "doc_id", "left_semi"
    )
    classifier = fit_domain_classifier(docs, labels, list(LANGUAGE_WEIGHTS))
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS, **kwargs)


def later_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report removals per document."""
    deduplicated = remove_later_repeats(_read_documents(spark, folder))
    spans = F.to_json("removed_spans").alias("removed_spans")
    return deduplicated.select(
        "doc_id", "n_words", "n_repeated", "n_removed", spans, _kept_words_digest()
    )


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every occurrence of each repeated 35-word window and report removals per document."""
    deduplicated = remove_repeated_windows(_read_documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", _kept_words_digest())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and an 85% Jaccard threshold."""
    return near_duplicate_groups(
        _read_documents(spark, folder),
        SimilarityConfig(shingle_words=3, min_percent=85),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language shares, sampling rate for ``LANGUAGE_WEIGHTS`` and sampled copy count."""
    docs = read_table(spark, folder, "documents")
    mixture = fit_default_mixture(docs, folder)
    posterior_map = F.map_from_arrays(
        F.lit(list(mixture.classifier.domains)).cast("array<string>"), "posteriors"
    )
    share_cols = (
        F.coalesce(posterior_map[language], F.lit(0.0)).alias(f"share_{language}")
        for language in LANGUAGE_WEIGHTS
    )
    return with_rates(docs, mixture).select(
        "doc_id", "source", "domain", "n_tokens", *share_cols, "rate", "copies"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = _read_documents(spark, folder)
    scored = score_quality(docs, fit_default_quality_model(docs, folder))
    return scored.select(
        "doc_id", in_fold(*QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model of the corpus and under a unigram baseline."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(*LANGUAGE_MODEL_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licence, if any, with the category of its terms and any additional licences."""
    scanned = scan_licences(_read_documents(spark, folder))
    return scanned.select(
        "doc_id",
        "licence",
        "terms",
        "dice",
        F.array_join("licences", ",").alias("licences"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and last token's end offset."""
    return bpe.encode(
        _read_documents(spark, folder),
        load_default_vocabulary(tokenizer_dir),
        and_decode=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(token_ends, -1), 0)) AS last_offset",
    )


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line-rule metrics, what cleaning removed from it, and whether it is kept."""
    cleaned = clean_lines(_read_documents(spark, folder))
    return cleaned.withColumns(
        {
            "broken_rules": F.array_join("broken_rules", ","),
            "clean_sha256": F.sha2("clean_text", 256),
        }
    ).drop("text", "clean_text")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return select_id_and_text(read_table(spark, folder, "documents"))


def _kept_words_digest() -> Column:
    return F.sha2(F.array_join(extract_words(F.col("kept_text")), " "), 256).alias(
        "kept_sha256"
    )
