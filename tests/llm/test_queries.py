"""Validate the built-in queries on the sample corpus against reference SQL or held-out documents."""

import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillhouse.llm import duckdb_sql, queries

REFERENCE_SQL = {
    queries.repeated_windows: duckdb_sql.WORDS_OUTSIDE_REPEATED_WINDOWS,
    queries.near_duplicates: duckdb_sql.NEAR_DUPLICATE_GROUPS,
    queries.line_rule_verdicts: duckdb_sql.TEXT_METRICS,
    queries.language_model_scores: duckdb_sql.SCORES_BY_TOKEN_COUNTS,
}


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return queries.read_table(spark, folder, "documents")


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    table = pq.read_table(f"{folder}/documents.parquet")
    n_folds, test_fold = queries.LANGUAGE_MODEL_TEST_FOLD
    held_out = [
        zlib.crc32(str(doc_id).encode()) % n_folds == test_fold
        for doc_id in table["doc_id"].to_pylist()
    ]
    connection = duckdb.connect()
    connection.register("documents", table.append_column("held_out", [held_out]))
    cursor = connection.execute(REFERENCE_SQL[query])
    actual = rows(query(spark, folder), *(name for name, *_ in cursor.description))
    assert sorted(actual) == [
        tuple(
            pytest.approx(value, rel=1e-12) if type(value) is float else value
            for value in row
        )
        for row in sorted(cursor.fetchall())
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder
):
    held_out_df = queries.language_model_scores(spark, folder).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.3
    )


def test_quality_model_has_high_recall_on_held_out_documents(spark, folder):
    scored_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    recall_df = (
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert [recall >= 0.9 for _, recall in recall_df.collect()] == [True, True]


def test_tokenisation_round_trip_is_lossless(spark, folder, documents):
    joined_df = documents.join(
        queries.token_round_trip(spark, folder), "doc_id", "left"
    )
    assert joined_df.filter(
        "NOT (decoded_sha256 <=> sha2(text, 256) AND last_offset <=> length(text))"
    ).isEmpty()


def test_detects_licences_in_exactly_the_documents_that_declare_one(
    spark, folder, documents
):
    joined_df = documents.join(queries.declared_licences(spark, folder), "doc_id")
    outcomes = set(
        rows(
            joined_df, "licence IS NOT NULL", "text RLIKE '(?i)license|rights reserved'"
        )
    )
    assert outcomes == {(True, True), (False, False)}


def test_mixture_matches_target_token_shares_by_true_language(spark, folder, documents):
    rates_df = queries.mixing_rates(spark, folder).join(documents, "doc_id")
    token_counts = dict(
        rows(rates_df.groupBy("lang").agg(F.expr("sum(rate * n_tokens)")))
    )
    shares = {
        language: count / sum(token_counts.values())
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
