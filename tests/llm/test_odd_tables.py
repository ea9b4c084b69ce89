"""Test every operator and pipeline stage with nulls, duplicate rows, a very long text, column name collisions and empty input."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, spam, write_corpus
from tests.support import row_multiset
from tillhouse.llm import bpe, queries
from tillhouse.llm.language_model import score_documents, train_language_model
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.line_rules import clean_lines
from tillhouse.llm.minhash import near_duplicate_groups
from tillhouse.llm.mixing import with_rates
from tillhouse.llm.quality import score_quality
from tillhouse.llm.spot_signatures import matching_groups, with_fingerprints
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.llm.suffix_dedup import remove_later_repeats

NATIVE_OPERATORS = {
    "licences": lambda docs, _: scan_licences(docs),
    "line_rules": lambda docs, _: clean_lines(docs),
    "fingerprints": lambda docs, _: with_fingerprints(docs),
    "fingerprint_groups": lambda docs, _: matching_groups(docs),
}
OPERATORS = NATIVE_OPERATORS | {
    "later_repeats": lambda docs, _: remove_later_repeats(docs),
    "repeated_windows": lambda docs, _: remove_repeated_windows(docs),
    "near_duplicates": lambda docs, _: near_duplicate_groups(docs),
    "mixing": lambda docs, folder: with_rates(
        docs, queries.fit_default_mixture(docs, folder)
    ),
    "quality": lambda docs, folder: score_quality(
        docs, queries.fit_default_quality_model(docs, folder)
    ),
    "encoding": lambda docs, _: bpe.encode(docs, queries.load_default_vocabulary()),
    "language_model": lambda docs, _: score_documents(docs, train_language_model(docs)),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "id key row rows others spans label kept SCORE rate copies n_words n_removed digest content dice a.b col"


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, tmp_path_factory) -> str:
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng, 80) for make_text in (prose, spam) * 5),
        prose(rng, 170_000),
    ]
    documents = [
        (n, text, rng.choice(["en", "de", None]), None, None)
        for n, text in enumerate(texts)
    ]
    documents += [
        documents[12],
        documents[12],
        (14, "same id", "en", "s", 7),
        (None, "no id", None, "s", 5),
    ]
    documents += [(None, None, None, None, None)] * 2 + [
        (-(2**63), texts[16], "en", "s", 1)
    ]
    labels = [(n, 1 - n % 2, None) for n in range(12, 23)] + [
        (12, 1, 0),
        (0, None, None),
        (None, 1, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        *((documents, labels) if request.param == "odd" else [[]]),
    )


@pytest.fixture
def docs(spark, folder) -> DataFrame:
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS.split())
    return queries.read_table(spark, folder, "documents").select("*", *extra_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, folder, name):
    result_df = OPERATORS[name](docs, folder)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert sorted(str(row["doc_id"]) for row in result_df.collect()) == sorted(
        str(row[0]) for row in docs.collect()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_preserves_schema_and_adds_no_rows(spark, docs, folder, stage):
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert row_multiset(result_df.drop("text", "n_chars")) <= row_multiset(
        docs.drop("text", "n_chars")
    )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_native_operator_plan_has_no_python_udfs_or_cartesian_products(
    spark, tmp_path, capsys, name
):
    folder = write_corpus(tmp_path, [(1, "The text.", "en", "s", 9)])
    NATIVE_OPERATORS[name](
        queries.read_table(spark, folder, "documents"), folder
    ).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
