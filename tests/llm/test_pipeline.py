import hashlib
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    replace_random_words,
    prose,
    spam,
    words,
    write_corpus,
)
from tillhouse.llm.queries import read_table
from tillhouse.session import materialise

SPAM = range(200, 260)
COPY = 300
NEAR_COPY = 301
QUOTING = (302, 303)
ONLY_QUOTE = 304


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(14)
    clean_texts = {
        doc_id: prose(rng, 200, "en" if doc_id % 8 else "de") for doc_id in range(200)
    }
    passage = prose(rng, 60)
    return {
        **clean_texts,
        **{doc_id: spam(rng, 200) for doc_id in SPAM},
        COPY: clean_texts[1],
        NEAR_COPY: clean_texts[2].replace(words(clean_texts[2])[99], "changed", 1),
        **{
            doc_id: f"{prose(rng, 70)}\n{passage}\n{replace_random_words(rng, prose(rng, 70), 1)}"
            for doc_id in QUOTING
        },
        ONLY_QUOTE: passage,
    }


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory) -> str:
    documents = [
        (n, text, "de" if n < 200 and n % 8 == 0 else "en", "web", len(text))
        for n, text in texts.items()
    ]
    labels = [(n, int(n not in SPAM), 0) for n in texts if n % 5]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels)


def test_each_stage_transforms_previous_stage_output(spark, texts, folder):
    docs = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder))
        stage_outputs.append(collect_by_doc_id(docs))
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert texts.keys() - filtered.keys() == set(SPAM)
    assert filtered.keys() - deduplicated.keys() == {COPY, NEAR_COPY}
    assert deduplicated.keys() - trimmed.keys() == {ONLY_QUOTE}
    assert {
        n: len(words(row.text)) for n, row in trimmed.items() if row != deduplicated[n]
    } == dict.fromkeys(QUOTING, 140)
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert mixed.items() <= trimmed.items()
    assert sum(row.lang == "de" for row in mixed.values()) / len(
        mixed
    ) == pytest.approx(0.2 / 0.65, abs=0.08)
    digests = {
        n: hashlib.sha256(row.text.encode()).hexdigest() for n, row in mixed.items()
    }
    assert {n: row.decoded_sha256 for n, row in encoded.items()} == digests
    assert collect_by_doc_id(corpus_pipeline.run(spark, folder)) == encoded


@pytest.mark.parametrize(
    ("english", "german", "whole"),
    [(90, 40, {"en", "de"}), (90, 0, {"en"}), (200, 40, {"de"})],
)
def test_mixing_downsamples_only_overrepresented_languages(
    spark, tmp_path, english, german, whole
):
    rng = random.Random(15)
    languages = ["en"] * english + ["de"] * german
    documents = [
        (n, text := prose(rng, 60, lang), lang, "web", len(text))
        for n, lang in enumerate(languages)
    ]
    input_dir = write_corpus(
        tmp_path, documents, [(n, 1, 0) for n in range(len(documents))]
    )
    sampled = collect_by_doc_id(
        corpus_pipeline.mix_languages(
            spark, read_table(spark, input_dir, "documents"), input_dir
        )
    )
    assert {lang for n, lang in enumerate(languages) if n not in sampled} == set(
        languages
    ) - whole


def test_failed_job_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def run_job(input_dir: str, **conditions: str) -> list[int]:
        def make_filter_stage(name: str):
            return lambda _, docs, __: started_stages.append(name) or docs.filter(
                conditions[name]
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, make_filter_stage(name)) for name in conditions],
        )
        capsys.readouterr()
        corpus_pipeline.main([input_dir, str(tmp_path / "output")])
        return [
            int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
        ]

    with pytest.raises(Exception, match="disk full"):
        run_job(
            folder,
            low="doc_id < 100",
            even="assert_true(doc_id < 50, 'disk full') IS NULL",
        )
    stages = {"low": "doc_id < 100", "even": "doc_id % 2 = 0"}
    assert run_job(folder, **stages) == run_job(folder, **stages) == [100, 50]
    assert started_stages == ["low", "even", "even"]
    assert run_job(write_corpus(tmp_path / "other", []), **stages) == [0, 0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
