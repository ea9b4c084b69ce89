"""Test the BPE tokenizer against ``tiktoken``, using the rank files in ``TOKENIZER_DIR``."""

import os
import random
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, prose
from tests.support import rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import RANK_FILE, load_default_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


def tokenizer_edge_cases() -> list[str | None]:
    rng = random.Random(2)
    fragments = [
        *" \n\t\r  \u0085\x1f'.=-0é漢😀",
        "  ",
        "'s",
        "'ll",
        "the",
        "aaa",
        "00",
        "́",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    char_runs = [char * length for char in " \n.-=0a!" for length in range(1, 70, 3)]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        prose(rng, 300, "de"),
        " ".join(map(chr, range(1, 0x2000))),
    ]


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file):
    vocabulary = bpe.Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], rank_file)
    )
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.token_bytes().to_pylist())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = tokenizer_edge_cases()
    encoded_df = bpe.encode(make_docs_df(spark, texts), vocabulary).selectExpr(
        "*", "token_ids AS ids"
    )
    actual = rows(bpe.decode(encoded_df, vocabulary), "doc_id", "ids", "text")
    assert sorted(actual) == [
        (n, reference.encode_ordinary(text or ""), text or "")
        for n, text in enumerate(texts)
    ]


def test_offsets_match_full_text_encoding(spark, vocabulary):
    texts = tokenizer_edge_cases()[:100]
    tokenizer = vocabulary.tokenizer()
    for doc_id, row in collect_by_doc_id(
        bpe.encode(make_docs_df(spark, texts), vocabulary)
    ).items():
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(texts[doc_id] or "").offsets
        )


def test_decode_handles_truncated_and_invalid_sequences(spark, vocabulary):
    emoji_ids = vocabulary.tokenizer().encode("😀").ids
    sequences = [
        emoji_ids,
        emoji_ids[:-1],
        [],
        None,
        [None],
        [-1],
        [len(vocabulary.tokens)],
    ]
    encoded_df = spark.createDataFrame(
        [(n, ids, "old") for n, ids in enumerate(sequences)], ["n", "token_ids", "text"]
    )
    assert rows(
        bpe.decode(encoded_df, vocabulary).orderBy("n"), "text", "length(decoded_bytes)"
    ) == [
        ("😀", 4),
        ("�", 3),
        ("", 0),
        *[(None, None)] * 4,
    ]
