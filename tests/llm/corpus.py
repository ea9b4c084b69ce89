"""Helpers for building small test corpora. All text, including spam and deliberately odd characters, is synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Stop words and syllables for two synthetic languages.
_LANGUAGES = {
    "en": ("the of and a is to", "th er on an re he in ed nd ha"),
    "de": ("der die und ist ein zu", "sch ung ie ge keit ö ü ver pf tz"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "one\ntwo\n",
    "a b c",
    "no break em\u0085next\x1cfile \x00 nul",
    "ÄÖÜ İstanbul ǅ ß 😀 𝔘 漢字。",
    "it's <|endoftext|> 'll  \n\n  x",
    "x" * 100 + " " + "x" * 99 + "y",
    "again " * 120,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(chance: random.Random, length: int, language: str = "en") -> str:
    """Generate ``length`` words of random text, with a few sentences per line."""
    stop_words, syllables = (part.split() for part in _LANGUAGES[language])
    parts, starts_sentence = [], True
    for i in range(length):
        word = (
            chance.choice(stop_words)
            if chance.random() < 0.25
            else "".join(chance.choices(syllables, k=3))
        )
        ends_sentence = i == length - 1 or chance.random() < 0.1
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + (chance.choice([". ", ". ", ".\n"]) if ends_sentence else " ")
        )
        starts_sentence = ends_sentence
    return "".join(parts).rstrip()


def spam(chance: random.Random, length: int) -> str:
    tokens = words(prose(chance, length))
    variants = (
        "### ".join(tokens),
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * length),
    )
    return chance.choice(variants)


def replace_random_words(chance: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text with unique tokens."""
    tokens = words(text)
    for i in chance.sample(range(len(tokens)), n_replacements):
        tokens[i] = f"new{chance.getrandbits(40)}"
    return " ".join(tokens)


def make_docs_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. ``doc_id`` counts from 0 unless ``ids`` is given."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def write_corpus(
    output_dir: Path, documents: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def brute_force_components(n_nodes: int, has_edge) -> list[int]:
    """Label each node with the lowest index in its connected component, by checking ``has_edge`` over all pairs."""
    labels = list(range(n_nodes))
    for b in range(n_nodes):
        for a in range(b):
            if labels[a] != labels[b] and has_edge(a, b):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
