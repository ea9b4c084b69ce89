"""Corpus preprocessing pipeline: quality filtering, near-dedup, substring dedup, language mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output DataFrame, and the export directory containing the
``labels`` table. Every stage except the last preserves its input columns.

Usage: ``python corpus_pipeline.py EXPORT OUTPUT``. A rerun resumes after the last completed stage.
"""

import argparse
import hashlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.columns import named
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.mixing import resample
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import (
    read_table,
    fit_default_mixture,
    fit_default_quality_model,
    load_default_vocabulary,
)
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.session import build_session, materialise, temporary_scratch
from tillhouse.sources.files import Folder

_MARKERS = "_finished"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as empty; without labels, keep all rows."""
    return drop_low_quality(docs, fit_default_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word window, and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified texts. Other rows, including those with null or empty text, are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct(*map(named, docs.drop("text").columns)).alias("row")
    )
    deduped_df = remove_repeated_windows(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("kept_text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("n_removed") > 0, F.length("kept_text")
        ).otherwise(columns["n_chars"])
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target language mix, keeping all rows of the most underrepresented language.

    Rows are never upsampled, as that would reintroduce duplicates.
    """
    return resample(
        docs, fit_default_mixture(docs, sf_dir, max_rate=1.0, budget_share=1.0)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the SHA-256 of the decoded tokens.

    Null or empty text produces no tokens.
    """
    return bpe.encode(docs, load_default_vocabulary(), and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_languages),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``. Each result is stored under ``spark.checkpoint.dir`` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def materialize_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> Iterator[tuple[str, str]]:
    """Like :func:`run`, but write the results under ``output``. Yield each stage's name and path as it completes.

    A stage is skipped if it already completed for the same input file names, so use a new ``output`` after changing
    labels or settings, or modifying a file in place. Each attempt writes to its own directory and never overwrites.
    """
    output_dir = Folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_key = f"{name}.{hashlib.sha256(str(sorted(docs.inputFiles())).encode()).hexdigest()[:12]}"
        completed_attempts = output_dir.children(_MARKERS, pattern=f"{stage_key}.*")
        attempt_id = (
            completed_attempts[0]
            if completed_attempts
            else f"{stage_key}.{uuid.uuid4().hex[:8]}"
        )
        if not completed_attempts:
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(output_dir.path(attempt_id))
            output_dir.touch(_MARKERS, attempt_id)
        docs = spark.read.parquet(output_dir.path(attempt_id))
        yield name, output_dir.path(attempt_id)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's name, number of rows and folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or else local"
    )
    parser.add_argument(
        "export", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output", help="the folder that keeps the result of each stage")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in materialize_stages(spark, args.export, args.output):
        print(name, spark.read.parquet(path).count(), path, sep="\t", flush=True)


if __name__ == "__main__":
    main()
