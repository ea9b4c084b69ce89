"""Sampling of labelled training examples for a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_id_and_text
from tillhouse.operators.skew import distinct_keys


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents, sampled by a hash of their id.

    ``labels`` has columns ``doc_id`` and ``label``. Null ids and labels are ignored, as are ids with conflicting
    labels. Rows of ``docs`` are deduplicated by id, keeping the text that sorts first.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(distinct_keys(docs, ["doc_id"]), "doc_id", "left_semi")
    )
    sampled_labels = (
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
