"""A model-based quality filter that scores pooled random-indexing word vectors with a small calibrated network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    map_slices,
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
)
from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.llm.labelled import sample_labelled_documents
from tillhouse.llm.network import Network, fit_network
from tillhouse.llm.random_indexing import (
    DEFAULT_SLOTS,
    NUM_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier. Its size, about 34 MB by default, depends on the number of word vectors, not the corpus."""

    word_vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.probabilities(pool_word_vectors(texts, self.word_vectors))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    slots: int = DEFAULT_SLOTS,
) -> QualityModel:
    """Train word vectors on all documents, then fit the network on at most ``max_examples`` labelled ones.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality, 0 for low). Other values and ids with
    conflicting labels are ignored. With no examples every score is 0.5, so nothing is filtered out by default.
    ``slots`` is the number of word vectors; see :func:`learn_word_vectors`.
    """
    vectors = learn_word_vectors(docs, slots)
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    sample = sample_labelled_documents(docs, valid_labels, max_examples).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "x": matrix_to_list_array(
                pool_word_vectors(batch["text"], broadcast_vectors.value)
            ),
        }

    examples = (
        map_slices(sample, extract_features, "draw bigint, label int, x array<float>")
        .toArrow()
        .sort_by("draw")
    )
    broadcast_vectors.destroy()
    return QualityModel(
        vectors,
        fit_network(
            list_array_to_matrix(examples["x"], NUM_FEATURES),
            examples["label"].to_numpy(),
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

    The score depends only on the text. Null, empty and blank texts all get the same score.
    """
    score = _score_column(docs, model)
    return with_struct_fields(
        docs,
        F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    """Build the quality score column.

    Broadcasting streams the model to a file, whereas capturing it in a closure would copy it in memory several times.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        text_or_empty()
    )
