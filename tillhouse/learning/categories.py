"""Predict the category of newly listed products."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.store import PRODUCT, PRODUCT_EXTRACTS
from tillhouse.operators.skew import distinct_keys
from tillhouse.session import materialise
from tillhouse.sources.tables import Tables
from tillhouse.store.catalogue import with_category

# Feature hashing keeps the model size independent of the catalogue's vocabulary.
_HASH_BUCKETS = 1 << 15


def suggest_categories(source: Tables, training_cutoff: date) -> DataFrame:
    """Return ``predicted_category`` and ``actual_category`` for products in no extract up to ``training_cutoff``.

    A naive Bayes classifier is trained on the names and descriptions of products listed on or before the cutoff.
    """
    products = with_category(source.read(PRODUCT), source, "left").select(
        "product_id",
        F.col("category_name").alias("actual_category"),
        _words().alias("words"),
    )
    known_ids = distinct_keys(
        source.read(PRODUCT_EXTRACTS).filter(F.col("extract_date") <= training_cutoff),
        ["product_id"],
    )
    training = materialise(
        products.join(known_ids, "product_id", "left_semi").filter(
            "actual_category IS NOT NULL"
        )
    )
    new_products = products.join(known_ids, "product_id", "left_anti")
    if training.isEmpty():
        return new_products.selectExpr(
            "product_id",
            "actual_category",
            "CAST(NULL AS string) AS predicted_category",
        )

    label_indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(
        training
    )
    stages = [
        HashingTF(
            inputCol="words", outputCol="counts", numFeatures=_HASH_BUCKETS, binary=True
        ),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        NaiveBayes(),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(training))
    return model.transform(new_products).select(
        "product_id", "actual_category", "predicted_category"
    )


def _words() -> Column:
    """Return distinct name and description tokens. Name tokens are prefixed because they are more informative."""

    def tokenise_sql(column: str) -> str:
        return rf"regexp_extract_all(lower({column}), r'\p{{L}}+', 0)"

    return F.expr(
        f"array_union(transform({tokenise_sql('product_name')}, word -> 'name:' || word), {tokenise_sql('description')})"
    )
