"""Segment customers by recency, frequency and spend (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialise, run_concurrently

# Log-transform the features so that a few very large accounts do not form their own clusters.
_FEATURE_EXPRS = (
    "log1p(recency_days)",
    "log1p(total_orders)",
    "log1p(greatest(total_spent, 0))",
)


def segment_customers(
    customers: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` column to the output of :func:`~tillhouse.analytics.customers.recency_frequency_spend`.

    Clusters the standardised features with k-means. It can converge to a poor local optimum, so the lowest-cost
    of ``num_runs`` runs is kept. Fewer segments are returned only if there are fewer distinct feature vectors.
    """
    customers = materialise(customers)
    stats = customers.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))

    standardised = [
        (F.expr(expr) - mean) / (stddev or 1.0)
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, stats)
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment", tol=0.01)
        for seed in range(num_runs)
    ]
    fits = [partial(estimator.fit, features) for estimator in estimators]
    best_model = min(
        run_concurrently(customers.sparkSession, fits),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).drop("features")
