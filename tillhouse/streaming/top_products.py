"""Approximate counts of a stream's most ordered products, with state that does not grow with the catalogue.

Uses lossy counting (Manku and Motwani, "Approximate frequency counts over data streams", 2002). Every
``window`` lines, each product's counter is decremented, and it is evicted at zero. This retains at most about
``window * ln(total_lines / window)`` counters: under 200,000 after a trillion lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.spec import Field, Table, id_field
from tillhouse.sources.database import Database, Load
from tillhouse.sources.tables import Tables
from tillhouse.streaming.runner import StreamRunner

PRODUCT_COUNTERS = Table(
    "product_counters",
    (id_field("product_id"), Field("lines", "bigint")),
    key="product_id",
)

# ``deducted`` is the total decrement of a counter that was never evicted, and an upper bound for all other counters.
COUNTER_TOTALS = Table(
    "product_counter_totals",
    (Field("total_lines", "bigint"), Field("deducted", "bigint")),
)


def count_products(
    lines: DataFrame, database: Database, runner: StreamRunner, window: int = 10_000
) -> StreamingQuery:
    """Merge each micro-batch of order lines into the stored counters."""

    def merge_batch(batch: DataFrame, transaction: Load) -> None:
        previous_total_lines, previous_decrement = _read_counter_totals(database)
        total_lines = previous_total_lines + batch.count()
        total_decrement = total_lines // window
        counters = (
            batch.selectExpr("product_id", "1L AS lines")
            .unionByName(database.read(PRODUCT_COUNTERS))
            .groupBy("product_id")
            .agg(
                (F.sum("lines") - (total_decrement - previous_decrement)).alias("lines")
            )
        )
        transaction.replace(PRODUCT_COUNTERS, counters.filter("lines > 0"))
        totals = database.spark.sql(
            f"SELECT {total_lines}L AS total_lines, {total_decrement}L AS deducted"
        )
        transaction.replace(COUNTER_TOTALS, totals)

    return runner.once_per_batch(lines.select("product_id"), database, merge_batch)


def get_most_ordered_products(database: Tables, one_in: int = 1000) -> DataFrame:
    """Return every product on at least one in ``one_in`` lines, plus those within the error bound of that threshold.

    ``approx_lines`` never underestimates, and overestimates by at most ``total_lines / window``.
    """
    total_lines, total_decrement = _read_counter_totals(database)
    return (
        database.read(PRODUCT_COUNTERS)
        .selectExpr(
            "product_id",
            f"lines + {total_decrement} AS approx_lines",
            f"{total_lines}L AS total_lines",
        )
        .filter(F.col("approx_lines") * one_in >= total_lines)
    )


def _read_counter_totals(database: Tables) -> tuple[int, int]:
    return database.read(COUNTER_TOTALS).first() or (0, 0)
