"""Product hierarchy lookups for the store tables."""

from pyspark.sql import DataFrame

from tillhouse.model.store import CATEGORY, SUBCATEGORY
from tillhouse.sources.tables import Tables


def with_category(df: DataFrame, source: Tables, how: str = "inner") -> DataFrame:
    """Add ``subcategory_name`` and ``category_name`` by joining on ``subcategory_id``.

    The two lookup tables are joined separately. Spark knows the size of each and can tell that it is
    safe to broadcast, which it could not do if they were pre-joined.
    """
    categories = source.read(CATEGORY).drop("logo")
    return df.join(source.read(SUBCATEGORY), "subcategory_id", how).join(
        categories, "category_id", how
    )
