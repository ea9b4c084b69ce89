"""Publish the nine store tables as a SQL schema."""

from pyspark.sql import SparkSession

from tillhouse.model.store import STORE_TABLES
from tillhouse.sources.catalog import CatalogedDatabase, create_schema


def publish_store(spark: SparkSession, location: str, schema: str) -> CatalogedDatabase:
    """Register the tables at ``location`` as ``<schema>.sale`` and so on, creating any that are missing.

    Each is a view exposing only the declared columns of a table in ``<schema>_files``. Existing views are replaced.
    The views reflect every load made through the returned database.
    """
    store = CatalogedDatabase(spark, location, f"{schema}_files", STORE_TABLES)
    store.create(*STORE_TABLES)
    create_schema(store, schema)
    for table in STORE_TABLES:
        view_query = (
            f"SELECT {', '.join(table.columns)} FROM {store.schema}.{table.name}"
        )
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table.short_name} AS {view_query}")
    return store
