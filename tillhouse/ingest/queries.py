"""Dry-run loads of an archived delivery, one entity at a time.

Each query reads the export in ``folder``, loads into a scratch copy of the entity's table, and returns one
row per record: ``line_id``, ``verdict`` and, for accepted records, the new id and the parsed fields. Foreign keys
are checked against existing rows only; :mod:`tillhouse.plans.store_load` loads a whole delivery.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import RUN_DATE
from tillhouse.ingest import entities
from tillhouse.ingest.loader import store_records
from tillhouse.ingest.records import profile_fields, stage_delivery
from tillhouse.ingest.verdicts import judge_records
from tillhouse.model.store import CSV_LINES
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.database import Database
from tillhouse.sources.delivery import read_delivery, write_delivery
from tillhouse.sources.sink import WorkTables
from tillhouse.sources.tables import ParquetFolder, Tables


def restore_delivery(source: Tables) -> str:
    """Write the archived lines of the nine entities to files in a scratch folder and return its path."""
    path = scratch_folder(source.spark, "delivery")
    write_delivery(
        source.read(CSV_LINES).filter(F.col("entity").isin(entities.ENTITY_NAMES)), path
    )
    return path


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all nine entities and profile every field, to assess a delivery before loading it."""
    staging = WorkTables(spark)
    stage_delivery(
        read_delivery(spark, restore_delivery(ParquetFolder(spark, folder))),
        staging,
        RUN_DATE,
    )
    return profile_fields(staging)


def load_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load categories with a new, non-empty name."""
    return _dry_run_load(spark, folder, entities.CATEGORY)


def load_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Load subcategories with an existing category and a non-empty name that is new across all categories."""
    return _dry_run_load(spark, folder, entities.SUBCATEGORY)


def load_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load products with an existing subcategory and a new ``public_id``."""
    return _dry_run_load(spark, folder, entities.PRODUCT)


def load_address(spark: SparkSession, folder: str) -> DataFrame:
    """Load addresses with a non-empty address line, without deduplicating them."""
    return _dry_run_load(spark, folder, entities.ADDRESS)


def load_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers whose email is new and whose default address, if set, exists."""
    return _dry_run_load(spark, folder, entities.CUSTOMER)


def load_customer_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Load new links between existing customers and existing addresses."""
    return _dry_run_load(spark, folder, entities.CUSTOMER_ADDRESSES)


def load_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders with an existing customer and address. Identical records are separate orders."""
    return _dry_run_load(spark, folder, entities.SALE)


def load_sale_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load order lines for existing orders and products, deduplicated by order and product."""
    return _dry_run_load(spark, folder, entities.SALE_PRODUCTS)


def load_status_update(spark: SparkSession, folder: str) -> DataFrame:
    """Load status updates for existing orders, without restricting the status values."""
    return _dry_run_load(spark, folder, entities.STATUS_UPDATE)


def _dry_run_load(
    spark: SparkSession, folder: str, entity: entities.Entity
) -> DataFrame:
    source = ParquetFolder(spark, folder)
    scratch_db = Database.scratch(spark)
    validate = partial(judge_records, source.read(CSV_LINES), entity, source)
    validated, _ = run_concurrently(
        spark, [validate, partial(scratch_db.copy_from, source, [entity.table])]
    )
    with scratch_db.load() as transaction:
        store_records(validated, entity, transaction, RUN_DATE)
    secret_columns = [field.name for field in entity.fields if field.secret]
    return validated.drop(
        "entity", "file_name", "line_no", "line_text", *secret_columns
    )
