"""Maintain SCD Type 2 customer history from extracts that may arrive out of order."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.spec import Field, Table
from tillhouse.model.store import ADDRESS
from tillhouse.model.warehouse import DIM_CUSTOMER, ERASED_CUSTOMERS, OPEN_END_DATE
from tillhouse.operators.history import build_scd2_history
from tillhouse.operators.merge import anti_join, in_range_of, find_affected_partitions
from tillhouse.session import materialise
from tillhouse.sources.database import Database, Load
from tillhouse.sources.tables import Tables
from tillhouse.streaming.runner import StreamRunner
from tillhouse.warehouse.customers import (
    mask_erased_customers,
    build_customer_rows,
    tracked_attributes,
)

_OBSERVATION_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "phone",
    "city",
    "state",
    "country",
)

# Ranges of 1,024 ids are assigned round-robin to 256 partitions, so a small batch affects only a few partitions.
_PARTITION_FIELD = Field(
    "customer_part", "int", formula="int(pmod(customer_id div 1024, 256))"
)

CUSTOMER_HISTORY = replace(
    DIM_CUSTOMER,
    name="customer_history",
    partition=_PARTITION_FIELD,
    sorted_by=("customer_id",),
)

# All extract rows received so far. Unchanged rows are kept too, because a late extract can turn them into changes.
CUSTOMER_OBSERVATIONS = Table(
    "customer_observations",
    (
        *map(DIM_CUSTOMER.field, _OBSERVATION_COLUMNS),
        Field("extract_date", "date", required=True),
    ),
    unique=("customer_id", "extract_date"),
    partition=_PARTITION_FIELD,
    sorted_by=("customer_id",),
)


def maintain_customer_history(
    extracts: DataFrame, source: Tables, database: Database, runner: StreamRunner
) -> StreamingQuery:
    """Rebuild the SCD Type 2 history of the customers in each micro-batch from all of their observations.

    Only the partitions containing those customers are rewritten, and a batch with no new rows writes nothing.
    A version keeps its surrogate key as long as its start date is unchanged. A late extract can change that date,
    so do not reference this table from facts until all extracts for their period have arrived.
    """

    def merge_batch(batch: DataFrame, transaction: Load) -> None:
        existing_observations = find_affected_partitions(
            batch, CUSTOMER_OBSERVATIONS, database
        ).filter(in_range_of(batch, "customer_id"))
        new_extracts = materialise(
            anti_join(
                batch.distinct(),
                existing_observations,
                CUSTOMER_OBSERVATIONS.unique,
                unique=True,
            )
        )
        if new_extracts.isEmpty():
            return
        customer_rows = build_customer_rows(
            new_extracts, source.read(ADDRESS), "extract_date"
        )
        new_observations = transaction.append(
            CUSTOMER_OBSERVATIONS,
            mask_erased_customers(customer_rows, database.read(ERASED_CUSTOMERS)),
        )

        history = find_affected_partitions(new_observations, CUSTOMER_HISTORY, database)
        observations = existing_observations.join(
            new_observations, "customer_id", "left_semi"
        ).unionByName(new_observations)
        versions = build_scd2_history(
            observations,
            "customer_id",
            "extract_date",
            tracked_attributes(),
            OPEN_END_DATE,
        )
        version_key = ["customer_id", "start_date"]
        rebuilt_history = versions.join(
            history.select(*version_key, "customer_key"), version_key, "left"
        )
        transaction.replace_partitions(
            CUSTOMER_HISTORY,
            history.join(new_observations, "customer_id", "left_anti").unionByName(
                rebuilt_history
            ),
        )

    return runner.once_per_batch(extracts, database, merge_batch)
