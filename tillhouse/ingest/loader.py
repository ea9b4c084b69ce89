"""Write an entity's validated records to the database."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.ingest.entities import Entity
from tillhouse.ingest.verdicts import accepted_rows, rejected_rows
from tillhouse.model.store import QUARANTINE
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Load


def store_records(
    judged: DataFrame, entity: Entity, load: Load, load_date: date
) -> None:
    """Append the accepted records to the entity's table and quarantine the rest.

    Both writes are part of the ``load`` transaction, so each record ends up in exactly one of the two tables,
    or in neither if the load fails.
    """
    run_concurrently(
        judged.sparkSession,
        [
            partial(
                load.append, entity.table, accepted_rows(judged, entity, load_date)
            ),
            partial(load.append, QUARANTINE, rejected_rows(judged, load_date)),
        ],
    )
