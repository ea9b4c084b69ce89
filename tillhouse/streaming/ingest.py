"""Validate and ingest delivery lines as they arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.ingest.entities import SALE
from tillhouse.ingest.loader import store_records
from tillhouse.ingest.verdicts import judge_records
from tillhouse.model.spec import Field, Table, id_field, text
from tillhouse.sources.database import Database, Load
from tillhouse.sources.tables import Tables
from tillhouse.streaming.runner import StreamRunner

# The validation result of each delivered order record; ``sale_id`` is null for rejected records.
SALE_RECEIPTS = Table(
    "sale_receipts", (id_field("line_id"), text("verdict"), Field("sale_id", "bigint"))
)


def ingest_sales(
    lines: DataFrame,
    parent_tables: Tables,
    store: Database,
    runner: StreamRunner,
    load_date: date | None = None,
) -> StreamingQuery:
    """Append the valid order records from the streamed ``lines`` and quarantine the invalid ones.

    Customers and addresses are looked up in ``parent_tables``. Orders are stamped with ``load_date``, which
    defaults to the date on which their micro-batch runs.
    """

    def load_batch(batch: DataFrame, transaction: Load) -> None:
        validated = judge_records(
            batch, SALE, parent_tables, last_id=store.highest_key(SALE.table)
        )
        store_records(validated, SALE, transaction, load_date or date.today())
        transaction.append(SALE_RECEIPTS, validated.select(*SALE_RECEIPTS.columns))

    return runner.once_per_batch(
        lines.filter(f"entity = '{SALE.name}'"), store, load_batch
    )
