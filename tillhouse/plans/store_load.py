"""Load a full delivery into the nine store tables, parent tables first.

Each file's digest is committed with its records, which makes loads idempotent: an interrupted job resumes with
the remaining files, and a resubmitted delivery loads only new and changed files, regardless of its folder.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.ingest import verdicts
from tillhouse.ingest.entities import (
    ENTITIES,
    ENTITY_NAMES,
    LOAD_STAGES,
    SALE_PRODUCTS,
    Entity,
)
from tillhouse.ingest.loader import store_records
from tillhouse.model.spec import Table, text
from tillhouse.model.store import QUARANTINE, STORE_TABLES
from tillhouse.operators.merge import union_all
from tillhouse.session import materialise, run_concurrently, temporary_scratch
from tillhouse.sources.database import Database, Load
from tillhouse.sources.delivery import DeliveredFile, Delivery, open_delivery
from tillhouse.sources.tables import Overlay, Tables, empty_table

log = logging.getLogger(__name__)

# Rejections that abort an atomic load. Other rejections only skip the affected record.
IS_FATAL = f"""
    verdict IN ('{verdicts.MALFORMED}', '{verdicts.MISSING_VALUE}', '{verdicts.DUPLICATE}')
    OR (verdict = '{verdicts.ALREADY_STORED}' AND entity = '{SALE_PRODUCTS.name}')
"""

# Records that aborted the latest atomic load. Cleared when an atomic load commits.
FATAL_RECORDS = Table(
    "fatal_records",
    tuple(map(QUARANTINE.field, ("entity", "file_name", "line_no", "verdict"))),
)

LOADED_FILES = Table("loaded_files", tuple(map(text, DeliveredFile._fields)))


@dataclass(frozen=True)
class LoadAttempt:
    """The result of an atomic load.

    Attributes:
        lines: the raw input lines of the delivery.
        rejected: file, line, text, ``verdict`` and ``is_fatal`` of every rejected record.
    """

    committed: bool
    lines: DataFrame
    rejected: DataFrame

    @property
    def fatal_records(self) -> DataFrame:
        return self.rejected.filter("is_fatal").select(*FATAL_RECORDS.columns)

    @property
    def loadable_lines(self) -> DataFrame:
        """The input lines excluding fatal records. If written out and resubmitted, they load successfully."""
        return self.lines.join(
            self.fatal_records, ["entity", "file_name", "line_no"], "left_anti"
        )


def load_delivery(folder: str, store: Database, load_date: date) -> DataFrame:
    """Append the valid records from the CSV files in ``folder`` and quarantine the rest.

    Returns one row per entity, read back from storage: ``rows_before``, this run's ``accepted`` and
    ``rejected`` counts, ``rows_after`` and ``max_id``.
    """

    def load_entity(delivery: Delivery, entity: Entity) -> None:
        max_id = store.highest_key(entity.table) if entity.table.key else None
        validated = verdicts.judge_records(delivery.lines, entity, store, max_id)
        files = [file for file in delivery.files if file.entity == entity.name]
        with store.load(entity.name) as load:
            writes = [
                partial(store_records, validated, entity, load, load_date),
                partial(_mark_files_loaded, files, load),
            ]
            run_concurrently(store.spark, writes)

    tables = (*STORE_TABLES, QUARANTINE)
    store.create(*tables)
    before = Overlay(store, {table: store.read(table) for table in tables})
    with temporary_scratch(store.spark):
        delivery = _pending_delivery(folder, store)
        for stage in _get_load_stages(delivery):
            run_concurrently(
                store.spark,
                [partial(load_entity, delivery, entity) for entity in stage],
            )
    return _build_load_report(before, store)


def load_delivery_atomically(
    folder: str, store: Database, load_date: date
) -> LoadAttempt:
    """Load the delivery into all nine tables in one transaction, only if it has no fatal records.

    Every entity is validated before anything is written, with accepted parent rows treated as already loaded,
    so a single attempt finds all fatal records. They are saved to ``FATAL_RECORDS``.
    """
    store.create(*STORE_TABLES, QUARANTINE)
    delivery = _pending_delivery(folder, store)
    staged: Tables = store
    batches = {}
    rejected = empty_table(store.spark, QUARANTINE)
    for stage in _get_load_stages(delivery):
        validations = [
            partial(verdicts.judge_records, delivery.lines, entity, staged)
            for entity in stage
        ]
        for entity, validated in zip(stage, run_concurrently(store.spark, validations)):
            accepted = batches[entity.table] = verdicts.accepted_rows(
                validated, entity, load_date
            )
            staged = Overlay(
                staged, {entity.table: store.read(entity.table).unionByName(accepted)}
            )
            rejected = rejected.unionByName(
                verdicts.rejected_rows(validated, load_date)
            )

    rejected = materialise(rejected.withColumn("is_fatal", F.expr(IS_FATAL)))
    attempt = LoadAttempt(
        rejected.filter("is_fatal").isEmpty(), delivery.lines, rejected
    )
    if not attempt.committed:
        store.replace(FATAL_RECORDS, attempt.fatal_records)
    elif batches:
        batches[QUARANTINE] = rejected.drop("is_fatal")
        with store.load("delivery") as load:
            _mark_files_loaded(delivery.files, load)
            load.clear(FATAL_RECORDS)
            run_concurrently(
                store.spark,
                [partial(load.append, table, df) for table, df in batches.items()],
            )
    return attempt


def attempt_report(attempt: LoadAttempt, store: Tables) -> DataFrame:
    """Return the attempt's fatal and skipped record counts and the table's current row count, per entity."""
    rejection_counts = attempt.rejected.groupBy("entity").agg(
        F.expr("count_if(is_fatal) AS fatal_records"),
        F.expr("count_if(NOT is_fatal) AS skipped_records"),
    )
    return (
        _table_sizes(store)
        .join(rejection_counts, "entity", "left")
        .selectExpr(
            "entity",
            "fatal_records",
            "skipped_records",
            f"{attempt.committed} AS committed",
            "row_count AS rows_after",
        )
        .fillna(0)
    )


def _pending_delivery(folder: str, store: Database) -> Delivery:
    """Return the delivered files not yet loaded. Raise on a misnamed file, since it would never be loaded."""
    delivery = open_delivery(store.spark, folder)
    if unknown_entities := {file.entity for file in delivery.files}.difference(
        ENTITY_NAMES
    ):
        raise ValueError(
            f"some files are named after no known entity: {sorted(unknown_entities)}"
        )
    loaded = (
        store.read(LOADED_FILES)
        .filter(F.col("digest").isin([file.digest for file in delivery.files]))
        .collect()
    )
    if loaded:
        log.info(
            "these files are already loaded: %s",
            ", ".join(file.file_name for file in loaded),
        )
    return delivery.without({file.digest for file in loaded})


def _get_load_stages(delivery: Delivery) -> list[list[Entity]]:
    delivered_entities = {file.entity for file in delivery.files}
    return [
        [entity for entity in stage if entity.name in delivered_entities]
        for stage in LOAD_STAGES
    ]


def _mark_files_loaded(files: list[DeliveredFile], load: Load) -> None:
    entries = F.from_json(
        F.lit(json.dumps([file._asdict() for file in files])),
        f"array<struct<{LOADED_FILES.schema}>>",
    )
    load.append(
        LOADED_FILES, load.database.spark.sql("SELECT 1").select(F.inline(entries))
    )


def _build_load_report(before: Tables, after: Tables) -> DataFrame:
    changes = [
        state.read(QUARANTINE).withColumn("change", F.lit(sign))
        for state, sign in ((before, -1), (after, 1))
    ]
    rejection_counts = (
        union_all(changes).groupBy("entity").agg(F.sum("change").alias("rejected"))
    )
    return (
        _table_sizes(after)
        .join(
            _table_sizes(before).selectExpr("entity", "row_count AS rows_before"),
            "entity",
        )
        .join(rejection_counts, "entity", "left")
        .selectExpr(
            "entity",
            "rows_before",
            "row_count - rows_before AS accepted",
            "coalesce(rejected, 0) AS rejected",
            "row_count AS rows_after",
            "max_id",
        )
    )


def _table_sizes(store: Tables) -> DataFrame:
    """Return the ``row_count`` and ``max_id`` of each entity's table."""
    return union_all(
        store.read(entity.table).selectExpr(
            f"'{entity.name}' AS entity",
            "count(*) AS row_count",
            f"CAST(max({entity.table.key or 'NULL'}) AS bigint) AS max_id",
        )
        for entity in ENTITIES
    )
