"""Validate incoming records against the store tables and split them into accepted and rejected rows.

A record's verdict is the first of these that applies:

``malformed``
    The record cannot be parsed.
``blank_key``
    Its identifying field is missing.
``no_parent``
    A foreign key has no matching parent row, or a required foreign key is null.
``already_stored``
    Its business key already exists in the target table.
``missing_value``
    Another required field is null.
``repeated``
    It duplicates the business key of an earlier accepted record.
``accepted``
    All checks passed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import flag_sql
from tillhouse.ingest.entities import Entity
from tillhouse.ingest.records import MALFORMED, parse_records
from tillhouse.model.store import QUARANTINE
from tillhouse.operators.conform import conform
from tillhouse.operators.keys import highest_key
from tillhouse.operators.merge import find_matching_keys
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.operators.skew import distinct_keys, flag_first
from tillhouse.session import is_broadcastable, materialise
from tillhouse.sources.tables import Tables

ACCEPTED = "accepted"
BLANK_KEY = "blank_key"
NO_PARENT = "no_parent"
ALREADY_STORED = "already_stored"
MISSING_VALUE = "missing_value"
DUPLICATE = "repeated"

IS_ACCEPTED = f"verdict = '{ACCEPTED}'"
FILE_ORDER = ("file_name", "line_no")


def judge_records(
    lines: DataFrame, entity: Entity, store: Tables, last_id: int | None = None
) -> DataFrame:
    """Validate the entity's records, returning each one's ``verdict`` and, if accepted, its fields and new id.

    Accepted records get consecutive ids in file order after the table's maximum id, because later files in
    a delivery reference them by those ids. Pass that maximum as ``last_id`` to avoid a table scan. The
    result is materialised, so it stays valid when the accepted rows are appended to ``store``.
    """
    table = entity.table
    records = with_verdict(parse_records(lines, entity), entity, store)
    if table.unique:
        records = flag_first(
            records, [*table.unique, "verdict"], FILE_ORDER, "_is_first"
        )
        records = records.withColumn(
            "verdict",
            F.expr(f"IF({IS_ACCEPTED} AND NOT _is_first, '{DUPLICATE}', verdict)"),
        )

    field_exprs = {
        field.name: (
            flag_sql(field.name)
            if table.field(field.name).type == "boolean"
            else field.name
        )
        for field in entity.fields
    }
    output_exprs = [
        f"IF({IS_ACCEPTED}, {expr}, NULL) AS {name}"
        for name, expr in field_exprs.items()
    ]
    records = records.selectExpr(*lines.columns, "verdict", *output_exprs)
    if not table.key:
        return materialise(records)

    accepted_first = [F.expr(f"NOT {IS_ACCEPTED}"), *FILE_ORDER]
    if last_id is None:
        last_id = highest_key(store.read(table), table.key)
    keyed = with_row_numbers(records, accepted_first, table.key, after=last_id)
    return keyed.selectExpr(
        *lines.columns,
        "verdict",
        f"IF({IS_ACCEPTED}, {table.key}, NULL) AS {table.key}",
        *field_exprs,
    )


def accepted_rows(validated: DataFrame, entity: Entity, load_date: date) -> DataFrame:
    """Return the accepted records, conformed to the schema of the entity's table."""
    return conform(validated.filter(IS_ACCEPTED), entity.table, load_date)


def rejected_rows(validated: DataFrame, load_date: date) -> DataFrame:
    """Return the rejected records, conformed to the quarantine schema."""
    return conform(validated.filter(f"NOT {IS_ACCEPTED}"), QUARANTINE, load_date)


def with_verdict(records: DataFrame, entity: Entity, store: Tables) -> DataFrame:
    """Add a ``verdict`` column from every check except deduplication within the delivery."""
    incoming = records

    def prepare_lookup_keys(
        stored_keys: DataFrame, deduplicate: bool = False
    ) -> DataFrame:
        if not is_broadcastable(stored_keys):
            return find_matching_keys(incoming, stored_keys)
        return (
            distinct_keys(stored_keys, stored_keys.columns)
            if deduplicate
            else stored_keys
        )

    orphan_checks = []
    null_checks = []
    existing_key_checks = []
    for field in entity.fields:
        if field.parent:
            match_col = f"_has_{field.name}"
            parents = prepare_lookup_keys(
                store.read(field.parent).selectExpr(
                    f"{field.parent.key} AS {field.name}"
                )
            )
            records = records.join(
                parents.selectExpr("*", f"true AS {match_col}"), field.name, "left"
            )
            orphan_checks.append(
                f"{match_col} IS NULL"
                if field.required
                else f"({match_col} IS NULL AND {field.name} IS NOT NULL)"
            )
        elif field.required:
            null_checks.append(f"{field.name} IS NULL")
    if business_key := list(entity.table.unique):
        # Without a surrogate key, the business key is the primary key and is already unique.
        existing_keys = prepare_lookup_keys(
            store.read(entity.table).select(*business_key).dropna(),
            deduplicate=bool(entity.table.key),
        )
        records = records.join(
            existing_keys.selectExpr("*", "true AS _is_stored"), business_key, "left"
        )
        existing_key_checks.append("_is_stored")

    checks = {
        MALFORMED: ["is_malformed"],
        BLANK_KEY: [entity.blank_key],
        NO_PARENT: orphan_checks,
        ALREADY_STORED: existing_key_checks,
        MISSING_VALUE: null_checks,
    }
    cases = " ".join(
        f"WHEN {' OR '.join(exprs)} THEN '{verdict}'"
        for verdict, exprs in checks.items()
        if exprs
    )
    return records.selectExpr("*", f"CASE {cases} ELSE '{ACCEPTED}' END AS verdict")
