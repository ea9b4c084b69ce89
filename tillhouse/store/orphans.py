"""Copy the store tables, quarantining rows that violate referential integrity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import LINE_VALUE
from tillhouse.ingest.entities import LOAD_STAGES
from tillhouse.model.spec import TOTAL, Field, Table, text
from tillhouse.model.store import SALE_PRODUCTS, STORE_TABLES
from tillhouse.operators.merge import union_all
from tillhouse.session import materialise, run_concurrently, temporary_scratch
from tillhouse.sources.database import Database, Load
from tillhouse.sources.tables import Tables

# ``reference`` names a foreign key column whose parent row was not copied.
# ``is_orphan`` is true if that parent is also missing from the source.
UNRESOLVED_ROWS = Table(
    "unresolved_rows",
    (
        text("table_name"),
        text("reference"),
        Field("is_orphan", "boolean"),
        text("row_json"),
        Field("revenue", TOTAL),
    ),
)


def copy_without_orphans(source: Tables, target: Database) -> DataFrame:
    """Copy rows whose non-null foreign keys all match a copied row, and quarantine the rest in ``UNRESOLVED_ROWS``.

    All ten tables are committed atomically. Returns a per-table report read back from storage: ``kept_rows``,
    ``orphan_rows``, ``dependent_rows`` (quarantined only because a parent was) and the value of the
    quarantined order lines.
    """
    valid_by_table: dict[Table, DataFrame] = {}

    def copy_valid_rows(table: Table, transaction: Load) -> DataFrame:
        validated = _with_reference_failure(table, source, valid_by_table)
        valid_by_table[table] = transaction.replace(
            table, validated.filter("failure IS NULL").select(*table.columns)
        )
        non_secret_columns = ", ".join(
            field.name for field in table.fields if not field.secret
        )
        return validated.filter("failure IS NOT NULL").selectExpr(
            f"'{table.name}' AS table_name",
            "failure.*",
            f"to_json(struct({non_secret_columns})) AS row_json",
            f"CAST({LINE_VALUE if table is SALE_PRODUCTS else 'NULL'} AS {TOTAL}) AS revenue",
        )

    with temporary_scratch(target.spark), target.load("copy") as transaction:
        unresolved = []
        for stage in LOAD_STAGES:
            unresolved += run_concurrently(
                target.spark,
                [
                    partial(copy_valid_rows, entity.table, transaction)
                    for entity in stage
                ],
            )
        transaction.replace(UNRESOLVED_ROWS, union_all(unresolved))
    return _build_quarantine_report(target)


def _with_reference_failure(
    table: Table, source: Tables, valid_by_table: dict[Table, DataFrame]
) -> DataFrame:
    """Add a ``failure`` struct describing one unresolved foreign key, or null if all of them resolve.

    Failures with ``is_orphan`` set take precedence.
    """
    df = source.read(table)
    failure_exprs = ["CAST(NULL AS struct<is_orphan: boolean, reference: string>)"]
    for field in (field for field in table.fields if field.parent):
        orphan_flag = f"_{field.name}_is_orphan"
        unresolved_keys = _find_unresolved_keys(
            source.read(table),
            field,
            source.read(field.parent),
            valid_by_table[field.parent],
        )
        df = df.join(unresolved_keys.toDF(field.name, orphan_flag), field.name, "left")
        failure_exprs.append(
            f"IF({orphan_flag} IS NULL, NULL, struct({orphan_flag} AS is_orphan, '{field.name}' AS reference))"
        )
    return df.withColumn(
        "failure", F.expr(f"array_max(array({', '.join(failure_exprs)}))")
    )


def _find_unresolved_keys(
    children: DataFrame, field: Field, parents: DataFrame, valid_parents: DataFrame
) -> DataFrame:
    """Return the foreign key values missing from ``valid_parents``, with an ``is_orphan`` flag.

    Only key columns are read. The result is usually small enough to broadcast, which avoids shuffling full rows.
    """
    parent_key = field.parent.key
    keys_by_origin = {
        "child": children.select(field.name),
        "parent": parents.select(parent_key),
        "kept": valid_parents.select(parent_key),
    }
    tagged_keys = union_all(
        keys.toDF("value").withColumn("holder", F.lit(origin))
        for origin, keys in keys_by_origin.items()
    )
    key_presence = (
        tagged_keys.dropna()
        .groupBy("value")
        .agg(
            *(
                F.bool_or(F.col("holder") == origin).alias(origin)
                for origin in keys_by_origin
            )
        )
    )
    return materialise(
        key_presence.filter("child AND NOT kept").selectExpr(
            "value", "NOT parent AS is_orphan"
        )
    )


def _build_quarantine_report(target: Database) -> DataFrame:
    valid_counts = union_all(
        target.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS kept_rows"
        )
        for table in STORE_TABLES
    )
    quarantine_stats = (
        target.read(UNRESOLVED_ROWS)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(is_orphan) AS orphan_rows"),
            F.expr("count_if(NOT is_orphan) AS dependent_rows"),
            F.sum("revenue").alias("revenue"),
        )
    )
    revenue = F.when(
        F.col("table_name") == SALE_PRODUCTS.name, F.expr("coalesce(revenue, 0)")
    )
    joined = valid_counts.join(quarantine_stats, "table_name", "left").fillna(
        0, ["orphan_rows", "dependent_rows"]
    )
    return joined.withColumn("quarantined_revenue", revenue).drop("revenue")
