"""Parse raw CSV lines into typed records, then stage and profile them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import split_sql, try_cast_sql, unquote_sql
from tillhouse.ingest.entities import ENTITIES, Entity
from tillhouse.model.store import QUARANTINE
from tillhouse.operators.conform import conform
from tillhouse.operators.merge import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.sink import WorkTables

MALFORMED = "malformed"


def parse_records(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's lines, skipping headers, and add one typed column per field plus ``is_malformed``.

    A record is malformed if its quoting or field count is invalid, or if a non-null value does not fit its
    column's type or length.
    """
    fields = entity.fields
    unquote_exprs = [
        f"{unquote_sql(f'get(_fields, {index})')} AS _{field.name}"
        for index, field in enumerate(fields)
    ]
    cast_exprs = [
        f"{try_cast_sql(f'_{field.name}', field)} AS {field.name}" for field in fields
    ]
    malformed_checks = [f"_fields IS NULL OR size(_fields) != {len(fields)}"]
    malformed_checks += [
        f"(_{field.name} IS NOT NULL AND {field.name} IS NULL)" for field in fields
    ]
    # Exploding a one-element array leaves the rows unchanged but stops Spark from inlining the expression into
    # every downstream filter that references it, which would split each line dozens of times.
    return (
        lines.filter(f"entity = '{entity.name}' AND line_no > 1")
        .selectExpr("*", f"explode(array({split_sql('line_text')})) AS _fields")
        .selectExpr("*", f"inline(array(struct({', '.join(unquote_exprs)})))")
        .selectExpr(
            *lines.columns,
            *cast_exprs,
            f"{' OR '.join(malformed_checks)} AS is_malformed",
        )
    )


def stage_delivery(lines: DataFrame, staging: WorkTables, load_date: date) -> None:
    """Overwrite the nine typed staging tables with the well-formed records and quarantine the rest.

    Records are not validated against the store tables, so this previews a delivery before it is loaded.
    """
    records = {entity: parse_records(lines, entity) for entity in ENTITIES}
    malformed = union_all(
        df.filter("is_malformed").selectExpr(*lines.columns) for df in records.values()
    )
    batches = {
        entity.staging_table: df.filter("NOT is_malformed")
        for entity, df in records.items()
    }
    batches[QUARANTINE] = malformed.withColumn("verdict", F.lit(MALFORMED))
    writes = [
        partial(staging.replace, table, conform(df, table, load_date))
        for table, df in batches.items()
    ]
    run_concurrently(staging.spark, writes)


def profile_fields(staging: WorkTables) -> DataFrame:
    """Return total, null, empty and distinct counts per staged field, with the entity's malformed record count."""

    def unpivot_fields(entity: Entity) -> DataFrame:
        stack_args = ", ".join(
            f"'{field.name}', CAST({field.name} AS string)" for field in entity.fields
        )
        return staging.read(entity.staging_table).selectExpr(
            f"'{entity.name}' AS entity",
            f"stack({len(entity.fields)}, {stack_args}) AS (field_name, value)",
        )

    profiles = (
        union_all(map(unpivot_fields, ENTITIES))
        .groupBy("entity", "field_name")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(value = '') AS empty_count"),
            F.expr("count(DISTINCT value) AS distinct_count"),
        )
    )
    malformed_counts = (
        staging.read(QUARANTINE)
        .groupBy("entity")
        .agg(F.expr("count(*) AS malformed_records"))
    )
    field_rows = ", ".join(
        f"('{entity.name}', '{field.name}')"
        for entity in ENTITIES
        for field in entity.fields
    )
    return (
        staging.spark.sql(f"VALUES {field_rows} AS fields(entity, field_name)")
        .join(malformed_counts, "entity", "left")
        .join(profiles, ["entity", "field_name"], "left")
        .fillna(0)
    )
