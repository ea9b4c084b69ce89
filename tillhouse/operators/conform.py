"""Conform a batch to a table's schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import RuntimeDefault, Field, Table


def conform(batch: DataFrame, table: Table, run_date: date | None = None) -> DataFrame:
    """Return the batch with exactly the table's columns and types.

    Missing columns get their declared default, and computed columns are derived from their formula. Defaults
    never replace nulls in a supplied column. A missing surrogate key is left null, to be assigned on write.
    """
    input_columns = set(batch.columns)
    missing = [
        field
        for field in table.fields
        if field.name not in input_columns and not field.formula
    ]
    if missing:
        batch = batch.withColumns(
            {
                field.name: F.lit(_resolve_default(field, table, run_date))
                for field in missing
            }
        )
    return batch.selectExpr(
        *(
            f"CAST({field.formula or field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )


def _resolve_default(field: Field, table: Table, run_date: date | None) -> object:
    if field.default is RuntimeDefault.RUN_DATE:
        if run_date is None:
            raise ValueError(
                f"{table.name}.{field.name} defaults to the run date, and none was given"
            )
        return run_date
    is_generated = table.surrogate and field.name == table.key
    if field.default is None and field.required and not is_generated:
        raise ValueError(f"{table.name}.{field.name} is required and has no default")
    return field.default
