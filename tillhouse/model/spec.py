"""Table specifications shared by the readers, writers, CSV loader and constraint audit."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

MONEY = "decimal(20,4)"
TOTAL = "decimal(38,4)"
MEAN = "decimal(38,2)"


class RuntimeDefault(Enum):
    """Default values that are resolved when a job runs."""

    RUN_DATE = "run date"


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        type: Spark SQL type name.
        required: whether the column is non-nullable.
        max_length: maximum string length, in code points.
        parent: the referenced table, if this column is a foreign key.
        default: value used when a batch omits the column.
        formula: SQL expression from which the column is always computed.
        secret: whether to redact the value from audit output.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: Table | None = None
    default: object = None
    formula: str | None = None
    secret: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        key: the single-column primary key, if any.
        surrogate: whether to generate a surrogate key for rows written with a null ``key``.
        unique: the business key, a set of additional columns that are unique together.
        partition: a computed column used to partition the table on disk.
        sorted_by: sort order within each file, so that scans can skip row groups.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    surrogate: bool = False
    unique: tuple[str, ...] = ()
    partition: Field | None = None
    sorted_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def short_name(self) -> str:
        """The table name without the ``store_`` prefix used in source exports."""
        return self.name.removeprefix("store_")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The declared fields, followed by the partition column if there is one."""
        return (*self.fields, self.partition) if self.partition else self.fields

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format ``fields`` as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def id_field(name: str) -> Field:
    """Define a required 64-bit id column."""
    return Field(name, "bigint", required=True)


def text(
    name: str, max_length: int | None = None, required: bool = True, **options
) -> Field:
    """Define a string column, required by default."""
    return Field(name, "string", required=required, max_length=max_length, **options)


def foreign_key(parent: Table, name: str | None = None, required: bool = True) -> Field:
    """Define a foreign key column. Its name defaults to that of the parent's primary key."""
    return Field(name or parent.key, "bigint", required=required, parent=parent)


def run_date_field(name: str) -> Field:
    """Define a required date column that defaults to the run date."""
    return Field(name, "date", required=True, default=RuntimeDefault.RUN_DATE)


def month_partition_field(name: str, date_expr: str) -> Field:
    """Define a partition column that truncates the SQL expression ``date_expr`` to the first day of the month."""
    return Field(name, "date", formula=f"trunc({date_expr}, 'month')")
