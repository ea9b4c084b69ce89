"""Valid order statuses in the warehouse. Code matching is case- and whitespace-sensitive."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Status(NamedTuple):
    code: str
    group: str
    is_final: bool


# Rows of the status dimension, in surrogate key order (1 to 5).
STATUSES = (
    Status("Not sent", "Active", False),
    Status("Processing", "Active", False),
    Status("Shipped", "Active", False),
    Status("Delivered", "Completed", True),
    Status("Cancelled", "Cancelled", True),
)

STATUS_CODES = [status.code for status in STATUSES]
FINAL_CODES = [status.code for status in STATUSES if status.is_final]
DEFAULT_STATUS = STATUS_CODES[0]


def known_status(status_col: str) -> Column:
    """Return the value of ``status_col`` if it is a valid status code, otherwise null."""
    return F.when(F.col(status_col).isin(STATUS_CODES), F.col(status_col))


def effective_status(latest_update_col: str, order_status_col: str) -> Column:
    """Return the latest update's status if valid, else the order's status if valid, else the default."""
    return F.coalesce(
        known_status(latest_update_col),
        known_status(order_status_col),
        F.lit(DEFAULT_STATUS),
    )


def status_key(status_col: str) -> Column:
    """Return the dimension key for the valid status code in ``status_col``."""
    return F.array_position(F.lit(STATUS_CODES), F.col(status_col))
