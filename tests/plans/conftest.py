from contextlib import contextmanager

import pytest

from tests.shops import nine_order_delivery
from tests.support import write_csv_files
from tillhouse.defaults import RUN_DATE
from tillhouse.model.spec import Table
from tillhouse.plans.store_load import load_delivery
from tillhouse.sources.database import Database, Load


@pytest.fixture(scope="session")
def nine_orders(spark, tmp_path_factory) -> Database:
    """Return a store database loaded with the nine-order delivery. Tests must treat it as read-only."""
    store = Database.scratch(spark)
    load_delivery(
        write_csv_files(
            tmp_path_factory.mktemp("nine") / "files", nine_order_delivery()
        ),
        store,
        RUN_DATE,
    )
    return store


@pytest.fixture
def dying_while_writing():
    """Return a context manager that simulates a crash between writing a table's files and committing them."""

    @contextmanager
    def inject_failure(failing_table: Table):
        original_write = Load._write

        def write_then_fail(transaction, table, rows, mode):
            result = original_write(transaction, table, rows, mode)
            if table is failing_table:
                raise ConnectionAbortedError
            return result

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            ConnectionAbortedError
        ):
            patch.setattr(Load, "_write", write_then_fail)
            yield

    return inject_failure
