"""Input tables and output schemas that callers of the built-in queries can rely on, loaded from ``interfaces.ini``."""

import re
from configparser import ConfigParser
from pathlib import Path
from typing import NamedTuple

from tests.support import EXPORTED_TABLES
from tillhouse.model.spec import Table


class Interface(NamedTuple):
    tables: list[Table]
    columns: list[tuple[str, str]]


def _load_interfaces() -> dict[str, Interface]:
    config = ConfigParser()
    tables_by_name = {table.short_name: table for table in EXPORTED_TABLES}
    config.read(Path(__file__).with_suffix(".ini"))
    return {
        name: Interface(
            [
                tables_by_name[table_name]
                for table_name in config[name]["tables"].split()
            ],
            [
                tuple(column.split())
                for column in re.split(r",\s", config[name]["columns"])
            ],
        )
        for name in config.sections()
    }


INTERFACES = _load_interfaces()
