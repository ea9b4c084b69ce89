"""SQL expressions for parsing the lines of a CSV delivery.

Spark's CSV reader tolerates malformed quotes, skips empty lines and reads ``""`` as null. Ingestion must
account for every line and distinguish empty strings from null, so files are read as text and parsed here.
"""

from tillhouse.model.spec import MONEY, Field

# A field is either fully quoted, with quotes escaped as "", or unquoted, with no commas or quotes.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Accepted format for each type. Dates are month/day/year, with optional zero padding.
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    MONEY: "[+-]?[0-9]+(?:[.][0-9]+)?",
    "date": "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})",
}

# Values parsed as true (case-insensitive). All other values are false.
_TRUE_PATTERN = "true|t|1"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def split_sql(line: str) -> str:
    """Build SQL that splits ``line`` into an array of fields, preserving quotes; null if quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {_full_match_sql(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")}
            THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)
    END"""


def unquote_sql(field: str) -> str:
    """Build SQL that unquotes ``field``. An unquoted empty field is null; a quoted one is an empty string."""
    return f"""CASE
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        WHEN {field} != '' THEN {field}
    END"""


def try_cast_sql(expr: str, field: Field) -> str:
    """Build SQL that casts ``expr`` to the type of ``field``; null if it is malformed, out of range or too long."""
    if field.type == "string":
        return (
            f"IF(length({expr}) <= {field.max_length}, {expr}, NULL)"
            if field.max_length
            else expr
        )
    pattern = _TYPE_PATTERNS[field.type]
    cast_input = (
        f"regexp_replace({expr}, r'{pattern}', '$3-$1-$2')"
        if field.type == "date"
        else expr
    )
    return f"IF({_full_match_sql(expr, pattern)}, try_cast({cast_input} AS {field.type}), NULL)"


def flag_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a boolean, treating null as false."""
    return f"coalesce({_full_match_sql(expr, '(?i)' + _TRUE_PATTERN)}, false)"
