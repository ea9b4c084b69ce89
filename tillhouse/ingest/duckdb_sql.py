"""Independent DuckDB SQL reference implementation of the dry-run loads, used by the tests."""

from typing import NamedTuple


class _Layout(NamedTuple):
    """An entity's schema and validation rules. ``fields`` maps each field to its type, or max length for text."""

    fields: dict[str, int | str]
    blank: str = "false"
    parents: dict[str, str] = {}
    business_key: str = ""
    required: str = ""


_MONEY = "DECIMAL(20,4)"

LAYOUTS = {
    "category": _Layout(
        {"category_name": 50, "logo": 50},
        "nullif(category_name, '') IS NULL",
        {},
        "category_name",
    ),
    "subcategory": _Layout(
        {"category_id": "BIGINT", "subcategory_name": 50},
        "nullif(subcategory_name, '') IS NULL",
        {"category_id": "category"},
        "subcategory_name",
    ),
    "product": _Layout(
        {
            "public_id": 12,
            "product_name": 100,
            "description": 5000,
            "price": _MONEY,
            "stock": "INT",
            "subcategory_id": "BIGINT",
        },
        "public_id IS NULL",
        {"subcategory_id": "subcategory"},
        "public_id",
        "product_name description price stock",
    ),
    "address": _Layout(
        {
            "address_type": 50,
            "country": 50,
            "state": 50,
            "town": 50,
            "zip": 20,
            "address_line": 100,
        },
        "nullif(address_line, '') IS NULL",
        required="address_type country state town zip",
    ),
    "customer": _Layout(
        {
            "first_name": 50,
            "last_name": 50,
            "email": 320,
            "telephone": 30,
            "default_address_id": "BIGINT",
            "password_hash": 50,
        },
        "email IS NULL",
        {"default_address_id": "address"},
        "email",
        "first_name last_name telephone password_hash",
    ),
    "customer_addresses": _Layout(
        {"customer_id": "BIGINT", "address_id": "BIGINT"},
        parents={"customer_id": "customer", "address_id": "address"},
        business_key="customer_id address_id",
    ),
    "sale": _Layout(
        {
            "ordered_at": "DATE",
            "shipping_status": 30,
            "customer_id": "BIGINT",
            "address_id": "BIGINT",
            "is_paid": 10,
        },
        parents={"customer_id": "customer", "address_id": "address"},
        required="shipping_status",
    ),
    "sale_products": _Layout(
        {
            "sale_id": "BIGINT",
            "product_id": "BIGINT",
            "amount": "INT",
            "price_per_piece": _MONEY,
        },
        parents={"sale_id": "sale", "product_id": "product"},
        business_key="sale_id product_id",
        required="amount price_per_piece",
    ),
    "status_update": _Layout(
        {"sale_id": "BIGINT", "status_change": 500, "update_date": "DATE"},
        parents={"sale_id": "sale"},
        required="status_change",
    ),
}

PAIR_ENTITIES = ("customer_addresses", "sale_products")


def _try_cast_sql(expr: str, field_type: int | str) -> str:
    if isinstance(field_type, int):
        return f"if(length({expr}) <= {field_type}, {expr}, NULL)"
    if field_type == "DATE":
        matches_format = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d\d\d\d') AND {expr} NOT LIKE '%0000'"
        return f"if({matches_format}, try_strptime({expr}, '%m/%d/%Y')::DATE, NULL)"
    number_pattern = r"[-+]?\d+(\.\d+)?" if field_type == _MONEY else r"[-+]?\d+"
    return f"if(regexp_full_match({expr}, '{number_pattern}'), try_cast({expr} AS {field_type}), NULL)"


def _parsed_records_sql(entity: str) -> str:
    fields = LAYOUTS[entity].fields
    line_pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(fields)) + "$"
    unquote_exprs = (
        f"""if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), nullif(raw.{name}, '')) AS {name}_text"""
        for name in fields
    )
    cast_exprs = (
        f"{_try_cast_sql(f'{name}_text', field_type)} AS {name}"
        for name, field_type in fields.items()
    )
    cast_failures = (f"({name} IS NULL) != ({name}_text IS NULL)" for name in fields)
    return f"""(
        SELECT line_id, file_name, line_no, {", ".join(cast_exprs)}, NOT shaped OR {" OR ".join(cast_failures)} AS malformed
        FROM (SELECT *, {", ".join(unquote_exprs)}
              FROM (SELECT *, regexp_matches(line_text, '{line_pattern}') AS shaped,
                           regexp_extract(line_text, '{line_pattern}', {list(fields)}) AS raw
                    FROM csv_lines WHERE entity = '{entity}' AND line_no > 1))
    )"""


def verdicts_sql(entity: str, with_delivered_parents: bool = False) -> str:
    """Build the SQL for each record's verdict. Parents in the same delivery are read from ``judged_<parent>``."""
    layout = LAYOUTS[entity]
    orphan_checks = ["false"]
    for column, parent in layout.parents.items():
        parent_ids = f"SELECT {parent}_id FROM store_{parent}"
        if with_delivered_parents:
            parent_ids += f" UNION SELECT {parent}_id FROM judged_{parent} WHERE verdict = 'accepted'"
        orphan_checks.append(
            f"if({column} IS NULL, {column != 'default_address_id'}, {column} NOT IN ({parent_ids}))"
        )
    null_checks = [
        "false",
        *(f"{column} IS NULL" for column in layout.required.split()),
    ]
    key_columns = layout.business_key.split()
    key_match = (
        " AND ".join(f"kept.{column} = record.{column}" for column in key_columns)
        or "false"
    )

    output_exprs = {name: name for name in layout.fields if name != "password_hash"}
    if "is_paid" in output_exprs:
        output_exprs["is_paid"] = "(lower(is_paid) IN ('true', 't', '1')) IS TRUE"
    if entity not in PAIR_ENTITIES:
        max_id = f"(SELECT coalesce(max({entity}_id), 0) FROM store_{entity})"
        row_number = (
            "row_number() OVER (PARTITION BY verdict ORDER BY file_name, line_no)"
        )
        output_exprs = {f"{entity}_id": f"{max_id} + {row_number}", **output_exprs}
    columns = (
        f"if(verdict = 'accepted', {expr}, NULL) AS {name}"
        for name, expr in output_exprs.items()
    )
    return f"""
        SELECT line_id, verdict, {", ".join(columns)}
        FROM (SELECT *, coalesce(fault, if(row_number() OVER copies > 1, 'repeated', 'accepted')) AS verdict
              FROM (SELECT *, CASE
                        WHEN malformed THEN 'malformed'
                        WHEN {layout.blank} THEN 'blank_key'
                        WHEN {" OR ".join(orphan_checks)} THEN 'no_parent'
                        WHEN EXISTS (FROM store_{entity} kept WHERE {key_match}) THEN 'already_stored'
                        WHEN {" OR ".join(null_checks)} THEN 'missing_value' END AS fault
                    FROM {_parsed_records_sql(entity)} record)
              WINDOW copies AS (PARTITION BY fault, {", ".join(key_columns) or "line_id"} ORDER BY file_name, line_no))
    """


CATEGORY_VERDICTS = verdicts_sql("category")
SUBCATEGORY_VERDICTS = verdicts_sql("subcategory")
PRODUCT_VERDICTS = verdicts_sql("product")
ADDRESS_VERDICTS = verdicts_sql("address")
CUSTOMER_VERDICTS = verdicts_sql("customer")
SAVED_ADDRESS_VERDICTS = verdicts_sql("customer_addresses")
SALE_VERDICTS = verdicts_sql("sale")
ORDER_LINE_VERDICTS = verdicts_sql("sale_products")
STATUS_UPDATE_VERDICTS = verdicts_sql("status_update")

_PROFILE_QUERIES = (
    f"""SELECT '{entity}' AS entity, '{name}' AS field_name,
               count(*) FILTER (malformed) AS malformed_records,
               count(*) FILTER (NOT malformed) AS record_count,
               count(*) FILTER (NOT malformed AND {name} IS NULL) AS null_count,
               count(*) FILTER (NOT malformed AND {name}::VARCHAR = '') AS empty_count,
               count(DISTINCT {name}) FILTER (NOT malformed) AS distinct_count
        FROM parsed_{entity}"""
    for entity, layout in LAYOUTS.items()
    for name in layout.fields
)

FIELD_PROFILES = f"""
WITH {", ".join(f"parsed_{entity} AS MATERIALIZED {_parsed_records_sql(entity)}" for entity in LAYOUTS)}
{" UNION ALL ".join(_PROFILE_QUERIES)}
"""
