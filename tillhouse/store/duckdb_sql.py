"""Independent DuckDB reference queries, used to test the table-maintenance queries.

The first constants are SQL fragments shared with the other packages' reference queries. All queries read
the store tables through views of the same name.
"""


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for the quotient, rounded half away from zero to two decimal places.

    Uses integer arithmetic because DuckDB's regular division is floating-point.
    """
    numerator, denominator = (
        f"(({value}) * 10000)::HUGEINT" for value in (dividend, divisor)
    )
    cents = f"sign({numerator}) * sign({denominator}) * ((200 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0))"
    return f"(({cents})::DECIMAL(35,0) * 0.01)::DECIMAL(38,2)"


TODAY = "DATE '2027-01-06'"
PREVIOUS_RUN = "DATE '2025-12-31'"
IN_CALENDAR = "year(ordered_at) BETWEEN 2025 AND 2027"
KNOWN_STATUS_CODES = "('Not sent', 'Processing', 'Shipped', 'Delivered', 'Cancelled')"

LINES_WITH_VALUE = "(SELECT *, amount * price_per_piece::DECIMAL(38,4) AS value FROM store_sale_products)"
ORDER_LINES = f"(SELECT * FROM {LINES_WITH_VALUE} JOIN store_sale USING (sale_id))"
CATEGORY_HIERARCHY = (
    "(SELECT * FROM store_subcategory JOIN store_category USING (category_id))"
)
CATALOGUE = (
    f"(SELECT * FROM store_product JOIN {CATEGORY_HIERARCHY} USING (subcategory_id))"
)


def order_statuses(update_filter: str = "true") -> str:
    """Build a subquery that resolves each order's status from the updates matching ``update_filter``."""
    return f"""(
        SELECT sale_id,
               CASE WHEN status_change IN {KNOWN_STATUS_CODES} THEN 'history'
                    WHEN shipping_status IN {KNOWN_STATUS_CODES} THEN 'order' ELSE 'default' END AS status_source,
               CASE status_source WHEN 'history' THEN status_change
                                  WHEN 'order' THEN shipping_status ELSE 'Not sent' END AS status_code
        FROM store_sale LEFT JOIN (
            SELECT sale_id, status_change FROM store_status_update WHERE {update_filter}
            QUALIFY 1 = row_number() OVER (
                PARTITION BY sale_id ORDER BY update_date DESC NULLS FIRST, status_update_id DESC)
        ) USING (sale_id)
    )"""


ORDERS_PER_STORED_MONTH = f"""
SELECT date_trunc('month', ordered_at)::DATE AS order_month, count(*) AS row_count,
       count(*) FILTER (is_paid) AS paid_orders,
       count(*) FILTER (loaded_on > {PREVIOUS_RUN}) AS second_append_rows,
       min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id
FROM store_sale GROUP BY ALL
"""

UPDATES_NOT_YET_STORED = f"""
SELECT * FROM store_status_update
ANTI JOIN (FROM store_status_update WHERE loaded_on <= {PREVIOUS_RUN}) USING (sale_id, status_change, update_date)
"""

NUMBERED_LINES = f"""
SELECT *, row_number() OVER (ORDER BY batch_no, sale_id, product_id) AS line_key
FROM (SELECT sale_id, product_id, if(loaded_on <= {PREVIOUS_RUN}, 1, 2) AS batch_no
      FROM store_sale_products LEFT JOIN store_sale USING (sale_id))
"""

_REQUIRED_COLUMNS = {
    "store_category": "category_id category_name",
    "store_subcategory": "subcategory_id category_id subcategory_name",
    "store_product": "product_id product_name description price stock subcategory_id",
    "store_address": "address_id address_type country state town zip address_line",
    "store_customer": "customer_id first_name last_name email telephone password_hash",
    "store_customer_addresses": "customer_id address_id",
    "store_sale": "sale_id shipping_status customer_id address_id is_paid loaded_on",
    "store_sale_products": "sale_id product_id amount price_per_piece",
    "store_status_update": "status_update_id sale_id status_change loaded_on",
    "customer_extracts": "telephone",
}
_MAX_LENGTHS = {
    "store_category": {"category_name": 50, "logo": 50},
    "store_subcategory": {"subcategory_name": 50},
    "store_product": {"public_id": 12, "product_name": 100, "description": 5000},
    "store_address": {
        "address_type": 50,
        "country": 50,
        "state": 50,
        "town": 50,
        "zip": 20,
        "address_line": 100,
    },
    "store_customer": {
        "first_name": 50,
        "last_name": 50,
        "email": 320,
        "telephone": 30,
        "password_hash": 50,
    },
    "store_sale": {"shipping_status": 30},
    "store_status_update": {"status_change": 500},
}
_UNIQUE_KEYS = {
    "store_category": "category_id category_name",
    "store_subcategory": "subcategory_id subcategory_name",
    "store_product": "product_id public_id",
    "store_address": "address_id",
    "store_customer": "customer_id email",
    "store_customer_addresses": "customer_id,address_id",
    "store_sale": "sale_id",
    "store_sale_products": "sale_id,product_id",
    "store_status_update": "status_update_id",
    "product_extracts": "product_id,extract_date",
    "customer_extracts": "customer_id,extract_date",
}
_FOREIGN_KEYS = {
    "store_subcategory": {"category_id": "category"},
    "store_product": {"subcategory_id": "subcategory"},
    "store_customer": {"default_address_id": "address"},
    "store_customer_addresses": {"customer_id": "customer", "address_id": "address"},
    "store_sale": {"customer_id": "customer", "address_id": "address"},
    "store_sale_products": {"sale_id": "sale", "product_id": "product"},
    "store_status_update": {"sale_id": "sale"},
}


def _constraint_checks():
    for table, columns in _REQUIRED_COLUMNS.items():
        for column in columns.split():
            yield table, "not_null", column, f"WHERE {column} IS NULL"
    for table, limits in _MAX_LENGTHS.items():
        for column, limit in limits.items():
            yield table, "length", column, f"WHERE length({column}) > {limit}"
    for table, keys in _UNIQUE_KEYS.items():
        for key in keys.split():
            key_not_null = " AND ".join(
                f"{column} IS NOT NULL" for column in key.split(",")
            )
            yield table, "unique", key, f"WHERE {key_not_null} QUALIFY count(*) OVER (PARTITION BY {key}) > 1"
    for table, parents in _FOREIGN_KEYS.items():
        for column, parent in parents.items():
            parent_missing = f"{column} NOT IN (SELECT {parent}_id FROM store_{parent})"
            yield table, "foreign_key", column, f"WHERE {column} IS NOT NULL AND {parent_missing}"


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, '{columns}' AS column_names, count(*) AS violations
        FROM (SELECT * FROM {table} {violation_clause}) HAVING count(*) > 0"""
    for table, rule, columns, violation_clause in _constraint_checks()
)

ROWS_PER_TABLE = " UNION ALL ".join(
    [
        *(
            f"SELECT '{name}' AS table_name, true AS table_exists, count(*) AS row_count, 9 AS tables_found FROM {name}"
            for name in _REQUIRED_COLUMNS
            if name.startswith("store_")
        ),
        "SELECT 'store_refund', false, NULL, 9",
    ]
)

# Foreign keys per table, as column -> parent table. Tables are in dependency order, parents first.
_REFERENCES = {
    "category": {},
    "address": {},
    "subcategory": {"category_id": "category"},
    "product": {"subcategory_id": "subcategory"},
    "customer": {"default_address_id": "address"},
    "customer_addresses": {"customer_id": "customer", "address_id": "address"},
    "sale": {"customer_id": "customer", "address_id": "address"},
    "sale_products": {"sale_id": "sale", "product_id": "product"},
    "status_update": {"sale_id": "sale"},
}


def _valid_references_predicate(table: str, parent_prefix: str) -> str:
    conditions = (
        f"({column} IS NULL OR {column} IN (SELECT {parent}_id FROM {parent_prefix}_{parent}))"
        for column, parent in _REFERENCES[table].items()
    )
    return " AND ".join(["true", *conditions])


_VALID_ROWS_CTES = ", ".join(
    f"kept_{table} AS (FROM store_{table} WHERE {_valid_references_predicate(table, 'kept')})"
    for table in _REFERENCES
)

ROW_COUNTS_BY_REFERENCE_STATUS = f"WITH {_VALID_ROWS_CTES}" + " UNION ALL ".join(
    f"""
    SELECT 'store_{table}' AS table_name, count(*) FILTER (stays) AS kept_rows,
           count(*) FILTER (NOT whole) AS orphan_rows, count(*) FILTER (whole AND NOT stays) AS dependent_rows,
           {"coalesce(sum(value) FILTER (NOT stays), 0)" if table == "sale_products" else "NULL"}::DECIMAL(38,4)
               AS quarantined_revenue
    FROM (SELECT *, {_valid_references_predicate(table, "kept")} AS stays, {_valid_references_predicate(table, "store")} AS whole
          FROM {LINES_WITH_VALUE if table == "sale_products" else f"store_{table}"})"""
    for table in _REFERENCES
)
