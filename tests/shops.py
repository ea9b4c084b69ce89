"""Two small shop datasets for tests. All names, addresses, passwords and malformed records are synthetic."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tillhouse.functions.statuses import STATUS_CODES
from tillhouse.model import store
from tillhouse.model.spec import Table

# Orders 1 to 9: the header (date in 2026, customer, paid flag, order status), line items and status history.
_NINE_ORDERS = [
    (
        "1/15,1,TRUE,Delivered",
        ["3,1,29.99", "4,2,29.99", "9,1,29.99", "10,1,79.99"],
        ["Cancelled,1/15", "Processing,3/10", "Shipped,11/17", "Delivered,4/8"],
    ),
    (
        "3/10,2,FALSE,Shipped",
        ["5,1,49.99"],
        ["Cancelled,1/19", "Processing,9/29", "Shipped,7/13"],
    ),
    (
        "11/17,5,TRUE,Delivered",
        ["3,1,209.99", "6,1,89.99", "7,2,39.99", "8,1,49.99"],
        ["Processing,10/1"],
    ),
    (
        "4/8,4,TRUE,Shipped",
        ["1,1,59.99"],
        ["Cancelled,12/16", "Cancelled,1/15", "Shipped,3/10", "Delivered,11/17"],
    ),
    ("1/19,3,FALSE,Shipped", ["6,1,59.99", "9,2,99.99"], ["Processing,4/8"]),
    ("9/29,6,FALSE,Delivered", ["5,1,19.99", "8,2,109.99"], []),
    ("7/13,7,TRUE,Shipped", ["1,1,29.99"], []),
    ("10/1,9,FALSE,Delivered", ["2,1,49.99"], []),
    ("12/16,8,TRUE,Delivered", ["3,1,89.99"], []),
]


def nine_order_delivery() -> dict[str, list[str]]:
    """Return CSV records that seed an empty store with nine orders, few enough to verify every report by hand."""
    records = {
        "category": [
            f"{name},logo.png"
            for name in ("Electronics", "Clothing", "Home & Kitchen", "Books", "Toys")
        ],
        "subcategory": [f"{(i + 1) // 2},Shelf {i}" for i in range(1, 11)],
        "product": [f"P{i},Product {i},A thing,9.99,5,{i}" for i in range(1, 11)],
        "address": [
            f"home,Norland,Coast,Town {i},0{i},{i} Main Street" for i in range(1, 10)
        ],
        "customer": [
            f"Buyer,{i},{i}@shop.example,555{i},{i},hash" for i in range(1, 10)
        ],
        "customer_addresses": [f"{i},{i}" for i in range(1, 10)],
        "sale": [],
        "sale_products": [],
        "status_update": [],
    }
    for sale_id, (order, lines, history) in enumerate(_NINE_ORDERS, 1):
        order_date, customer_id, is_paid, status = order.split(",")
        records["sale"].append(
            f"{order_date}/2026,{status},{customer_id},{customer_id},{is_paid}"
        )
        records["sale_products"] += [f"{sale_id},{line}" for line in lines]
        records["status_update"] += [f"{sale_id},{update}/2026" for update in history]
    return records


_EXTRACT_DAYS = [
    date(2024, 12, 31),
    date(2025, 6, 30),
    date(2025, 12, 31),
    date(2026, 12, 31),
]

_CATEGORIES = ["Equipment", "Books", "books ", "Home Tech", "Игрушки", "", "Unsold"]
_NAMES = ["Ada", "Ada Lo", "Lo Mar", "Mar", "ada", "Ада", "😀", "ｚ", ""]
_PHONES = ["", "555 010 0100", "+0 555-010-0100", "555 010 0199"]
_STATUSES = [
    *STATUS_CODES,
    *STATUS_CODES,
    "Shipped ",
    "delivered",
    "Canceled",
    "On hold",
    "",
]
_PRICES = [
    Decimal(price)
    for price in ("0", "0.0049", "0.005", "1.005", "10", "10", "-3.5", "1004.9999")
]
_AMOUNTS = [1, 1, 1, 1, 2, 3, 0, -1]
_ORDER_DAYS = [
    None,
    date(2016, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 6, 30),
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 7, 1),
    date(2026, 10, 7),
    date(2026, 10, 8),
    date(2026, 12, 7),
    date(2026, 12, 30),
    date(2027, 1, 5),
    date(2027, 1, 6),
    date(2027, 12, 31),
    date(2028, 1, 1),
]

# Raw CSV values for each entity's fields, as (valid values, potentially invalid values).
_TEXT_SAMPLES = (
    ["a", "A", " a ", '""', '"x, ""y"""', "Ада"],
    ["", "b" * 5001, 'a"b', '"open', '"a"b'],
)
_ID_SAMPLES = (
    ["1", "2", "+3", '"004"', "5", "6", "8", "13", "31", "32"],
    ["", "999", "1.0", " 1", '""', "9" * 19, "١"],
)
_SALE_ID_SAMPLES = (["1", "2", "3", str(2**40 + 1), str(2**40 + 2)], _ID_SAMPLES[1])
_COUNT_SAMPLES = (["1", "-2", "0", "2147483647"], ["", "2147483648", "x"])
_MONEY_SAMPLES = (
    ["12.5", "12.50", "-0.00005", "1"],
    ["", "1e3", ".5", "5.", "9" * 17, "9999999999999999.99995"],
)
_DATE_SAMPLES = (
    ["2/7/2026", "02/07/2026", "2/29/2024", ""],
    ["2/30/2026", "13/1/2026", "2/7/26", "2026-02-07", '""'],
)
_FLAG_SAMPLES = (["TRUE", "t", "1", "yes", " true", "", '""'], ["not even close"])
_KEY_SAMPLES = (
    ["Books", "S1", "P1", "1@shop.example", *"klmnopqr", '""'],
    _TEXT_SAMPLES[1],
)
_RECORD_FIELDS = {
    "category": [_KEY_SAMPLES, _TEXT_SAMPLES],
    "subcategory": [_ID_SAMPLES, _KEY_SAMPLES],
    "product": [
        _KEY_SAMPLES,
        _TEXT_SAMPLES,
        _TEXT_SAMPLES,
        _MONEY_SAMPLES,
        _COUNT_SAMPLES,
        _ID_SAMPLES,
    ],
    "address": [_TEXT_SAMPLES] * 6,
    "customer": [
        _TEXT_SAMPLES,
        _TEXT_SAMPLES,
        _KEY_SAMPLES,
        _TEXT_SAMPLES,
        _ID_SAMPLES,
        _TEXT_SAMPLES,
    ],
    "customer_addresses": [_ID_SAMPLES, _ID_SAMPLES],
    "sale": [_DATE_SAMPLES, _TEXT_SAMPLES, _ID_SAMPLES, _ID_SAMPLES, _FLAG_SAMPLES],
    "sale_products": [_SALE_ID_SAMPLES, _ID_SAMPLES, _COUNT_SAMPLES, _MONEY_SAMPLES],
    "status_update": [_SALE_ID_SAMPLES, _TEXT_SAMPLES, _DATE_SAMPLES],
}


def make_edge_case_shop(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate a shop dataset in which nearly every row is an edge case.

    Values come from small pools, so duplicate names, ties and boundary dates are common. Every foreign key
    has some orphans, the data is skewed toward one customer, product and order, and the rows are shuffled.
    """
    rng = random.Random(seed)
    tables = {
        **_make_catalogue_tables(rng),
        **_make_customer_tables(rng),
        **_orders(rng),
        store.CSV_LINES: _make_csv_lines(rng),
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _make_catalogue_tables(rng: random.Random) -> dict[Table, list[tuple]]:
    pools = [_NAMES, _PRICES, range(1, 14)]
    current_rows, extracts = _make_rows_and_extracts(rng, pools)
    return {
        store.CATEGORY: [(i, name, None) for i, name in enumerate(_CATEGORIES, 1)],
        store.SUBCATEGORY: [(i, i % 7, f"S{i}") for i in range(1, 13)],
        store.PRODUCT: [
            (
                i,
                f"P{i}" if i > 3 else None,
                name,
                "d" * i * 200,
                price,
                i - 5,
                subcategory_id,
            )
            for i, name, price, subcategory_id in current_rows
        ],
        store.PRODUCT_EXTRACTS: extracts,
    }


def _make_customer_tables(rng: random.Random) -> dict[Table, list[tuple]]:
    current_rows, extracts = _make_rows_and_extracts(
        rng, [_NAMES, _NAMES, [*_PHONES, None], [*range(1, 36), None, None]]
    )
    address_pools = [
        ["home", "work", "pickup"],
        ["Norland", "NORLAND "],
        ["", "Coast"],
        ["Unknown", "Öst", "öst"],
        ["01"],
    ]
    return {
        store.ADDRESS: [
            (i, *map(rng.choice, address_pools), "1 Main Street") for i in range(1, 31)
        ],
        store.CUSTOMER: [
            (
                customer_id,
                first_name,
                last_name,
                f"{customer_id}@shop.example",
                phone or "",
                address_id,
                "hash",
            )
            for customer_id, first_name, last_name, phone, address_id in current_rows
        ],
        store.CUSTOMER_ADDRESSES: sorted(
            {(rng.randint(1, 35), rng.randint(1, 35)) for _ in range(20)}
        ),
        store.CUSTOMER_EXTRACTS: [
            (
                customer_id,
                extract_date,
                first_name,
                last_name,
                f"{customer_id}@shop.example",
                phone,
                address_id,
            )
            for customer_id, extract_date, first_name, last_name, phone, address_id in extracts
        ],
    }


def _make_rows_and_extracts(
    rng: random.Random, pools: list
) -> tuple[list[tuple], list[tuple]]:
    """Generate current rows for IDs 1-30, and extracts for IDs 1-34 with changed, missing and duplicate rows."""
    current_rows, extracts = [], []
    for row_id in range(1, 35):
        values = [rng.choice(pool) for pool in pools]
        for extract_date in _EXTRACT_DAYS:
            extracts += [(row_id, extract_date, *values)] * rng.choice([0, 1, 1, 1, 2])
            values = [
                rng.choice(pool) if rng.random() < 0.15 else value
                for pool, value in zip(pools, values)
            ]
        current_rows.append((row_id, *values))
    return current_rows[:30], extracts


def _orders(rng: random.Random) -> dict[Table, list[tuple]]:
    orders, lines, updates = [], [], []
    for sale_id in [*range(-2, 300), 2**40]:
        order_date = rng.choice(_ORDER_DAYS)
        loaded_on = min(
            max(order_date or date.max, date(2024, 12, 1)), date(2027, 1, 1)
        ) + timedelta(rng.choice([0, 0, 4]))
        customer_id = rng.choice([1, rng.randint(1, 36), rng.randint(1, 36)])
        is_paid = rng.random() < 0.6
        orders.append(
            (
                sale_id,
                order_date,
                rng.choice(_STATUSES),
                customer_id,
                rng.randint(1, 33),
                is_paid,
                loaded_on,
            )
        )
        product_ids = set(
            rng.sample(range(1, 37), 36 if sale_id == 7 else rng.randint(0, 3))
        )
        product_ids |= rng.choice([set(), {1}, {1, 2, 3}])
        lines += [
            (sale_id, product_id, rng.choice(_AMOUNTS), rng.choice(_PRICES))
            for product_id in product_ids
        ]
        for _ in range(200 if sale_id == 7 else rng.randint(0, 3)):
            update_date = rng.choice(
                [
                    None,
                    *(loaded_on + timedelta(days) for days in (-1, 0, 2, 2, 2, 9, 61)),
                ]
            )
            update_loaded_on = loaded_on + timedelta(rng.choice([-1, 0, 7, 8]))
            updates.append(
                (sale_id, rng.choice(_STATUSES), update_date, update_loaded_on)
            )

    duplicate_orders = [
        (sale_id, date(2025, 3, 3), "Shipped", 2, 2, True, date(2026, 2, 2))
        for sale_id in (400, 401, 402)
    ]
    max_price = Decimal("9999999999999999.9999")
    lines += [
        (400, 5, 1000, max_price),
        (401, 5, 1000, max_price),
        (402, 5, -1000, max_price),
    ]
    return {
        store.SALE: orders[2:] + duplicate_orders,
        store.SALE_PRODUCTS: lines,
        store.STATUS_UPDATE: [
            (update_id, *update) for update_id, update in enumerate(updates, 1)
        ],
    }


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    lines = [("refund", "refund.csv", 2, "not one of the nine entities")]
    for entity, fields in _RECORD_FIELDS.items():
        for file_name in (f"{entity}-10.csv", f"{entity}-9.csv"):
            records = [
                ",".join(
                    rng.choice(invalid if rng.random() < 0.08 else valid)
                    for valid, invalid in fields
                )
                for _ in range(40)
            ]
            file_lines = ["\ufeffheader", *records, "", records[0], records[1] + ","]
            lines += [
                (entity, file_name, line_no, text)
                for line_no, text in enumerate(file_lines, 1)
            ]
    return [(line_id, *line) for line_id, line in enumerate(reversed(lines))]
