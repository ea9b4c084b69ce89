"""Tests for household grouping and identity resolution. All names, emails, phones and addresses are synthetic."""

from datetime import date

from tests.support import rows, write_export
from tillhouse.analytics import queries
from tillhouse.model.store import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESSES,
    CUSTOMER_EXTRACTS,
)

PICKUP, MISSING = 90, 99
ADDRESSES = [
    *(
        (n, "home", "Norland", "Coast", "Bay", "01", f"{n} Main Street")
        for n in range(1, 8)
    ),
    (8, "work", "NORLAND", "coast", "Bay ", "01", "1 main street"),
    (PICKUP, "pickup", "Norland", "Coast", "Bay", "01", "Kiosk"),
]


def make_account(
    customer_id: int,
    name: str = "Ada/Lo",
    phone: str = "",
    address: int | None = None,
    email: str = "",
) -> tuple:
    return (
        customer_id,
        *name.split("/"),
        email or f"{customer_id}@shop.example",
        phone,
        address,
        "hash",
    )


def test_households_link_transitively_through_valid_private_addresses(spark, tmp_path):
    default_addresses = {
        1: 1,
        2: 2,
        3: None,
        4: PICKUP,
        5: PICKUP,
        6: MISSING,
        7: MISSING,
        8: 8,
        9: 5,
        10: 6,
    }
    tables = {
        ADDRESS: ADDRESSES,
        CUSTOMER: [
            make_account(customer_id, address=address)
            for customer_id, address in default_addresses.items()
        ],
        CUSTOMER_ADDRESSES: [(2, 1), (3, 2), (77, 5), (77, 6)],
    }
    households_df = queries.customer_households(spark, write_export(tmp_path, tables))
    assert sorted(rows(households_df)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((n, n, 1) for n in range(4, 11)),
    ]


def test_identity_matching_requires_shared_email_or_two_other_attributes(
    spark, tmp_path
):
    matching = [
        make_account(1, "Ada/Lo", email="ada@mail.example"),
        make_account(2, "A./Other", email="ADA+shop@Mail.example"),
        make_account(3, "Zoë/Marten", phone="+0 555 010 0100"),
        make_account(4, "Marten/Zoe", phone="(555) 010-0100"),
        make_account(5, "Kim/Falkner", address=1),
        make_account(6, "Kim/Faulkner", address=8),
        make_account(7, "Eli/Before", phone="555 010 0177", address=2),
        make_account(8, "Eli/Afterwards", phone="555 010 0177", address=2),
        make_account(9, "Noa/Former"),
    ]
    non_matching = [
        *(
            make_account(customer_id, "Sam/Namesake", address=customer_id - 17)
            for customer_id in (20, 21)
        ),
        *(
            make_account(customer_id, "Lee/Kiosk", address=PICKUP)
            for customer_id in (22, 23)
        ),
        *(
            make_account(customer_id, "Max/Nophone", phone="000 000 0000")
            for customer_id in (24, 25)
        ),
        make_account(26, "Ann/Family", phone="555 010 0155", address=5),
        make_account(27, "Bob/Family", phone="555 010 0155", address=5),
    ]
    tables = {
        ADDRESS: ADDRESSES,
        CUSTOMER: matching + non_matching,
        CUSTOMER_EXTRACTS: [
            (9, date(2025, 6, 30), "Noa", "Former", "ada@mail.example", None, None)
        ],
    }
    assert sorted(
        rows(queries.customer_identity_matching(spark, write_export(tmp_path, tables)))
    ) == [
        (1, 1, 3, "email"),
        (2, 1, 3, "email"),
        (3, 3, 2, "name_and_phone"),
        (4, 3, 2, "name_and_phone"),
        (5, 5, 2, "name_and_address"),
        (6, 5, 2, "name_and_address"),
        (7, 7, 2, "renamed"),
        (8, 7, 2, "renamed"),
        (9, 1, 3, "email"),
        *((customer_id, customer_id, 1, None) for customer_id in range(20, 28)),
    ]
