"""Tests for CSV field parsing. All records, including the malformed ones, are synthetic."""

from datetime import date
from decimal import Decimal

from tillhouse.ingest import entities
from tillhouse.ingest.records import parse_records

MALFORMED = None


def assert_parses(spark, entity, expected: dict[str, tuple | None]) -> None:
    lines = [(entity.name, 2, text) for text in expected]
    parsed_df = parse_records(
        spark.createDataFrame(lines, "entity string, line_no int, line_text string"),
        entity,
    )
    actual = {
        record.line_text: (
            MALFORMED
            if record.is_malformed
            else tuple(record[field.name] for field in entity.fields)
        )
        for record in parsed_df.collect()
    }
    assert actual == expected


def test_quoting(spark):
    expected = {
        " a ,": (" a ", None),
        '"",","': ("", ","),
        '"say ""hi""",b': ('say "hi"', "b"),
        "😀" * 50 + ",b": ("😀" * 50, "b"),
        "a" * 51 + ",b": MALFORMED,
        'a"b,c': MALFORMED,
        '"a" ,b': MALFORMED,
        '"open,b': MALFORMED,
        "a,b,": MALFORMED,
        "": MALFORMED,
    }
    assert_parses(spark, entities.CATEGORY, expected)


def test_numbers(spark):
    expected = {
        '+007,"8",-2147483648,0.00005': (7, 8, -(2**31), Decimal("0.0001")),
        ",,,-1.23455": (None, None, None, Decimal("-1.2346")),
        "1,1,2147483648,1": MALFORMED,
        "1,1,1.0,1": MALFORMED,
        "1, 1,1,1": MALFORMED,
        "1,1,1,1e2": MALFORMED,
        '1,1,"",1': MALFORMED,
        "1,1,1,10000000000000000": MALFORMED,
    }
    assert_parses(spark, entities.SALE_PRODUCTS, expected)


def test_dates(spark):
    expected = {
        "1,x,2/7/2026": (1, "x", date(2026, 2, 7)),
        "1,x,02/07/2026": (1, "x", date(2026, 2, 7)),
        "1,x,": (1, "x", None),
        "1,x,2/29/2026": MALFORMED,
        "1,x,2/7/26": MALFORMED,
        "1,x,2/7/0000": MALFORMED,
    }
    assert_parses(spark, entities.STATUS_UPDATE, expected)


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    expected = {
        'p,n,"' + '""' * 5000 + '",1,1,1': ("p", "n", '"' * 5000, 1, 1, 1),
        'p,n,"' + 'a""' * 200_000: MALFORMED,
        '"",' * 200_000: MALFORMED,
    }
    assert_parses(spark, entities.PRODUCT, expected)
