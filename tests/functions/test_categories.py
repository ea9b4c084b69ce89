from tests.support import rows
from tillhouse.functions.categories import category_group


def test_returns_first_group_with_keyword_substring_match(spark):
    expected = {
        "Equipment": "Fashion",
        "NOTEBOOKS": "Media",
        "Home Tech": "Technology",
        "Garden": "Other",
        "": "Other",
    }
    names_df = spark.createDataFrame(list(expected), "string")
    assert dict(rows(names_df.select("value", category_group("value")))) == expected


def test_custom_keywords_are_matched_literally(spark):
    names_df = spark.createDataFrame(["C++ books", "Cats"], "string")
    assert rows(names_df.select(category_group("value", {"Code": ["c++"]}))) == [
        ("Code",),
        ("Other",),
    ]
