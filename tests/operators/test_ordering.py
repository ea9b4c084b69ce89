from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, rows
from tillhouse.operators.keys import fill_keys, with_consecutive_keys
from tillhouse.operators.ordering import with_previous, with_row_numbers
from tillhouse.operators.skew import flag_first

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(0, 500, 1, 7).selectExpr(
        "id", "CAST((id - 200) * 1.0001 AS decimal(38,4)) AS value"
    )
    numbered_df = with_row_numbers(
        df, [F.desc("id")], "place", after=10, running_totals={"so_far": "value"}
    )
    expected_totals = accumulate(
        (row_id - 200) * Decimal("1.0001") for row_id in reversed(range(500))
    )
    assert rows(numbered_df.orderBy(F.desc("id")), "place", "so_far") == list(
        enumerate(expected_totals, 11)
    )


@pytest.mark.parametrize("tasks", [1, 9])
def test_consecutive_keys_are_independent_of_partitioning(spark, configure, tasks):
    configure({"spark.sql.shuffle.partitions": tasks})
    target_df = spark.sql("VALUES (3L), (40L) AS stored(key)")
    keyed_df = with_consecutive_keys(
        spark.range(100).repartition(tasks), target_df, "key", ["id"]
    )
    assert dict(rows(keyed_df)) == {row_id: row_id + 41 for row_id in range(100)}


def test_fill_keys_generates_unique_keys_and_preserves_existing_keys(spark):
    batch_df = spark.range(0, 100, 1, 5).selectExpr(
        "id", "IF(id < 10, id, NULL) AS key"
    )
    keys = dict(rows(fill_keys(batch_df, "key", after=50)))
    assert len(set(keys.values())) == 100
    assert all(
        key == row_id if row_id < 10 else key > 50 for row_id, key in keys.items()
    )


@pytest.mark.parametrize("task_rows", [15, 1000])
def test_with_previous_is_independent_of_group_splitting(spark, task_rows):
    events = spark.range(200).selectExpr("id", "IF(id % 3 = 0, id % 2, id % 50) AS key")
    expected, last_id_by_key = {}, {}
    for row_id, key in rows(events):
        expected[row_id], last_id_by_key[key] = last_id_by_key.get(key), row_id
    assert (
        dict(
            rows(
                with_previous(events, "key", ["id"], ["id"], task_rows),
                "id",
                "previous.id",
            )
        )
        == expected
    )


def test_flag_first_marks_only_first_row_per_key_in_skewed_data(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "IF(id < 19990, 'hot', NULL) AS key"
    )
    flagged_df = flag_first(skewed_df, ["key"], ["id"], "is_first")
    assert row_multiset(flagged_df, "IF(is_first, id, NULL)") == {
        (0,): 1,
        (19_990,): 1,
        (None,): 19_998,
    }
