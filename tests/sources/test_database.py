from datetime import date

import pytest

from tests.support import rows
from tillhouse.model.spec import Field, Table, id_field, month_partition_field
from tillhouse.sources.catalog import register_tables
from tillhouse.sources.database import Database
from tillhouse.sources.sink import SchemaMismatch, WorkTables

NUMBERS = Table("numbers", (id_field("id"),))
OTHERS = Table("others", (id_field("id"),))
NOTES = Table(
    "notes",
    (id_field("key"), Field("day", "date"), Field("note", "string")),
    key="key",
    surrogate=True,
    partition=month_partition_field("month", "day"),
)

MAY, JUNE = date(2026, 5, 5), date(2026, 6, 6)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "shop's data"))


def numbers(database: Database, table: Table = NUMBERS) -> list[int]:
    return sorted(number for (number,) in rows(database.read(table)))


def notes(spark, **dates_by_note: date | None):
    return spark.createDataFrame(
        [(None, day, note) for note, day in dates_by_note.items()], NOTES.schema
    )


def test_appends_accumulate_and_reset_truncates_table(spark, database):
    assert not database.exists(NUMBERS)
    database.append(NUMBERS, spark.range(2))
    database.create(NUMBERS)
    database.append(NUMBERS, spark.range(1))
    assert numbers(database) == [0, 0, 1]
    database.reset(NUMBERS)
    assert database.exists(NUMBERS) and numbers(database) == []
    assert database.read(NUMBERS).dtypes == [("id", "bigint")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, database):
    database.append(NUMBERS, spark.range(2))
    snapshot_df = database.read(NUMBERS)
    database.replace(NUMBERS, snapshot_df.selectExpr("id + 10 AS id"))
    assert numbers(database) == [10, 11]
    assert sorted(rows(snapshot_df)) == [(0,), (1,)]


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id", "1 AS surplus"], ["id AS other"]]
)
def test_append_rejects_schema_mismatch(spark, database, columns):
    with pytest.raises(SchemaMismatch):
        database.append(NUMBERS, spark.range(1).selectExpr(*columns))
    assert not database.exists(NUMBERS)


def test_load_commits_writes_atomically(spark, database):
    with pytest.raises(Exception, match="disk on fire"), database.load(
        "doomed"
    ) as transaction:
        transaction.append(NUMBERS, spark.range(5))
        transaction.append(
            OTHERS,
            spark.range(5).selectExpr(
                "IF(id < 4, id, raise_error('disk on fire')) AS id"
            ),
        )
    with database.load("second") as transaction:
        transaction.append(NUMBERS, spark.range(1))
        assert numbers(database) == []
        transaction.append(OTHERS, spark.range(2))
    assert (numbers(database), numbers(database, OTHERS)) == ([0], [0, 1])
    assert database.has_load("second") and not database.has_load("doomed")


def test_partition_overwrite_preserves_other_partitions_in_dataframes_and_catalog(
    spark, database
):
    database.append(NOTES, notes(spark, a=MAY, b=JUNE, c=None))
    register_tables(database, [NOTES], "notebook")
    with database.load() as transaction:
        transaction.replace_partitions(NOTES, notes(spark, d=JUNE))
    database.append(NOTES, notes(spark, e=JUNE))
    register_tables(database, [NOTES], "notebook")
    for df in (database.read(NOTES), spark.table("notebook.notes")):
        assert sorted(rows(df, "note", "month(month)")) == [
            ("a", 5),
            ("c", None),
            ("d", 6),
            ("e", 6),
        ]


def test_surrogate_keys_stay_unique_across_empty_appends_and_partition_overwrites(
    spark, database
):
    database.append(NOTES, notes(spark, a=MAY))
    database.append(NOTES, notes(spark, b=JUNE))
    with database.load() as transaction:
        transaction.replace_partitions(NOTES, database.read(NOTES).filter("note = 'a'"))
    database.append(NOTES, notes(spark, c=JUNE))
    database.append(NOTES, notes(spark))
    database.append(NOTES, notes(spark, d=MAY))
    keys = [key for (key,) in rows(database.read(NOTES).orderBy("note"), "key")]
    assert keys == sorted(set(keys)) and len(keys) == 4


def test_table_directory_lookup_avoids_py4j_call_per_load(spark, database, monkeypatch):
    gateway = spark.sparkContext._gateway._gateway_client
    calls = []
    send = gateway.send_command
    for _ in range(100):
        database.reset(NUMBERS)
    monkeypatch.setattr(
        gateway,
        "send_command",
        lambda *args, **kwargs: calls.append(args) or send(*args, **kwargs),
    )
    assert (
        database.exists(NUMBERS)
        and 0 < sum(command.startswith("c") for command, *_ in calls) < 50
    )


def test_work_tables_support_append_and_overwrite(spark):
    tables = WorkTables(spark)
    tables.replace(NOTES, notes(spark, a=MAY))
    tables.reset(NOTES)
    assert tables.read(NOTES).isEmpty() and tables.read(NOTES).columns == [
        *NOTES.columns,
        "month",
    ]
    tables.append(NOTES, notes(spark, b=JUNE))
    tables.append(NOTES, notes(spark, c=JUNE, d=None))
    with pytest.raises(SchemaMismatch):
        tables.append(NOTES, spark.range(1))
    assert sorted(rows(tables.read(NOTES), "note", "month(month)")) == [
        ("b", 6),
        ("c", 6),
        ("d", None),
    ]
