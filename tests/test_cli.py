from tests.shops import nine_order_delivery
from tests.support import rows, write_csv_files
from tillhouse.cli import main
from tillhouse.model.store import CATEGORY, SUBCATEGORY
from tillhouse.plans.report_packs import read_report
from tillhouse.sources.database import Database
from tillhouse.store.orphans import UNRESOLVED_ROWS
from tillhouse.streaming.statuses import ORDER_STATUS


def test_daily_pipeline_end_to_end(spark, tmp_path, capsys):
    delivery_dir = write_csv_files(tmp_path / "delivery", nine_order_delivery())
    store_dir, warehouse_dir, reports_dir = (
        str(tmp_path / name) for name in ("store", "warehouse", "reports")
    )

    calendar_args = ["--calendar", "2026-01-01", "2026-06-30"]
    assert (
        main(
            [
                "dashboard",
                delivery_dir,
                store_dir,
                warehouse_dir,
                "--schema",
                "by_hand",
                *calendar_args,
            ]
        )
        == 0
    )
    assert "569.9000" in capsys.readouterr().out
    assert (
        main(
            [
                "load-warehouse",
                store_dir,
                warehouse_dir,
                "--schema",
                "by_hand",
                "--update-statuses",
            ]
        )
        == 0
    )
    assert rows(spark.table("by_hand.agg_dashboard"), "string(total_revenue)") == [
        ("1409.7900",)
    ]

    assert (
        main(["store-reports", store_dir, reports_dir])
        == main(["warehouse-reports", warehouse_dir, reports_dir])
        == 0
    )
    assert [
        read_report(spark, reports_dir, f"{kind}_monthly_sales").count()
        for kind in ("oltp", "olap")
    ] == [8, 8]


def test_invalid_data_fails_job(spark, awkward, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    assert main(["import-store", awkward, store_dir]) == 0
    assert main(["audit", store_dir, str(tmp_path / "findings")]) == 1
    assert "foreign_key" in capsys.readouterr().out

    # The second record is deliberately malformed.
    delivery_dir = write_csv_files(
        tmp_path / "delivery", {"category": ["Kites,", '"unclosed,']}
    )
    assert main(["load-delivery", delivery_dir, store_dir, "--all-or-nothing"]) == 1
    assert (
        Database(spark, store_dir)
        .read(CATEGORY)
        .filter("category_name = 'Kites'")
        .isEmpty()
    )


def test_remove_orphans_leaves_no_orphaned_rows(spark, awkward, tmp_path):
    store_dir, cleaned_dir, rerun_dir = (
        str(tmp_path / name) for name in ("store", "copy", "again")
    )
    assert (
        main(["import-store", awkward, store_dir])
        == main(["remove-orphans", store_dir, cleaned_dir])
        == 0
    )
    assert main(["remove-orphans", cleaned_dir, rerun_dir]) == 0
    assert [
        Database(spark, path).read(UNRESOLVED_ROWS).isEmpty()
        for path in (cleaned_dir, rerun_dir)
    ] == [False, True]


def test_catalog_schema_exposes_declared_columns_of_latest_published_store(
    spark, tmp_path
):
    for name in ("Toys", "Books"):
        delivery_dir = write_csv_files(
            tmp_path / name / "delivery", {"category": [f"{name},"]}
        )
        assert (
            main(
                [
                    "load-delivery",
                    delivery_dir,
                    str(tmp_path / name / "store"),
                    "--schema",
                    "corner_shop",
                ]
            )
            == 0
        )
        assert rows(spark.table("corner_shop.category")) == [(1, name, None)]


def test_rejected_record_can_be_retried_after_parent_arrives(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    rejects_dir = str(tmp_path / "rejects")
    date_args = ["--date", "2026-05-01"]
    for entity, record in (("subcategory", "1,Kites"), ("category", "Toys,")):
        assert (
            main(
                [
                    "load-delivery",
                    write_csv_files(tmp_path / entity, {entity: [record]}),
                    store_dir,
                    *date_args,
                ]
            )
            == 0
        )
    assert (
        main(["export-rejects", store_dir, rejects_dir, *date_args])
        == main(["load-delivery", rejects_dir, store_dir])
        == 0
    )
    assert rows(Database(spark, store_dir).read(SUBCATEGORY)) == [(1, 1, "Kites")]


def test_missing_input_path_fails_job_before_writing_output(spark, tmp_path):
    for job in (
        "load-warehouse",
        "store-reports",
        "warehouse-reports",
        "audit",
        "export-rejects",
    ):
        assert main([job, str(tmp_path / "mistyped"), str(tmp_path / "output")]) == 1
    assert not (tmp_path / "output").exists()


def test_runs_query_by_name(spark, awkward, tmp_path):
    assert main(["query", "duplicate_orders", awkward, str(tmp_path / "result")]) == 0
    assert (401, 400) in rows(
        spark.read.parquet(str(tmp_path / "result")), "sale_id", "original_sale_id"
    )


def test_stream_persists_tables_and_checkpoint_in_workspace(spark, awkward, tmp_path):
    for _ in ("first run", "nothing new"):
        assert main(["stream", "stream_order_status", awkward, str(tmp_path)]) == 0
    database = Database(spark, str(tmp_path / "tables"))
    assert (
        not database.read(ORDER_STATUS).isEmpty()
        and database.folder.count(ORDER_STATUS.name) == 1
    )
