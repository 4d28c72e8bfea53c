"""Catalog tables reflect every job's writes without a manual refresh."""

from datetime import datetime

from dinemart.plans.loading.jobs import run_load_cycle
from dinemart.plans.loading.setup import attach_warehouse, initialise_warehouse
from dinemart.plans.maintenance.repair import repair_visits
from dinemart.plans.maintenance.rollback import roll_back_loads
from dinemart.schemas import WAREHOUSE_TABLES
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.intake import start_intake
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.snapshots import list_data_files, write_lines


def test_catalog_immediately_reflects_batch_streaming_and_maintenance_writes(
    spark, bucket, tmp_path
):
    location = str(tmp_path / "live warehouse")

    def query_catalog():
        daily_counts = spark.sql(
            "SELECT visit_day, count(*) FROM live.fct_visits GROUP BY ALL"
        ).collect()
        return dict(daily_counts), [
            row.budget for row in spark.table("live.user_profiles").collect()
        ]

    initialise_warehouse(spark, location, "live")
    assert query_catalog() == ({}, [])
    run_load_cycle(
        spark, str(bucket), location, datetime(2020, 6, 8), retry_delay_seconds=0
    )
    assert query_catalog() == ({10: 2}, ["mid_range"])

    update = {
        "userId": "U1",
        "budget": "Tight",
        "placeInteractionDetails": [{"placeID": 7, "visitDate": "2020-05-11"}],
    }
    write_lines(tmp_path / "later" / "pending" / "userDetails.json", update)
    start_intake(spark, str(tmp_path / "later"), location).awaitTermination()
    assert query_catalog() == ({10: 2, 11: 1}, ["tight"])
    roll_back_loads(spark, location, datetime(2020, 6, 8), datetime(2020, 6, 9))
    assert query_catalog() == ({11: 1}, ["tight"])
    repair_visits(spark, location)
    assert (
        query_catalog() == ({11: 1}, ["tight"])
        and spark.sql("SHOW PARTITIONS live.fct_visits").count() == 1
    )


def test_attach_replaces_stale_tables_preserves_files_and_logs_warning(
    spark, odd, warehouse, caplog
):
    attach_warehouse(spark, warehouse.location, "moved")
    spark.sql("DROP TABLE moved.place_parking")
    spark.range(3).write.saveAsTable("moved.place_parking")
    location = Warehouse.scratch_copy(spark, odd, WAREHOUSE_TABLES).location
    files_before = list_data_files(location)

    attach_warehouse(spark, location, "moved")
    for table_name in ("fct_visits", "place_parking"):
        assert_same_rows(
            spark.table(f"moved.{table_name}"),
            fetch_sql_rows(odd, f"FROM {table_name}"),
        )
    assert (
        list_data_files(location) == files_before
        and spark.table("moved.place_parking_outdated").count() == 3
    )
    assert "ends with this process" in caplog.text

    roll_back_loads(spark, location, datetime(2020, 5, 1), datetime(2021, 1, 1))
    assert_same_rows(
        spark.table("moved.fct_visits"),
        fetch_sql_rows(odd, "FROM fct_visits WHERE inserted_at < '2020-05-01'"),
    )
