"""Integration tests for batch loads using real files and a real warehouse. The feed lines are synthetic."""

from datetime import date, datetime

import pytest

from dinemart.plans.loading.jobs import (
    load_documents,
    load_place_feed,
    load_user_feed,
    run_load_cycle,
    count_table_rows,
)
from dinemart.plans.loading.load import LoadRun, TableChange
from dinemart.plans.loading.setup import initialise_warehouse
from dinemart.schemas import (
    PLACE_CUISINES,
    PLACE_DETAILS,
    PLACE_PARKING,
    USER_DETAILS,
    USER_PROFILES,
    USER_TABLES,
    VISITS,
    WAREHOUSE_TABLES,
)
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import QUARANTINE, Warehouse
from tests.comparing import assert_same_rows
from tests.snapshots import list_data_files, make_document, make_visit, write_lines

LOAD_TIME = datetime(2020, 6, 8, 2)


def test_load_cycle_cleans_casts_partitions_and_quarantines(spark, bucket, warehouse):
    changes = run_load_cycle(
        spark, str(bucket), warehouse.location, LOAD_TIME, retry_delay_seconds=0
    )

    assert (
        changes["fct_visits"]
        == changes["place_cuisines"]
        == TableChange(rows_removed=0, rows_added=2)
    )
    assert_same_rows(
        warehouse.read(USER_PROFILES).select("budget", "weight", "height"),
        [("mid_range", 71, 1.75)],
    )
    assert_same_rows(warehouse.read(PLACE_CUISINES), [(7, "tex_mex"), (8, "tex_mex")])
    assert_same_rows(warehouse.read(PLACE_PARKING), [(7, "own_lot"), (8, "unknown")])
    assert_same_rows(
        warehouse.read(VISITS).select(
            "place_id", "sales_amount", "visit_date", "visit_time", "inserted_at"
        ),
        [
            (7, 20.5, date(2020, 5, 10), datetime(2020, 5, 10, 12), LOAD_TIME),
            (8, 30.0, date(2020, 5, 10), datetime(2020, 5, 11, 4, 30), LOAD_TIME),
        ],
    )
    assert list_data_files(
        f"{warehouse.location}/fct_visits.parquet/visit_year=2020/visit_month=5/visit_day=10"
    )
    assert_same_rows(
        warehouse.read(QUARANTINE).select("kind", "reason"),
        [
            ("users_lines", "not_json_object"),
            ("places_lines", "bad_key"),
            ("visits", "bad_date"),
        ],
    )

    tables = (*WAREHOUSE_TABLES, QUARANTINE)
    rows_before = [warehouse.read(spec).collect() for spec in tables]
    changes = run_load_cycle(
        spark,
        str(bucket),
        warehouse.location,
        datetime(2020, 6, 8, 4),
        retry_delay_seconds=0,
    )
    assert (changes["fct_visits"], changes["place_cuisines"]) == ((0, 0), (2, 2))
    for spec, rows in zip(tables, rows_before):
        assert_same_rows(warehouse.read(spec), rows)

    initialise_warehouse(spark, warehouse.location)
    assert set(count_table_rows(warehouse).values()) == {0}


def test_empty_list_preserves_stored_rows(spark, bucket, warehouse, tmp_path):
    load_place_feed(spark, f"{bucket}/pending/*/placeDetails.json", warehouse.location)
    write_lines(
        tmp_path / "next.json", {"placeId": "7", "servedCuisines": []}, {"placeId": "8"}
    )
    load_place_feed(spark, str(tmp_path / "next.json"), warehouse.location)
    assert_same_rows(warehouse.read(PLACE_CUISINES), [(7, "tex_mex"), (8, "unknown")])


def test_load_cycle_without_pending_files_is_noop(spark, warehouse, tmp_path):
    (tmp_path / "quiet").mkdir()
    changes = run_load_cycle(
        spark, str(tmp_path / "quiet"), warehouse.location, retry_delay_seconds=0
    )
    assert [change.rows_added for change in changes.values()] == [0] * 7


def test_load_cycle_reads_folders_spark_treats_as_hidden(spark, warehouse, tmp_path):
    folders = ["site", "_site", ".site", "a/_b/c", "a/_b/.d", "_x [1]", "12:30"]
    for folder in folders:
        write_lines(
            tmp_path / "bucket" / "pending" / folder / "userDetails.json",
            {"userId": folder},
        )
    run_load_cycle(
        spark, str(tmp_path / "bucket"), warehouse.location, retry_delay_seconds=0
    )
    assert_same_rows(warehouse.read(USER_PROFILES).select("user_id"), zip(folders))


def test_documents_without_valid_id_are_quarantined_once(spark, snapshot, warehouse):
    landing = snapshot(
        user_details=[make_document(1, budget="Tight")],
        place_details=[make_document(2, place_id="P-9")],
    )
    for _ in range(2):
        users, places = (
            read_table(spark, landing, spec) for spec in (USER_DETAILS, PLACE_DETAILS)
        )
        load_documents(users, places, warehouse.location)
    rejected = warehouse.read(QUARANTINE).selectExpr(
        "kind", "origin", "reason", "record RLIKE 'Tight|P-9'"
    )
    assert_same_rows(
        rejected,
        [
            ("users_documents", "1", "bad_key", True),
            ("places_documents", "2", "bad_key", True),
        ],
    )
    assert set(count_table_rows(warehouse).values()) == {0}


def test_single_user_upsert_rewrites_one_file_per_table(spark, small, tmp_path):
    warehouse = Warehouse.scratch_copy(
        spark, small, [spec for spec in USER_TABLES if spec is not VISITS]
    )
    warehouse.table(VISITS).create()
    files_before = list_data_files(warehouse.location)
    write_lines(
        tmp_path / "one.json",
        {"userId": warehouse.read(USER_PROFILES).dropna().first().user_id},
    )
    changes = load_user_feed(spark, str(tmp_path / "one.json"), warehouse.location)
    assert changes["user_profiles"].rows_removed > 0
    assert (
        len(files_before) == 24
        and len(files_before - list_data_files(warehouse.location)) == 3
    )


def test_load_finds_visit_in_wrong_partition_without_scanning_unrelated_partitions(
    spark, snapshot, warehouse, tmp_path
):
    def load_visit(day):
        user = {
            "userId": "U1",
            "placeInteractionDetails": [{"placeID": 7, "visitDate": day}],
        }
        write_lines(tmp_path / "feed.json", user)
        return load_user_feed(spark, str(tmp_path / "feed.json"), warehouse.location)[
            "fct_visits"
        ].rows_added

    assert load_visit("2020-04-04") == 1
    mispartitioned = [
        make_visit("U1", 7, "2020-05-01", visit_day=20),
        make_visit("U1", 7, "2020-05-02", visit_month=None),
    ]
    warehouse.table(VISITS).append(
        read_table(spark, snapshot(fct_visits=mispartitioned), VISITS)
    )
    assert load_visit("2020-05-01") == 0
    # Deliberately corrupt this partition so that any load that reads it fails.
    (unrelated_file,) = list_data_files(
        f"{warehouse.table(VISITS).path}/visit_year=2020/visit_month=4"
    )
    unrelated_file.write_text("no Parquet")
    assert [load_visit(day) for day in ("2020-05-02", "2020-05-03", "2020-05-03")] == [
        0,
        1,
        0,
    ]


def fail_user_loads(monkeypatch, times):
    original_feed_lines = LoadRun.feed_lines
    failures = [OSError("storage is away")] * times

    def flaky_feed_lines(load_run, feed, parsed):
        if feed.name == "users" and failures:
            raise failures.pop()
        return original_feed_lines(load_run, feed, parsed)

    monkeypatch.setattr(LoadRun, "feed_lines", flaky_feed_lines)


def test_failed_load_is_retried_once(spark, bucket, warehouse, monkeypatch):
    fail_user_loads(monkeypatch, times=1)
    run_load_cycle(spark, str(bucket), warehouse.location, retry_delay_seconds=0)
    assert warehouse.read(VISITS).count() == 2


def test_user_load_failing_twice_does_not_block_place_load(
    spark, bucket, warehouse, monkeypatch
):
    fail_user_loads(monkeypatch, times=2)
    with pytest.raises(OSError, match="storage is away"):
        run_load_cycle(spark, str(bucket), warehouse.location, retry_delay_seconds=0)
    assert (warehouse.read(VISITS).count(), warehouse.read(PLACE_CUISINES).count()) == (
        0,
        2,
    )
