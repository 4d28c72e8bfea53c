"""Streams produce the same tables when rows arrive out of order and a batch is replayed after a restart."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from dinemart.plans.loading.setup import initialise_warehouse
from dinemart.plans.views import union_list_tables
from dinemart.schemas import (
    PLACE_CUISINES,
    PLACE_DETAILS,
    PLACE_LISTS,
    USER_DETAILS,
    USER_PROFILES,
    VISITS,
)
from dinemart.session import LARGE_STATE_SETTINGS
from dinemart.sources.tables import Table
from dinemart.sources.warehouse import QUARANTINE, Warehouse
from dinemart.streaming import aggregates
from dinemart.streaming.alerts import ALERTS, start_unlisted_place_alerts
from dinemart.streaming.documents import start_place_upserts, start_profile_upserts
from dinemart.streaming.intake import read_intake_log, start_intake
from dinemart.streaming.runner import start_stream, stream_table_files
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.snapshots import (
    list_data_files,
    make_document,
    make_visit,
    write_lines,
    write_rows,
)


def delete_checkpoint_commit(warehouse, batch_id):
    """Delete a batch's commit files to simulate a crash between the write and the checkpoint commit."""
    (commits_dir,) = Path(warehouse.location).glob("_streams/*/commits")
    for path in commits_dir.glob(f"*{batch_id}*"):
        path.unlink()


def run_shuffled_with_replay(
    spark, source_path, input_dir, stream_specs, stored_specs, start_query
):
    warehouse = Warehouse.scratch_clone(spark, source_path, stored_specs)

    def run_query():
        streams = (
            stream_table_files(spark, str(input_dir / spec.name), spec)
            for spec in stream_specs
        )
        start_query(*streams, warehouse.location).awaitTermination()

    for batch_id in range(2):
        for spec in stream_specs:
            rows = pq.read_table(f"{source_path}/{spec.name}.parquet").to_pylist()
            write_rows(
                input_dir / spec.name / f"{batch_id}.parquet", spec, rows[batch_id::2]
            )
        run_query()
    delete_checkpoint_commit(warehouse, 1)
    run_query()
    return warehouse


def test_place_upserts(spark, odd, tmp_path):
    warehouse = run_shuffled_with_replay(
        spark, odd, tmp_path, [PLACE_DETAILS], PLACE_LISTS, start_place_upserts
    )
    assert_matches_statement(
        union_list_tables(spark, warehouse.location, PLACE_LISTS),
        odd,
        "stream_place_bridges_upsert",
    )


def test_alerts(spark, odd, tmp_path):
    feeds = [USER_DETAILS, PLACE_DETAILS]
    warehouse = run_shuffled_with_replay(
        spark, odd, tmp_path, feeds, [PLACE_CUISINES], start_unlisted_place_alerts
    )
    assert_matches_statement(
        warehouse.read(ALERTS), odd, "stream_unlisted_place_alerts"
    )


@pytest.mark.parametrize(
    ("name", "start", "spec"),
    [
        (
            "stream_top_places",
            aggregates.start_top_places,
            aggregates.CURRENT_TOP_PLACES,
        ),
        (
            "stream_cuisine_sales_windows",
            aggregates.start_cuisine_windows,
            aggregates.CUISINE_WINDOWS,
        ),
        ("stream_visit_gaps", aggregates.start_visit_gaps, aggregates.VISIT_GAPS),
    ],
)
def test_reports_with_disk_backed_state_store(spark, odd, tmp_path, name, start, spec):
    session = spark.newSession()
    for setting in LARGE_STATE_SETTINGS.items():
        session.conf.set(*setting)
    warehouse = run_shuffled_with_replay(
        session, odd, tmp_path, [VISITS], [PLACE_CUISINES], start
    )
    assert_matches_statement(aggregates.read_current_report(warehouse, spec), odd, name)


def test_batch_interrupted_during_publish_is_counted_once(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest_visit(hour):
        write_rows(
            tmp_path / "inbox" / f"{hour}.parquet",
            VISITS,
            [make_visit("U1", 7, f"2020-05-10 {hour}:00")],
        )
        visits_df = stream_table_files(spark, str(tmp_path / "inbox"), VISITS)
        aggregates.start_visit_gaps(visits_df, warehouse.location).awaitTermination()

    def interrupt_write(*_):
        raise InterruptedError

    ingest_visit(20)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(Table, "_write", interrupt_write)
        ingest_visit(12)
    ingest_visit(15)
    gaps_df = aggregates.read_current_report(warehouse, aggregates.VISIT_GAPS)
    assert_same_rows(gaps_df.drop("visit_date"), [("U1", 3, 4.0)])


def test_batch_leaves_no_temp_tables_in_checkpoint_dir(spark, warehouse, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    write_rows(tmp_path / "inbox" / "0.parquet", VISITS, [make_visit("U1", 7)])
    visits_df = stream_table_files(spark, str(tmp_path / "inbox"), VISITS)
    aggregates.start_visit_gaps(visits_df, warehouse.location).awaitTermination()
    assert set(checkpoint_dir.iterdir()) <= paths_before


def test_leaderboard_includes_earlier_sales_for_late_arriving_cuisine(
    spark, warehouse, tmp_path
):
    def ingest_visit(amount):
        write_rows(
            tmp_path / "inbox" / f"{amount}.parquet",
            VISITS,
            [make_visit("U1", 7, sales_amount=amount)],
        )
        visits_df = stream_table_files(spark, str(tmp_path / "inbox"), VISITS)
        aggregates.start_top_places(visits_df, warehouse.location).awaitTermination()

    ingest_visit(10.0)
    write_rows(
        Path(warehouse.table(PLACE_CUISINES).path) / "first.parquet",
        PLACE_CUISINES,
        [(7, "tapas")],
    )
    ingest_visit(2.5)
    assert_same_rows(
        warehouse.read(aggregates.CURRENT_TOP_PLACES), [("tapas", 1, 7, 12.5)]
    )


def test_micro_batches_enable_aqe_for_skew_handling(spark, warehouse, tmp_path):
    aqe_settings = []

    def record_aqe_setting(batch_df, _batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    write_rows(tmp_path / "inbox" / "0.parquet", VISITS, [make_visit("U1", 7)])
    visits_df = stream_table_files(spark, str(tmp_path / "inbox"), VISITS)
    start_stream(visits_df, warehouse, "probe", record_aqe_setting).awaitTermination()
    assert aqe_settings == ["true"]


def test_intake_ingests_each_file_exactly_once(spark, bucket, warehouse):
    def run_intake():
        start_intake(spark, str(bucket), warehouse.location).awaitTermination()

    run_intake()
    delete_checkpoint_commit(warehouse, 0)
    run_intake()
    write_lines(
        bucket / "pending" / "later" / "userDetails.json",
        {"userId": "U1", "budget": "Tight"},
    )
    run_intake()
    run_intake()
    assert_same_rows(
        read_intake_log(spark, warehouse.location),
        [
            ("pending/site 1/userDetails.json", "users", 1, 1, 1),
            ("pending/site 1/placeDetails.json", "places", 2, 1, 0),
            ("pending/later/userDetails.json", "users", 1, 0, 0),
        ],
    )
    assert_same_rows(
        warehouse.read(USER_PROFILES).select("user_id", "budget"), [("U1", "tight")]
    )
    assert (warehouse.read(VISITS).count(), warehouse.read(QUARANTINE).count()) == (
        2,
        3,
    )


def test_intake_handles_empty_prefix_and_reads_hidden_directories(
    spark, warehouse, tmp_path
):
    (bucket := tmp_path / "bucket").mkdir()
    start_intake(spark, str(bucket), warehouse.location).awaitTermination()
    assert read_intake_log(spark, warehouse.location).isEmpty()
    directories = ["site", "_site", ".site", "a/_b/.c"]
    for directory in directories:
        write_lines(
            bucket / "pending" / directory / "userDetails.json", {"userId": directory}
        )
    start_intake(spark, str(bucket), warehouse.location).awaitTermination()
    assert_same_rows(warehouse.read(USER_PROFILES).select("user_id"), zip(directories))


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to an input directory and runs a stream until they are processed."""

    def ingest_rows(start_query, spec, rows, subdir="inbox"):
        write_rows(tmp_path / subdir / f"{uuid4()}.parquet", spec, rows)
        start_query(
            stream_table_files(spark, str(tmp_path / subdir), spec), warehouse.location
        ).awaitTermination()

    return ingest_rows


def test_reset_reingests_files_without_restoring_stale_ledger_rows(
    spark, bucket, warehouse, deliver
):
    start_intake(spark, str(bucket), warehouse.location).awaitTermination()
    log_before = read_intake_log(spark, warehouse.location).collect()
    deliver(
        start_profile_upserts,
        USER_DETAILS,
        [make_document(1, delivery=9, user_id="U9", budget="Old")],
    )

    initialise_warehouse(spark, warehouse.location)
    start_intake(spark, str(bucket), warehouse.location).awaitTermination()
    deliver(
        start_profile_upserts,
        USER_DETAILS,
        [make_document(2, delivery=0, user_id="U9", budget="New")],
        "other inbox",
    )
    assert_same_rows(read_intake_log(spark, warehouse.location), log_before)
    assert_same_rows(
        warehouse.read(USER_PROFILES).select("user_id", "budget"),
        [("U1", "mid_range"), ("U9", "new")],
    )
    assert (warehouse.read(VISITS).count(), warehouse.read(QUARANTINE).count()) == (
        2,
        3,
    )


def test_single_user_upsert_rewrites_one_table_file_and_one_ledger_file(
    warehouse, deliver
):
    deliver(
        start_profile_upserts,
        USER_DETAILS,
        [make_document(n, user_id=f"U{n}") for n in range(60)],
    )
    files_before = list_data_files(warehouse.location)
    deliver(
        start_profile_upserts,
        USER_DETAILS,
        [make_document(99, delivery=1, user_id="U7")],
    )
    assert (
        len(files_before) == 16
        and len(files_before - list_data_files(warehouse.location)) == 2
    )


def test_late_visit_rewrites_one_file_and_missing_checkpoint_raises(warehouse, deliver):
    visits = [
        make_visit(f"U{n}", 7, f"2020-05-0{day}")
        for n in range(20)
        for day in (5, 6, 7)
    ]
    deliver(aggregates.start_visit_gaps, VISITS, visits)
    files_before = list_data_files(warehouse.location)
    deliver(
        aggregates.start_visit_gaps, VISITS, [make_visit("U1", 8, "2020-05-05 03:00")]
    )
    assert (
        len(files_before) == 6
        and len(files_before - list_data_files(warehouse.location)) == 1
    )

    warehouse.restart_streams()
    with pytest.raises(RuntimeError, match="progress is gone"):
        deliver(aggregates.start_visit_gaps, VISITS, visits[:1], "other inbox")


def test_refund_promotes_next_place_without_rewriting_other_cuisine_files(
    warehouse, deliver
):
    cuisines = [
        *((place, "tapas") for place in (1, 2, 3, 4)),
        *((place, f"c{place}") for place in range(5, 30)),
    ]
    write_rows(
        Path(warehouse.table(PLACE_CUISINES).path) / "first.parquet",
        PLACE_CUISINES,
        cuisines,
    )
    deliver(
        aggregates.start_top_places,
        VISITS,
        [make_visit("U1", place, sales_amount=place) for place, _ in cuisines],
    )
    leaderboard = warehouse.table(aggregates.CURRENT_TOP_PLACES)
    files_before = list_data_files(leaderboard.path)
    deliver(
        aggregates.start_top_places, VISITS, [make_visit("U1", 4, sales_amount=-4.0)]
    )
    assert_same_rows(
        leaderboard.read().filter("cuisine = 'tapas'").drop("cuisine"),
        [(1, 3, 3.0), (2, 2, 2.0), (3, 1, 1.0)],
    )
    assert (
        len(files_before - list_data_files(leaderboard.path)) == 1 < len(files_before)
    )
