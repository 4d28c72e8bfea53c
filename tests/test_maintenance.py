"""Repair, compaction, corrections, replays, rollbacks and erasures on a live warehouse."""

from datetime import datetime

import pyarrow.parquet as pq

from dinemart.plans.loading.load import LoadRun
from dinemart.plans.loading.replay import replay_quarantine
from dinemart.plans.maintenance.compaction import compact_visits, summarise_partitions
from dinemart.plans.maintenance.corrections import merge_corrections
from dinemart.plans.maintenance.erasure import erase_users
from dinemart.plans.maintenance.repair import repair_visits
from dinemart.plans.maintenance.rollback import WITHDRAWN_VISITS, roll_back_loads
from dinemart.schemas import (
    PLACE_CUISINES,
    QUARANTINE_CORRECTIONS,
    QUARANTINE_ENTRIES,
    USER_DETAILS,
    USER_PROFILES,
    USER_TABLES,
    VISITS,
    WAREHOUSE_TABLES,
)
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import QUARANTINE, Warehouse
from tests.comparing import assert_matches_statement, assert_same_rows, fetch_sql_rows
from tests.snapshots import list_data_files, make_document, sent_visit, make_visit


def test_in_place_repair_is_idempotent(spark, odd):
    warehouse = Warehouse.scratch_copy(spark, odd, [VISITS])
    null_key_rows = fetch_sql_rows(
        odd,
        "FROM fct_visits WHERE user_id IS NULL OR place_id IS NULL OR visit_date IS NULL",
    )
    for _ in range(2):
        repair_visits(spark, warehouse.location)
        assert_matches_statement(warehouse.read(VISITS), odd, "fact_partition_repair")
        assert warehouse.read(QUARANTINE).count() == len(null_key_rows)


def test_compaction_merges_files_and_preserves_rows(spark, odd, warehouse):
    visits = read_table(spark, odd, VISITS)
    table = warehouse.table(VISITS)
    for remainder in range(3):
        table.append(visits.filter(f"pmod(hash(user_id), 3) = {remainder}"))
    compact_visits(spark, warehouse.location)

    summary = summarise_partitions(spark, warehouse.location)
    assert {row.file_count for row in summary.collect()} == {1}
    assert_matches_statement(summary.drop("file_count"), odd, "partition_figures")
    assert_same_rows(table.read(), fetch_sql_rows(odd, "FROM fct_visits"))

    files = list_data_files(table.path)
    compact_visits(spark, warehouse.location)
    assert list_data_files(table.path) == files


def test_corrections_rewrite_only_affected_partitions(spark, snapshot):
    original = sent_visit("7", "2020-05-01", "11")
    corrected = sent_visit("7", "2020-05-01", "12")
    unchanged = sent_visit("7", "2020-05-02", "20")
    new = sent_visit("8", "2020-05-03", "30")
    location = snapshot(
        fct_visits=[
            make_visit("U1", 7, "2020-05-01", sales_amount=10.0, visit_day=9),
            make_visit("U2", 7, "2020-05-09", sales_amount=5.0),
            make_visit("U1", 7, "2020-05-02", sales_amount=20.0),
        ],
        user_details=[
            make_document(
                1,
                delivery=1,
                user_id="U1",
                place_interaction_details=[corrected, unchanged, new],
            ),
            make_document(
                2, delivery=0, user_id="U1", place_interaction_details=[original]
            ),
        ],
    )
    warehouse = Warehouse.scratch_copy(spark, location, [VISITS])
    documents = read_table(spark, location, USER_DETAILS)
    unaffected_files = {
        path
        for path in list_data_files(warehouse.location)
        if path.parent.name == "visit_day=2"
    }

    merge_corrections(documents, warehouse.location)
    stored = warehouse.read(VISITS).select("visit_day", "sales_amount")
    assert_same_rows(stored, [(9, 12.0), (9, 5.0), (2, 20.0), (3, 30.0)])
    assert unaffected_files and unaffected_files <= list_data_files(warehouse.location)
    assert merge_corrections(documents, warehouse.location).isEmpty()


def test_compaction_skips_large_files(spark, snapshot, warehouse):
    visits = read_table(
        spark,
        snapshot(fct_visits=[make_visit(f"U{n}", n) for n in range(5000)]),
        VISITS,
    )
    table = warehouse.table(VISITS)
    table.append(visits.filter("place_id > 1"))
    (large_file,) = list_data_files(table.path)
    mtime_before = large_file.stat().st_mtime_ns
    for place in (0, 1):
        table.append(visits.filter(f"place_id = {place}"))

    compact_visits(
        spark, warehouse.location, small_file_bytes=large_file.stat().st_size // 2
    )
    assert (
        len(list_data_files(table.path)) == 2
        and large_file.stat().st_mtime_ns == mtime_before
    )
    assert_same_rows(table.read(), visits.collect())


def test_rollback_moves_rows_to_withdrawn_table_and_is_idempotent(spark, odd):
    warehouse = Warehouse.scratch_copy(spark, odd, [VISITS])
    roll_back_loads(
        spark, warehouse.location, datetime(2020, 2, 1), datetime(2020, 5, 1)
    )
    files = list_data_files(warehouse.location)
    roll_back_loads(
        spark, warehouse.location, datetime(2020, 2, 1), datetime(2020, 5, 1)
    )
    assert list_data_files(warehouse.location) == files
    in_period = "(inserted_at >= '2020-02-01' AND inserted_at < '2020-05-01')"
    assert_same_rows(
        warehouse.read(WITHDRAWN_VISITS).drop("period"),
        fetch_sql_rows(odd, f"FROM fct_visits WHERE {in_period}"),
    )
    assert_same_rows(
        warehouse.read(VISITS),
        fetch_sql_rows(odd, f"FROM fct_visits WHERE NOT {in_period}"),
    )


def test_erasure_removes_user_from_all_warehouse_files(spark, odd):
    def find_tables_containing_user():
        rows = {
            file: pq.ParquetFile(file).read().to_pylist()
            for file in list_data_files(warehouse.location)
        }
        matching_files = (
            file
            for file in rows
            if any("'U1'" in text or '"U1"' in text for text in map(str, rows[file]))
        )
        return {
            file.relative_to(warehouse.location).parts[0] for file in matching_files
        }

    warehouse = Warehouse.scratch_copy(spark, odd, [*USER_TABLES, QUARANTINE_ENTRIES])
    LoadRun(warehouse).visits(read_table(spark, odd, USER_DETAILS))
    roll_back_loads(
        spark, warehouse.location, datetime(2020, 5, 11), datetime(2020, 5, 12)
    )
    assert len(find_tables_containing_user()) == 7
    erase_users(spark.sql("SELECT 'U1' AS user_id"), warehouse.location)
    files = list_data_files(warehouse.location)
    erase_users(spark.sql("SELECT 'U1' AS user_id"), warehouse.location)
    assert (
        not find_tables_containing_user()
        and list_data_files(warehouse.location) == files
    )


def test_replay_loads_valid_corrections_once_and_keeps_others_quarantined(
    spark, snapshot
):
    # The rejected and corrected records are synthetic.
    visits = (
        '[{"placeID": 7, "visitDate": "2020-05-10", "salesAmount": 5}, {"placeID": 7}]'
    )
    records = [
        (
            "user",
            f'{{"userId": "U1", "budget": "Mid-Range", "favCuisine": [], "placeInteractionDetails": {visits}}}',
        ),
        ("visit", '{"userId": "U1", "placeID": "7", "visitDate": "2020-05-10"}'),
        (
            "visit",
            '{"userId": "U2", "placeID": "7", "visitDate": "2020-05-11", "salesAmount": "9"}',
        ),
        ("visit", '{"userId": "U2", "placeID": "7", "visitDate": "soon"}'),
        ("place", '{"placeId": 7, "servedCuisines": ["Tex-Mex"]}'),
        ("place", None),
    ]
    now = datetime(2020, 6, 1)
    location = snapshot(
        quarantine_entries=[
            (n, now, kind, "{broken", None) for n, (kind, _) in enumerate(records)
        ],
        quarantine_corrections=[
            (n, n, now, text) for n, (_, text) in enumerate(records) if text
        ],
    )
    warehouse = Warehouse.scratch_copy(
        spark, location, [*WAREHOUSE_TABLES, QUARANTINE_ENTRIES]
    )
    corrections = read_table(spark, location, QUARANTINE_CORRECTIONS)

    report = replay_quarantine(corrections, warehouse.location)
    assert_same_rows(
        report.filter("outcome = 'loaded'").drop("outcome"),
        [(0, 1, 1), (1, 0, 0), (2, 0, 1), (4, 3, 0)],
    )
    assert_same_rows(
        warehouse.read(QUARANTINE_ENTRIES)["entry_id", "outcome"],
        [(3, "bad_date"), (5, "uncorrected")],
    )
    assert_same_rows(
        warehouse.read(VISITS)["user_id", "sales_amount", "visit_day"],
        [("U1", 5.0, 10), ("U2", 9.0, 11)],
    )
    assert_same_rows(
        warehouse.read(USER_PROFILES)["user_id", "budget"], [("U1", "mid_range")]
    )
    assert_same_rows(warehouse.read(PLACE_CUISINES), [(7, "tex_mex")])
    assert_same_rows(
        warehouse.read(QUARANTINE)["origin", "reason"], [("0#2", "bad_date")]
    )
    files = list_data_files(warehouse.location)
    replay_quarantine(corrections, warehouse.location)
    assert list_data_files(warehouse.location) == files
