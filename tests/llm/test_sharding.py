"""Shards are balanced, stratified by source, and independent of Spark partitioning."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq

from dinemart.llm.queries import read_corpus, stratified_shards
from dinemart.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.texts import make_df, make_edge_case_documents

SCHEMA = "doc_id long, source string"
ROWS = list(enumerate(["web"] * 2000 + ["books"] * 700 + [None] * 300 + ["rare"] * 11))


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_preserve_source_distribution(spark):
    rows = assign_shards(make_df(spark, ROWS, SCHEMA), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(source for _, source in ROWS).items():
        assert all(abs(counts[shard, source] - total / 7) < 2 for shard in range(7))


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = ROWS + [(-n, f"site {n}") for n in range(1, 401)]
    counts = Counter(
        row.shard
        for row in assign_shards(make_df(spark, rows, SCHEMA), 4).collect()
        if row.doc_id < 0
    )
    assert all(70 < counts[shard] < 130 for shard in range(4))


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "13")
    baseline = assign_shards(make_df(spark, ROWS, SCHEMA), 5).collect()
    assert_same_rows(
        assign_shards(make_df(other_session, ROWS[::-1], SCHEMA), 5), baseline
    )
    assert (
        len(
            set(baseline)
            & set(assign_shards(make_df(spark, ROWS, SCHEMA), 5, seed=1).collect())
        )
        < 30
    )


def test_every_edge_case_row_is_assigned_a_slot(documents):
    docs_df = documents(make_edge_case_documents())
    sharded_df = assign_shards(
        docs_df.withColumn("slot", docs_df.text), 40, stratum="draw"
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 40)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.collect())
    assert assign_shards(documents([]), 3, stratum="draw").isEmpty()


def test_rows_with_null_ids_are_sharded_by_composite_key(spark):
    docs_df = make_df(
        spark,
        [(None, source, f"text {n}") for n, source in ROWS],
        f"{SCHEMA}, text string",
    )
    rows = assign_shards(docs_df, 5, key=["doc_id", "source", "text"]).collect()
    assert_balanced_and_contiguous(rows, 5)
    book_counts = Counter(row.shard for row in rows if row.source == "books")
    assert len({row.text for row in rows}) == len(ROWS) and all(
        abs(book_counts[shard] - 140) < 2 for shard in range(5)
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_df(spark, ROWS[:3000], SCHEMA), 3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(1000))


def test_report_computes_sizes_and_checksums_without_python_udfs(spark, small, plan_of):
    report_df = stratified_shards(spark, small)
    texts = (
        (doc.doc_id, doc.text.encode()) for doc in read_corpus(spark, small).collect()
    )
    assert_same_rows(
        report_df.select("doc_id", "size", "text_crc32"),
        [(i, len(t) + 16, crc32(t)) for i, t in texts],
    )
    assert_balanced_and_contiguous(report_df.collect(), 40)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_of(report_df))
