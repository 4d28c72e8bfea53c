"""Compare the generic operators with brute-force results, using low thresholds to exercise their splitting logic."""

from itertools import accumulate, combinations
from math import ceil
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinemart.functions.geo import EARTH_RADIUS_KM
from dinemart.functions.sets import overlap_upper_bound, set_sketch
from dinemart.operators.components import connected_components
from dinemart.operators.joins import join_lookup
from dinemart.operators.overlaps import sum_overlap_weights
from dinemart.operators.pairs import pairs_within
from dinemart.operators.proximity import find_neighbourhoods
from dinemart.operators.quantiles import exact_median, exact_percentile
from dinemart.operators.ranking import top_per_group, with_running_totals
from dinemart.operators.sequences import with_previous
from dinemart.operators.upsert import filter_new_records, upsert_by_key
from tests.comparing import assert_same_rows

GROUPS = {
    "hot": Random(1).sample(range(5000), 1200),
    "pair": [4, 9],
    "single": [-1],
    None: [3, 1, 2],
}


@pytest.fixture
def grouped(spark):
    rows = [(group, value) for group, values in GROUPS.items() for value in values]
    return spark.createDataFrame(rows, "group string, value bigint")


def test_running_totals_carry_across_partitions(grouped):
    expected = [
        (group, value, running_total, sum(values))
        for group, values in GROUPS.items()
        for value, running_total in zip(sorted(values), accumulate(sorted(values)))
    ]
    assert_same_rows(
        with_running_totals(grouped, ["group"], ["value"], {"sum": F.col("value")}),
        expected,
    )


@pytest.mark.parametrize("count", [2, 1100])
def test_top_per_group(grouped, count):
    expected = [
        (g, value, rank)
        for g in GROUPS
        for rank, value in enumerate(sorted(GROUPS[g])[:count], start=1)
    ]
    assert_same_rows(
        top_per_group(grouped, ["group"], ["value"], count, "rank"), expected
    )


def test_exact_median_with_duplicate_values(grouped):
    expected = [
        (group, len(values), float(median(v // 7 for v in values)))
        for group, values in GROUPS.items()
    ]
    duplicates_df = grouped.withColumn("value", F.floor(grouped.value / 7))
    assert_same_rows(exact_median(duplicates_df, ["group"], "value"), expected)


@pytest.mark.parametrize("percent", [50, 95])
def test_exact_percentile_with_bucketed_values(grouped, percent):
    expected = [
        (g, sorted(v // 7 for v in GROUPS[g])[ceil(percent * len(GROUPS[g]) / 100) - 1])
        for g in GROUPS
        if g
    ]
    input_df = grouped.withColumn("value", F.floor(grouped.value / 7))
    assert_same_rows(
        exact_percentile(
            input_df, ["group"], "value", percent, F.floor(F.col("value") / 100)
        ),
        expected,
    )


def test_previous_row_is_found_across_periods(grouped):
    result_df = with_previous(
        grouped, ["group"], ["value"], F.floor(F.col("value") / 10)
    )
    expected = [
        (g, *pair)
        for g in GROUPS
        for pair in zip(sorted(GROUPS[g]), [None, *sorted(GROUPS[g])])
    ]
    assert_same_rows(
        result_df.select("group", "value", F.col("previous.value").alias("before")),
        expected,
    )


def test_tiled_pairing_emits_each_pair_once(grouped):
    pairs_df = pairs_within(
        grouped.filter("value < 200"), ["group"], "value", tile_side=8
    )
    expected = [
        (g, *pair)
        for g in GROUPS
        if g
        for pair in combinations(sorted(v for v in GROUPS[g] if v < 200), 2)
    ]
    assert_same_rows(
        pairs_df.selectExpr("group", "a.value AS low", "b.value AS high"), expected
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(100, 140)), (7, 7)]
    expected = [(node, 0) for node in chain] + [
        (node, 100) for node in (500, *range(100, 140))
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_finds_each_neighbour_once_in_dense_cells_at_antimeridian_and_pole(spark):
    rng = Random(3)
    points = [
        (rng.gauss(40, 0.006), (rng.gauss(0, 0.008) % 360) - 180) for _ in range(150)
    ]
    points += [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(50)]
    points += points[:20]
    lat, lon = np.radians(points).T
    unit_vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    distances_km = (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2)
    )
    schema = "id int, latitude double, longitude double"
    points_df = spark.createDataFrame(
        [(point_id, *point) for point_id, point in enumerate(points)], schema
    )
    pairs_df, clusters_df, members_df = find_neighbourhoods(
        points_df, radius_km=1, small_cell=12
    )
    cluster_pairs_df = (
        clusters_df.toDF("a", "crowd")
        .join(members_df.toDF("b", "crowd"), "crowd")
        .drop("crowd")
    )
    assert not clusters_df.isEmpty()
    result_df = pairs_df.union(cluster_pairs_df).select(
        "a.id", F.col("b.id").alias("other")
    )
    assert_same_rows(result_df, np.argwhere(distances_km <= 1).tolist())


def test_sum_overlap_weights_across_array_lengths_and_group_sizes(spark):
    rng, sizes = Random(6), [0, 1, 2, 5, 8, 11, 20]
    group_ids = [*[1] * 900, *[2] * 9, 3]
    rows = [
        (
            g,
            sorted(map(str, rng.sample(range(40), rng.choice(sizes)))),
            rng.randint(1, 5),
        )
        for g in group_ids
    ]
    expected = [
        (
            g,
            query,
            sum(w for k, _, w in rows if k == g),
            sum(w for k, v, w in rows if k == g and {*query} & {*v}),
        )
        for g, query in {
            (group_id, tuple(values)) for group_id, values, _ in rows[200:]
        }
    ]
    schema = "crowd int, values array<string>, weight long"
    queries_df, members_df = (
        spark.createDataFrame(data, schema) for data in (rows[200:], rows)
    )
    assert_same_rows(sum_overlap_weights(queries_df, members_df), expected)


def test_sketch_bound_never_underestimates_overlap_and_is_tight_for_small_sets(spark):
    rng = Random(7)
    sets = [
        set(rng.sample(range(2 * size), size))
        for size in (1, 2, 5, 10, 100, 2000)
        for _ in range(6)
    ]
    members_df = spark.createDataFrame(
        [(n, m) for n, values in enumerate(sets) for m in values], "id int, member int"
    )
    sketches_df = (
        members_df.groupBy("id")
        .agg(set_sketch(F.col("member")).alias("sketch"))
        .withColumn("all", F.lit(0))
    )
    bound_col = overlap_upper_bound(F.col("a.sketch"), F.col("b.sketch"))
    for a, b, upper_bound in (
        pairs_within(sketches_df, ["all"], "id")
        .select("a.id", "b.id", bound_col)
        .collect()
    ):
        overlap = len(sets[a] & sets[b])
        assert (
            overlap
            <= upper_bound
            <= (overlap + 3 if len(sets[b]) <= 10 else len(sets[a]))
        )


def test_upsert_preserves_null_keys_and_batch_duplicates(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (1, "old"), (2, "kept"), (None, "kept")], "id int, value string"
    )
    batch_df = spark.createDataFrame(
        [(1, "new"), (3, "new"), (3, "new")], target_df.schema
    )
    assert_same_rows(
        upsert_by_key(target_df, batch_df, ["id"]),
        [(2, "kept"), (None, "kept"), *batch_df.collect()],
    )
    assert_same_rows(
        filter_new_records(batch_df, target_df, ["id"]), [(3, "new"), (3, "new")]
    )


def test_join_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_lookup(spark.range(3), spark.range(3).selectExpr("CAST(id AS INT)"), "id")


def test_join_lookup_uses_skew_join_when_lookup_cannot_be_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = (
        join_lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    assert len(joined_df.collect()) == 40_001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
