"""Tests for shuffle, sort and write volumes when tables are too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.maintenance import incremental
from playmart.maintenance.compaction import compact
from playmart.maintenance.facts import build_wide_plays
from playmart.maintenance.rewrites import applying
from playmart.models import recommender
from playmart.operators import graphs, joins, ordered
from playmart.plans import deliveries, star, suppression, tracing
from playmart.scratch import Scratch, materialize
from playmart.session import OPEN_FILES_SETTING
from playmart.sources import records
from playmart.tables import LOAD_ID, SONGPLAYS, STAGING_EVENTS
from tests import samples
from tests.samples import make_play
from tests.support import assert_same_rows, collect_sorted
from tests.test_plans import get_query_plan, measure_shuffle_rows


@pytest.fixture
def small_broadcasts(setting):
    """Lower the broadcast threshold to ten rows, below the size of any stored test table."""
    setting("spark.sql.autoBroadcastJoinThreshold", str(10 * joins.STORED_ROW_BYTES))


@pytest.fixture
def catalog(spark):
    """Return a song catalog with two versions of each title from 0 to 99."""
    columns = [
        "string(id div 2) title",
        "'Ann' artist_name",
        "string(id) song_id",
        "'A' artist_id",
    ]
    return materialize(spark.range(200, numPartitions=1).selectExpr(*columns))


@pytest.fixture
def events(spark):
    """Return skewed events: 3,000 plays across titles 0 to 2 and one each for titles 3 to 202."""
    title_expr = "string(if(id < 3000, id % 3, id - 2997)) AS song"
    template_df = samples.events(spark, [make_play()]).drop(
        "song", "artist", "ts", "sessionid"
    )
    columns = [
        title_expr,
        "'Ann' artist",
        "1700000000000 + 1000 * id AS ts",
        "id AS sessionid",
    ]
    events_df = spark.range(3200).selectExpr(*columns).crossJoin(template_df)
    return materialize(events_df.select(*samples.events(spark, []).columns))


def test_plays_of_popular_songs_are_not_shuffled(events, catalog, small_broadcasts):
    fact_df = star.build_songplay_rows(events, catalog)
    assert max(measure_shuffle_rows(fact_df)) == 200
    assert fact_df.count() == 2 * 3097 + 103


@pytest.mark.parametrize("how", joins.SALTABLE_JOINS)
def test_popular_join_matches_regular_join(spark, small_broadcasts, how):
    # On the right side, hot key 0 has too many rows to broadcast and key 3 has no rows.
    key_expr = "nullif(if(id < 500, id % 5, id - 500), 4) AS key"
    left = materialize(spark.range(600).selectExpr(key_expr, "id AS own"))
    right = spark.range(90).selectExpr(
        "nullif(if(id < 30, 0, id div 2 - 15), 3) AS key", "id"
    )
    right = materialize(right)
    joined_df = joins.popular_join(left, right, ["key"], how)
    assert_same_rows(joined_df, collect_sorted(left.join(right, "key", how)))


def test_rewrite_shuffles_only_potentially_affected_rows(
    spark, warehouse, events, no_broadcast
):
    warehouse.append(STAGING_EVENTS, events, "first")
    deleted_df = warehouse.read_by_load(STAGING_EVENTS).filter("sessionid < 5")
    with Scratch(spark) as scratch:
        changes_df = deleted_df.withColumn(joins.COPIES, F.lit(-1))
        rewrite = applying(warehouse, scratch, STAGING_EVENTS, changes_df)
        assert max(measure_shuffle_rows(rewrite.rows)) < 20
        warehouse.rewrite(rewrite)
    assert_same_rows(
        warehouse.read(STAGING_EVENTS), collect_sorted(events.filter("sessionid >= 5"))
    )


def test_only_candidate_duplicates_are_fingerprinted(events, no_broadcast):
    staged_df = events.filter("sessionid >= 2")
    requests_df = events.filter("sessionid < 5")
    new_df = deliveries.deduplicate_new_requests(requests_df, staged_df, STAGING_EVENTS)
    assert max(measure_shuffle_rows(new_df)) < 20
    assert_same_rows(new_df, collect_sorted(events.filter("sessionid < 2")))


def test_compaction_does_not_sort_rows(warehouse, events, monkeypatch):
    for part in range(2):
        warehouse.append(
            STAGING_EVENTS, events.filter(f"sessionid % 2 = {part}"), f"load{part}"
        )
    plans, original_rewrite = [], warehouse.rewrite

    def rewrite_spy(rewrite):
        plans.append(get_query_plan(rewrite.rows, "simple"))
        original_rewrite(rewrite)

    monkeypatch.setattr(warehouse, "rewrite", rewrite_spy)
    compact(warehouse, [STAGING_EVENTS])
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert warehouse.load_size(STAGING_EVENTS, "load1")[0] == 1
    assert_same_rows(warehouse.read(STAGING_EVENTS), collect_sorted(events))


def test_append_loads_does_not_sort_rows(spark, warehouse, events, setting):
    setting(OPEN_FILES_SETTING, "0")
    loads_df = events.withColumn(LOAD_ID, F.expr("concat('load', sessionid % 2)"))
    status_store = spark._jsparkSession.sharedState().statusStore()
    warehouse.append_loads(STAGING_EVENTS, loads_df, ["load0", "load1"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in range(executions.size())[::-1]
    )
    assert "Sort" not in next(plan for plan in plans if "WriteFiles" in plan)
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"
    assert_same_rows(warehouse.read(STAGING_EVENTS), collect_sorted(events))


def test_stored_songplays_average_under_32_bytes_per_row(warehouse, events, catalog):
    warehouse.append(
        SONGPLAYS,
        star.build_songplay_rows(events, catalog.limit(0)).coalesce(1),
        "first",
    )
    assert warehouse.load_size(SONGPLAYS, "first")[1] < 32 * 3200


def test_bulk_load_plays_are_traced_in_one_shuffle(warehouse, events, no_broadcast):
    for load_id, load_df in [
        ("first", events),
        ("second", events.filter("sessionid < 2")),
    ]:
        warehouse.append(STAGING_EVENTS, load_df, load_id)
        warehouse.mark(SONGPLAYS, load_id)
    origins_df = tracing.trace_play_origins(warehouse)
    assert sum(row_count > 1000 for row_count in measure_shuffle_rows(origins_df)) == 1
    assert_same_rows(
        origins_df.groupBy("built_in", "delivered_in").agg(F.sum("records")),
        [
            ("first", "first", 3200),
            ("first", "second", 2),
            ("second", "first", 2),
            ("second", "second", 2),
        ],
    )


def test_export_shuffles_fact_table_at_most_once(events, catalog, small_broadcasts):
    fact_df = materialize(star.build_songplay_rows(events, catalog))
    songs_df = catalog.selectExpr("song_id", "title", "2001 AS year")
    artists_df = catalog.selectExpr(
        "artist_id", "artist_name AS name", "'Here' AS location"
    )
    wide_df = build_wide_plays(fact_df, star.users(events), songs_df, artists_df)
    assert sum(row_count > 1000 for row_count in measure_shuffle_rows(wide_df)) <= 1
    expected_exprs = [
        "song_id",
        "string(song_id::int div 2)",
        "if(song_id IS NULL, NULL, 'Here')",
    ]
    actual_df = wide_df.select("song_id", "title", "artist_location")
    assert_same_rows(actual_df, collect_sorted(fact_df.selectExpr(*expected_exprs)))


def test_power_iteration_matches_dense_result_without_per_edge_messages(
    spark, monkeypatch
):
    exprs = [
        "string(id % 60) AS src",
        "string(pmod(xxhash64(id), 60)) AS dst",
        "1 + id % 3 weight",
    ]
    edges_df = materialize(graphs.to_undirected(spark.range(900).selectExpr(*exprs)))
    sign_exprs = [f"signum(xxhash64({axis}, string(id)))" for axis in range(1, 5)]
    initial_vectors = np.array(
        spark.range(60, numPartitions=1).selectExpr(*sign_exprs).collect()
    )
    adjacency = np.zeros((60, 60))
    for src, dst, weight in edges_df.collect():
        adjacency[int(src), int(dst)] = weight
    degrees = adjacency.sum(axis=1, keepdims=True)
    degree_scaling = 1 / np.sqrt(degrees + degrees.mean())
    adjacency = degree_scaling * adjacency * degree_scaling.T
    prev_vectors = np.linalg.matrix_power(adjacency, 2) @ (
        initial_vectors * np.sqrt(degrees)
    )
    final_vectors = adjacency @ prev_vectors
    gram_matrix = (
        final_vectors @ np.linalg.inv(prev_vectors.T @ prev_vectors) @ final_vectors.T
    )
    norms = np.sqrt(np.diag(gram_matrix))

    stored_dfs, store = [], Scratch.store
    monkeypatch.setattr(
        Scratch, "store", lambda self, df: stored_dfs.append(df) or store(self, df)
    )
    embeddings = dict(
        graphs.compute_spectral_embeddings(edges_df, dimensions=4, steps=3).collect()
    )
    vectors = np.array([embeddings[str(node)] for node in range(60)])
    assert np.allclose(
        vectors @ vectors.T, gram_matrix / np.outer(norms, norms), atol=1e-9
    )
    vector_plans = [get_query_plan(df) for df in stored_dfs if "vector" in df.columns]
    assert not any("Aggregate" in plan for plan in vector_plans)


def test_suppression_shuffles_only_erased_user_requests(
    spark, warehouse, events, no_broadcast
):
    requests_df = materialize(
        events.withColumn("userid", F.nullif("sessionid", F.lit(9)))
    )
    erasures_df = spark.createDataFrame(
        [(5, 1800000000000), (7, 0)], "userid long, ts long"
    )
    with Scratch(spark) as scratch:
        warehouse.rewrite(suppression.noting(warehouse, scratch, erasures_df))
    retained_df = suppression.suppress_erased_requests(warehouse, requests_df)
    assert max(measure_shuffle_rows(retained_df)) < 20
    assert_same_rows(retained_df, collect_sorted(requests_df.filter("sessionid != 5")))


def test_recommender_skips_only_played_songs_near_top_of_ranking(spark, monkeypatch):
    # Synthetic data: user 0 played songs 0 to 199 today. User 1 played song 0 today and twenty
    # other songs long ago.
    columns = ["bigint(id >= 200) userid", "id sessionid", "'Ann' artist"]
    columns += [
        "if(id <= 200, 9000000000, 0) ts",
        "lpad(if(id = 200, 0, id), 3, '0') song_id",
    ]
    plays_df = materialize(spark.range(221).selectExpr(*columns))
    occupied_counts = []

    def first_free_positions_spy(ranges_df, occupied_df, *args):
        occupied_counts.append(occupied_df.filter("userid = 1").count())
        return ordered.first_free_positions(ranges_df, occupied_df, *args)

    monkeypatch.setattr(recommender, "first_free_positions", first_free_positions_spy)
    top_songs_df = recommender.recommend_songs(plays_df, k=2).drop("score")
    assert_same_rows(
        top_songs_df, [(0, 1, "201"), (0, 2, "202"), (1, 1, "001"), (1, 2, "002")]
    )
    assert occupied_counts == [2]


def test_only_records_with_potentially_inexact_numbers_are_rewritten(
    spark, monkeypatch
):
    # This pattern changes `status` from 12 to 2, which identifies the rewritten records.
    monkeypatch.setattr(records, "_NEXT_INEXACT", r'("status":)1(2)')
    numbers = ["1.5", "15e-1", "1.5000000000000000001"]
    lines = [(f'{{"status":12,"length":{number}}}',) for number in numbers]
    validated_df = records.validate_log_records(
        spark.createDataFrame(lines, "raw string"), samples.JSON_PATHS
    )
    assert [
        tuple(row) for row in validated_df.select("status", "length").collect()
    ] == [
        (12, 2),
        (2, 2),
        (2, 2),
    ]


def test_deduplication_shuffles_once_and_compares_only_duplicates(
    spark, events, no_broadcast
):
    requests_df = materialize(
        events.withColumn("ts", F.nullif("ts", F.lit(1700000000000)))
    )
    staged_df = materialize(requests_df.filter("sessionid < 10"))
    with Scratch(spark) as scratch:
        new_df = deliveries.deduplicate_new_requests(
            requests_df, staged_df, STAGING_EVENTS, scratch
        )
        assert sum(row_count > 100 for row_count in measure_shuffle_rows(new_df)) == 1
        assert_same_rows(new_df, collect_sorted(requests_df.filter("sessionid >= 10")))


def test_new_lines_from_one_partition_are_parsed_in_parallel(
    spark, warehouse, monkeypatch
):
    columns = [
        "'a.json' file_path",
        "id AS line_no",
        "timestamp_ntz'2025-01-01' landed_at",
    ]
    raw_expr = "to_json(named_struct('ts', id)) raw"
    lines_df = materialize(
        spark.range(40_000, numPartitions=2).selectExpr(*columns, raw_expr)
    )
    partition_counts = []
    original_check_records = records.check_records

    def check_records_spy(df, *args):
        partition_counts.append(df.select(F.spark_partition_id()).distinct().count())
        return original_check_records(df, *args)

    monkeypatch.setattr(records, "check_records", check_records_spy)
    monkeypatch.setattr(incremental, "PARSED_BYTES_PER_TASK", 1000)
    incremental.stage_new_requests(
        warehouse, lines_df.filter("line_no < 20000"), samples.JSON_PATHS
    )
    assert partition_counts[0] >= 4
    assert_same_rows(warehouse.read(STAGING_EVENTS).select("ts"), zip(range(20_000)))
