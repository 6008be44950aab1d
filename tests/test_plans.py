"""Test the query plan properties that determine scalability on a cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from playmart import Warehouse
from playmart.analytics.sequences import song_transitions
from playmart.operators import joins
from playmart.operators.bloom import may_be_among
from playmart.plans import etl, star
from playmart.registry import QUERIES
from playmart.scratch import materialize
from playmart.sources import files
from playmart.sources import records as json_records
from playmart.sources.dataset import Dataset
from playmart.sources.files import read_json_lines
from playmart.tables import SONGPLAYS, STAGING_EVENTS
from tests import samples
from tests.samples import JSON_PATHS, make_play
from tests.support import assert_same_rows, defined_rows

# Each of these queries builds a single lazy plan, so explain() shows all of its work.
SINGLE_PLAN_QUERIES = [
    "ambiguous_catalog_matches",
    "approx_return_gap_quantiles",
    "cohort_retention",
    "concurrent_sessions",
    "demographic_cube",
    "device_usage",
    "duplicate_key_audit",
    "fact_reconciliation",
    "forecast_hourly_plays",
    "hourly_plays_vs_baseline",
    "listener_profile",
    "listening_streaks",
    "lost_requests_by_session",
    "mean_return_gap",
    "missing_catalog_songs",
    "most_played_song",
    "plays_by_hour",
    "return_gap_by_user",
    "rolling_active_users",
    "session_summary",
    "song_skip_rates",
    "staging_profile",
    "top_locations",
    "weekday_hour_profile",
]


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_no_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_dir, no_broadcast, name
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), "simple")
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert not re.search(
        r"Window \[.*\], \[[^\]]*\]\n.*Sort.*\n.*SinglePartition", plan
    )


def measure_shuffle_rows(df) -> list[float]:
    """Execute the query and return the row count of each shuffle stage."""
    df.collect()
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", get_query_plan(df))
    return list(map(float, counts))


@pytest.fixture
def probes(monkeypatch, no_broadcast) -> list:
    """Record the join keys passed to each `joins.hot_keys` call."""
    calls, original_hot_keys = [], joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda df, keys: calls.append(keys) or original_hot_keys(df, keys),
    )
    return calls


@pytest.mark.parametrize("name", ["build_songplays", "build_star_schema"])
def test_fact_build_detects_hot_keys_once(spark, awkward_dir, probes, name):
    QUERIES[name](spark, awkward_dir)
    assert len(probes) == 1


def test_fact_and_quarantine_tables_load_in_one_pass(
    spark, warehouse, awkward_dir, probes
):
    plans = []

    class SpyWarehouse(Warehouse):
        def _insert(self, table, df, into=None):
            plans.append(get_query_plan(df, "simple"))
            super()._insert(table, df, into)

    data = Dataset(spark, awkward_dir)
    spy_warehouse = SpyWarehouse(spark, warehouse.database)
    etl.fill_star(spy_warehouse, data.events, data.catalog, "first", [SONGPLAYS])
    (plan,) = plans
    assert (plan.count("Join"), plan.count("FileScan"), len(probes)) == (1, 2, 1)
    fact_df = warehouse.read(SONGPLAYS)
    quarantine_df = warehouse.read(SONGPLAYS.quarantine()).drop("ts")
    candidate_rows = defined_rows(awkward_dir, "offered_songplays")
    assert_same_rows(fact_df, [row for row in candidate_rows if row[0]])
    assert_same_rows(quarantine_df, [row for row in candidate_rows if not row[0]])


def test_small_load_shuffles_only_matching_catalog_rows(spark, no_broadcast):
    columns = [
        "string(id div 2) title",
        "'Ann' artist_name",
        "string(id) song_id",
        "'A' artist_id",
    ]
    catalog_df = materialize(spark.range(300_000).selectExpr(*columns))
    plays = [make_play(song=title) for title in ["7", "7", "149999", "unlisted", None]]
    fact_df = star.build_songplay_rows(
        materialize(samples.events(spark, plays)), catalog_df
    ).select("song_id")
    assert sorted(measure_shuffle_rows(fact_df)) == [4, 5]
    assert_same_rows(
        fact_df, zip(["14", "15", "14", "15", "299998", "299999", None, None])
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(
        F.col("id").cast("string"), (F.col("id") % 5).alias("part")
    )
    filtered_df = keys_df.filter(
        may_be_among(keys_df.filter("part = 0"), ["id", "part"])
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(part = 0)", "count_if(part > 0)"
    ).first()
    assert true_positives == 40_000 and false_positives < 160
    assert keys_df.filter(may_be_among(keys_df.limit(0), ["id"])).isEmpty()


@pytest.mark.parametrize("name", ["peak_hour", "plays_by_hour"])
def test_hourly_counts_use_map_side_aggregation(spark, data_root, setting, name):
    setting("spark.sql.autoBroadcastJoinThreshold", "20000")
    data = Dataset(spark, str(data_root / "sf0.01"))
    assert not joins.fits_broadcast(data.catalog)
    num_partitions = data.events.rdd.getNumPartitions()
    assert (
        max(measure_shuffle_rows(QUERIES[name](spark, data.folder)))
        <= 24 * num_partitions
    )


@pytest.mark.parametrize("name", ["duplicate_key_audit", "star_join_audit"])
def test_audits_run_fact_join_once(spark, awkward_dir, probes, name):
    assert "Join" not in get_query_plan(QUERIES[name](spark, awkward_dir), "simple")
    assert len(probes) == 1


@pytest.mark.parametrize(
    "name", ["most_played_song", "most_played_title", "peak_hour", "plays_by_hour"]
)
def test_plays_are_aggregated_before_join(spark, awkward_dir, probes, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), "simple")
    pre_join_plan = plan.partition("NextSong")[0].rpartition("Join")[2]
    assert "partial_count" in pre_join_plan and not probes


def test_peak_hour_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_query_plan(QUERIES["peak_hour"](spark, awkward_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert (
        "struct<artist:string,page:string,sessionid:bigint,song:string,ts:bigint>"
        in plan
    )
    assert "struct<artist_name:string,title:string>" in plan


def test_catalog_is_broadcast_only_below_threshold(spark, awkward_dir, setting):
    data = Dataset(spark, awkward_dir)
    assert "BroadcastHashJoin" in get_query_plan(
        star.build_songplay_rows(data.events, data.catalog)
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in get_query_plan(
        star.build_songplay_rows(data.events, data.catalog)
    )


def test_records_are_parsed_once_without_shuffle(spark, awkward_dir):
    validated_df = json_records.validate_log_records(
        Dataset(spark, awkward_dir).log_records, JSON_PATHS
    )
    plan = get_query_plan(json_records.good(validated_df).filter("page = 'NextSong'"))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_valid_records_are_staged_without_line_number_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", 0)
    (tmp_path / "a.json").write_text("{}")
    validated_df = json_records.validate_log_records(
        read_json_lines(spark, str(tmp_path)), JSON_PATHS
    )
    with json_records.parsed_once(validated_df) as parsed_df:
        assert "Join" not in get_query_plan(
            json_records.good(parsed_df).select(*STAGING_EVENTS.columns)
        )


def test_lag_windows_share_one_full_shuffle(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    transitions_df = song_transitions(data.events, data.catalog)
    transitions_df.collect()
    final_plan = get_query_plan(transitions_df, "simple").partition("== Initial Plan")[
        0
    ]
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(userid.*_bucket", final_plan))
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(
        QUERIES["next_song_transitions"](spark, awkward_dir), "simple"
    )
    assert re.search(
        r"Exchange hashpartitioning\(src.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_songplays",
        "export_wide_plays",
        "fuzzy_catalog_match",
        "missing_catalog_songs",
        "songplays_one_per_play",
        "top_artists_by_location",
        "user_level_history",
        "weekly_song_chart",
    ],
)
def test_salted_joins_match_reference_results(
    spark, data_root, no_broadcast, setting, name
):
    setting("spark.sql.files.maxPartitionBytes", "100000")
    setting("spark.sql.shuffle.partitions", "24")
    folder = str(data_root / "sf0.01")
    assert_same_rows(QUERIES[name](spark, folder), defined_rows(folder, name))
