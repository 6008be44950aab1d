"""Compare sketch estimates with exact counts, using enough rows to force approximation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.analytics import queries, sketches
from tests.samples import DAY, to_epoch_millis
from tests.support import assert_same_rows, collect_sorted, fetch_sql_rows


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate 400,000 plays by 90,000 listeners. One song has a third of them; most have one."""
    row_id = F.col("id")
    id_hash = F.pmod(F.xxhash64("id"), 1_000_000)
    title = (
        F.when(row_id % 3 == 0, 0)
        .when(row_id % 3 == 1, F.floor(1_000_000 / (id_hash + 1)))
        .otherwise(row_id)
    )
    return spark.range(400_000, numPartitions=12).select(
        F.lit("NextSong").alias("page"),
        (
            to_epoch_millis("2025-01-01") + F.pmod(F.xxhash64("id", F.lit(1)), 60 * DAY)
        ).alias("ts"),
        row_id.alias("sessionid"),
        F.when(row_id % 4 == 0, 7).otherwise(id_hash % 90_000).alias("userid"),
        F.when(row_id % 5 > 0, (row_id % 2).cast("string")).alias("location"),
        title.cast("string").alias("song"),
        (title % 7).cast("string").alias("artist"),
    )


def test_listeners_by_location_merges_daily_sketches(crowd):
    sketch_dfs = [
        sketches.daily_listener_sketches(crowd.where(f"sessionid % 7 {operator} 3"))
        for operator in ("<", ">=")
    ]
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(
            sketches.listeners_by_location(sketch_dfs[0].union(sketch_dfs[1]))
        )
    }
    month = F.expr("trunc(date_from_unix_date(int(ts div 86400000)), 'month')")
    exact_df = (
        crowd.withColumn("month", F.explode(F.array(month, F.lit(None))))
        .groupBy("location", "month")
        .agg(F.count("*"), F.count_distinct("userid"))
    )
    assert_same_rows(
        [(*key, plays) for key, (plays, _) in estimates.items()],
        [row[:3] for row in collect_sorted(exact_df)],
    )
    for location, month, _, listeners in collect_sorted(exact_df):
        assert estimates[location, month][1] == pytest.approx(listeners, rel=0.05)


@pytest.mark.parametrize("one_in", [100, 1_000])
def test_heavy_hitter_songs_are_within_error_bounds(crowd, one_in):
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted(
            crowd.groupBy("song", "artist").count().where("count > 5")
        )
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted(sketches.heavy_hitter_songs(crowd, one_in))
    }
    threshold = 400_000 / one_in
    assert {song for song, plays in exact_counts.items() if plays >= threshold} <= set(
        estimates
    )
    for song, (plays, total) in estimates.items():
        assert total == 400_000 and exact_counts[song] >= threshold / 2
        assert abs(plays - exact_counts[song]) <= threshold / 2


def test_return_gap_quantiles_are_observed_values_within_rank_tolerance(crowd):
    starts_pdf = crowd.select("userid", F.expr("ts div 1000").alias("start")).toPandas()
    gaps = np.sort(
        starts_pdf.sort_values("start")
        .groupby("userid")
        .start.diff()
        .dropna()
        .to_numpy()
    )
    quantiles = sorted(collect_sorted(sketches.return_gap_quantiles(crowd)))
    assert [row[0] for row in quantiles] == [10, 25, 50, 75, 90, 99]
    for percentile, gap, count in quantiles:
        min_rank = np.searchsorted(gaps, gap, "left") + 1
        max_rank = np.searchsorted(gaps, gap, "right")
        tolerance = 0.005 * count + 1
        assert count == len(gaps) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_audience_overlap(crowd):
    artist_listeners_pdf = crowd.select("artist", "userid").distinct().toPandas()
    audiences = {
        artist: set(group.userid)
        for artist, group in artist_listeners_pdf.groupby("artist")
    }
    top_artists = (
        crowd.groupBy("artist").count().orderBy(F.desc("count"), "artist").take(5)
    )
    pairs = collect_sorted(sketches.audience_overlap(crowd, artists=5))
    assert {row[:2] for row in pairs} == {
        (a, b) for a, _ in top_artists for b, _ in top_artists if a < b
    }
    for artist_a, artist_b, union_size, intersection_size in pairs:
        exact_union_size = len(audiences[artist_a] | audiences[artist_b])
        assert union_size == pytest.approx(exact_union_size, rel=0.05)
        assert intersection_size == pytest.approx(
            len(audiences[artist_a] & audiences[artist_b]), abs=0.05 * exact_union_size
        )


EXACT_REFERENCE_SQL = {
    "approx_listeners_by_location": """
        SELECT location, month, count(*), count(DISTINCT userid)
        FROM (SELECT *, unnest([date_trunc('month', day)::DATE, NULL]) AS month FROM dated_listener_plays)
        GROUP BY ALL""",
    "approx_heavy_songs": """
        SELECT song, artist, plays, (sum(plays) OVER ())::BIGINT FROM popularity_concentration""",
    "approx_audience_overlap": """
        WITH fans AS (
            SELECT artist, list(DISTINCT userid) AS ids
            FROM listener_plays WHERE artist IS NOT NULL GROUP BY 1
        )
        SELECT a.artist, b.artist,
               len(list_distinct(a.ids || b.ids)), len(list_intersect(a.ids, b.ids))
        FROM fans AS a JOIN fans AS b ON a.artist < b.artist""",
}


@pytest.mark.parametrize("name", EXACT_REFERENCE_SQL)
def test_estimates_are_exact_on_small_edge_case_dataset(spark, awkward_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, awkward_dir),
        fetch_sql_rows(awkward_dir, EXACT_REFERENCE_SQL[name]),
    )


@pytest.mark.parametrize("name", [*EXACT_REFERENCE_SQL, "approx_return_gap_quantiles"])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_sorted(getattr(queries, name)(spark, empty_dir)) == []
