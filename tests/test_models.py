"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playmart.analytics.sequences import song_transitions
from playmart.models import forecast, listeners, matcher, tastes
from playmart.models.classifier import with_probability
from playmart.plays import filter_listener_plays, get_catalog_entries
from playmart.registry import QUERIES
from playmart.sources.dataset import Dataset
from tests import samples
from tests.samples import DAY, MINUTE, to_epoch_millis, make_play, make_song
from tests.support import (
    assert_same_rows,
    collect_sorted,
    running_ahead,
    fetch_sql_rows,
)

MODELS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "playmart.models.queries"
]
GENRES = 4
ARTISTS_PER_GENRE = 8
SONGS_PER_ARTIST = 5


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def genres_dir(tmp_path_factory) -> str:
    """Write a dataset with a preferred genre per listener, one global hit and unplayed songs."""
    rng = random.Random(11)
    songs = [
        make_song(
            song_id=f"{genre}-{artist_idx}-{track}",
            title=f"T{track}",
            artist_id=f"{genre}-{artist_idx}",
            artist_name=f"{genre}-{artist_idx}",
        )
        for genre in range(GENRES)
        for artist_idx in range(ARTISTS_PER_GENRE)
        for track in range(SONGS_PER_ARTIST)
    ]
    by_genre = np.array_split(np.array(songs), GENRES)
    plays = []
    for session in range(900):
        user = rng.randrange(150)
        for step in range(6):
            song = rng.choice(
                rng.choices([by_genre[user % GENRES], songs, songs[:1]], [16, 1, 3])[0]
            )
            ts = (
                to_epoch_millis("2025-01-01")
                + session * 60 * DAY // 900
                + step * 4 * MINUTE
            )
            plays.append(
                make_play(
                    userid=user,
                    sessionid=session,
                    ts=ts,
                    song=song["title"],
                    artist=song["artist_name"],
                )
            )
    unplayed = [
        make_song(song_id="1-0-new", title="New", artist_id="1-0"),
        make_song(song_id="lone", artist_id="nobody"),
    ]
    return samples.write_dataset(
        tmp_path_factory.mktemp("genres"),
        staging_events=plays,
        staging_songs=songs + unplayed,
    )


@pytest.fixture(scope="module")
def result(spark, sample_dir, genres_dir, awkward_dir, empty_dir):
    """Yield a function that returns a model's output on a dataset as a pandas DataFrame."""
    genre_models = ["artist_communities", "song_embeddings", "recommend_songs"]
    cases = [
        (name, genres_dir if name in genre_models else sample_dir) for name in MODELS
    ]
    cases += [(name, folder) for folder in (awkward_dir, empty_dir) for name in MODELS]

    def run_model(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow().to_pandas()

    with running_ahead({case: partial(run_model, *case) for case in cases}) as futures:
        yield lambda name, folder: futures[name, folder].result()


def compute_auc(scores, labels) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_lapse_model_meets_auc_threshold(result, sample_dir):
    scored = result("predict_lapse", sample_dir)
    assert compute_auc(scored.score, scored.lapsed) >= 0.75


def test_upgrade_model_meets_auc_threshold(result, sample_dir):
    scored = result("predict_upgrade", sample_dir)
    assert compute_auc(scored.score, scored.upgraded) >= 0.6


def test_forecast_beats_seasonal_naive_baseline(result, sample_dir):
    week = result("forecast_hourly_plays", sample_dir)
    mae, baseline_mae = (
        week[["forecast", "week_before"]].sub(week.actual, axis=0).abs().mean()
    )
    assert mae < baseline_mae


def test_matcher_meets_holdout_accuracy_threshold(result, sample_dir):
    scored = result("learned_catalog_match", sample_dir).dropna(subset="is_match")
    assert (scored.predicted == scored.is_match).mean() >= 0.9


def test_listener_clusters_are_compact_and_converged(result, sample_dir):
    daypart_shares_sql = ", ".join(
        f"avg((hour(moment) // 6 = {n})::INT)" for n in range(4)
    )
    features = fetch_sql_rows(
        sample_dir,
        f"""SELECT ln(count(*)), avg(coalesce(level = 'paid', false)::INT), {daypart_shares_sql}
            FROM dated_listener_plays GROUP BY userid ORDER BY userid""",
    )
    points = (np.array(features) - np.mean(features, axis=0)) / np.std(features, axis=0)
    segments = result("listener_segments", sample_dir).sort_values("user_id")
    labels = segments.segment.to_numpy()
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(segments.distance, distances[np.arange(len(points)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (segments.distance**2).sum() <= (points**2).sum() / 2


def test_artist_communities_match_genres(result, genres_dir):
    members = result("artist_communities", genres_dir)
    isolated, members = members[members.links == 0], members[members.links > 0]
    assert list(isolated.community_size) == [1] and list(isolated.community_id) == list(
        isolated.artist_id
    )
    communities = {
        frozenset(group.artist_id) for _, group in members.groupby("community_id")
    }
    assert communities == {
        frozenset(f"{genre}-{i}" for i in range(ARTISTS_PER_GENRE))
        for genre in range(GENRES)
    }
    assert set(members.community_size) == {ARTISTS_PER_GENRE}


def test_nearest_embeddings_share_a_genre(result, genres_dir):
    songs = result("song_embeddings", genres_dir).set_index("song_id")
    assert (
        songs.learned_from["1-0-new"] == "artist"
        and songs.learned_from["lone"] == "catalog"
    )
    assert np.linalg.norm(songs.vector["lone"]) == pytest.approx(1)
    songs = songs.drop("lone")
    vectors = np.stack(songs.vector)
    genres = np.array([song_id[0] for song_id in songs.index])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    nearest = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (genres[nearest] == genres[:, None]).mean() >= 0.95


def test_communities_cover_all_artists_and_meet_modularity_threshold(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    members = tastes.detect_artist_communities(data.events, data.catalog).toPandas()
    community_ids = members.set_index("artist_id").community_id
    assert set(community_ids.index) == {
        row.artist_id for row in data.catalog.collect()
    } - {None}
    lookup_df = (
        get_catalog_entries(data.catalog)
        .groupBy("song", "artist")
        .agg(F.min("artist_id").alias("id"))
    )
    plays_df = filter_listener_plays(data.events).join(
        lookup_df.dropna(), ["song", "artist"]
    )
    edges = tastes.build_artist_edges(plays_df, "id").toPandas()
    src_community = edges.src.map(community_ids)
    dst_community = edges.dst.map(community_ids)
    weights = edges.weight / edges.weight.sum()
    assert (
        weights[src_community == dst_community].sum()
        - (weights.groupby(src_community).sum() ** 2).sum()
        > 0.1
    )


def test_embeddings_rank_held_out_next_songs_above_random_songs(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    is_held_out = F.col("sessionid") % 5 == 0
    songs = tastes.song_embeddings(
        data.events.where(~is_held_out), data.catalog
    ).toPandas()
    vectors = dict(zip(songs.song_id, map(np.array, songs.vector)))
    transitions = song_transitions(
        data.events.where(is_held_out), data.catalog
    ).collect()
    negatives = random.Random(0).choices(
        [row.dst for row in transitions], k=len(transitions)
    )
    ranked_correctly = [
        vectors[row.src] @ vectors[row.dst] > vectors[row.src] @ vectors[negative]
        for row, negative in zip(transitions, negatives)
    ]
    assert np.mean(ranked_correctly) > 0.55


def split_train_test_songs(folder: str) -> tuple[dict, dict]:
    """Return each listener's train and test songs, holding out the last two weeks of plays."""
    train_songs = defaultdict(set)
    test_songs = defaultdict(set)
    plays_sql = """
        SELECT userid, song_id, ts // 86400000 > max(ts // 86400000) OVER () - 14
        FROM listener_plays JOIN song_lookup USING (song, artist)"""
    for user, song_id, is_held_out in fetch_sql_rows(folder, plays_sql):
        (test_songs if is_held_out else train_songs)[user].add(song_id)
    return train_songs, test_songs


def test_recommendations_beat_popularity_baseline(result, genres_dir):
    train_songs, test_songs = split_train_test_songs(genres_dir)
    listener_counts = Counter(
        song_id for songs in train_songs.values() for song_id in songs
    )
    ranking = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline_hits = sum(
        len(test_songs[user] & set([s for s in ranking if s not in played][:10]))
        for user, played in train_songs.items()
    )
    recs = result("recommend_songs", genres_dir)
    assert (
        sum(row.song_id in test_songs[row.user_id] for row in recs.itertuples())
        > 2 * baseline_hits
    )


@pytest.mark.parametrize("folder", ["genres_dir", "awkward_dir"])
def test_recommends_up_to_ten_unplayed_songs_per_user(result, request, folder):
    folder = request.getfixturevalue(folder)
    train_songs, _ = split_train_test_songs(folder)
    candidates = set().union(*train_songs.values())
    recs = result("recommend_songs", folder).sort_values("position")
    assert set(recs.user_id) <= set(train_songs)
    for user, played in train_songs.items():
        user_recs = recs[recs.user_id == user]
        assert list(user_recs.position) == list(
            range(1, min(10, len(candidates - played)) + 1)
        )
        assert (
            user_recs.song_id.is_unique
            and set(user_recs.song_id) <= candidates - played
        )
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


TEST_START = "(SELECT max(day) - 27 FROM dated_listener_plays)"
EXPECTED_PARTIAL_SQL = {
    "predict_lapse": f"""
        SELECT userid, max(day) < {TEST_START} FROM dated_listener_plays
        GROUP BY userid HAVING min(day) < {TEST_START}""",
    "predict_upgrade": f"""
        SELECT userid, userid IN (
            SELECT userid FROM staging_events
            WHERE page = 'Submit Upgrade' AND userid IS NOT NULL
              AND DATE '1970-01-01' + (least(ts, 9e15)::BIGINT // 86400000)::INT - {TEST_START}
                  BETWEEN 0 AND 27
        )
        FROM (
            SELECT * FROM dated_listener_plays WHERE day < {TEST_START}
            QUALIFY ts = max(ts) OVER (PARTITION BY userid)
        )
        GROUP BY userid
        HAVING bool_and(level IS NOT DISTINCT FROM 'free')""",
    "listener_segments": "SELECT user_id, plays FROM listener_profile",
    "forecast_hourly_plays": """
        SELECT hour_start, plays, coalesce(lag(plays, 168) OVER (ORDER BY hour_start), 0)
        FROM covered_hours ORDER BY hour_start DESC LIMIT 168""",
    "learned_catalog_match": """
        SELECT label_id, is_match FROM match_labels WHERE reviewed_at >= '2025-03-01'
    """,
}


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_keys_and_actuals_match_reference_sql_and_estimates_are_valid(
    result, request, name, folder
):
    folder = request.getfixturevalue(folder)
    expected = fetch_sql_rows(folder, EXPECTED_PARTIAL_SQL[name])
    actual = result(name, folder)
    assert_same_rows(
        list(actual.iloc[:, : len(expected[0])].itertuples(index=False)), expected
    )
    estimates = actual.select_dtypes("float").to_numpy()
    assert np.isfinite(estimates).all() and (estimates >= 0).all()


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_edge_cases_and_empty_input(result, awkward_dir, empty_dir, name):
    assert len(result(name, awkward_dir)) > 0
    assert len(result(name, empty_dir)) == 0


@pytest.mark.parametrize(
    "model, held_out_days, columns",
    [
        (listeners.predict_lapse, 28, ["user_id", "score"]),
        (listeners.predict_upgrade, 28, ["user_id", "score"]),
        (forecast.forecast_last_week, 7, ["hour_start", "forecast"]),
    ],
)
def test_held_out_events_do_not_leak_into_predictions(
    spark, data_root, model, held_out_days, columns
):
    events_df = Dataset(spark, str(data_root / "sf0.01")).events
    last_ts = filter_listener_plays(events_df).agg(F.max("ts")).first()[0]
    train_df = events_df.where(F.col("ts") < (last_ts // DAY + 1 - held_out_days) * DAY)
    modified_df = train_df.union(
        samples.events(spark, [make_play(ts=last_ts, level="paid")])
    )
    expected, actual = (
        dict(collect_sorted(model(df).select(*columns)))
        for df in (events_df, modified_df)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_held_out_labels_do_not_leak_into_match_scores(spark, data_root):
    data = Dataset(spark, str(data_root / "sf0.01"))
    cutoff = "2025-03-01 00:00:00"
    labels_df = data.table("match_labels")
    flipped_df = labels_df.withColumn(
        "is_match", F.expr(f"is_match <> (reviewed_at >= TIMESTAMP_NTZ '{cutoff}')")
    )
    expected, actual = (
        dict(
            collect_sorted(
                matcher.score_later_labels(df, data.catalog, cutoff).select(
                    "label_id", "score"
                )
            )
        )
        for df in (labels_df, flipped_df)
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_scoring_works_after_observation_in_same_session(spark):
    df = spark.newSession().range(40).selectExpr("id", "id >= 20 AS is_high")
    df.observe(Observation(), F.count("*")).collect()
    scored_df = with_probability(df, df, ["id"], "is_high")
    assert scored_df.where("is_high <> (score >= 0.5)").count() == 0


def test_song_with_many_versions_has_bounded_join_fanout(spark, no_broadcast):
    ids_df = spark.range(2000)
    catalog_df = ids_df.selectExpr(
        "'S1' song_id",
        "concat('take ', id) title",
        "'ann' artist_name",
        "id % 50 duration",
    )
    pairs_df = ids_df.selectExpr(
        "if(id = 0, NULL, if(id = 1, 'S2', 'S1')) song_id",
        "concat('take ', id) song",
        "if(id % 2 = 0, 'ann', NULL) artist",
        "id % 7 length",
    )
    candidates = matcher.find_candidate_versions(pairs_df, catalog_df).groupBy(
        "song", "song_id"
    )
    candidates = candidates.agg(
        F.count("*").alias("versions"), F.expr("count_if(title = song) AS exact")
    )
    assert (
        candidates.where("song_id = 'S1' AND versions <= 8 AND exact = 1").count()
        == 1998
    )
    unmatched_df = candidates.where("song_id IS DISTINCT FROM 'S1'").select(
        "versions", "exact"
    )
    assert [tuple(row) for row in unmatched_df.collect()] == [(1, 0)] * 2
