"""Tests of every analysis and audit against hand-computed results on a small synthetic dataset."""

import json
from datetime import date, datetime
from functools import partial

import pytest

from playmart.registry import QUERIES
from tests import samples
from tests.samples import DAY, HOUR, MINUTE, to_epoch_millis, make_play, make_song
from tests.support import assert_same_rows, collect_sorted, running_ahead

MONDAY = to_epoch_millis("2025-01-27 10:00")
PHONE = {"useragent": '"Tune/1.2 (Droid 9; phone)"', "gender": "F", "location": "North"}
IDA = {**PHONE, "userid": 1, "length": 100}
JO = {
    "userid": 2,
    "gender": "M",
    "location": "South",
    "level": "paid",
    "useragent": "odd",
}
BETA = {"song": "Beta", "artist": "Bob"}

# Ida plays on Monday, Tuesday and the next Monday, which is in February. Jo plays on the first day.
EVENTS = [
    make_play(**IDA, sessionid=10, iteminsession=0, ts=MONDAY),
    make_play(**IDA, **BETA, sessionid=10, iteminsession=1, ts=MONDAY + 40_000),
    make_play(**IDA, sessionid=10, iteminsession=4, ts=MONDAY + 2 * MINUTE),
    make_play(**IDA, sessionid=11, iteminsession=0, ts=MONDAY + DAY, song="alpha "),
    make_play(
        **IDA, sessionid=11, iteminsession=1, ts=MONDAY + DAY + HOUR, page="Upgrade"
    ),
    make_play(
        **IDA, sessionid=11, iteminsession=2, ts=MONDAY + 2 * DAY, page="Submit Upgrade"
    ),
    make_play(**IDA, sessionid=12, iteminsession=0, ts=MONDAY + 7 * DAY, level="paid"),
    make_play(**JO, sessionid=20, iteminsession=2, ts=MONDAY + MINUTE),
    make_play(
        **JO, sessionid=20, iteminsession=3, ts=MONDAY + HOUR, song="Bta", artist="Bob"
    ),
    make_play(**JO, sessionid=None, ts=MONDAY) | {"level": "free"},
]
CATALOG = [
    make_song(year=1999, duration=100, artist_latitude=59, artist_longitude=-3),
    make_song(
        song_id="S2",
        title="Beta",
        artist_id="A2",
        artist_name="Bob",
        year=0,
        duration=200,
    ),
    make_song(
        song_id="S3",
        title="Beta",
        artist_id="A3",
        artist_name="Bob",
        year=1990,
        duration=300,
    ),
]
NEW_PLAY = make_play(userid=3, sessionid=30, ts=MONDAY + 8 * DAY, song="Gamma")
LINES = samples.make_log_lines(
    "a.json", [samples.as_line(NEW_PLAY)] * 2 + ['{"userId": "3", "new": []}']
)
SONG_FILES = [
    {
        "file_path": "g.json",
        "landed_at": datetime(2025, 3, 20),
        "content": json.dumps(
            make_song(
                song_id="S4", title="Gamma", artist_latitude=59, artist_longitude=-3
            )
        ),
    }
]

JAN_27 = date(2025, 1, 27)
JAN_28 = date(2025, 1, 28)
FEB_3 = date(2025, 2, 3)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def time(day: date, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(day.year, day.month, day.day, hour, minute)


# Expected rows per query. Entries that list only a subset start with the SQL filter for it.
EXPECTED = {
    "session_summary": [
        (1, 10, time(JAN_27), time(JAN_27, 10, 2), 3, 2, 300, "free", "free"),
        (1, 11, time(JAN_28), time(JAN_28), 1, 1, 100, "free", "free"),
        (1, 12, time(FEB_3), time(FEB_3), 1, 1, 100, "paid", "paid"),
        (2, 20, time(JAN_27, 10, 1), time(JAN_27, 11), 2, 2, 0, "paid", "paid"),
    ],
    "session_length_by_level": [
        ("free", 2, 60.0, 2.0, 2.8, 60.0, 108.0),
        ("paid", 2, 1770.0, 1.5, 1.9, 1770.0, 3186.0),
    ],
    "return_gap_by_user": [
        (1, 3, 0, (86_180 + 518_300) / 2 / 86_400, 518_300 / 86_400),
        (2, 1, 0, None, None),
    ],
    "concurrent_sessions": [
        (JAN_27, 2, time(JAN_27, 10, 1)),
        (JAN_28, 1, time(JAN_28)),
        (FEB_3, 1, time(FEB_3)),
    ],
    "rolling_active_users": [
        (JAN_27, 2, 2, 2, 2, 1.0),
        (JAN_28, 1, 2, 2, 0, 0.5),
        (FEB_3, 1, 1, 2, 0, 0.5),
    ],
    "cohort_retention": [(JAN_27, 0, 2, 2, 1.0), (JAN_27, 1, 2, 1, 0.5)],
    "listening_streaks": [(1, 2, 2, JAN_27, JAN_28, 1), (2, 1, 1, JAN_27, JAN_27, 0)],
    "upgrade_funnel": [(JANUARY, 2, 1, 1, 1, 2.0)],
    "subscriber_movement": [
        (JANUARY, 0, 1, 0, 0, 1, 0, None),
        (FEBRUARY, 1, 0, 1, 0, 2, 1, 0.0),
    ],
    "listener_profile": [
        (1, 5, 3, 3, 2, "Ann", 0.8, 10, 0.2),
        (2, 2, 1, 1, 2, "Ann", 0.5, 10, 1.0),
    ],
    "demographic_cube": (
        "rolled_up IN (5, 6, 7)",
        (5, None, "free", None, 4, 1, 2),
        (5, None, "paid", None, 3, 2, 2),
        (6, None, None, JANUARY, 6, 2, 3),
        (6, None, None, FEBRUARY, 1, 1, 1),
        (7, None, None, None, 7, 2, 4),
    ),
    "device_usage": [
        ("Tune", "Droid", "phone", 5, 1, 0.2),
        (None, None, None, 2, 1, 1.0),
    ],
    "weekday_hour_profile": (
        "plays > 0 OR (weekday = 0 AND hour = 0)",
        (0, 0, 0, 0, 0.0),
        (1, 10, 5, 2, 2.5),
        (1, 11, 1, 1, 0.5),
        (2, 10, 1, 1, 1.0),
    ),
    "hourly_plays_vs_baseline": (
        "plays > 0 OR baseline > 0",
        (time(JAN_27), 4, None, None),
        (time(JAN_27, 11), 1, None, None),
        (time(JAN_28), 1, None, None),
        (time(FEB_3), 1, 4.0, 0.25),
        (time(FEB_3, 11), 0, 1.0, 0.0),
    ),
    "weekly_song_chart": [
        (JAN_27, 1, "S1", 3, 2, None, 1),
        (JAN_27, 2, "S2", 1, 1, None, 1),
        (FEB_3, 1, "S1", 1, 1, 1, 2),
    ],
    "top_artists_by_location": [
        ("North", 1, "A1", 1, 1.0, 1.0),
        ("North", 2, "A2", 1, 1.0, 2.0),
        ("North", 3, "A3", 1, 1.0, 2.0),
        ("South", 1, "A1", 1, 1.0, 1.0),
    ],
    "artist_monthly_summary": [
        ("A1", JANUARY, 3, 2, 2, 0.6, None),
        ("A2", JANUARY, 1, 1, 1, 0.2, None),
        ("A3", JANUARY, 1, 1, 1, 0.2, None),
        ("A1", FEBRUARY, 1, 1, 0, 1.0, 1 / 3),
    ],
    "catalog_by_decade": [(1990, 2, 1, 4, 200.0, 0.8), (None, 1, 1, 1, 200.0, 0.2)],
    "artist_origin_grid": [(50, -10, 1, 4, 2), (None, None, 2, 2, 1)],
    "popularity_concentration": [
        ("Alpha", "Ann", 4, 1, 4 / 7),
        ("alpha ", "Ann", 1, 2, 5 / 7),
        ("Beta", "Bob", 1, 3, 6 / 7),
        ("Bta", "Bob", 1, 4, 1.0),
    ],
    "song_skip_rates": [("Alpha", "Ann", 1, 1, 1.0), ("Beta", "Bob", 1, 0, 0.0)],
    "next_song_transitions": [("S1", 1, "S2", 1, 1.0), ("S2", 1, "S1", 1, 1.0)],
    "song_flow_rank": [("S1", 0.5), ("S2", 0.5)],
    "staging_profile": (
        "column_name IN ('song', 'year')",
        ("staging_events", "song", 10, 0, 4, 0, 6, None, None),
        ("staging_songs", "year", 3, 0, 3, None, None, 0, 1999),
    ),
    "log_schema_drift": (
        "json_key IN ('userId', 'new')",
        (date(2025, 3, 20), "userId", "number", 2, 2 / 3, True),
        (date(2025, 3, 20), "userId", "string", 1, 1 / 3, True),
        (date(2025, 3, 20), "new", "array", 1, 1 / 3, False),
    ),
    "duplicate_key_audit": (
        "table_name <> 'songplays'",
        ("users", "1", 2),
        ("users", "2", 2),
        ("time", "2025-01-27 10:00:40", 2),
    ),
    "star_join_audit": [
        ("songplays", "users", 8, 0, 0, 8, 16),
        ("songplays", "songs", 8, 2, 0, 0, 6),
        ("songplays", "artists", 8, 2, 0, 0, 6),
        ("songplays", "time", 8, 0, 0, 2, 10),
        ("songs", "artists", 3, 0, 0, 0, 3),
    ],
    "fact_reconciliation": [
        (JAN_27, 6, 1, 1, 1, 6, 5, 0.8),
        (JAN_28, 1, 0, 1, 0, 1, 1, 0.0),
        (FEB_3, 1, 0, 0, 0, 1, 1, 1.0),
    ],
    "ambiguous_catalog_matches": [("Beta", "Bob", 2, 2, 1, 1)],
    "missing_catalog_songs": [
        ("alpha ", "Ann", 1, 1, time(JAN_28), time(JAN_28), True),
        ("Bta", "Bob", 1, 1, time(JAN_27, 11), time(JAN_27, 11), True),
    ],
    "lost_requests_by_session": [(10, 2, 3, 2), (20, 0, 1, 2)],
    "normalized_catalog_match": [("alpha ", "Ann", "S1", 1, 1)],
    "fuzzy_catalog_match": [
        ("alpha ", "Ann", "S1", "Alpha", 2, 1),
        ("Bta", "Bob", "S2", "Beta", 1, 1),
    ],
    "artist_identity_groups": [("A1", "A1", 1), ("A2", "A2", 2), ("A3", "A2", 2)],
    "incremental_star_load": [
        ("songplays", 8, 1, 9),
        ("users", 4, 1, 5),
        ("songs", 3, 1, 4),
        ("artists", 3, 0, 3),
        ("time", 8, 1, 9),
    ],
}

# Aggregate predicates that each query's result must satisfy for any input.
INVARIANTS = {
    "rolling_active_users": "bool_and(weekly_users BETWEEN daily_users AND monthly_users)",
    "cohort_retention": "bool_and(weeks_since > 0 OR retention = 1)",
    "upgrade_funnel": "bool_and(viewed <= free_users AND submitted BETWEEN played_paid AND viewed)",
    "subscriber_movement": "bool_and(closing = opening + new_paid + upgraded - downgraded)",
    "demographic_cube": "sum(plays) = 8 * sum(if(rolled_up = 7, plays, 0))",
    "weekday_hour_profile": "count(*) = 168",
    "artist_monthly_summary": "abs(sum(play_share) - count(DISTINCT month)) < 1e-9",
    "popularity_concentration": "max(position) = count(*) AND max(cumulative_share) = 1",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = samples.write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        staging_events=EVENTS,
        staging_songs=CATALOG,
        log_lines=LINES,
        song_files=SONG_FILES,
    )

    def run_query(name: str) -> list[tuple]:
        expected = EXPECTED[name]
        condition = expected[0] if _is_partial(expected) else "true"
        return collect_sorted(QUERIES[name](spark, data_dir).filter(condition))

    with running_ahead(
        {name: partial(run_query, name) for name in EXPECTED}
    ) as futures:
        yield futures


def _is_partial(expected) -> bool:
    return isinstance(expected[0], str)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    expected = EXPECTED[name]
    assert_same_rows(
        results[name].result(), expected[1:] if _is_partial(expected) else expected
    )


@pytest.mark.parametrize("name", INVARIANTS)
def test_invariant_holds_on_edge_case_data(spark, awkward_dir, name):
    assert QUERIES[name](spark, awkward_dir).selectExpr(INVARIANTS[name]).first()[0]


def test_audit_totals_reconcile_with_fact_table(spark, awkward_dir):
    def sum_measure(name: str, measure: str) -> int:
        return (
            QUERIES[name](spark, awkward_dir).selectExpr(f"sum({measure})").first()[0]
        )

    assert sum_measure("fact_reconciliation", "fact_rows") == sum_measure(
        "build_songplays", "1"
    )
    extra_rows = sum_measure("ambiguous_catalog_matches", "extra_fact_rows")
    assert (
        sum_measure("plays_by_hour", "total_plays")
        == sum_measure("device_usage", "plays") + extra_rows
    )


def test_similar_songs_returns_expected_scores(spark, tmp_path):
    sessions = {1: "AB", 2: "ABB", 3: "ABC", 4: "AC", 5: "B"}
    plays = [
        make_play(sessionid=session_id, song=title)
        for session_id in sessions
        for title in sessions[session_id]
    ]
    songs = [make_song(song_id=title, title=title) for title in "ABC"]
    data_dir = samples.write_dataset(
        tmp_path, staging_events=plays, staging_songs=songs
    )
    assert_same_rows(
        QUERIES["similar_songs"](spark, data_dir),
        [
            ("A", 1, "B", 3, 0.6),
            ("A", 2, "C", 2, 0.5),
            ("B", 1, "A", 3, 0.6),
            ("C", 1, "A", 2, 0.5),
        ],
    )
