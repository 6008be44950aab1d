"""End-to-end ETL tests on ten log events and six song records, with hand-computed results.

All users, songs and malformed lines are synthetic test data.
"""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from playmart import Warehouse, cli, run_etl
from playmart.plans import etl, report, runs, staging, star
from playmart.plans.staging import BadRecordError
from playmart.quality.audits import find_duplicate_keys
from playmart.registry import QUERIES
from playmart.sources.files import read_json_files, read_json_lines
from playmart.sources.listing import HiddenFileError
from playmart.tables import CORE_TABLES, SONGPLAYS, SONGS, STAR_TABLES, TIMES, USERS
from playmart.warehouse import NullKeyError
from tests import samples
from tests.samples import DAY, HOUR, JSON_PATHS, to_epoch_millis, make_play, make_song
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_same_rows,
    defined_rows,
    collect_sorted,
)

IDA = {
    "userid": "1",
    "firstname": "Ida",
    "lastname": "Ek",
    "gender": "F",
    "location": "North",
}
JO = {
    "userid": 2,
    "firstname": "Jo",
    "lastname": "Li",
    "gender": "M",
    "location": "South",
}
KIT = {"userid": 3, "firstname": "Kit", "lastname": "Oy", "location": "North"}
EVENTS = [
    make_play(
        **IDA,
        ts=1541347200796,
        sessionid=10,
        length=200.5,
        registration=1540000000000.0,
    ),
    make_play(**IDA, ts=1541347200999, sessionid=10),
    make_play(**IDA, ts=1541347500000, sessionid=10, song="Beta", artist="Bob"),
    make_play(**IDA, ts=1541520000000, sessionid=11, level="paid"),
    make_play(**IDA, ts=1541563200000, sessionid=12, level="paid", song="alpha"),
    make_play(**JO, ts=1546160400000, sessionid=10, artist="Cy"),
    make_play(**JO, ts=1546246800000, sessionid=20, song="Delta", artist="Dee"),
    make_play(
        **KIT, ts=1541410200000, sessionid=30, level="paid", song=None, artist=None
    ),
    make_play(page="Home", userid="", sessionid=40),
    make_play(page="Home", userid=4, sessionid=41),
]
OSLO = {"artist_location": "Oslo", "artist_latitude": 59.91, "artist_longitude": 10.75}
BETA = {"title": "Beta", "artist_id": "A2", "artist_name": "Bob", "artist_location": ""}
CATALOG = [
    make_song(**OSLO, duration=200.5, year=2001),
    make_song(**BETA, song_id="S2", duration=180.4, year=0),
    make_song(**BETA, song_id="S3", duration=181.0, year=2005),
    make_song(song_id="S4", artist_id="A3", artist_name="Cy", duration=99.9, year=2010),
    *[
        make_song(
            **OSLO,
            song_id="S5",
            title="Gamma",
            artist_name="Ann feat. Cy",
            duration=300.0,
        )
    ]
    * 2,
]
EXPECTED_ROW_COUNTS = dict(
    zip((table.name for table in CORE_TABLES), [10, 6, 9, 4, 5, 4, 9])
)
EXPECTED_ANSWERS = [
    ("most_played_song", "S1", "Alpha", 3, None, None),
    ("peak_hour", "16:00", None, 5, None, None),
    ("top_locations", "North", None, 7, 2, 3.5),
    ("top_locations", "South", None, 2, 1, 2.0),
    ("plays_per_session_by_level", "free", None, None, None, 3.0),
    ("plays_per_session_by_level", "paid", None, None, None, 1.0),
    ("mean_return_gap", None, None, None, None, 1.17),
]


def write_feeds(base_dir, extra_lines=()) -> tuple[str, str]:
    lines = [*map(samples.as_line, EVENTS), *extra_lines]
    files = {
        "log/2018/11/a.json": "\n".join(lines[:4]),
        "log/2018/b.json": "\n".join(lines[4:]),
    }
    files |= {
        f"songs/{i % 2}/{i}.json": json.dumps(row, indent=1)
        for i, row in enumerate(CATALOG)
    }
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return str(base_dir / "log"), str(base_dir / "songs")


def get_row_counts(warehouse: Warehouse) -> dict[str, int]:
    counts = dict(collect_sorted(warehouse.row_counts(CORE_TABLES)))
    return {table.name: counts[table.name] for table in CORE_TABLES}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("feeds"))


@pytest.fixture(scope="module")
def loaded(spark, feeds):
    warehouse = Warehouse.scratch(spark)
    return warehouse, collect_sorted(run_etl(warehouse, *feeds, JSON_PATHS))


def test_report_contains_expected_metrics_and_row_counts(loaded):
    count_rows = [
        ("table", name, None, count, None, None)
        for name, count in EXPECTED_ROW_COUNTS.items()
    ]
    assert_same_rows(loaded[1], EXPECTED_ANSWERS + count_rows)


def test_star_tables_contain_expected_rows(loaded):
    tables = {table: loaded[0].read(table) for table in STAR_TABLES}
    first_id = "63d26fc77916bbafae532cdc79ee5308"
    assert tables[SONGPLAYS].filter(f"songplay_id = '{first_id}'").count() == 2
    assert tables[SONGPLAYS].filter("song_id IS NULL").count() == 3
    assert_same_rows(
        tables[USERS].select("user_id", "level"),
        [(1, "free"), (1, "paid"), (2, "free"), (3, "paid")],
    )
    assert_same_rows(
        tables[SONGS].select("duration"),
        [(Decimal(n),) for n in (201, 180, 181, 100, 300)],
    )
    assert {
        (datetime(2018, 11, 4, 16), 16, 4, 44, 11, 2018, 0),
        (datetime(2018, 12, 31, 9), 9, 31, 1, 12, 2018, 1),
    } <= set(collect_sorted(tables[TIMES]))
    duplicate_counts = find_duplicate_keys(tables).groupBy("table_name").count()
    assert_same_rows(
        duplicate_counts, [("songplays", 2), ("users", 1), ("artists", 1), ("time", 2)]
    )


def test_report_groups_songs_by_title_and_ranks_hours(loaded):
    play_counts = report.build_stored_counts(loaded[0].read(SONGPLAYS))
    songs = loaded[0].read(SONGS)
    assert_same_rows(report.most_played_title(play_counts, songs), [("Alpha", 4)])
    assert_same_rows(
        report.plays_by_hour(play_counts), [(16, 5, 1), (9, 3, 2), (4, 1, 3)]
    )


def test_rerun_without_reset_appends(warehouse, feeds):
    for _ in range(2):
        run_etl(warehouse, *feeds, JSON_PATHS)
    assert list(get_row_counts(warehouse).values()) == [20, 12, 39, 8, 10, 8, 48]


@pytest.mark.parametrize(
    "stop_at", ["staging_songs", "log_rejects", "users", "songplays_refused", "time"]
)
def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path, stop_at
):
    # The truncated line is synthetic test data.
    feeds = write_feeds(
        tmp_path, ['{"song": "cut', samples.as_line(make_play(ts=None, **IDA))]
    )
    with pytest.raises(SimulatedCrash):
        run_etl(CrashingWarehouse(warehouse, stop_at), *feeds, JSON_PATHS)
    run_etl(Warehouse(warehouse.spark, warehouse.database), *feeds, JSON_PATHS)
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS | {"staging_events": 11}
    assert staging.read_rejected_records(warehouse).count() == 1
    assert warehouse.read(SONGPLAYS.quarantine()).count() == 1


def test_attempt_numbers_are_derived_from_persisted_state(spark, warehouse):
    inputs = samples.events(spark, [make_play()]), samples.catalog(spark, [make_song()])
    with pytest.raises(SimulatedCrash):
        etl.load_typed_rows(
            CrashingWarehouse(warehouse, "users"), *inputs, in_order=True
        )
    for _ in range(2):
        restarted_warehouse = Warehouse(spark, warehouse.database)
        etl.load_typed_rows(
            restarted_warehouse, *inputs, in_order=True, resume_only=True
        )
    assert set(get_row_counts(warehouse).values()) == {1}
    assert_same_rows(
        runs.get_committing_attempts(warehouse),
        zip(EXPECTED_ROW_COUNTS, [1, 1, 1, 2, 2, 2, 2]),
    )


def test_interrupted_run_cannot_resume_with_different_inputs(
    warehouse, feeds, tmp_path
):
    with pytest.raises(SimulatedCrash):
        run_etl(CrashingWarehouse(warehouse, "time"), *feeds, JSON_PATHS)
    with pytest.raises(runs.UnfinishedRunError, match="time"):
        run_etl(warehouse, *write_feeds(tmp_path), JSON_PATHS)


@pytest.mark.parametrize(
    "name", ["log/_eu/a.json", "log/2018/11/_b.json", "songs/0/.c.json"]
)
def test_raises_on_hidden_files_that_spark_would_skip(warehouse, tmp_path, name):
    feeds = write_feeds(tmp_path)
    (tmp_path / "log/_SUCCESS").touch()
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("{}")
    with pytest.raises(HiddenFileError, match="_eu|_b.json|.c.json"):
        run_etl(warehouse, *feeds, JSON_PATHS)


def test_log_and_catalog_staging_preserve_lineage_of_valid_records(
    spark, warehouse, feeds
):
    log_records = read_json_lines(spark, feeds[0])
    events_table = staging.stage_log(
        warehouse, log_records, JSON_PATHS, "first", keep_origin=True
    )
    songs_table = staging.stage_catalog(
        warehouse, read_json_files(spark, feeds[1]), "first", keep_origin=True
    )
    file_name_expr = "substring_index(file_path, '/', -1)"
    assert_same_rows(
        warehouse.read(events_table)
        .filter("userid = 2")
        .selectExpr(file_name_expr, "line_no", "song"),
        [("b.json", 2, "Alpha"), ("b.json", 3, "Delta")],
    )
    assert_same_rows(
        warehouse.read(songs_table)
        .filter("artist_id = 'A2'")
        .selectExpr(file_name_expr, "song_id", "year"),
        [("1.json", "S2", 0), ("2.json", "S3", 2005)],
    )


def test_strict_mode_fails_on_bad_record(warehouse, tmp_path):
    with pytest.raises(BadRecordError, match=r"b\.json, line 7: bad_number in userid"):
        run_etl(
            warehouse,
            *write_feeds(tmp_path, ['{"userId": "abc"}']),
            JSON_PATHS,
            strict=True,
        )
    assert not any(get_row_counts(warehouse).values())


def test_strict_mode_keeps_fact_rows_when_users_load_fails(warehouse, tmp_path):
    feeds = write_feeds(tmp_path, [samples.as_line(make_play(userid=None))])
    with pytest.raises(NullKeyError, match="users.user_id"):
        run_etl(warehouse, *feeds, JSON_PATHS, strict=True)
    assert list(get_row_counts(warehouse).values()) == [11, 6, 10, 0, 0, 0, 0]


def test_json_path_count_is_validated_before_reading_input(warehouse):
    with pytest.raises(ValueError, match="18 columns"):
        run_etl(warehouse, "/no/such/log", "/no/such/songs", JSON_PATHS[1:])


def test_load_id_can_be_reused_after_reset(spark, warehouse):
    catalog = samples.catalog(spark, [make_song()])
    etl.load_typed_rows(
        warehouse,
        samples.events(spark, [make_play(), make_play(ts=None)]),
        catalog,
        "same",
    )
    etl.reset_warehouse(warehouse)
    etl.load_typed_rows(
        warehouse, samples.events(spark, [make_play(), make_play()]), catalog, "same"
    )
    assert ("songplays", 2, 1, 0) in collect_sorted(etl.summarize_star(warehouse))


@pytest.mark.parametrize(
    "starts, days",
    [
        ({1: [0, 12 * HOUR], 2: [DAY]}, 1.0),
        ({1: [0], 2: [86_832_000]}, 1.01),
        ({1: [0], 2: [0], 3: [DAY]}, 0.5),
        ({1: [0, DAY]}, None),
    ],
)
def test_return_gap_is_measured_between_session_starts_and_rounds_half_up(
    spark, starts, days
):
    rows = [
        make_play(sessionid=session_id, ts=to_epoch_millis("2025-03-08") + offset)
        for session_id, offsets in starts.items()
        for offset in offsets
    ]
    session_plays = report.build_session_plays(samples.events(spark, rows))
    assert report.mean_return_gap(session_plays).first().gap_in_days == days


def test_start_time_is_truncated_toward_zero_in_utc(spark):
    rows = [
        make_play(ts=-1_500),
        make_play(ts=to_epoch_millis("2025-03-09 02:30:00.999")),
    ]
    songplays = star.build_songplay_rows(
        samples.events(spark, rows), samples.catalog(spark, [])
    )
    expected = [(datetime(1969, 12, 31, 23, 59, 59),), (datetime(2025, 3, 9, 2, 30),)]
    assert_same_rows(songplays.select("start_time"), expected)


def test_out_of_range_timestamps_are_quarantined(spark, warehouse):
    events = samples.events(
        spark, [make_play(), make_play(ts=2**63 - 1), make_play(ts=-(2**63))]
    )
    etl.load_typed_rows(warehouse, events, samples.catalog(spark, []), "first")
    assert ("songplays", 1, 1, 2) in collect_sorted(etl.summarize_star(warehouse))


def test_date_independent_metrics_include_out_of_range_timestamps(spark, tmp_path):
    timestamps = [0, 2 * DAY, 20_000_000_000 * DAY + 5 * HOUR]
    rows = [
        make_play(ts=ts, sessionid=session_id)
        for session_id, ts in enumerate(timestamps)
    ]
    data_dir = samples.write_dataset(
        tmp_path, staging_events=rows, staging_songs=[make_song()]
    )

    def run_query(name: str):
        return QUERIES[name](spark, data_dir)

    assert_same_rows(run_query("plays_by_hour"), [(0, 2, 1), (5, 1, 2)])
    assert_same_rows(run_query("mean_return_gap"), [(10_000_000_000.1,)])
    rows_by_section = {
        row.section: row for row in run_query("analytics_report").collect()
    }
    assert rows_by_section["mean_return_gap"].value == 10_000_000_000.1
    assert rows_by_section["most_played_song"].row_count == 3
    null_day_counts = (
        run_query("fact_reconciliation")
        .filter("day IS NULL")
        .select("logged", "refused")
    )
    assert_same_rows(null_day_counts, [(1, 1)])


@pytest.mark.parametrize("ts, start_hour", [(-500, 0), (-1000, 23)])
def test_peak_hour_uses_start_time_and_hourly_ranking_uses_raw_timestamp(
    spark, tmp_path, ts, start_hour
):
    data_dir = samples.write_dataset(tmp_path, staging_events=[make_play(ts=ts)])
    assert_same_rows(QUERIES["peak_hour"](spark, data_dir), [(start_hour, 1)])
    assert defined_rows(data_dir, "peak_hour") == [(start_hour, 1)]
    peak = QUERIES["analytics_report"](spark, data_dir).filter("section = 'peak_hour'")
    assert peak.first().subject == f"{start_hour:02}:00"
    assert_same_rows(QUERIES["plays_by_hour"](spark, data_dir), [(23, 1, 1)])


def test_fact_table_supports_full_timestamp_range(spark, tmp_path):
    max_ts = 9_223_372_036_854_999
    rows = [
        make_play(ts=ts) for ts in (-max_ts - 1, -max_ts, max_ts, max_ts + 1, 2**63 - 1)
    ]
    data_dir = samples.write_dataset(tmp_path, staging_events=rows)
    reconciliation = QUERIES["fact_reconciliation"](spark, data_dir)
    assert_same_rows(
        reconciliation.selectExpr("unix_date(day)", "logged", "refused", "fact_rows"),
        [(None, 3, 3, 0), (-max_ts // DAY, 1, 0, 1), (max_ts // DAY, 1, 0, 1)],
    )
    assert {("songplays", 2, 2, 3), ("time", 2, 2, 0)} <= set(
        collect_sorted(QUERIES["build_star_schema"](spark, data_dir))
    )
    assert (
        QUERIES["analytics_report"](spark, data_dir).filter("row_count = 5").count()
        == 1
    )
    assert (
        QUERIES["weekday_hour_profile"](spark, data_dir)
        .agg({"plays": "sum"})
        .first()[0]
        == 5
    )


def test_top_locations_breaks_ties_by_name_and_returns_null_ratio_for_zero_users(spark):
    rows = [
        make_play(location=location, userid=None) for location in (None, "b", "B", "")
    ]
    listener_counts = report.build_listener_counts(
        samples.events(spark, rows), samples.catalog(spark, [])
    )
    assert_same_rows(
        report.top_locations(listener_counts, k=2),
        [("", 0, 1, None), ("B", 0, 1, None)],
    )


def test_cli_end_to_end(spark, warehouse, tmp_path, capsys):
    log_dir, songs_dir = write_feeds(tmp_path)
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": JSON_PATHS}))
    database_options = ["--database", warehouse.database]
    log_options = ["--log", log_dir, "--paths", str(tmp_path / "paths.json")]
    cli.main(["reset", *database_options])
    cli.main(["run", *database_options, *log_options, "--catalog", songs_dir])
    cli.main(["report", *database_options, "--output", str(tmp_path / "report")])
    assert "Alpha" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), EXPECTED_ANSWERS)

    (tmp_path / "log" / "later.json").write_text(
        samples.as_line(make_play(song="Delta", artist="Dee"))
    )
    (tmp_path / "new.json").write_text(
        json.dumps(make_song(song_id="S6", title="Delta", artist_name="Dee"))
    )
    cli.main(["add-log", *database_options, *log_options])
    for catalog_path in (tmp_path / "new.json", tmp_path / "new.json", songs_dir):
        cli.main(["add-catalog", *database_options, "--catalog", str(catalog_path)])
    cli.main(["compact", *database_options])
    songplays = warehouse.read(SONGPLAYS)
    assert (songplays.count(), songplays.filter("song_id = 'S6'").count()) == (10, 2)
    assert get_row_counts(warehouse)["staging_songs"] == 7

    spark.sql("SELECT 2 AS userid").write.parquet(str(tmp_path / "requests"))
    cli.main(["erase", *database_options, str(tmp_path / "requests")])
    assert list(get_row_counts(warehouse).values()) == [9, 7, 8, 4, 6, 5, 8]
