"""Tests that incremental loads are order-independent, idempotent and recoverable after a crash."""

import json
import os
from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from playmart.maintenance import dimensions, facts, incremental
from playmart.maintenance.backfill import backfill_song_ids
from playmart.plans import etl, star
from playmart.sources.dataset import Dataset
from playmart.tables import (
    CATALOG_REJECTS,
    CORE_TABLES,
    LOG_REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.warehouse import new_load_id
from tests import samples
from tests.samples import DAY, JSON_PATHS, to_epoch_millis, make_play, make_song
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_same_rows,
    defined_rows,
    collect_sorted,
)


def start(warehouse, events, catalog) -> str:
    load_id = new_load_id()
    warehouse.append(STAGING_EVENTS, events, load_id)
    warehouse.append(STAGING_SONGS, catalog, load_id)
    etl.fill_star(warehouse, events, catalog, load_id, [SONGPLAYS])
    return load_id


def load_and_refresh_totals(warehouse, records) -> list[date]:
    incremental.stage_new_requests(warehouse, records, JSON_PATHS)
    incremental.append_pending_fact_loads(warehouse)
    return incremental.refresh_daily_totals(warehouse)


@pytest.mark.parametrize(
    "stop_at", ["staging_events", "loaded_files", "songplays", "refreshed_days"]
)
def test_split_replayed_and_interrupted_batches_match_single_load(
    spark, warehouse, awkward_dir, stop_at
):
    dataset = Dataset(spark, awkward_dir)
    initial_load_id = start(warehouse, dataset.events, dataset.catalog)
    with pytest.raises(SimulatedCrash):
        load_and_refresh_totals(
            CrashingWarehouse(warehouse, stop_at),
            dataset.log_records.filter("file_path > '2025/01'"),
        )
    load_and_refresh_totals(warehouse, dataset.log_records)

    get_expected_rows = partial(defined_rows, awkward_dir)
    added_load_ids = [
        load_id for load_id in warehouse.loads(SONGPLAYS) if load_id != initial_load_id
    ]
    assert_same_rows(
        incremental.compute_fact_growth(warehouse, added_load_ids),
        get_expected_rows("incremental_fact_load"),
    )
    totals = warehouse.read(incremental.DAILY_TOTALS).select(
        "day", "level", "plays", "listeners", "sessions"
    )
    assert_same_rows(
        totals, [row[:-1] for row in get_expected_rows("refresh_daily_totals")]
    )
    assert_same_rows(
        warehouse.read(LOG_REJECTS),
        [row[1:] for row in get_expected_rows("load_rejects") if row[0] == "log"],
    )


def test_refresh_rewrites_only_partitions_with_new_plays(spark, warehouse):
    existing_plays = [
        make_play(ts=to_epoch_millis("2025-01-06") + day * DAY) for day in range(3)
    ]
    start(warehouse, samples.events(spark, existing_plays), samples.catalog(spark, []))
    incremental.refresh_daily_totals(warehouse)
    table_dir = Path(urlparse(warehouse.location).path) / "daily_totals"
    files_before = set(table_dir.rglob("*.parquet"))

    lines = [
        samples.as_line(event)
        for event in (
            existing_plays[0],
            existing_plays[1] | {"userid": 2},
            make_play(page="Home"),
        )
    ]
    records = samples.create_raw_records_df(
        spark, samples.make_log_lines("a.json", lines)
    )
    assert load_and_refresh_totals(warehouse, records) == [date(2025, 1, 7)]
    assert {
        file.parent.name for file in files_before ^ set(table_dir.rglob("*.parquet"))
    } == {"day=2025-01-07"}
    assert load_and_refresh_totals(warehouse, records) == []
    assert warehouse.read(SONGPLAYS).count() == 4


def test_reset_allows_reloading_files_and_requires_dropping_stale_totals(
    spark, warehouse
):
    def make_log_records(day: str):
        lines = samples.make_log_lines(
            f"{day}.json", [samples.as_line(make_play(ts=to_epoch_millis(day)))]
        )
        return samples.create_raw_records_df(spark, lines)

    load_and_refresh_totals(
        warehouse, make_log_records("2025-01-06").union(make_log_records("2025-01-07"))
    )
    etl.reset_warehouse(warehouse)
    with pytest.raises(ValueError, match="no longer holds"):
        incremental.refresh_daily_totals(warehouse)
    incremental.drop_daily_totals(warehouse)
    assert load_and_refresh_totals(warehouse, make_log_records("2025-01-07")) == [
        date(2025, 1, 7)
    ]
    assert warehouse.read(incremental.DAILY_TOTALS).count() == 1


def test_file_is_reloaded_only_when_mtime_changes(warehouse, tmp_path):
    file = tmp_path / "50% [a].json"

    def stage_and_count_rows(user_id: int, mtime: int) -> int:
        file.write_text(samples.as_line(make_play(userid=user_id)))
        os.utime(file, (mtime, mtime))
        incremental.stage_new_files(warehouse, str(tmp_path), JSON_PATHS)
        return warehouse.read(STAGING_EVENTS).count()

    assert [
        stage_and_count_rows(1, 1000),
        stage_and_count_rows(2, 1000),
        stage_and_count_rows(2, 2000),
    ] == [1, 1, 2]


def test_merge_users_ignores_stale_profiles_and_is_idempotent(spark, warehouse):
    def merge(*rows):
        merged = dimensions.merge_users(warehouse, samples.events(spark, list(rows)))
        return collect_sorted(merged.select("user_id", "level", "last_ts", "action"))

    second_batch = [
        make_play(ts=30, level="paid"),
        make_play(userid=2, ts=5, level="paid"),
        make_play(userid=3, ts=1, level=None),
    ]
    assert merge(make_play(ts=20), make_play(userid=2, ts=10)) == [
        (1, "free", 20, "inserted"),
        (2, "free", 10, "inserted"),
    ]
    assert merge(*second_batch) == [
        (1, "paid", 30, "updated"),
        (2, "free", 10, "unchanged"),
        (3, None, 1, "inserted"),
    ]
    rows_before = collect_sorted(warehouse.read(dimensions.CURRENT_USERS))
    assert {row[-1] for row in merge(*second_batch)} == {"unchanged"}
    assert collect_sorted(warehouse.read(dimensions.CURRENT_USERS)) == rows_before


def test_merge_songs_keeps_latest_record_regardless_of_merge_order(spark, warehouse):
    def make_catalog_batch(day: int, **overrides):
        landed_at = F.lit(str(datetime(2025, 3, day))).cast("timestamp_ntz")
        return samples.catalog(spark, [make_song(**overrides)]).withColumn(
            "landed_at", landed_at
        )

    dimensions.merge_songs(warehouse, make_catalog_batch(2, title="Newer", year=None))
    dimensions.merge_songs(warehouse, make_catalog_batch(1, title="Older", year=2020))
    merged = dimensions.merge_songs(
        warehouse, samples.catalog(spark, [make_song(year=2024)])
    )
    assert_same_rows(
        merged.select("title", "year", "action"), [("Newer", None, "unchanged")]
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    dimensions.merge_users(warehouse, samples.events(spark, [make_play()]))
    with pytest.raises(SimulatedCrash):
        dimensions.merge_users(
            CrashingWarehouse(warehouse, "current_users"),
            samples.events(spark, [make_play(userid=2)]),
        )
    assert_same_rows(warehouse.read(dimensions.CURRENT_USERS).select("user_id"), [(1,)])


def test_backfill_distinguishes_plays_with_identical_fact_rows(spark, warehouse):
    # All five plays share a session and start time, so their unmatched fact rows are identical.
    titles = ["Alpha", "Beta", "Beta", "Gamma", "No ids"]
    initial_songs = [
        make_song(),
        make_song(title="No ids", song_id=None, artist_id=None),
    ]
    start(
        warehouse,
        samples.events(spark, [make_play(song=title) for title in titles]),
        samples.catalog(spark, initial_songs),
    )

    def stage_and_backfill(target_warehouse, *rows) -> list:
        warehouse.append(
            STAGING_SONGS, samples.catalog(spark, list(rows)), new_load_id()
        )
        backfilled = backfill_song_ids(target_warehouse)
        return [song_id for (song_id,) in collect_sorted(backfilled.select("song_id"))]

    def read_song_ids() -> list:
        return [
            song_id
            for (song_id,) in collect_sorted(
                warehouse.read(SONGPLAYS).select("song_id")
            )
        ]

    new_songs = [
        make_song(title="Beta", song_id="S3"),
        make_song(title="Beta", song_id="S2"),
        make_song(title="No ids", song_id="S8"),
    ]
    with pytest.raises(SimulatedCrash):
        stage_and_backfill(CrashingWarehouse(warehouse, "songplays"), *new_songs)
    assert read_song_ids() == ["S1", None, None, None, None]
    assert stage_and_backfill(warehouse) == ["S2", "S2"]
    assert (
        stage_and_backfill(warehouse, *new_songs, make_song(title="Beta", song_id="S0"))
        == []
    )
    assert stage_and_backfill(warehouse, make_song(title="Gamma", song_id="S1")) == [
        "S1"
    ]
    assert read_song_ids() == ["S1", "S1", "S2", "S2", None]


def test_backfill_updates_only_song_and_artist_ids(spark, warehouse, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    start(warehouse, dataset.events, dataset.catalog)
    rows_before = collect_sorted(warehouse.read(SONGPLAYS).drop("song_id", "artist_id"))
    new_songs = samples.catalog(
        spark, [make_song(title="Gamma", song_id="New"), make_song(song_id="Known")]
    )
    warehouse.append(STAGING_SONGS, new_songs, new_load_id())
    backfilled_count = backfill_song_ids(warehouse).count()
    songplays = warehouse.read(SONGPLAYS)
    assert_same_rows(songplays.drop("song_id", "artist_id"), rows_before)
    assert (
        songplays.filter("song_id IN ('New', 'Known')").count() == backfilled_count > 0
    )


def test_backfill_rewrites_only_affected_loads_and_reset_clears_ids(spark, warehouse):
    def load_and_backfill(song_id: str) -> list[tuple]:
        for session_id, title in enumerate(["Other", "Alpha"]):
            events = samples.events(
                spark, [make_play(song=title, sessionid=session_id)]
            )
            start(warehouse, events, samples.catalog(spark, []))
        files_before = set(warehouse.read(SONGPLAYS).inputFiles())
        warehouse.append(
            STAGING_SONGS,
            samples.catalog(spark, [make_song(song_id=song_id)]),
            new_load_id(),
        )
        backfill_song_ids(warehouse)
        assert len(files_before & set(warehouse.read(SONGPLAYS).inputFiles())) == 1
        return collect_sorted(warehouse.read(SONGPLAYS).select("session_id", "song_id"))

    assert load_and_backfill("OLD") == [(0, None), (1, "OLD")]
    etl.reset_warehouse(warehouse)
    assert load_and_backfill("NEW") == [(0, None), (1, "NEW")]


@pytest.mark.parametrize("stop_at", ["loaded_catalog_files", "staging_songs", "songs"])
def test_catalog_load_is_idempotent_across_retries(spark, warehouse, stop_at):
    # The truncated file is synthetic test data.
    catalog_records = samples.make_log_lines(
        "a.json", [json.dumps(make_song())]
    ) + samples.make_log_lines("b.json", ['{"ti'])

    def add_catalog(target_warehouse) -> None:
        incremental.stage_new_songs(
            target_warehouse, samples.create_raw_records_df(spark, catalog_records)
        )
        incremental.append_pending_star_loads(target_warehouse)

    with pytest.raises(SimulatedCrash):
        add_catalog(CrashingWarehouse(warehouse, stop_at))
    add_catalog(warehouse)
    incremental.stage_new_songs(
        warehouse, samples.create_raw_records_df(spark, catalog_records)
    )
    log_records = samples.make_log_lines("log.json", [samples.as_line(make_play())])
    incremental.stage_new_requests(
        warehouse, samples.create_raw_records_df(spark, log_records), JSON_PATHS
    )
    incremental.append_pending_star_loads(warehouse)
    counts = dict(collect_sorted(warehouse.row_counts([*CORE_TABLES, CATALOG_REJECTS])))
    assert set(counts.values()) == {1}, counts


def test_new_files_are_staged_in_batches(warehouse, tmp_path):
    for user_id in range(5):
        (tmp_path / f"{user_id}.json").write_text(
            samples.as_line(make_play(userid=user_id))
        )
    assert (
        len(incremental.stage_new_files(warehouse, str(tmp_path), JSON_PATHS, 3)) == 2
    )
    assert warehouse.read(STAGING_EVENTS).count() == 5


def test_level_history_splits_high_volume_day_into_time_buckets(spark):
    levels = ["free", "free", "paid"] * 100
    rows = [
        make_play(ts=to_epoch_millis("2025-01-06") + 25_000 * n, level=level)
        for n, level in enumerate(levels)
    ]
    history = dimensions.build_level_history(samples.events(spark, rows))
    assert "60000" in history._jdf.queryExecution().analyzed().toString()
    assert_same_rows(
        history.select("version", "level", "plays"),
        [(n, "free" if n % 2 else "paid", 1 + n % 2) for n in range(1, 201)],
    )


def test_play_ids_are_independent_of_duplicates_and_partitioning(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    expected = collect_sorted(facts.build_unique_plays(dataset.events, dataset.catalog))
    actual = facts.build_unique_plays(
        dataset.events.union(dataset.events).repartition(5),
        dataset.catalog.union(dataset.catalog),
    )
    assert_same_rows(actual, expected)
    assert len({row[0] for row in expected}) == len(expected)


def test_repeated_export_replaces_all_existing_partitions(spark, warehouse):
    catalog = samples.catalog(spark, [make_song()])
    for day in ("2024-12-31", "2025-01-01"):
        events = samples.events(spark, [make_play(ts=to_epoch_millis(day))])
        star_tables = (
            star.build_songplay_rows(events, catalog),
            star.users(events),
            star.songs(catalog),
            star.build_artist_rows(catalog),
        )
        warehouse.replace(facts.WIDE_PLAYS, facts.build_wide_plays(*star_tables))
    files = warehouse.read(facts.WIDE_PLAYS).inputFiles()
    assert len(files) == 1 and "/wide_plays/year=2025/month=1/" in files[0]
    assert not list(Path(urlparse(warehouse.location).path).rglob("year=2024"))
