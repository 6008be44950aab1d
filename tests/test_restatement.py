"""Retraction and replay give the same warehouse state as loading a corrected history.

Listeners, songs and malformed records are synthetic test data.
"""

import json
import random
from functools import partial

import pytest

from playmart import Warehouse, cli
from playmart.maintenance import rewrites
from playmart.maintenance.removal import erase_listeners, retract_log_files
from playmart.maintenance.replay import replay_rejects
from playmart.operators.joins import COPIES
from playmart.plans import deliveries, etl, staging
from playmart.scratch import Scratch
from playmart.tables import (
    CORE_TABLES,
    DELIVERIES,
    LOAD_ID,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMES,
    Table,
)
from playmart.warehouse import new_load_id
from tests import samples
from tests.histories import (
    ReferenceModel,
    WarehouseDriver,
    replay_history,
    mended,
    rewrite_history,
)
from tests.samples import DAY, JSON_PATHS, as_line, to_epoch_millis, make_song
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_same_rows,
    collect_sorted,
    running_ahead,
)
from tests.test_rewrites import CrashAfterCommitWarehouse


def make_play_on_day(day: int = 0, **values) -> dict:
    return samples.make_play(
        **{"ts": to_epoch_millis("2025-01-06") + day * DAY, "status": None, **values}
    )


SHARED = make_play_on_day()
LATE = make_play_on_day(1, userid=2, song="Beta")
NULL_KEY_PLAYS = [
    make_play_on_day(userid=7, ts=None, song="Beta"),
    make_play_on_day(userid=None, level="paid"),
]
BAD_DELIVERY = {
    "wrong": [
        SHARED,
        SHARED,
        LATE,
        make_play_on_day(5, userid=9, song="Beta"),
        *NULL_KEY_PLAYS,
    ]
}
FIRST_DELIVERY = {
    "first": [
        SHARED,
        make_play_on_day(userid=3, song="Gamma"),
        make_play_on_day(page="Home", userid=9),
    ]
}
REDELIVERY = {
    "again": [
        SHARED,
        LATE | {"bitrate": 320},
        make_play_on_day(2, userid=7, bitrate=96),
    ]
}
ALPHA_SONG_FILES = {"alpha": [make_song()], "reissue": [make_song(song_id="S2")]}
BETA_SONG_FILES = {
    "beta": [make_song(title="Beta", song_id="S4")],
    "live": [make_song(title="Beta", song_id="S3")],
}

HISTORIES = {
    "two runs": [
        ("run", BAD_DELIVERY | FIRST_DELIVERY, ALPHA_SONG_FILES),
        ("run", REDELIVERY, BETA_SONG_FILES),
    ],
    "daily loads": [
        ("run", FIRST_DELIVERY, ALPHA_SONG_FILES),
        ("add_log", BAD_DELIVERY),
        ("add_catalog", BETA_SONG_FILES),
        ("add_column",),
        ("add_log", REDELIVERY),
        ("refresh_totals",),
    ],
    "a run over compacted loads": [
        ("add_log", BAD_DELIVERY),
        ("add_log", FIRST_DELIVERY),
        ("compact", [STAGING_EVENTS, DELIVERIES]),
        ("run", {}, ALPHA_SONG_FILES),
        ("add_log", REDELIVERY),
        ("add_catalog", BETA_SONG_FILES),
        ("compact",),
    ],
}
RELOAD_STEPS = [("add_log", BAD_DELIVERY), ("refresh_totals",)]


def expected(history: list[tuple], **changes) -> dict:
    return replay_history(
        ReferenceModel(), rewrite_history(history, **changes)
    ).contents()


def retract(warehouse: Warehouse, *file_names: str) -> None:
    files_df = warehouse.spark.sql(
        "SELECT explode(split(?, ',')) AS file_path", [",".join(file_names)]
    )
    retract_log_files(warehouse, files_df)


@pytest.fixture(scope="module")
def retracted(spark):
    """Snapshot the tables after each history, after the retraction, and after reloading the file."""

    def capture_snapshots(history: list[tuple]) -> list[dict]:
        driver = replay_history(WarehouseDriver(Warehouse.scratch(spark)), history)
        before = driver.contents()
        retract(driver.warehouse, "wrong", "unknown")
        return [
            before,
            driver.contents(),
            replay_history(driver, RELOAD_STEPS).contents(),
        ]

    with running_ahead(
        {
            name: partial(capture_snapshots, history)
            for name, history in HISTORIES.items()
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", HISTORIES)
def test_retraction_reverts_file_load_and_allows_reload(retracted, name):
    before, after, reloaded = retracted[name].result()
    corrected_history = rewrite_history(HISTORIES[name], without=["wrong"])
    assert before == expected(HISTORIES[name])
    assert after == expected(corrected_history)
    assert reloaded == expected(corrected_history + RELOAD_STEPS)


def test_retraction_rejects_fact_not_built_from_staging(spark, warehouse):
    sources = samples.events(spark, [SHARED]), samples.catalog(spark, [])
    etl.fill_star(warehouse, *sources, "streamed", [SONGPLAYS])
    with pytest.raises(ValueError, match="not built from staging"):
        retract(warehouse, "wrong")


def test_replaying_rejects_matches_loading_valid_records(
    spark, warehouse, no_broadcast
):
    malformed_plays = [
        make_play_on_day(userid=4, status="n/a"),
        make_play_on_day(1, userid="n/a", song="x" * 501),
    ]
    duplicate_plays = [SHARED | {"status": "n/a"}, LATE | {"status": "n/a"}]
    gamma_song_files = {"gamma": [make_song(title="Gamma", song_id="S7", year="n/a")]}
    history = [
        (
            "run",
            FIRST_DELIVERY | {"damaged": malformed_plays},
            ALPHA_SONG_FILES | gamma_song_files,
        ),
        ("add_log", {"repeats": duplicate_plays}),
        ("add_log", REDELIVERY),
        (
            "add_catalog",
            BETA_SONG_FILES
            | {"demo": [make_song(title="Beta", song_id="S0", year="n/a")]},
        ),
        ("refresh_totals",),
    ]
    before = replay_history(WarehouseDriver(warehouse), history).contents()
    assert before == expected(history)
    with pytest.raises(SimulatedCrash):
        replay_rejects(CrashingWarehouse(warehouse, "time"), JSON_PATHS)
    assert WarehouseDriver(Warehouse(spark, warehouse.database)).contents() == before
    with pytest.raises(SimulatedCrash):
        replay_rejects(CrashAfterCommitWarehouse(spark, warehouse.database), JSON_PATHS)

    restarted = Warehouse(spark, warehouse.database)
    replay_rejects(restarted, JSON_PATHS)
    assert WarehouseDriver(restarted).contents() == expected(history, change=mended)
    assert staging.read_rejected_records(restarted).isEmpty()
    retract(restarted, "damaged", "again")
    retracted_files = ["damaged", "again"]
    assert WarehouseDriver(restarted).contents() == expected(
        history, change=mended, without=retracted_files
    )


def test_retract_and_replay_match_reference_model_on_random_history(warehouse):
    rng = random.Random(1)

    def make_random_play() -> dict:
        user_id = rng.choice([1, 2, None])
        title = rng.choice(["Alpha", "Beta"])
        overrides = rng.choice(
            [{}, {}, {}, {"status": "n/a"}, {"ts": None}, {"level": "paid"}]
        )
        return make_play_on_day(
            rng.randrange(2), userid=user_id, bitrate=user_id, song=title, **overrides
        )

    def make_log_files(*file_names: str) -> dict:
        return {name: [make_random_play() for _ in range(5)] for name in file_names}

    def make_song_files(*song_ids: str) -> dict:
        titles = rng.choices(["Alpha", "Beta"], k=2)
        years = rng.sample([1, "n/a"], 2)
        return {
            i: [make_song(song_id=i, title=t, year=y)]
            for i, t, y in zip(song_ids, titles, years)
        }

    history = [
        ("add_log", make_log_files("a", "b")),
        ("run", make_log_files("c", "d"), make_song_files("S3", "S4")),
        ("add_column",),
        ("add_log", make_log_files("e", "f")),
        ("add_catalog", make_song_files("S1", "S2")),
        ("compact", rng.sample(CORE_TABLES, 4)),
    ]
    driver = replay_history(WarehouseDriver(warehouse), history)
    retract(warehouse, "a", "d")
    replay_rejects(warehouse, JSON_PATHS)
    assert driver.contents() == expected(history, without=["a", "d"], change=mended)


def test_erasure_after_two_runs_removes_all_copies_and_delivery_records(
    spark, warehouse
):
    history = HISTORIES["two runs"]
    driver = replay_history(WarehouseDriver(warehouse), history)
    erase_listeners(warehouse, spark.sql("SELECT 2 AS userid"))
    filtered_history = [
        (
            step,
            {
                name: [r for r in records if r["userid"] != 2]
                for name, records in log_files.items()
            },
            song_files,
        )
        for step, log_files, song_files in history
    ]
    assert driver.contents() == expected(filtered_history)
    assert warehouse.read(DELIVERIES).count() == warehouse.read(STAGING_EVENTS).count()


def test_retracting_one_day_preserves_data_files_of_other_days(spark, warehouse):
    def create_daily_log_df(day: int):
        lines = samples.make_log_lines(f"day {day}", [as_line(make_play_on_day(day))])
        return samples.create_raw_records_df(spark, lines).repartition(1)

    load_id = new_load_id()
    staging.stage_log(
        warehouse,
        create_daily_log_df(0).union(create_daily_log_df(1)).repartition(2),
        JSON_PATHS,
        load_id,
    )
    etl.fill_star_from_staging(warehouse, load_id)
    tables = [STAGING_EVENTS, SONGPLAYS, TIMES]
    files_before = {table: set(warehouse.read(table).inputFiles()) for table in tables}
    retract(warehouse, "day 1")
    for table in tables:
        assert set(warehouse.read(table).inputFiles()) & files_before[table]
        assert warehouse.read(table).count() == 1


@pytest.mark.parametrize("named_files", [0, 100])
def test_deletes_apply_to_target_load_then_later_then_earlier_loads(
    spark, warehouse, monkeypatch, named_files
):
    monkeypatch.setattr(rewrites, "MAX_NAMED_FILES", named_files)
    table = Table("letters", {"letter": "STRING"})
    for load_id in "1234":
        warehouse.append(table, spark.sql("VALUES 'a', 'b', 'c', NULL"), load_id)

    def apply_changes(values_sql: str) -> None:
        with Scratch(spark) as scratch:
            changes_df = spark.sql(
                f"VALUES {values_sql} AS t (letter, {LOAD_ID}, {COPIES})"
            )
            warehouse.rewrite(rewrites.applying(warehouse, scratch, table, changes_df))

    apply_changes(
        "('a', '2', -1), ('b', '2', -2), (NULL, '4', -3), ('c', '1', 1), ('d', '5', 2)"
    )
    expected_loads = {"a": "134", "b": "14", "c": "11234", "d": "55", None: "1"}
    assert_same_rows(
        warehouse.read_by_load(table),
        [(key, load) for key in expected_loads for load in expected_loads[key]],
    )
    with pytest.raises(ValueError, match="lacks rows"):
        apply_changes("('b', '1', -3)")


def test_cli_retracts_and_reloads_daily_file(spark, warehouse, tmp_path):
    (tmp_path / "log").mkdir()
    (tmp_path / "log/first.json").write_text(as_line(SHARED))
    (tmp_path / "song.json").write_text(json.dumps(make_song()))
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": JSON_PATHS}))
    database_args = ["--database", warehouse.database]
    paths_args = ["--paths", f"{tmp_path}/paths.json"]
    log_args = [*database_args, *paths_args, "--log", f"{tmp_path}/log"]

    def snapshot_tables() -> list:
        return [collect_sorted(warehouse.read(table)) for table in CORE_TABLES]

    cli.main(["run", *log_args, "--catalog", f"{tmp_path}/song.json"])
    before_load = snapshot_tables()
    lines = map(as_line, [SHARED, LATE, make_play_on_day(3, status="n/a")])
    (tmp_path / "log/second day.json").write_text("\n".join(lines))
    cli.main(["add-log", *log_args])
    after_load = snapshot_tables()
    _, (path, *counts) = collect_sorted(deliveries.compute_file_provenance(warehouse))
    assert counts == [2, 2, 1]
    cli.main(["retract", *database_args, path])
    assert snapshot_tables() == before_load != after_load
    cli.main(["add-log", *log_args])
    assert snapshot_tables() == after_load
    cli.main(["replay", *database_args, *paths_args])
    assert warehouse.read(SONGPLAYS).count() == 3
