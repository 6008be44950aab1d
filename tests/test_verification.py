"""Verification accepts valid histories and detects corruption; plays trace back to source files.

Listeners, songs and the corruption are synthetic test data.
"""

from functools import partial

import pytest
from pyspark.sql import functions as F

from playmart import Warehouse, cli
from playmart.maintenance import verification
from playmart.plans import etl, tracing
from playmart.tables import (
    LOAD_ID,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIMES,
    USERS,
)
from playmart.warehouse import Rewrite, new_load_id
from tests import samples
from tests.histories import WarehouseDriver, replay_history
from tests.support import assert_same_rows, collect_sorted, running_ahead
from tests.test_restatement import (
    REDELIVERY,
    ALPHA_SONG_FILES,
    FIRST_DELIVERY,
    HISTORIES,
    SHARED,
    BAD_DELIVERY,
)


def get_discrepancies(
    warehouse: Warehouse, repair: bool = False
) -> dict[str, tuple[int, int]]:
    report = collect_sorted(verification.verify_star(warehouse, repair))
    assert len(report) == len(STAR_TABLES)
    return {
        name: tuple(mismatch_counts)
        for name, _, *mismatch_counts in report
        if any(mismatch_counts)
    }


def test_valid_histories_pass_without_row_level_comparison(spark, monkeypatch):
    mismatched_buckets = []
    original_unbalanced_buckets = verification.unbalanced_buckets

    def record_unbalanced_buckets(df) -> list[int]:
        mismatched_buckets.extend(buckets := original_unbalanced_buckets(df))
        return buckets

    def verify_history(history: list[tuple]) -> dict:
        warehouse = replay_history(
            WarehouseDriver(Warehouse.scratch(spark)), history
        ).warehouse
        pending_df = samples.events(spark, [samples.make_play(userid=99)])
        warehouse.append(STAGING_EVENTS, pending_df, new_load_id())
        return get_discrepancies(warehouse)

    monkeypatch.setattr(verification, "unbalanced_buckets", record_unbalanced_buckets)
    with running_ahead(
        {name: partial(verify_history, history) for name, history in HISTORIES.items()}
    ) as futures:
        discrepancies = {name: future.result() for name, future in futures.items()}
    assert discrepancies == dict.fromkeys(HISTORIES, {})
    assert mismatched_buckets == []


def test_corrupt_rows_are_counted_and_repaired_in_place(spark, warehouse, no_broadcast):
    replay_history(
        WarehouseDriver(warehouse),
        [("run", BAD_DELIVERY | FIRST_DELIVERY, ALPHA_SONG_FILES)],
    )
    quarantine_table = SONGPLAYS.quarantine()

    def snapshot_tables() -> list:
        return [
            collect_sorted(warehouse.read_by_load(table))
            for table in [*STAR_TABLES, quarantine_table]
        ]

    def make_corrupting_rewrite(table, transform) -> Rewrite:
        corrupted_df = transform(warehouse.read_by_load(table)).select(
            *table.columns, LOAD_ID
        )
        return Rewrite(table, warehouse.loads(table), corrupted_df)

    before = snapshot_tables()
    song_files = warehouse.read(SONGS).inputFiles()
    swapped_columns = {"gender": F.col("level"), "level": F.col("gender")}
    warehouse.rewrite(
        make_corrupting_rewrite(SONGPLAYS, lambda df: df.distinct()),
        make_corrupting_rewrite(quarantine_table, lambda df: df.limit(0)),
        make_corrupting_rewrite(TIMES, lambda df: df.union(df.filter("day = 7"))),
        make_corrupting_rewrite(USERS, lambda df: df.withColumns(swapped_columns)),
    )
    # Three copies of a play matched two songs each, and one play was quarantined. `users` has five rows.
    assert get_discrepancies(warehouse, repair=True) == {
        "songplays": (5, 0),
        "time": (0, 1),
        "users": (5, 5),
    }
    assert snapshot_tables() == before
    assert sorted(warehouse.read(SONGS).inputFiles()) == sorted(song_files)


def test_verification_accepts_empty_warehouse_and_rejects_streamed_fact(
    spark, warehouse, tmp_path
):
    cli.main(
        ["verify", "--database", warehouse.database, "--output", f"{tmp_path}/report"]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(report_df, [(table.name, 0, 0, 0) for table in STAR_TABLES])
    sources = samples.events(spark, [SHARED]), samples.catalog(spark, [])
    etl.fill_star(warehouse, *sources, "streamed", [SONGPLAYS])
    with pytest.raises(ValueError, match="not built from staging"):
        verification.verify_star(warehouse, repair=True)


def test_play_lineage_includes_every_build_and_duplicate_deliveries(
    spark, warehouse, tmp_path
):
    replay_history(
        WarehouseDriver(warehouse),
        [
            ("add_log", BAD_DELIVERY),
            ("add_log", REDELIVERY),
            ("run", {}, ALPHA_SONG_FILES),
        ],
    )
    first_load, second_load, full_load = warehouse.loads(SONGPLAYS)
    fact_df = warehouse.read_by_load(SONGPLAYS)
    songplay_id = fact_df.filter("user_id = 1").first().songplay_id
    cli_args = ["--database", warehouse.database, "--output", f"{tmp_path}/origins"]
    cli.main(["trace", *cli_args, songplay_id, songplay_id, "unknown"])
    # A logged-out play in the same session and second has the same ID as the two duplicates.
    source_files = [("wrong", first_load, 3), ("again", second_load, 1)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/origins"),
        [
            (songplay_id, build, *file)
            for build in (first_load, full_load)
            for file in source_files
        ],
    )
    assert_same_rows(
        tracing.trace_play_origins(warehouse)
        .select("songplay_id", "built_in")
        .distinct(),
        collect_sorted(fact_df.select("songplay_id", LOAD_ID).distinct()),
    )
