"""Streaming results match batch results regardless of batch boundaries, input order or crashes."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart import Warehouse
from playmart.sources.dataset import SCHEMAS, Dataset
from playmart.streaming import batches, ingest, stretches, totals, upgrades
from playmart.tables import LOG_REJECTS, SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, Table
from tests import samples
from tests.samples import DAY, JSON_PATHS, MINUTE, to_epoch_millis, make_play
from tests.support import (
    CrashingWarehouse,
    assert_same_rows,
    defined_rows,
    collect_sorted,
    running_ahead,
)


class Feed:
    """A streaming file source in which each new file becomes one micro-batch."""

    def __init__(self, spark, folder, table="staging_events"):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = 0

    def arrive(self, rows: list[dict]) -> None:
        self.files += 1
        pq.write_table(
            samples.create_arrow_table(self.table, rows),
            self.folder / f"{self.files}.parquet",
        )

    def stream(self):
        reader = self.spark.readStream.schema(SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.folder)).withColumnRenamed("line", "raw")


# Query name -> (input table, start function, result reader, table whose write crashes).
STREAMS = {
    "stream_log_ingest": (
        "log_lines",
        partial(ingest.ingest_log, json_paths=JSON_PATHS),
        ingest.ingest_summary,
        "log_receipts",
    ),
    "stream_late_plays": (
        "log_lines",
        partial(totals.track_late_plays, json_paths=JSON_PATHS),
        totals.DAILY_PLAYS.current,
        "daily_plays",
    ),
    "stream_songplays": (
        "staging_events",
        ingest.grow_fact,
        lambda warehouse: warehouse.read(SONGPLAYS),
        "songplays_refused",
    ),
    "stream_hourly_plays": (
        "staging_events",
        totals.track_hourly_plays,
        totals.HOURLY_PLAYS.current,
        "hourly_plays",
    ),
    "stream_trending_songs": (
        "staging_events",
        totals.track_trending_songs,
        totals.TRENDING_SONGS.current,
        "trending_songs",
    ),
    "stream_listening_sessions": (
        "staging_events",
        stretches.track_stretches,
        stretches.STRETCHES.current,
        "stretches",
    ),
    "stream_upgrade_context": (
        "staging_events",
        upgrades.track_upgrade_contexts,
        upgrades.UPGRADE_CONTEXTS.current,
        "upgrade_contexts",
    ),
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Run each stream on five randomly ordered batches, with a mid-batch crash and a lost commit."""

    def run_with_crashes(name: str, source_dir) -> Warehouse:
        table, start_stream, _, crash_table = STREAMS[name]
        warehouse = Warehouse.scratch(spark)
        feed = Feed(spark, source_dir, table)
        warehouse.append(STAGING_SONGS, Dataset(spark, awkward_dir).catalog, "catalog")
        rows = samples.make_edge_case_tables()[table]
        random.Random(5).shuffle(rows)

        feed.arrive(rows[:200])
        start_stream(feed.stream(), warehouse).awaitTermination()
        feed.arrive(rows[200:320])
        feed.arrive([])
        with pytest.raises(StreamingQueryException, match="stopped at"):
            start_stream(
                feed.stream(), CrashingWarehouse(warehouse, crash_table)
            ).awaitTermination()
        feed.arrive(rows[320:-3])
        with pytest.raises(StreamingQueryException, match="stopped after"):
            start_stream(
                feed.stream(), CrashAfterWriteWarehouse(warehouse, crash_table)
            ).awaitTermination()
        feed.arrive(rows[-3:])
        start_stream(feed.stream(), warehouse).awaitTermination()
        return warehouse

    with running_ahead(
        {
            name: partial(run_with_crashes, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }
    ) as futures:
        yield futures


class CrashAfterWriteWarehouse(CrashingWarehouse):
    """Crashes after the load is written to the table, but before the stream commits its batch."""

    def _stop_before(self, table):
        pass

    def _record_loads(self, table, load_ids):
        super()._record_loads(table, load_ids)
        if table.name == self.stop_at:
            raise RuntimeError(f"stopped after {table.name}")


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_stream_matches_reference_query(interrupted, awkward_dir, name):
    read_result = STREAMS[name][2]
    assert_same_rows(
        read_result(interrupted[name].result()), defined_rows(awkward_dir, name)
    )


def test_ingest_writes_events_and_rejects_exactly_once(interrupted):
    warehouse = interrupted["stream_log_ingest"].result()
    stored_count, rejected_count = (
        ingest.ingest_summary(warehouse).groupBy().sum("stored", "rejected").first()
    )
    staged_df = warehouse.read(STAGING_EVENTS)
    assert staged_df.count() == staged_df.distinct().count() == stored_count
    assert warehouse.read(LOG_REJECTS).count() == rejected_count


def test_late_plays_are_routed_to_late_table_exactly_once(interrupted):
    warehouse = interrupted["stream_late_plays"].result()
    (late_count,) = totals.DAILY_PLAYS.current(warehouse).groupBy().sum("late").first()
    assert warehouse.read(totals.LATE_PLAYS).count() == late_count > 0


def test_late_play_merges_two_listening_sessions(spark, warehouse, tmp_path):
    feed = Feed(spark, tmp_path)
    midnight = to_epoch_millis("2025-01-06")

    def ingest_and_collect_sessions(*minutes: int) -> list[tuple]:
        feed.arrive(
            [
                make_play(ts=midnight + minute * MINUTE, sessionid=minute % 7)
                for minute in minutes
            ]
        )
        stretches.track_stretches(feed.stream(), warehouse).awaitTermination()
        return collect_sorted(
            stretches.STRETCHES.current(warehouse).drop("user_id", "last_play")
        )

    assert ingest_and_collect_sessions(-30, 30, 600) == [
        (datetime(2025, 1, 5, 23, 30), 1, 1),
        (datetime(2025, 1, 6, 0, 30), 1, 1),
        (datetime(2025, 1, 6, 10), 1, 1),
    ]
    assert ingest_and_collect_sessions(0, 37) == [
        (datetime(2025, 1, 5, 23, 30), 4, 3),
        (datetime(2025, 1, 6, 10), 1, 1),
    ]


def count_scanned_rows(spark, action) -> int:
    """Return the number of rows that the tasks of `action` read from files."""
    status_store = spark.sparkContext._jsc.sc().statusStore()

    def get_input_records_by_stage() -> dict[int, int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        stages = status_store.stageList(
            None, False, False, getattr(status_store, "stageList$default$4")(), None
        )
        stage_iter = (stages.apply(index) for index in range(stages.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stage_iter}

    before = get_input_records_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id > max(before)
    )


@pytest.mark.parametrize(
    "track", [stretches.track_stretches, totals.track_trending_songs]
)
def test_rows_scanned_per_batch_stay_bounded_as_history_grows(
    spark, warehouse, tmp_path, track
):
    feed = Feed(spark, tmp_path)

    def ingest_days(first_day: int, num_days: int) -> None:
        """Ingest one batch of plays from a single, continuously active user."""
        minutes = range(first_day * 1440, (first_day + num_days) * 1440, 10)
        feed.arrive(
            [
                make_play(ts=n * MINUTE, sessionid=n // 60, song=str(n % 500))
                for n in minutes
            ]
        )
        track(feed.stream(), warehouse).awaitTermination()

    ingest_days(0, 2)
    baseline_count = count_scanned_rows(spark, partial(ingest_days, 2, 1))
    ingest_days(3, 100)
    ingest_days(103, 2)
    assert (
        count_scanned_rows(spark, partial(ingest_days, 105, 1)) < 1.5 * baseline_count
    )


def test_trending_songs_compacts_history_and_counts_late_play(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_LOADS", 3)
    feed = Feed(spark, tmp_path)
    for day in (0, 10, 20, 30, 0):
        feed.arrive([make_play(ts=to_epoch_millis("2025-01-06") + day * DAY)])
    totals.track_trending_songs(feed.stream(), warehouse).awaitTermination()
    assert len(warehouse.loads(totals.SLOT_PLAYS)) == 3
    assert_same_rows(
        totals.TRENDING_SONGS.current(warehouse).select("plays"),
        [(1,)] * 12 + [(2,)] * 4,
    )


def test_raw_files_are_ingested_as_they_arrive(warehouse, tmp_path):
    first_line = samples.as_line(make_play())
    second_line = samples.as_line(make_play(userid=2))
    (tmp_path / "03").mkdir()
    # The plain-text line is synthetic test data.
    for name, lines in [
        ("03/a [1].json", [first_line, "", "restarted"]),
        ("again.json", [first_line, second_line]),
    ]:
        (tmp_path / name).write_text("\n".join(lines))
        ingest.ingest_log_files(warehouse, str(tmp_path), JSON_PATHS).awaitTermination()
    assert_same_rows(
        ingest.ingest_summary(warehouse).drop("file_path"), [(1, 0, 1), (1, 1, 0)]
    )
    assert_same_rows(
        warehouse.read(LOG_REJECTS).select("line_no", "raw"), [(3, "restarted")]
    )


def test_changelog_compaction_preserves_upserts_and_deletes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_AFTER_LOADS", 3)
    changelog = batches.Changelog(
        Table("scores", {"id": "INT", "score": "INT"}), key=("id",)
    )
    changes = [
        "(1, 1, false), (2, 1, false), (3, 1, false)",
        "(1, 2, false)",
        "(2, 1, true)",
        "(4, 1, false)",
    ]
    for batch_id, values_sql in [*enumerate(changes), (3, changes[3])]:
        changelog.apply(
            warehouse,
            spark.sql(f"VALUES {values_sql} AS t (id, score, is_removed)"),
            f"batch-{batch_id}",
        )
    assert warehouse.loads(changelog.table) == ["batch-3", "batch-3-all"]
    assert_same_rows(changelog.current(warehouse), [(1, 2), (3, 1), (4, 1)])
