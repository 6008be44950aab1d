"""Tests for executor-side file listing and incremental listing of changed directories."""

import gzip
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from playmart.maintenance.discovery import stage_arrivals
from playmart.maintenance.incremental import DAILY_TOTALS
from playmart.scratch import Scratch
from playmart.sources import files, listing
from playmart.sources.files import read_json_files, read_json_lines
from playmart.sources.listing import (
    LISTED,
    HiddenFileError,
    Store,
    list_feed,
    origin_columns,
)
from playmart.sources.records import parsed_once
from playmart.streaming import ingest
from playmart.tables import FEED_FOLDERS, STAGING_EVENTS, TIMES
from tests.samples import JSON_PATHS, as_line, make_play
from tests.support import (
    SimulatedCrash,
    CrashingWarehouse,
    assert_same_rows,
    collect_sorted,
)

SPECIAL_CHARACTER_PATHS = [
    "a b/50% [é]+;=&.json",
    "x=1/#?%41{*}\\.json",
    "東京/🎵\xa0\t'~.json",
    "top.json",
]


def write(
    base_dir: Path, contents: dict[str, str | bytes], days_ago: int | None = None
) -> str:
    """Write files. If `days_ago` is set, backdate recently modified files and directories."""
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    for path in [base_dir, *base_dir.rglob("*")] if days_ago else ():
        if path.stat().st_mtime > time.time() - 3600:
            os.utime(path, (time.time() - 86_400 * days_ago,) * 2)
    return str(base_dir)


def names(df, column: str = "file_path") -> list[str]:
    return sorted(uri.rpartition("/")[2] for (uri,) in df.select(column).collect())


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture(params=["through Arrow", "through Spark"])
def either_way(request, monkeypatch):
    if request.param == "through Spark":
        monkeypatch.setattr(Store, "serving", lambda prefix, path: None)


def test_recursive_listing_matches_spark_file_metadata(
    spark, scratch, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    nested_paths = [
        f"{a}/{b}/{c}/f.json" for a in range(4) for b in range(3) for c in range(3)
    ]
    uri = write(
        tmp_path,
        dict.fromkeys(nested_paths + SPECIAL_CHARACTER_PATHS, "{}")
        | {"empty.json": ""},
    )
    spark_files = spark.read.format("binaryFile").load(uri, recursiveFileLookup=True)
    feed_listing = list_feed(spark, uri, scratch)
    assert_same_rows(
        feed_listing.files,
        collect_sorted(spark_files.select(*origin_columns(), "length")),
    )
    assert feed_listing.folders.count() == 1 + 4 + 12 + 36 + 3


def test_small_files_are_not_collected_or_indexed_on_driver(
    spark, tmp_path, monkeypatch
):
    uri = write(tmp_path, {f"{n % 7}/{n}.json": "{}" for n in range(300)})
    df_class = type(spark.range(0))
    collect_results = []
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class,
        "collect",
        lambda df: collect_results.append(original_collect(df)) or collect_results[-1],
    )
    for method_name in ("load", "text"):
        monkeypatch.delattr(DataFrameReader, method_name)
    monkeypatch.delattr(listing, "_listed_by_spark")
    assert (
        read_json_files(spark, uri).count()
        == read_json_lines(spark, uri).count()
        == 300
    )
    assert max(map(len, collect_results)) == 1


def test_listing_rejects_hidden_paths_and_ignores_marker_files(
    spark, scratch, tmp_path, either_way
):
    markers = ["_SUCCESS", "a/.b.json.crc", "a/c.json._COPYING_", "a/_temporary/0/part"]
    uri = write(tmp_path, dict.fromkeys(["a/kept.tmp", *markers], "{}"))
    assert names(list_feed(spark, uri, scratch).files) == ["kept.tmp"]
    write(tmp_path, {"a/b/c/_eu/d.json": "{}"})
    with pytest.raises(HiddenFileError, match="_eu"):
        list_feed(spark, uri, scratch)


def test_feed_path_accepts_file_or_glob_and_must_exist(spark, tmp_path, either_way):
    uri = write(
        tmp_path, {"2024/a.json": "a", "2025/1/b.json": "b\nb", "old/c.json": "c"}
    )
    assert_same_rows(
        read_json_files(spark, f"{uri}/202*").select("raw"), [("a",), ("b\nb",)]
    )
    assert names(read_json_lines(spark, f"{uri}/old/c.json")) == ["c.json"]
    (tmp_path / "none").mkdir()
    assert read_json_files(spark, f"{uri}/none").count() == 0
    assert read_json_lines(spark, f"{uri}/none").count() == 0
    with pytest.raises(FileNotFoundError):
        read_json_lines(spark, f"{uri}/1999")


@pytest.mark.parametrize("small_bytes", [0, 12, 1000])
def test_line_parsing_is_independent_of_small_file_threshold(
    spark, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr(files, "SMALL_FILE_BYTES", small_bytes)
    contents = {
        "a": "﻿one\r\n\rtwo\x0b\x85\n",
        "b": b"\xff\n\n",
        "c.gz": gzip.compress(b"x\ny"),
    }
    with parsed_once(read_json_lines(spark, write(tmp_path, contents))) as lines:
        assert_same_rows(
            lines.selectExpr(
                "substring_index(file_path, '/', -1)", "line_no", "binary(raw)"
            ),
            [("a", 1, b"one"), ("a", 2, b""), ("a", 3, "two\x0b\x85".encode())]
            + [("b", 1, b"\xff"), ("b", 2, b""), ("c.gz", 1, b"x"), ("c.gz", 2, b"y")],
        )


def test_stream_lists_only_changed_directories(warehouse, tmp_path, monkeypatch):
    scans = []
    monkeypatch.setattr(
        ingest,
        "stage_arrivals",
        lambda *args: scans.append(stage_arrivals(*args)) or scans[-1],
    )

    def ingest_and_count_listings(paths: list[str], days_ago: int | None) -> int:
        uri = write(
            tmp_path, {path: as_line(make_play(song=path)) for path in paths}, days_ago
        )
        ingest.ingest_log_files(warehouse, uri, JSON_PATHS).awaitTermination()
        return scans[-1].listed

    historical_paths = [
        f"{month}/{day}/a.json" for month in range(3) for day in range(30)
    ]
    assert ingest_and_count_listings(historical_paths, days_ago=9) == 94
    assert ingest_and_count_listings([], days_ago=8) == 0
    assert (
        ingest_and_count_listings(["2/30/deep/a.json", "0/7/late.json"], days_ago=7)
        == 4
    )
    # A recently modified directory is relisted: it may change again within the same mtime tick.
    assert [
        ingest_and_count_listings(paths, None) for paths in (["1/1/b.json"], [])
    ] == [1, 1]
    assert [len(scan.loads) for scan in scans] == [1, 0, 1, 1, 0] and scans[
        -1
    ].folders == 96
    assert (
        warehouse.read(STAGING_EVENTS).count() == 93
        and len(warehouse.loads(FEED_FOLDERS)) == 1
    )


def test_running_stream_loads_new_files_into_star_schema(warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    stream = ingest.ingest_log_files(
        warehouse, str(feed_dir), JSON_PATHS, "1 second", to_star=True, to_totals=True
    )

    def wait_for_triggers(count: int) -> None:
        target_count = len(stream.recentProgress) + count
        while len(stream.recentProgress) < target_count:
            assert not stream.awaitTermination(1)

    try:
        wait_for_triggers(1)
        write(tmp_path, {"day/a.json": as_line(make_play())})
        (tmp_path / "day").rename(feed_dir / "day")
        wait_for_triggers(2)
    finally:
        stream.stop()
    assert warehouse.read(TIMES).count() == 1
    assert warehouse.read(DAILY_TOTALS).first().plays == 1


@pytest.mark.parametrize("stop_at", ["staging_events", "feed_folders"])
def test_interrupted_scan_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path, stop_at
):
    # The non-JSON line is synthetic test data.
    uri = write(
        tmp_path, {"1/a.json": f"{as_line(make_play())}\nrestarted"}, days_ago=1
    )
    with pytest.raises(SimulatedCrash):
        stage_arrivals(CrashingWarehouse(warehouse, stop_at), uri, JSON_PATHS)
    stage_arrivals(warehouse, uri, JSON_PATHS)
    assert_same_rows(ingest.ingest_summary(warehouse).drop("file_path"), [(1, 0, 1)])
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_skips_only_closed_directories_when_mtimes_are_unavailable(
    spark, scratch, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_TIMED", ())
    write(tmp_path / "feed", {"old/a.json": "{}"}, days_ago=30)
    uri = write(tmp_path / "feed", {"new/b.json": "{}"}, days_ago=1)
    known_dirs = list_feed(spark, uri, scratch).folders
    assert names(list_feed(spark, uri, scratch, known_dirs).files) == [
        "a.json",
        "b.json",
    ]
    pruned_listing = list_feed(
        spark, uri, scratch, known_dirs, closed_after=timedelta(days=7)
    )
    assert names(pruned_listing.folders.filter(f"kind = '{LISTED}'"), "uri") == [
        "feed",
        "new",
    ]
    assert pruned_listing.folders.count() == 3
