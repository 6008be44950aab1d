"""Test raw record validation and type conversion. The malformed records are synthetic."""

import gzip
import json
from decimal import Decimal

import pytest

from playmart.sources import records as json_records
from playmart.sources.dataset import Dataset
from playmart.sources.files import read_json_files, read_json_lines, read_path_file
from playmart.tables import STAGING_SONGS, Table
from tests import samples
from tests.samples import JSON_PATHS
from tests.support import assert_same_rows

ACCEPTED_CASES = [
    ('{"userId": 39}', "userid", 39),
    ('{"userId": "39"}', "userid", 39),
    ('{"userId": "  -39 "}', "userid", -39),
    ('{"userId": ""}', "userid", None),
    ('{"userId": "  "}', "userid", None),
    ('{"userId": null}', "userid", None),
    ('{"userid": 39}', "userid", None),
    ('{"userId": 1, "userId": 2}', "userid", 2),
    ('{"userId": 12.0}', "userid", 12),
    ('{"userId": 1.2E1}', "userid", 12),
    ('{"userId": "1200e-2"}', "userid", 12),
    ('{"userId": -0.0}', "userid", 0),
    ('{"registration": 1.7E12}', "registration", 1_700_000_000_000),
    ('{"ts": 9007199254740993.0}', "ts", 9_007_199_254_740_993),
    ('{"ts": 9223372036854775807}', "ts", 2**63 - 1),
    ('{"ts": "-9223372036854775808"}', "ts", -(2**63)),
    ('{"status": 2147483647}', "status", 2**31 - 1),
    ('{"length": 200.5}', "length", Decimal(201)),
    ('{"length": -200.5}', "length", Decimal(-201)),
    ('{"length": 0.49999999999999999999}', "length", Decimal(0)),
    ('{"length": 2.4999999999999999999E0}', "length", Decimal(2)),
    ('{"length": 0.4' + "9" * 50 + "}", "length", Decimal(0)),
    ('{"length": 1e-123456789012}', "length", Decimal(0)),
    ('{"userId": 9.007199254740993E15}', "userid", 9_007_199_254_740_993),
    ('{"status": 2E2, "song": "1e5 \\" 2e5", "userId": 3e0}', "song", '1e5 " 2e5'),
    ('{"status": 2E2, "song": "1e5 \\" 2e5", "userId": 3e0}', "userid", 3),
    ('{"userId": "0e00000"}', "userid", 0),
    ('{"userId": 0e99999}', "userid", 0),
    ('{"userId": 12e000001}', "userid", 120),
    ('{"song": 1999}', "song", "1999"),
    ('{"song": " a\\"\\\\ "}', "song", ' a"\\ '),
    ('{"song": ""}', "song", ""),
    ('{"song": "\\ud83d\\ude00"}', "song", "😀"),
    (json.dumps({"song": "😀" * 500}), "song", "😀" * 500),
    (json.dumps({"userAgent": "x" * 5000}), "useragent", "x" * 5000),
    ('  {"extra": {"song": "no"}, "song": "yes"} ', "song", "yes"),
    ("{}", "song", None),
]

NON_OBJECT_LINES = [
    '{"song": "cut',
    '{"song": "a"}{"song": "b"}',
    '{"song": "a"},{"song": "b"}',
    '{"song": "a"} trailing',
    '{"song": "a"}]',
    '{},{"end of record":"0"}]',
    '[{"song": "a"}]',
    "{'song': 'a'}",
    '{"song": "a",}',
    '{"length": NaN}',
    '{"length": 01e5}',
    "{1e5: 2}",
    "writer restarted",
    "null",
    "12",
    '""',
    "\t",
]

REJECTED_CASES = [(line, "not_one_object", None) for line in NON_OBJECT_LINES] + [
    ('{"userId": "abc"}', "bad_number", "userid"),
    ('{"userId": "1 2"}', "bad_number", "userid"),
    ('{"userId": "12\\n"}', "bad_number", "userid"),
    ('{"userId": [1]}', "bad_number", "userid"),
    ('{"sessionId": true}', "bad_number", "sessionid"),
    ('{"ts": 1.5}', "bad_number", "ts"),
    ('{"ts": 12.00000000000000000000001}', "bad_number", "ts"),
    ('{"ts": 1E-30}', "bad_number", "ts"),
    ('{"ts": 1.00000000000000000001E1}', "bad_number", "ts"),
    ('{"ts": 1e-400}', "bad_number", "ts"),
    ('{"length": 1e123456789012}', "bad_number", "length"),
    ('{"ts": 9223372036854775808}', "bad_number", "ts"),
    ('{"status": 2147483648}', "bad_number", "status"),
    ('{"length": "NaN"}', "bad_number", "length"),
    ('{"length": 1E18}', "bad_number", "length"),
    ('{"length": 1E400}', "bad_number", "length"),
    (json.dumps({"song": "x" * 500 + " "}), "too_long", "song"),
    (json.dumps({"userId": "abc", "artist": "x" * 501}), "too_long", "artist"),
]


@pytest.fixture(scope="module")
def checked(spark):
    lines = [case[0] for case in ACCEPTED_CASES + REJECTED_CASES] + ["", "   "]
    raw_df = samples.create_raw_records_df(
        spark, samples.make_log_lines("a.json", lines)
    )
    return {
        lines[row.line_no - 1]: row
        for row in json_records.validate_log_records(raw_df, JSON_PATHS).collect()
    }


@pytest.mark.parametrize(
    "line, column, value", ACCEPTED_CASES, ids=lambda value: str(value)[:30]
)
def test_valid_record_parses_to_expected_value(checked, line, column, value):
    assert (checked[line].verdict, checked[line][column]) == ("good", value)


@pytest.mark.parametrize(
    "line, reason, column", REJECTED_CASES, ids=lambda value: str(value)[:30]
)
def test_rejected_record_preserves_raw_text(checked, line, reason, column):
    row = checked[line]
    assert (row.verdict, row.column_name, row.raw) == (reason, column, line)


def test_empty_and_space_only_lines_are_marked_blank(checked):
    assert checked[""].verdict == checked["   "].verdict == "blank"


def test_json_paths_map_to_columns_by_position_and_extract_nested_values(spark):
    table = Table(
        "t", {"first": "INT", "second": "STRING", "third": "STRING", "fourth": "STRING"}
    )
    paths = ["$['user'].ids[1]", "$.user['full name']", '$["A"]', "$.a"]
    lines = [
        '{"a": "low", "A": "high", "user": {"ids": [1, "2"], "full name": "Ida Ek"}}',
        '{"user": 3}',
    ]
    raw_df = samples.create_raw_records_df(
        spark, samples.make_log_lines("a.json", lines)
    )
    valid_df = json_records.good(
        json_records.check_records(raw_df, table, paths)
    ).select(*table.columns)
    assert_same_rows(valid_df, [(2, "Ida Ek", "high", "low"), (None, None, None, None)])


@pytest.mark.parametrize(
    "paths", [JSON_PATHS[:-1], JSON_PATHS + ["$.x"], ["artist", *JSON_PATHS[1:]]]
)
def test_requires_one_valid_json_path_per_column(spark, paths):
    with pytest.raises(ValueError):
        json_records.validate_log_records(
            samples.create_raw_records_df(spark, []), paths
        )


def test_rejects_path_table_with_gap_in_column_numbers(spark, tmp_path):
    paths = [
        {"column_no": i + (i > 5), "json_path": path}
        for i, path in enumerate(JSON_PATHS, 1)
    ]
    with pytest.raises(ValueError, match="one path for each"):
        Dataset(spark, samples.write_dataset(tmp_path, log_paths=paths)).json_paths


@pytest.mark.parametrize("places, latitude", [(0, "35"), (2, "35.15"), (5, "35.14968")])
def test_decimals_are_rounded_to_configured_scale(spark, places, latitude):
    raw_df = samples.create_raw_records_df(
        spark, samples.make_log_lines("a.json", ['{"artist_latitude": 35.149675}'])
    )
    validated_df = json_records.validate_catalog_records(
        raw_df, STAGING_SONGS.with_decimal_places(places)
    )
    assert validated_df.first().artist_latitude == Decimal(latitude)


@pytest.mark.parametrize("small_bytes", [100, 100_000])
def test_line_numbers_are_correct_across_splits_folders_and_compression(
    spark, setting, tmp_path, monkeypatch, small_bytes
):
    monkeypatch.setattr("playmart.sources.files.SMALL_FILE_BYTES", small_bytes)
    files = {
        "2025/03/big.json": [f"line {i}" * (i % 7) for i in range(3000)] + ["end"],
        "2025/04/deep/small file.json": ["", "one"],
        "packed.json.gz": ["a", "", "c"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        content = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    setting("spark.sql.files.maxPartitionBytes", "5000")
    expected = [
        ((tmp_path / name).as_uri().replace("///", "/"), line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with json_records.parsed_once(read_json_lines(spark, str(tmp_path))) as lines_df:
        assert_same_rows(lines_df.select("file_path", "line_no", "raw"), expected)


def test_read_json_files_returns_one_record_per_file(spark, tmp_path):
    (tmp_path / "A" / "B").mkdir(parents=True)
    (tmp_path / "A" / "B" / "one.json").write_text('{\n  "song_id": "S1"\n}\n')
    (tmp_path / "two.json").write_text('{"song_id": "S2"}\n{"song_id": "S3"}')
    validated_df = json_records.validate_catalog_records(
        read_json_files(spark, str(tmp_path))
    )
    assert_same_rows(
        validated_df.select("song_id", "verdict"),
        [("S1", "good"), (None, "not_one_object")],
    )


def test_read_path_file_returns_json_paths(spark, tmp_path):
    (tmp_path / "paths.json").write_text(
        json.dumps({"jsonpaths": JSON_PATHS}, indent=2)
    )
    assert read_path_file(spark, str(tmp_path / "paths.json")) == JSON_PATHS
