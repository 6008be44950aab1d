"""Test data builders. All users, songs and malformed log lines here are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.sources.dataset import SCHEMAS
from playmart.tables import STAGING_EVENTS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000

JSON_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
JSON_PATHS = [f"$['{key}']" for key in JSON_KEYS]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DECIMAL(18,0)": pa.decimal128(18, 0),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_play(**values) -> dict:
    defaults = {
        "page": "NextSong",
        "ts": to_epoch_millis("2025-01-06"),
        "sessionid": 1,
        "userid": 1,
    }
    return {**defaults, "level": "free", "song": "Alpha", "artist": "Ann", **values}


def make_song(**values) -> dict:
    return {
        "song_id": "S1",
        "title": "Alpha",
        "artist_id": "A1",
        "artist_name": "Ann",
        **values,
    }


def as_line(event: dict) -> str:
    """Serialize an event as a JSON line in the app's log format."""
    return json.dumps(
        {key: event[key.lower()] for key in JSON_KEYS if key.lower() in event}
    )


def make_log_lines(
    path: str, lines: list[str], landed_at: datetime = datetime(2025, 3, 20)
) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "landed_at": landed_at, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    column_defs = (
        column.replace("`", "").split() for column in SCHEMAS[table_name].split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in column_defs]
    )
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(row[name])
                for name in decimal_cols
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, "staging_events", rows)


def catalog(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, "staging_songs", rows)


def create_raw_records_df(spark: SparkSession, lines: list[dict]) -> DataFrame:
    return create_df(spark, "log_lines", lines).withColumnRenamed("line", "raw")


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for `log_paths`."""
    paths = [
        {"column_no": i, "json_path": path}
        for i, path in enumerate(JSON_PATHS, start=1)
    ]
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, paths if name == "log_paths" else [])
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with frequent ties, nulls, duplicates and near matches."""
    rng = random.Random(seed)
    event_rows = _make_edge_case_events(rng, 900)
    staged_events = event_rows[:700]
    log_events = event_rows[650:]
    # Simulate clients that send timestamps in nanoseconds instead of milliseconds.
    bad_ts_events = [
        dict.fromkeys(STAGING_EVENTS.columns)
        | make_play(ts=to_epoch_millis("2025-01-02") * 10**6, **values)
        for values in (
            {"sessionid": 8},
            {"userid": 2, "page": "Submit Upgrade"},
            {"userid": 3},
        )
    ]
    staged_events = staged_events + bad_ts_events[:2]
    log_events = log_events + bad_ts_events[2:]
    return {
        "staging_events": staged_events + rng.sample(staged_events, 40),
        "staging_songs": [_make_edge_case_song(rng, _TITLES[:8]) for _ in range(70)],
        "log_lines": _make_edge_case_log_lines(rng, log_events),
        "song_files": _make_edge_case_song_files(rng),
        "match_labels": _make_edge_case_labels(rng),
        "erasure_requests": [
            {"userid": user_id} for user_id in (2, 2, 7, 999, None, 2**35)
        ],
    }


_TITLES = ["Alpha", "alpha", "Beta", "Café Noir", "Ａ", "😀", "", 'O\'Ha \\ "x"']
_TITLES += ["Café  noir ", "Alpah", "Bta", "Gamma", "Delta", "😀😀"]
_ARTISTS = ["Ann", "ANN", "Bob", "Cy", "Żaneta", ""]
_AGENTS = [
    "Tune/1.2 (Droid 9; phone) Core/1",
    '"Tune/2 (Droid 10.1; tablet)"',
    '""Tune/2 (Droid 10; tablet)',
    "Tune/1.2 (Droid 9;phone)",
    "Tüne/1 (Droid 9; phone)",
    "",
]


def _choose_or_null(rng: random.Random, values, null_rate: float = 0.06):
    return None if rng.random() < null_rate else rng.choice(list(values))


def _make_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    # Cover a year boundary, a month without plays, and New York's DST gap (02:00 to 03:00).
    starts = ["2024-12-29 23:30", "2024-12-31 23:00", "2025-01-02", "2025-01-03 05:00"]
    starts += ["2025-01-09", "2025-03-08 23:59", "2025-03-09 02:00", "2025-03-10 12:00"]
    offsets = [
        0,
        1,
        999,
        1_000,
        40_000,
        30 * MINUTE,
        30 * MINUTE + 1_000,
        HOUR,
        HOUR + 1,
        7 * HOUR,
    ]
    pages = ["NextSong"] * 12 + [
        "Upgrade",
        "Submit Upgrade",
        "Home",
        "nextsong",
        "NextSong ",
    ]
    rows = []
    for _ in range(count):
        ts = (
            to_epoch_millis(rng.choice(starts))
            + rng.choice(offsets)
            + rng.choice(offsets)
        )
        row = dict.fromkeys(STAGING_EVENTS.columns) | {
            "artist": _choose_or_null(rng, _ARTISTS),
            "firstname": _choose_or_null(rng, ["Ida", "ida", ""]),
            "gender": _choose_or_null(rng, "FM"),
            "iteminsession": _choose_or_null(
                rng, [-1, *range(9), 63, 64, 127, 129, 2**20, 2**31 - 1]
            ),
            "lastname": _choose_or_null(rng, ["Ek", " ", "Éko"]),
            "length": _choose_or_null(rng, [-5, 0, 80, 200, 201, 4000]),
            "level": _choose_or_null(rng, ["free", "free", "paid", "Paid"]),
            "location": _choose_or_null(
                rng, ["North", "north", "South", "East", "West", "Far", ""]
            ),
            "page": _choose_or_null(rng, pages, 0.02),
            "sessionid": _choose_or_null(rng, [*range(1, 7), 2**40], 0.03),
            "song": _choose_or_null(rng, _TITLES),
            "status": _choose_or_null(rng, [200, 404]),
            "ts": _choose_or_null(rng, [ts], 0.03),
            "useragent": _choose_or_null(rng, _AGENTS),
            "userid": _choose_or_null(rng, [1, 1, 1, *range(2, 12), 2**35]),
        }
        rows.append(row)
    return rows


def _make_edge_case_song(rng: random.Random, titles: list[str]) -> dict:
    return {
        "num_songs": _choose_or_null(rng, [1]),
        "artist_id": _choose_or_null(rng, [f"A{i}" for i in range(25)]),
        "artist_latitude": _choose_or_null(rng, [-10, -3, 0, 59], 0.3),
        "artist_longitude": _choose_or_null(rng, [-77, 10, 200], 0.3),
        "artist_location": _choose_or_null(rng, ["Oslo", "Lima", ""]),
        "artist_name": _choose_or_null(rng, _ARTISTS[:1] + _ARTISTS[2:]),
        "song_id": _choose_or_null(rng, [f"S{i}" for i in range(45)]),
        "title": _choose_or_null(rng, titles),
        "duration": _choose_or_null(rng, [79, 81, 199, 201, 300], 0.2),
        "year": _choose_or_null(rng, [-4, 0, 1999, 2000, 2009]),
    }


def _make_edge_case_log_lines(rng: random.Random, event_rows: list[dict]) -> list[dict]:
    lines = list(map(as_line, event_rows))
    malformed = [
        "",
        "  ",
        lines[0][:40],
        lines[1] * 2,
        f"[{lines[2]}]",
        "restarted",
        "null",
    ]
    malformed += [
        '{"userId":"abc"}',
        '{"ts":1.5}',
        json.dumps({"song": "x" * 501, "status": True}),
    ]
    loadable = [
        '{"userId":" 7 ","length":"199.5","song":12,"Page":"x","extra":{"a":[1]}}',
        "{}",
    ]
    files = [
        lines[:90],
        lines[80:180] + malformed,
        loadable + lines[170:],
        lines[:90],
        ["", " "],
    ]
    landing_times = [
        datetime(2025, 1, 2),
        datetime(2025, 3, 11),
        datetime(2025, 3, 9, 2, 30, 0, 999),
    ]
    return [
        row
        for i, file_lines in enumerate(files)
        for row in make_log_lines(
            f"2025/0{i % 2}/f{i}.json", file_lines, rng.choice(landing_times)
        )
    ]


def _make_edge_case_song_files(rng: random.Random) -> list[dict]:
    songs = [
        _make_edge_case_song(rng, _TITLES) | {"duration": rng.randint(1, 999) / 2}
        for _ in range(50)
    ]
    contents = [json.dumps(record, indent=rng.choice([None, 2])) for record in songs]
    contents += [
        "",
        contents[0][:30],
        contents[1] * 2,
        '{"year":"soon"}',
        '{"year":"","Title":"x"}',
    ]
    contents += [
        json.dumps({"song_id": "S" * 256}),
        '{"song_id":"S99","artist_latitude":"-0.123455"}',
    ]
    return [
        {
            "file_path": f"songs/{i % 3}/{i}.json",
            "landed_at": datetime(2025, 3, 16) + timedelta(days=rng.randrange(3)),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _make_edge_case_labels(rng: random.Random) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "reviewed_at": datetime(2025, 3, 1) + timedelta(days=rng.randint(-3, 2)),
            "song": _choose_or_null(rng, _TITLES),
            "artist": _choose_or_null(rng, _ARTISTS),
            "length": _choose_or_null(rng, [80, 200]),
            "song_id": _choose_or_null(rng, [f"S{i}" for i in range(60)]),
            "is_match": _choose_or_null(rng, [True, False], 0.2),
        }
        for label_id in range(60)
    ]
