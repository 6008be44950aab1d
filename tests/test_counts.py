"""Tests for counting table rows without scanning the data."""

import shutil

from playmart import Warehouse
from playmart.session import create_count_pushdown_session
from playmart.tables import LOAD_ID, TEXT, Table
from tests.support import assert_same_rows, collect_sorted, measure_rows_read

WORDS = Table("words", {"word": TEXT})
UNUSED = Table("unused", {"word": TEXT})


def words(spark, count: int):
    """Return a DataFrame of repeating strings in which every third value is null."""
    return spark.range(count, numPartitions=2).selectExpr("string(nullif(id % 3, 0))")


def test_as_of_row_counts_do_not_scan_data(spark, warehouse):
    warehouse.append(WORDS, words(spark, 3000), "first")
    warehouse.append(WORDS, words(spark, 2000), "second")
    counts, rows_read = measure_rows_read(
        spark,
        lambda: collect_sorted(
            warehouse.row_counts([WORDS], as_of=["first", "second"])
        ),
    )
    assert rows_read < 20
    assert counts == [("words", "first", 3000), ("words", "second", 5000)]


def test_as_of_row_counts_include_only_committed_loads(spark, tmp_path):
    location = tmp_path / "odd [place] {a,b}"
    warehouse = Warehouse(spark, "counted_by_load", str(location))
    warehouse.create(UNUSED)
    for load_id, count in [("007", 6), ("008", 0), ("010", 4)]:
        warehouse.append(WORDS, words(spark, count), load_id)
    # Simulate orphaned partition directories left by a crash before their loads were committed.
    for orphan_id in ["009", "011"]:
        shutil.copytree(
            location / f"words/{LOAD_ID}=007", location / f"words/{LOAD_ID}={orphan_id}"
        )
    expected = {"000": 0, "007": 6, "009": 6, "011": 10}
    counts_df = warehouse.row_counts(iter([WORDS, UNUSED]), as_of=list(expected))
    assert counts_df.dtypes == [
        ("table_name", "string"),
        (LOAD_ID, "string"),
        ("row_count", "bigint"),
    ]
    assert_same_rows(
        counts_df,
        [("words", *entry) for entry in expected.items()]
        + [("unused", load_id, 0) for load_id in expected],
    )


def test_count_pushdown_session_does_not_modify_parent_config(spark):
    original_conf = spark.conf.getAll
    assert (
        create_count_pushdown_session(spark).conf.getAll
        != original_conf
        == spark.conf.getAll
    )
