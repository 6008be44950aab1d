"""Tests for the table row counts reported by an erasure."""

from playmart.maintenance.queries import _count_table_rows
from playmart.tables import TEXT, Table
from tests.support import collect_sorted, measure_rows_read

WORDS = Table("words", {"word": TEXT})
UNUSED = Table("unused", {"word": TEXT})


def test_counts_rows_by_table_alias_without_scanning_data(spark, warehouse):
    warehouse.create(UNUSED)
    for load_id in ["first", "second"]:
        warehouse.append(
            WORDS, spark.range(1500).selectExpr("string(nullif(id % 3, 0))"), load_id
        )
    tables = {"spoken": WORDS, "unused": UNUSED}
    counts_df, rows_read = measure_rows_read(
        spark, lambda: _count_table_rows(warehouse, tables)
    )
    warehouse.drop_loads(WORDS, ["first"])
    assert collect_sorted(counts_df) == [("spoken", 3000), ("unused", 0)]
    assert rows_read < 50


def test_row_count_is_zero_for_table_without_loads(warehouse):
    warehouse.create(UNUSED)
    assert collect_sorted(_count_table_rows(warehouse, {"unused": UNUSED})) == [
        ("unused", 0)
    ]
