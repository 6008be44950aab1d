"""Tests for finding the rows that a large change set deletes in a single table scan."""

import pytest
from pyspark.sql import functions as F

from playmart.maintenance.rewrites import applying
from playmart.operators import joins
from playmart.scratch import Scratch
from playmart.tables import TEXT, Table
from tests.support import assert_same_rows, collect_sorted, measure_rows_read

WORDS = Table("words", {"word": TEXT})


def test_rewrite_scans_table_once_to_match_and_once_to_copy(
    spark, warehouse, no_broadcast
):
    # Each value appears twice, including null.
    words_df = spark.range(4000, numPartitions=1).selectExpr(
        "string(nullif(id div 2, 0)) AS word"
    )
    warehouse.append(WORDS, words_df, "first")
    warehouse.append(WORDS, words_df.filter("word = '1'"), "second")
    changes_df = spark.sql(
        "VALUES (NULL, 'first', -1), ('1', 'first', -2), ('new', 'second', 1)"
    ).toDF(*warehouse.read_by_load(WORDS).columns, joins.COPIES)
    with Scratch(spark) as scratch:
        _, rows_read = measure_rows_read(
            spark,
            lambda: warehouse.rewrite(applying(warehouse, scratch, WORDS, changes_df)),
        )
    assert_same_rows(
        warehouse.read(WORDS), [*collect_sorted(words_df.dropna()), (None,), ("new",)]
    )
    assert 2 * 4000 <= rows_read < 2.5 * 4000


@pytest.mark.parametrize("keys", [0, 50])
def test_bloom_split_matches_semi_and_anti_joins(
    spark, no_broadcast, monkeypatch, keys
):
    # Stub the Bloom filter to produce many false positives, including the hot key.
    monkeypatch.setattr(joins, "may_be_among", lambda df, on: F.col(on[0]).isNotNull())
    with Scratch(spark) as scratch:
        left_df = spark.range(2000).selectExpr(
            "nullif(if(id < 1000, 99, id % 90), 7) AS key", "id"
        )
        right_df = scratch.store(
            spark.range(keys).selectExpr("nullif(id div 2, 3) AS key")
        )
        split_dfs = joins.bloom_split(left_df, right_df, ["key"], scratch)
        for split_df, join_type in zip(split_dfs, ["left_semi", "left_anti"]):
            assert_same_rows(
                split_df, collect_sorted(left_df.join(right_df, "key", join_type))
            )
