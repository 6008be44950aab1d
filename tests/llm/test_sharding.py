import hashlib
from collections import Counter

import pytest

from playmart.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert table == build_lookup_table(reversed(range(64)))


def test_lookup_table_matches_reference_maglev_hashing():
    slots, preferences = 101, {}
    for shard in (3, 5, 8, 13):
        offset, stride = divmod(
            int(hashlib.sha256(b"%d" % shard).hexdigest()[:32], 16), 2**64
        )
        preferences[shard] = [
            (offset + n * (stride % (slots - 1) + 1)) % slots for n in range(slots)
        ]
        assert sorted(preferences[shard]) == list(range(slots))
    shard_by_slot = {}
    for shard in (list(preferences) * slots)[:slots]:
        shard_by_slot[
            [slot for slot in preferences[shard] if slot not in shard_by_slot][0]
        ] = shard
    assert dict(enumerate(build_lookup_table(preferences, slots))) == shard_by_slot


@pytest.mark.parametrize("changed", [range(65), [n for n in range(64) if n != 20]])
def test_adding_or_removing_a_shard_reassigns_few_slots(changed):
    reassigned_count = sum(
        a != b
        for a, b in zip(build_lookup_table(range(64)), build_lookup_table(changed))
    )
    assert reassigned_count / 65_537 < 1 / 64 + 0.01


@pytest.mark.parametrize("shards, slots", [([], 7), (range(8), 7), ([1], 9), ([1], 1)])
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark, no_broadcast):
    sharded_df = assign_shards(
        spark.range(20_000).toDF("doc_id"), range(10), slots=1009
    )
    table = build_lookup_table(range(10), 1009)
    rows = collect_sorted(
        sharded_df.selectExpr("pmod(xxhash64(doc_id), 1009)", "shard")
    )
    assert len(rows) == 20_000 and all(table[slot] == shard for slot, shard in rows)
    assert all(
        1800 < size < 2200 for size in Counter(shard for _, shard in rows).values()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (None, "a"),
        (2, generate_text(1, 200_000)),
        (3, "b"),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(create_df(spark, rows)), range(4)
    )
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(written_df, collect_sorted(sharded_df))
    assert written_df.select("doc_id", "shard", "slot").distinct().count() == 4
    assert write_shards(
        assign_shards(create_documents_df(spark, []), [0]), str(tmp_path / "none")
    ).isEmpty()
