"""Compare the generic operators with brute-force results on random data with one hot key."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators import graphs, jaccard, joins, ordered
from playmart.operators.components import connected_components
from playmart.operators.edit_distance import join_nearest_by_edit_distance
from playmart.operators.jaccard import find_jaccard_neighbours
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def table(spark):
    def create_df(columns: str, rows):
        return spark.createDataFrame(pa.table(list(zip(*rows)), columns.split()))

    return create_df


@pytest.fixture
def series(table):
    """Build `key`, `at`, tiebreaker `tie` and nullable `value`. Buckets of 10 are often empty."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, rng.randrange(30)]),
            rng.randrange(-200, 200),
            tiebreaker,
            rng.choice([None, 1, 2, 7]),
        )
        for tiebreaker in range(600)
    ]
    return table("key at tie value", rows)


def make_scan_kwargs() -> dict:
    return {
        "keys": ["key"],
        "order": ["at", "tie"],
        "bucket": clock.floor_div("at", 10),
    }


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 5 != 0, F.col("id") % 1000)
    return spark.range(30_000, numPartitions=16).select(
        key.alias("key"), (F.col("id") % 4).alias("payload")
    )


@pytest.mark.parametrize("how", joins.SALTABLE_JOINS)
def test_skew_join_matches_plain_join(table, skewed, no_broadcast, how):
    right_df = table(
        "key label",
        [(7, "a"), (7, "b"), (None, "null"), *((n, "c") for n in range(8, 500))],
    )
    assert_same_rows(
        joins.skew_join(skewed, right_df, ["key"], how),
        collect_sorted(skewed.join(right_df, "key", how)),
    )


def test_skew_join_spreads_hot_key_across_partitions(
    table, skewed, no_broadcast, setting
):
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = joins.skew_join(skewed, table("key label", [(7, "a")]), ["key"], "left")
    partitions_df = (
        joined_df.filter("key = 7").select(F.spark_partition_id()).distinct()
    )
    assert partitions_df.count() >= 3


def test_replicate_rows_spreads_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_CHUNK", 700)
    counts = {"many": 7001, "chunk": 700, None: 2, "none": 0, "lost": -3}
    df = joins.replicate_rows(
        spark.createDataFrame(counts.items(), f"key string, {joins.COPIES} long")
    )
    assert_same_rows(
        df, [(key,) for key, count in counts.items() for _ in range(count)]
    )
    assert (
        df.filter("key = 'many'").select(F.spark_partition_id()).distinct().count() >= 3
    )


def test_with_previous_matches_lag(series):
    window = Window.partitionBy("key").orderBy("at", "tie")
    names = ["one", "two", "three"]
    lags = [
        F.lag(F.struct("tie", "value"), offset).over(window) for offset in (1, 2, 3)
    ]
    expected = series.select("*", *(lag.alias(name) for lag, name in zip(lags, names)))
    actual = ordered.with_previous(
        series, ["tie", "value"], names=names, **make_scan_kwargs()
    )
    assert_same_rows(actual, collect_sorted(expected))


@pytest.mark.parametrize("order", [["at"], ["at", "tie"]])
def test_with_running_aggregates_strictly_preceding_rows(series, order):
    aggregations = {"total": (F.sum, "value"), "most": (F.max, "value")}
    actual = ordered.with_running(
        series, aggregations, **make_scan_kwargs() | {"order": order}
    )
    rows = collect_sorted(series)
    sort_key = slice(1, 1 + len(order))
    expected = []
    for row in rows:
        preceding = [
            other[3]
            for other in rows
            if other[0] == row[0] and other[sort_key] < row[sort_key] and other[3]
        ]
        expected.append((*row, sum(preceding) or None, max(preceding, default=None)))
    assert_same_rows(actual, expected)


def test_with_run_number(series):
    actual = ordered.with_run_number(
        series, ["value"], lambda a, b: a != b, **make_scan_kwargs()
    )
    expected = []
    for _, rows in itertools.groupby(
        sorted(collect_sorted(series), key=lambda row: row[:3]), lambda row: row[0]
    ):
        for run, (_, run_rows) in enumerate(
            itertools.groupby(rows, lambda row: row[3]), start=1
        ):
            expected += [(*row, run) for row in run_rows]
    assert_same_rows(actual, expected)


def test_with_overall_position(series, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = ordered.with_overall_position(series, [F.desc("key"), "tie"], weight="tie")
    rows = sorted(collect_sorted(series), key=lambda row: (-row[0], row[2]))
    totals = list(itertools.accumulate(row[2] for row in rows))
    assert_same_rows(
        actual, [(*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(rows)]
    )


def test_exact_percentiles(series):
    histogram_df = series.groupBy(
        F.nullif("key", F.lit(0)).alias("key"), F.col("at").alias("value")
    ).count()
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    actual = ordered.exact_percentiles(
        histogram_df, ["key"], quantiles, bucket_width=16
    )
    by_key = defaultdict(list)
    for key, value, *_ in collect_sorted(series):
        by_key[key or None].append(value)
    expected = [
        (key, *map(float, np.quantile(values, list(quantiles.values()))))
        for key, values in by_key.items()
    ]
    assert_same_rows(actual, expected)


def test_first_free_positions(table):
    rng = random.Random(2)
    occupied = {
        key: set(rng.sample(range(10, 40), count))
        for key, count in enumerate([0, 5, 27, 29, 30])
    }
    ranges_df = table("key first last", [(key, 10, 39) for key in occupied])
    occupied_df = table(
        "key position",
        [(key, pos) for key, positions in occupied.items() for pos in positions],
    )
    expected = [
        (key, pos)
        for key in occupied
        for pos in sorted(set(range(10, 40)) - occupied[key])[:4]
    ]
    assert_same_rows(
        ordered.first_free_positions(
            ranges_df, occupied_df, ["key"], 4, bucket_width=7
        ),
        expected,
    )


@pytest.mark.parametrize(
    "periods", [[], [None], [-3, -2, 5], [*range(-40, 40, 2), None], [2**63 // 10]]
)
def test_in_periods(table, periods):
    values = [None, 2**63 - 1, *range(-420, 420, 3)]
    actual = table("at", [(value,) for value in values]).filter(
        clock.in_periods("at", periods, 10)
    )
    assert_same_rows(
        actual, [(value,) for value in values if (value and value // 10) in periods]
    )


def compute_edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "max_edits, stem, crowd_size",
    [(1, "", 999), (3, "", 999), (2, "", 1), (2, "Track no ", 3)],
)
def test_edit_distance_join_matches_brute_force(table, max_edits, stem, crowd_size):
    rng = random.Random(max_edits)

    def make_random_text() -> str:
        misspelt_stem = "".join(char * rng.choice([0, 2, *[1] * 20]) for char in stem)
        return misspelt_stem + "".join(rng.choices("aé😀", k=rng.randrange(10)))

    left, right = (
        {(rng.randrange(2), make_random_text()) for _ in range(300)} for _ in range(2)
    )
    input_dfs = table("block one", left), table("block other", right)
    actual = join_nearest_by_edit_distance(
        *input_dfs, "one", "other", ["block"], ["other"], max_edits, crowd_size
    )
    nearest = [
        (
            block,
            source,
            *min(
                (compute_edit_distance(source, target), target)
                for target_block, target in right
                if target_block == block
            ),
        )
        for block, source in left
    ]
    assert_same_rows(actual, [row for row in nearest if row[2] <= max_edits])


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    groups_by_item = defaultdict(set)
    for group, item in rows:
        groups_by_item[item].add(group)
    expected = []
    for item, groups in groups_by_item.items():
        candidates = [
            (
                -len(groups & other_groups) / len(groups | other_groups),
                other,
                len(groups & other_groups),
            )
            for other, other_groups in groups_by_item.items()
            if other != item and len(groups & other_groups) >= 2
        ]
        top_k = enumerate(sorted(candidates)[:k], start=1)
        expected += [
            (item, rank, other, overlap, -score)
            for rank, (score, other, overlap) in top_k
        ]
    return expected


@pytest.mark.parametrize("large_groups", [0, 1, 3, 20])
def test_jaccard_neighbours_match_brute_force_with_large_groups(table, large_groups):
    rng = random.Random(large_groups)
    sizes = [rng.randrange(1, 6) for _ in range(80)] + [
        rng.randrange(30, 110) for _ in range(large_groups)
    ]
    rows = [
        (group, f"i{item}")
        for group, size in enumerate(sizes)
        for item in rng.sample(range(120), size)
    ]
    actual = find_jaccard_neighbours(
        table("group song", rows + rows[:50]),
        ["group"],
        "song",
        k=4,
        giant_size=8,
        tile_size=32,
    )
    assert_same_rows(actual, brute_force_knn(rows, 4))


def test_jaccard_search_prunes_candidate_strips(table, monkeypatch, no_broadcast):
    # Generate clusters of similar items, ranging from membership in a few groups to most groups.
    rng, rows = random.Random(5), []
    for cluster in range(30):
        shared_groups = rng.sample(range(24), 2 + cluster * 2 // 3)
        for member in range(8):
            rows += [
                (group, f"i{cluster}-{member}")
                for group in {*shared_groups, rng.randrange(24)}
            ]

    probe_counts = []
    unpruned_counts = []
    original_search = jaccard._search_strips

    def spy_on_search(probes_df, candidates_df, *args):
        probe_counts.append(probes_df.count())
        unpruned_counts.append(
            probes_df.join(
                candidates_df.select("giant", "strip").distinct(), "giant"
            ).count()
        )
        return original_search(probes_df, candidates_df, *args)

    monkeypatch.setattr(jaccard, "_search_strips", spy_on_search)
    monkeypatch.setattr(jaccard, "GIANTS_PER_PRODUCT", 10)
    actual = find_jaccard_neighbours(
        table("group song", rows), ["group"], "song", k=3, giant_size=8, tile_size=16
    )
    assert_same_rows(actual, brute_force_knn(rows, 3))
    assert sum(probe_counts) < unpruned_counts[0] / 3


def test_connected_components_of_a_long_chain_a_hub_and_a_cycle(table):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (800, 801),
        (801, 802),
        (802, 800),
    ]
    components_df = connected_components(
        table("src dst", edges + [(900, 900), (801, 800)])
    )
    members = {0: range(200), 500: [*range(500, 700), 999], 800: range(800, 803)}
    assert_same_rows(
        components_df,
        [(node, min_node) for min_node, nodes in members.items() for node in nodes],
    )


def test_page_rank_matches_power_iteration_with_chunked_hubs(table, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 4)
    rng = random.Random(4)
    weights = Counter(
        (rng.choice([0, rng.randrange(25)]), rng.randrange(30)) for _ in range(200)
    )
    scores_df = graphs.page_rank(
        table("src dst weight", [(*edge, w) for edge, w in weights.items()]),
        iterations=5,
    )

    nodes = sorted({node for edge in weights for node in edge})
    transition_matrix = np.array(
        [[weights[src, dst] for dst in nodes] for src in nodes], dtype=float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.full(len(nodes), 1 / len(nodes))
    for _ in range(5):
        expected = 0.15 / len(nodes) + 0.85 * expected @ transition_matrix
    assert_same_rows(scores_df, zip(nodes, expected.tolist()))
