"""Exact nearest neighbours by Jaccard similarity, for items that occur together in groups.

Pairing up a group's items costs the square of its size, so groups are treated by size.

The items of small groups are paired, and the pairs counted. Items that occur in one group only
cannot qualify, and are left out.

No pairs are listed for a giant group, however many giants there are. Each item carries the set of
its giants instead, from which two items' shared giants are read off. Items with the same set and
the same number of groups are alike to anyone who shares only giants with them, so they search as
one class. And among the items with a given set, the rarest are the most similar, so k + 1 of them
are all that can be found. Classes meet these in tiles, each a matrix product that yields k + 1 rows
per class.

Not every tile is computed. A giant's items are cut into strips by their number of groups, and each
class first searches the strip of its own size. What it finds there sets a floor, and it goes on to
only those strips whose sizes and remaining giants allow a similarity that high.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import get_shuffle_partitions, skew_join
from playmart.operators.ordered import top_k
from playmart.scratch import materialize

MIN_SHARED_GROUPS = 2
# An item's code ends in bits that summarize its giants. Without a common bit, no giant is shared.
SIGNATURE_BITS = 10
GIANTS_PER_PRODUCT = 4096

_STRIP_KEYS = ["giant", "strip"]


def find_jaccard_neighbours(
    rows: DataFrame,
    group: Sequence[str],
    item: str,
    k: int,
    giant_size: int = 256,
    tile_size: int = 2048,
) -> DataFrame:
    """For each `item`, the `k` most similar among those that share at least two groups with it.

    Returns `item`, `position`, `other`, `shared` and `similarity`, the shared groups over the
    groups that hold either. Ties go to the least `other`. Repeated rows do not count, and no value
    may be null.
    """
    group = list(group)
    members = materialize(rows.select(*group, F.col(item).alias("item")).distinct())
    giants = members.groupBy(*group).count().filter(F.col("count") > giant_size)
    giants = materialize(
        giants.select(*group, F.monotonically_increasing_id().alias("giant"))
    )
    members = skew_join(members, giants, group, "left")
    items = materialize(_encode_items(members))

    small = members.filter(F.col("giant").isNull())
    coded = skew_join(small, items.select("item", "code"), ["item"])
    meetings = _generate_cooccurrence_pairs(coded, group).withColumn("groups", F.lit(1))
    if giants.count() >= MIN_SHARED_GROUPS:
        candidates = _find_large_group_candidates(items, k, tile_size)
        meetings = meetings.union(candidates.withColumn("groups", F.lit(0)))

    may_share_giant = (
        F.col("low").bitwiseAND(F.col("high")) % (1 << SIGNATURE_BITS) != 0
    )
    pairs = materialize(
        meetings.groupBy("low", "high")
        .agg(F.sum("groups").alias("small_groups"))
        .filter((F.col("small_groups") >= MIN_SHARED_GROUPS) | may_share_giant)
    )
    nearest = top_k(
        _compute_similarities(pairs, items),
        ["item"],
        [F.desc("similarity"), "other"],
        k,
    )
    return nearest.select("item", "position", "other", "shared", "similarity")


def _encode_items(members: DataFrame) -> DataFrame:
    """Each item with its number of `groups`, its `giants` and a unique `code`."""
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64(giant), {SIGNATURE_BITS})))")
    signature = F.coalesce(F.bit_or(F.when(F.col("giant").isNotNull(), bit)), F.lit(0))
    code = F.shiftleft(F.monotonically_increasing_id(), SIGNATURE_BITS) + F.col(
        "signature"
    )
    return (
        members.groupBy("item")
        .agg(
            F.count("*").alias("groups"),
            F.sort_array(F.collect_list("giant")).alias("giants"),
            signature.alias("signature"),
        )
        .filter(F.col("groups") >= MIN_SHARED_GROUPS)
        .select("item", "groups", "giants", code.alias("code"))
    )


def _generate_cooccurrence_pairs(members: DataFrame, group: list[str]) -> DataFrame:
    """`low` and `high` codes, once for each small group in which two items meet."""
    higher_codes = F.slice("codes", F.col("index") + 2, F.size("codes"))
    # Groups are small but their work is not, so they are spread by hand and not by their bytes.
    return (
        members.repartition(get_shuffle_partitions(members), *group)
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("index", "low"))
        .select("low", F.explode(higher_codes).alias("high"))
    )


def _find_large_group_candidates(items: DataFrame, k: int, tile_size: int) -> DataFrame:
    """Pairs each item with the k + 1 items that are nearest if only giants count as shared."""
    holders = items.filter(F.size("giants") >= MIN_SHARED_GROUPS)
    classes = holders.select("giants", "groups").distinct()
    classes = materialize(classes.withColumn("id", F.monotonically_increasing_id()))
    rarest = materialize(
        top_k(holders, ["giants"], ["groups", "item"], k + 1).drop("position")
    )
    best = _find_top_k_per_class(
        _build_prefix_index(classes), _build_prefix_index(rarest), k + 1, tile_size
    )
    own = skew_join(holders, classes, ["giants", "groups"]).select("id", "code")
    pairs = skew_join(own, best, ["id"]).filter(F.col("code") != F.col("other"))
    return pairs.select(
        F.least("code", "other").alias("low"), F.greatest("code", "other").alias("high")
    )


def _build_prefix_index(rows: DataFrame) -> DataFrame:
    """Each row under each `giant` that can be the first it shares, with the giants `remaining`."""
    # Two items that share two giants share one that is not the last of either.
    firsts = F.posexplode(F.slice("giants", 1, F.size("giants") - 1)).alias(
        "passed", "giant"
    )
    remaining = F.size("giants") - F.col("passed")
    return rows.select("*", firsts).withColumn("remaining", remaining).drop("passed")


def _find_top_k_per_class(
    seekers: DataFrame, sought: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """For each `id` of the listed classes, the `k` best of the listed items."""

    def best(found: DataFrame) -> DataFrame:
        return materialize(
            top_k(found.distinct(), ["id"], [F.desc("score"), "item"], k)
        )

    seekers, sought = _assign_strips(seekers, sought, tile_size)
    at_home = best(_search_strips(seekers, sought, k, tile_size))
    strips = materialize(
        sought.groupBy(*_STRIP_KEYS).agg(
            F.min("groups").alias("least_groups"),
            F.max("remaining").alias("most_remaining"),
        )
    )
    if strips.filter(F.col("strip") > 0).isEmpty():
        return at_home

    floors = at_home.filter(F.col("position") == k).select(
        "id", F.col("score").alias("floor")
    )
    floor = F.coalesce("floor", F.lit(0.0))
    hopeful = skew_join(
        seekers.withColumnRenamed("strip", "home"), floors, ["id"], "left"
    )
    hopeful = hopeful.filter(F.col("remaining") / F.col("groups") >= floor)
    shared = F.least("remaining", "most_remaining")
    reachable = shared / (F.col("groups") + F.greatest("least_groups", shared) - shared)
    # Reaching the floor is enough, since a tie can win by its name.
    away = skew_join(hopeful, strips, ["giant"]).filter(
        (F.col("strip") != F.col("home")) & (reachable >= floor)
    )
    return best(
        at_home.drop("position").union(_search_strips(away, sought, k, tile_size))
    )


def _assign_strips(
    seekers: DataFrame, sought: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Both with a `strip`: about `tile_size` of a giant's sought items, in order of `groups`.

    The order comes from a histogram, so no task sorts a giant's items.
    """
    size = ["giant", "groups"]
    both = sought.select(*size, F.lit(1).alias("one")).union(
        seekers.select(*size, F.lit(0))
    )
    alike = F.col("alike")
    by_giant = Window.partitionBy("giant")
    histogram = materialize(
        both.groupBy(*size)
        .agg(F.sum("one").alias("alike"))
        .withColumn("smaller", F.sum(alike).over(by_giant.orderBy("groups")) - alike)
        .withColumn("last", F.sum(alike).over(by_giant) - 1)
    )

    def placed(rows: DataFrame, name: str) -> DataFrame:
        among_alike = F.pmod(F.xxhash64(name), F.greatest(alike, F.lit(1)))
        strip = F.floor(F.least(F.col("smaller") + among_alike, "last") / tile_size)
        return skew_join(rows, histogram, size).select(
            *rows.columns, strip.alias("strip")
        )

    return placed(seekers, "id"), placed(sought, "code")


def _search_strips(
    visits: DataFrame, sought: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """The `k` best items of each strip for each class that visits it."""
    grid = visits.groupBy(*_STRIP_KEYS).agg(
        F.ceil(F.count("*") / tile_size).alias("rows")
    )
    grid, tile, tasks = (
        materialize(grid),
        [*_STRIP_KEYS, "row"],
        get_shuffle_partitions(visits),
    )
    own_row = F.pmod(F.xxhash64("id"), "rows")
    every_row = F.expr("explode(sequence(0, rows - 1))")
    classes, items = (
        skew_join(rows, grid, _STRIP_KEYS)
        .select(*_STRIP_KEYS, row.alias("row"), "giants", "groups", *names)
        .repartition(tasks, *tile)
        .groupBy(*tile)
        for rows, row, names in [
            (visits, own_row, ["id"]),
            (sought, every_row, ["code", "item"]),
        ]
    )
    item_type = sought.schema["item"].dataType.simpleString()
    return classes.cogroup(items).applyInArrow(
        _make_tile_search(k), f"id long, other long, item {item_type}, score double"
    )


def _make_tile_search(k: int):
    """The search within one tile. Being local, it is shipped to executors by value."""

    def incidence(rows: pa.Table, giants: np.ndarray) -> np.ndarray:
        own = pc.list_flatten(rows["giants"]).to_numpy()
        row = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["giants"]).to_numpy()
        )
        common = np.isin(own, giants)
        matrix = np.zeros((len(rows), len(giants)), np.float32)
        matrix[row[common], np.searchsorted(giants, own[common])] = 1
        return matrix

    def search(classes: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        giants = np.intersect1d(
            *(pc.list_flatten(t["giants"]).to_numpy() for t in (classes, items))
        )
        shared = np.zeros((len(classes), len(items)))
        for first in range(0, len(giants), GIANTS_PER_PRODUCT):
            some = giants[first : first + GIANTS_PER_PRODUCT]
            shared += incidence(classes, some) @ incidence(items, some).T
        either = (
            classes["groups"].to_numpy()[:, None] + items["groups"].to_numpy() - shared
        )
        scores = np.where(shared >= MIN_SHARED_GROUPS, shared / either, 0.0)
        chosen = scores > 0
        if len(items) > k:
            last = np.partition(scores, -k, axis=1)[:, [-k]]
            better, ties = scores > last, scores == last
            room = k - better.sum(axis=1, keepdims=True)
            chosen &= better | (ties & (ties.cumsum(axis=1, dtype=np.int32) <= room))
        row, column = np.nonzero(chosen)
        found = items.take(column)
        return pa.table(
            [
                classes["id"].take(row),
                found["code"],
                found["item"],
                scores[row, column],
            ],
            names=["id", "other", "item", "score"],
        )

    return search


def _compute_similarities(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """The coded pairs as `item` and `other`, in both directions, with their `similarity`."""
    named = pairs
    for side in ("low", "high"):
        details = items.select("code", "item", "groups", "giants").toDF(
            side, f"{side}_item", f"{side}_groups", f"{side}_giants"
        )
        named = skew_join(named, details, [side], keys_from=pairs)
    shared = F.col("small_groups") + F.size(
        F.array_intersect("low_giants", "high_giants")
    )
    named = named.withColumn("shared", shared).filter(
        F.col("shared") >= MIN_SHARED_GROUPS
    )
    either = F.col("low_groups") + F.col("high_groups") - F.col("shared")
    directions = [
        F.struct(F.col(item).alias("item"), F.col(other).alias("other"))
        for item, other in [("low_item", "high_item"), ("high_item", "low_item")]
    ]
    similarity = (F.col("shared") / either).alias("similarity")
    return named.select(F.inline(F.array(*directions)), "shared", similarity)
