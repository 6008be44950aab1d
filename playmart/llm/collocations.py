"""Collocation extraction and scoring, based on the n-gram counts from `phrase_counts`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.frames import materialise
from playmart.llm.phrase_counts import count_phrases
from playmart.operators.joins import get_shuffle_partitions, skew_join

MAX_SCORE = 1_000_000
FAN_IN = 8


def find_collocations(
    documents: DataFrame,
    max_words: int = 4,
    least_count: int = 30,
    nested_percent: int = 80,
) -> DataFrame:
    """Find phrases of 2 to `max_words` words that occur at least `least_count` times per language.

    A phrase's `score` is the minimum Dice coefficient over its two-way splits, in millionths and
    rounded down: 2 * `count` / (`left_count` + `right_count`). Ties go to the split with the
    shortest left part. `n_words` is the total word count of the `lang`. A phrase is dropped if a
    longer phrase containing it has at least `nested_percent` percent of its count.

    See `count_phrases` for tokenisation and the handling of nulls, duplicate rows, long texts,
    extra columns and empty tables.
    """
    return score_phrases(
        count_phrases(documents, max_words, least_count), nested_percent
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Compute `find_collocations` from stored counts. The arithmetic is exact for 64-bit counts."""
    length = F.size("words")
    candidates = counts.filter(length >= 2).withColumn(
        "phrase", _subphrase(F.lit(1), length)
    )

    split_index = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), length - 1))
    ).select(
        "lang",
        "phrase",
        "count",
        "cut",
        _subphrase(F.lit(1), split_index).alias("left"),
        _subphrase(split_index + 1, length).alias("right"),
    )
    split_counts = splits
    for side in ("left", "right"):
        side_counts = counts.select(
            "lang",
            _subphrase(F.lit(1), length).alias(side),
            F.col("count").alias(f"{side}_count"),
        )
        split_counts = skew_join(
            split_counts, side_counts, ["lang", side], keys_from=splits
        )
    denominator = _to_decimal("left_count") + _to_decimal("right_count")
    score = F.call_function(
        "div", 2 * MAX_SCORE * _to_decimal("count"), denominator
    ).alias("score")
    min_scores = split_counts.groupBy("lang", "phrase", "count").agg(
        F.min(F.struct(score, "cut", "left_count", "right_count")).alias("weakest")
    )

    is_nested = 100 * _to_decimal("outer_count") >= nested_percent * _to_decimal(
        "count"
    )
    collocations = materialise(
        min_scores.join(_max_superphrase_counts(candidates), ["lang", "phrase"], "left")
        .filter(~F.coalesce(is_nested, F.lit(False)))
        .select("lang", "phrase", "count", "weakest.*")
    )
    word_totals = counts.filter(length == 0).select(
        "lang", F.col("count").alias("n_words")
    )
    return skew_join(collocations, materialise(word_totals), ["lang"])


def strongest(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language by score, count and text, with their `rank`.

    Ranks in stages over hash buckets, so that no single task sorts all phrases of a large language.
    """

    def select_top_n(df: DataFrame, *partition_cols: Column) -> DataFrame:
        sort_keys = [F.desc("score"), F.desc("count"), "phrase"]
        rank = F.row_number().over(
            Window.partitionBy("lang", *partition_cols).orderBy(*sort_keys)
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    num_buckets = get_shuffle_partitions(collocations)
    while num_buckets > 1:
        collocations = select_top_n(
            collocations, F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        num_buckets = -(-num_buckets // FAN_IN)
    return select_top_n(collocations).withColumn("rank", F.col("rank").cast("long"))


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each subphrase, return the highest count among the longer candidates that contain it."""
    length, size = F.size("words"), F.col("size")
    return (
        candidates.filter(length > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), length - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), length - size + 1)))
        .groupBy("lang", _subphrase(F.col("start"), size).alias("phrase"))
        .agg(F.max("count").alias("outer_count"))
    )


def _subphrase(start: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def _to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")
