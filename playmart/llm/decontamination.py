"""Detect benchmark text in training documents using winnowing (Schleimer, Wilkerson and Aiken).

Each window of words is fingerprinted by the minimum hash of its k-grams. A window that appears in
both a document and a benchmark item has the same fingerprint on both sides, so joining on
fingerprints has no false negatives. Adjacent windows usually share a fingerprint, so only a third
of them are joined. Each hit is then expanded to the surrounding windows, which are compared word
for word. An item shorter than a window is fingerprinted as a single k-gram of its own length. Only
built-in Spark expressions are used.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    CheckpointStore,
    join_results,
    broadcast_if_small,
    materialise,
    temp_column_name,
)
from playmart.operators.joins import skew_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEY_COLUMNS = ["doc_id", "text_hash"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    gram_size: int = 6,
) -> DataFrame:
    """Flag the words in any `window_size`-word sequence shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item
    shorter than `window_size` is treated as one window, and an item with no words is ignored.
    `gram_size` only trades off the number of fingerprints against false-positive candidates.

    Adds or replaces `n_words`, `hit_words` (zero-based positions), `item_ids` and `contaminated`.
    Null text has no words. Rows of any length are evaluated independently, including duplicates and
    rows with a null id. An item with a null id flags words but is omitted from `item_ids`. Empty
    input returns no rows, and an empty benchmark flags nothing.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with_counts = documents.withColumn("n_words", n_words)
    with_matches = join_results(
        with_counts,
        _find_benchmark_matches(documents, benchmark, window_size, gram_size),
        _key(),
    )
    empty_item_ids = F.array().cast(with_matches.schema["item_ids"].dataType)
    return with_matches.withColumns(
        {
            "contaminated": F.col("hit_words").isNotNull(),
            "hit_words": F.coalesce("hit_words", F.array().cast("array<int>")),
            "item_ids": F.coalesce("item_ids", empty_item_ids),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    gram_size: int = 6,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all input columns."""
    flag_col = temp_column_name()
    hits = _find_benchmark_matches(documents, benchmark, window_size, gram_size).select(
        *KEY_COLUMNS, F.lit(True).alias(flag_col)
    )
    return (
        join_results(documents, broadcast_if_small(hits), _key())
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _key() -> dict[str, Column]:
    return dict(zip(KEY_COLUMNS, [F.col("doc_id"), F.xxhash64("text")]))


def _tokenise() -> Column:
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD_PATTERN), 0)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Return `hit_words` and `item_ids` for each document with at least one match."""
    texts = documents.select(
        *(key.alias(name) for name, key in _key().items()), _tokenise().alias("words")
    )
    with CheckpointStore(documents.sparkSession) as steps:
        items = benchmark.select("item_id", _tokenise().alias("words"))
        items = steps.store(
            items.withColumn("length", F.least(F.size("words"), F.lit(window_size)))
        )
        items = items.filter(F.col("length") > 0)
        is_short = F.col("length") < window_size
        candidates = _candidate_windows(
            texts, items.filter(~is_short), window_size, gram_size, steps
        )
        if not items.filter(is_short).isEmpty():
            candidates = candidates.union(
                _short_candidate_windows(texts, items.filter(is_short), steps)
            )
        candidates = steps.store(candidates)

        starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
        phrases = items.withColumn("start", F.explode(starts)).select(
            "item_id",
            F.array_join(F.slice("words", "start", "length"), " ").alias("phrase"),
        )
        phrases = steps.store(phrases.distinct())
        positions = F.sequence("start", F.col("start") + F.col("length") - 1)
        return materialise(
            skew_join(candidates, phrases, ["phrase"])
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.collect_set(positions).alias("runs"),
                F.collect_set("item_id").alias("items"),
            )
            .select(
                *KEY_COLUMNS,
                F.sort_array(F.array_distinct(F.flatten("runs"))).alias("hit_words"),
                F.sort_array("items").alias("item_ids"),
            )
        )


def winnow(texts: DataFrame, window_size: int, gram_size: int) -> DataFrame:
    """Explode `texts` into one row per `fingerprint` that winnowing selects from `words`.

    `first` is the index of the first window to select that fingerprint. A selection spans at most
    `window_size - gram_size + 1` windows.
    """
    grams_per_window = window_size - gram_size + 1

    def inclusive_range(last: Column) -> Column:
        return F.when(last >= 0, F.sequence(F.lit(0), last))

    gram_hashes = F.transform(
        inclusive_range(F.size("words") - gram_size),
        lambda start: F.xxhash64(F.slice("words", start + 1, gram_size)),
    )
    windows = texts.withColumn("grams", gram_hashes).withColumn(
        "first", F.explode(inclusive_range(F.size("grams") - grams_per_window))
    )
    outgoing, *overlap, incoming = (
        F.get("grams", F.col("first") + i) for i in range(-1, grams_per_window)
    )
    fingerprint = F.least(*overlap, incoming) if overlap else incoming
    if overlap:
        overlap_min = F.least(*overlap) if len(overlap) > 1 else overlap[0]
        windows = windows.filter(
            (F.col("first") == 0) | (outgoing <= overlap_min) | (incoming < overlap_min)
        )
    return windows.withColumn("fingerprint", fingerprint).drop("grams")


def _candidate_windows(
    texts: DataFrame,
    items: DataFrame,
    window_size: int,
    gram_size: int,
    steps: CheckpointStore,
) -> DataFrame:
    """Return `start`, `length` and `phrase` for each window matching a benchmark fingerprint."""
    gram_size = min(gram_size, window_size)
    grams_per_window = window_size - gram_size + 1
    item_fingerprints = steps.store(
        winnow(items, window_size, gram_size).select("fingerprint").distinct()
    )
    context = F.slice("words", F.col("first") + 1, grams_per_window - 1 + window_size)
    doc_fingerprints = winnow(texts, window_size, gram_size).select(
        *KEY_COLUMNS, "first", "fingerprint", context.alias("context")
    )
    hits = doc_fingerprints.join(
        broadcast_if_small(item_fingerprints), "fingerprint", "left_semi"
    )
    return (
        hits.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.lit(grams_per_window - 1)))
        )
        .filter(F.col("shift") + window_size <= F.size("context"))
        .select(
            *KEY_COLUMNS,
            (F.col("first") + F.col("shift")).alias("start"),
            F.lit(window_size).alias("length"),
            F.array_join(
                F.slice("context", F.col("shift") + 1, window_size), " "
            ).alias("phrase"),
        )
    )


def _short_candidate_windows(
    texts: DataFrame, items: DataFrame, steps: CheckpointStore
) -> DataFrame:
    """Like `_candidate_windows`, but handle all items shorter than a window in a single pass.

    Each text position is fingerprinted only at the lengths of the items that start with its word.
    """
    length = F.size("words").alias("length")
    first_words = steps.store(
        items.select(F.col("words")[0].alias("word"), length).distinct()
    )
    item_fingerprints = steps.store(
        items.select(F.xxhash64("words").alias("fingerprint")).distinct()
    )
    word_positions = texts.select("*", F.posexplode("words").alias("start", "word"))
    lookahead = F.slice(
        "words", F.col("start") + 1, first_words.agg(F.max("length")).first()[0]
    )
    return (
        word_positions.select(*KEY_COLUMNS, "start", "word", lookahead.alias("ahead"))
        .join(broadcast_if_small(first_words), "word")
        .filter(F.size("ahead") >= F.col("length"))
        .withColumn("run", F.slice("ahead", 1, F.col("length")))
        .withColumn("fingerprint", F.xxhash64("run"))
        .join(broadcast_if_small(item_fingerprints), "fingerprint", "left_semi")
        .select(
            *KEY_COLUMNS, "start", "length", F.array_join("run", " ").alias("phrase")
        )
    )
