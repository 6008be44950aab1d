"""A Bloom filter built from one table's keys and applied as a predicate when scanning another."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 6
KEYS_PER_WORD = 2
MIN_WORDS = 1 << 10
MAX_WORDS = 1 << 21


def may_be_among(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a Bloom filter predicate that tests whether the `keys` columns may match a row of `df`.

    Each key sets a few bits of one 64-bit word, so a probe costs one hash and one lookup. There are
    no false negatives, and the false positive rate is about 1 in 2,500. The filter is capped at
    16 MiB, so the rate rises beyond four million distinct keys. `df` is scanned twice, and the key
    types must match on both sides.
    """
    distinct_count = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    words = np.zeros(
        min(max(distinct_count // KEYS_PER_WORD, MIN_WORDS), MAX_WORDS), np.int64
    )

    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bits = [
        F.call_function(
            "shiftleft", one, (F.shiftright(key_hash, 6 * n).bitwiseAND(63)).cast("int")
        )
        for n in range(BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = (F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % len(words)).cast(
        "int"
    )

    nonzero_words = (
        df.groupBy(word_index.alias("place"))
        .agg(F.bit_or(mask).alias("word"))
        .toArrow()
    )
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    # A scalar subquery ships the bitset to each executor once and keeps it out of the plan string.
    bitset = df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask
