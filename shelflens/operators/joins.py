"""Join helpers for data with skewed keys."""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from shelflens.functions.columns import evaluate_once

# Maximum Bloom filter size in 64-bit words. Gives a false positive rate of about 2% at 15 million keys.
BLOOM_WORDS = 1 << 21


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` that has one row per key.

    The lookup grows with the data, so there is no broadcast hint: Spark broadcasts it only while it
    is under the session's broadcast threshold. Above that, AQE splits skewed partitions, but only if
    both sides read directly from a shuffle. A lookup already aggregated by the join key would not,
    so its key is projected as a new column to discard the existing output partitioning.

    An inner join is run as a left join and a filter. Otherwise Spark could broadcast ``df``, whose
    size is underestimated when compressed, and a single task would process all rows of a hot key.
    """
    first_key = key if isinstance(key, str) else key[0]
    rekeyed = lookup.withColumn(first_key, evaluate_once(col(first_key)))
    if how == "left":
        return df.join(rekeyed, key, "left")
    joined = df.filter(col(first_key).isNotNull()).join(
        rekeyed.withColumn("_found", lit(True)), key, "left"
    )
    return (
        joined.withColumn("_found", evaluate_once(col("_found")))
        .filter("_found")
        .drop("_found")
    )


def bloom_prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose key is in ``lookup``, plus a few false positives.

    The lookup keys are hashed into a Bloom filter whose size is bounded regardless of key count. Each key sets four
    bits in a single word, so a probe is a broadcast lookup of that word.
    """
    key_hash = xxhash64(key)
    word_index = shiftright(key_hash, 32).bitwiseAND(BLOOM_WORDS - 1)
    bits = [
        call_function("shiftleft", lit(1).cast("long"), _extract_bit_index(key_hash, i))
        for i in range(4)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _extract_bit_index(key_hash: Column, chunk_index: int) -> Column:
    return shiftright(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
