"""Bloom filtering and hot key detection, used to exclude irrelevant rows from a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from boostframe.functions.columns import named
from boostframe.plans.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from boostframe.plans.lineage import stage

# Maximum rows in a Bloom filter, one 64-bit word each. Sized to fit in a broadcast regardless of the key count.
BITMAP_WORDS = BROADCAST_BYTES // ROW_OVERHEAD_BYTES
# Above this fraction of set bits, the filter excludes too few rows to justify scanning the input twice.
MAX_FILL_RATIO = 0.5


def split_by_bloom_filter(
    df: DataFrame, key: str, keys_df: DataFrame, num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Each key in `keys_df` sets one bit in a fixed-size bitmap, so the first DataFrame contains all matching rows plus
    some false positives. Rows with equal keys, including null keys, stay together. If there are too many keys for
    the bitmap, all rows go to the first DataFrame.
    """
    key_hash = xxhash64(named(key))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    cast_keys_df = keys_df.select(
        named(key).try_cast(df.schema[key].dataType).alias(key)
    )
    bitmap_df = stage(
        cast_keys_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(bit_mask).alias("_sieve_bits")
        ),
        "sieve",
    )
    bits_set = bitmap_df.agg(F.sum(bit_count("_sieve_bits"))).first()[0]
    if not bits_set:
        return df.limit(0), df
    if bits_set > MAX_FILL_RATIO * 64 * num_words:
        return df, df.limit(0)
    might_contain = (word_index == col("_sieve_word")) & (
        bit_mask.bitwiseAND(col("_sieve_bits")) != 0
    )
    return df.join(broadcast(bitmap_df), might_contain, "left_semi"), df.join(
        broadcast(bitmap_df), might_contain, "left_anti"
    )


def find_hot_keys(df: DataFrame, key: str, threshold: int = 1) -> DataFrame:
    """Return `key` values, including null, with more than `threshold` rows. Only that column is read and shuffled."""
    counts_df = df.groupBy(named(key).alias("value")).count()
    return counts_df.filter(col("count") > threshold).select(col("value").alias(key))
