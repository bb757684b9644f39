"""Blocked Bloom filter for excluding rows with no possible join match from a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, so it can always be broadcast. The false positive rate
# is about 1 in 14 at 20 million keys and rises beyond that, which affects performance but not correctness.
FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    rows: DataFrame, key: Column | str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the first column of ``lookup_keys`` and definite non-matches."""
    word_index, bit_mask = _place(lookup_keys[lookup_keys.columns[0]])
    bloom_filter = F.broadcast(
        lookup_keys.groupBy(word_index.alias("slot")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    word_index, bit_mask = _place(key)
    might_contain = (word_index == bloom_filter["slot"]) & (
        bloom_filter["bits"].bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _place(key: Column | str) -> tuple[Column, Column]:
    """Hash ``key`` to a word index in the filter and a mask with up to three bits set."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    bit_positions = [
        (F.shiftrightunsigned(key_hash, offset) % 64).cast("int")
        for offset in (40, 46, 52)
    ]
    bit_masks = [
        F.call_function("shiftleft", one, position) for position in bit_positions
    ]
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )
