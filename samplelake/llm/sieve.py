"""Bloom filter with one bit per key, applied before an exact join to avoid shuffling rows that cannot match."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Each slot has 64 bits, which gives a false positive rate of about 1 in 32.
KEYS_PER_SLOT = 2

# The slots are broadcast, so cap the bitmap at 4 MB. Beyond the cap, more keys raise the false positive rate.
MAX_SLOTS = 1 << 19


class HashPrefilter:
    """Bloom filter over ``hashes``, a single-column DataFrame of 64-bit hashes that is evaluated more than once."""

    def __init__(self, hashes: DataFrame):
        hashes = hashes.toDF("hash")
        num_keys = hashes.agg(approx_count_distinct("hash")).first()[0]
        self.size = min(num_keys // KEYS_PER_SLOT + 1, MAX_SLOTS)
        slot, bit_mask = self._place(col("hash"))
        self.slots = hashes.groupBy(slot.alias("_sieve_slot")).agg(
            bit_or(bit_mask).alias("_sieve_bits")
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling either."""
        slot, bit_mask = self._place(hash_col)
        slots = broadcast(self.slots)
        might_contain = (slots["_sieve_slot"] == slot) & (
            slots["_sieve_bits"].bitwiseAND(bit_mask) != 0
        )
        return df.join(slots, might_contain, "left_semi"), df.join(
            slots, might_contain, "left_anti"
        )

    def for_arrays(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function for use in tasks that maps an array of signed hashes to a mask of possible matches."""
        slots = self.slots.toArrow()
        bitmap = np.zeros(self.size, np.int64)
        bitmap[slots["_sieve_slot"].to_numpy()] = slots["_sieve_bits"].to_numpy()
        return lambda hashes: (
            bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1
        ).astype(bool)

    def _place(self, hash_col: Column) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(hash_col, 6), lit(self.size)), bit_mask
