"""A Bloom filter of 64-bit hashes that every Python task can ask."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.repeated_bytes import TABLE_LOG2, bit_table, is_set

#: Least bits for each hash in large filters; small ones take a table of a fixed size.
BITS = 8


class HashFilter:
    """Holds the column ``hash`` (long, evenly spread) of a stored table. One in 20 others seems to be held too,
    or fewer. Broadcast it."""

    def __init__(self, hashes: DataFrame) -> None:
        self.log2 = max(TABLE_LOG2, (BITS * hashes.count()).bit_length())
        # a hash sets the bits that its first and its last digits name
        both = F.array(F.shiftrightunsigned("hash", 64 - self.log2), F.col("hash").bitwiseAND(F.lit((1 << self.log2) - 1)))
        self.table = bit_table(hashes.select(F.explode(both).alias("bin")), self.log2)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of the unsigned hashes may be held; never false for one that is."""
        first, last = hashes >> np.uint64(64 - self.log2), hashes & np.uint64((1 << self.log2) - 1)
        return is_set(self.table, first.astype(np.int64)) & is_set(self.table, last.astype(np.int64))
