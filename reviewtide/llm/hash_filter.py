"""A size-capped broadcast bitmap that filters out most non-matching hashes before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 4096
# 32 MB. Once this cap is reached, false positives increase, which costs time but loses no matches.
MAX_BITS = 2**28


class HashFilter:
    """A single-hash Bloom filter over a column of 64-bit hashes, with no false negatives."""

    def __init__(self, df: DataFrame, hash_col: str):
        n_bits = min(MAX_BITS, BITS_PER_HASH << df.count().bit_length())
        bit_positions = df.select(F.pmod(hash_col, F.lit(n_bits)).alias("bit"))
        bitmap_words = bit_positions.groupBy(F.expr("bit div 64").alias("at")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("word")
        )
        nonzero_words = bitmap_words.toArrow()
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[nonzero_words["at"].to_numpy()] = nonzero_words["word"].to_numpy()
        self._bitmap = df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that may be in the filter."""
        bitmap = self._bitmap.value
        bit_positions = hashes.view(np.int64) & (8 * len(bitmap) - 1)
        return np.flatnonzero(
            bitmap[bit_positions >> 3] >> (bit_positions & 7).astype(np.uint8) & 1
        )
