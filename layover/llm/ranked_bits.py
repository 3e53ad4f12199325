"""Map a set of 64-bit hashes to dense indices, using a fixed amount of memory regardless of the set's size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of leading hash bits used to index the bitmap. The bitmap takes 8 MB and its rank table 4 MB.
_BITS = 26


class RankedBits:
    """A bitmap of hashes that indexes each member by its rank: the number of set bits before its own.

    There are no false negatives. The false positive rate is the fraction of bits set: 1 in 67 for a million members.
    """

    def __init__(self, word_indices: np.ndarray, words: np.ndarray):
        self.words = np.zeros(1 << (_BITS - 6), np.uint64)
        self.words[word_indices] = words.view(np.uint64)
        popcounts = np.bitwise_count(self.words)
        self.before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.size = int(popcounts.sum())

    def __reduce__(self) -> tuple:
        """Serialise only the non-zero words when sending the bitmap to executors."""
        word_indices = np.flatnonzero(self.words)
        return type(self), (word_indices, self.words[word_indices])

    @classmethod
    def of(cls, hashes: DataFrame) -> "RankedBits":
        """Build a bitmap from the ``key`` column. Spark aggregates the bits, so at most one row per word is collected."""
        bits = hashes.select(F.shiftrightunsigned("key", 64 - _BITS).alias("bit"))
        word = F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word")
        table = bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(word).toArrow()
        return cls(table["place"].to_numpy(), table["word"].to_numpy())

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the zero-based rank of each unsigned hash, or -1 if it is not in the bitmap."""
        bit_indices = hashes >> (64 - _BITS)
        word_indices = (bit_indices >> 6).view(np.int64)
        prefix_bits = self.words[word_indices] << (63 - (bit_indices & 63))
        return np.where(
            prefix_bits >> 63,
            self.before[word_indices] + np.bitwise_count(prefix_bits) - 1,
            -1,
        )
