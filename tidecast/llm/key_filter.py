"""A fixed-size filter of long keys that every task can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


class KeyFilter:
    """Tells keys that are surely not in a table from those that may be.

    The table of bits has 16 MB at any number of keys. With more keys it lets more pass, so what
    passes has to be checked by a join or a count; nothing that is in the table is held back.
    """

    def __init__(self, keys: DataFrame):
        """``keys``: one column of well-mixed longs, whose first bits are used."""
        place = keys.select(F.shiftrightunsigned(keys.columns[0], 64 - BITS).alias("place"))
        words = place.selectExpr("shiftright(place, 6) as word", "shiftleft(1L, cast(place & 63 as int)) as bit")
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.words = np.zeros(1 << (BITS - 6), np.int64)
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = (keys.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.words[place >> 6] >> (place & 63)) & 1 == 1
