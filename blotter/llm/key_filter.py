"""A filter of fixed size that tells which keys can be in a table.

It spares most other keys a shuffle. As the table grows it lets more keys through, but it never
drops one that is in the table, so what follows must still look the keys up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import freed_shuffles

# 32 MB of bits, in pages of 4 KB.
SLOTS, PAGE = 268_435_399, 1 << 15


def key_filter(keys: DataFrame) -> np.ndarray:
    """The filter's bits for a table with one ``key`` column of longs; built in Spark, at most ``SLOTS`` bits reach the driver."""
    slot = F.pmod("key", F.lit(SLOTS))
    pages = keys.groupBy(F.floor(slot / PAGE).alias("page")).agg(F.bitmap_construct_agg(slot % PAGE).alias("bits"))
    bits = np.zeros((SLOTS // PAGE + 1, PAGE // 8), np.uint8)
    with freed_shuffles(keys.sparkSession):
        found = pages.toArrow()
    for page, own in zip(found["page"].to_pylist(), found["bits"].to_pylist()):
        bits[page] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def possible(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the table can hold it."""
    slots = keys % SLOTS
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
