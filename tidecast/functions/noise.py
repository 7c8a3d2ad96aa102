"""Reproducible Gaussian noise.

``randn`` depends on how rows fall into partitions, so a rerun after a lost
executor or a different partition count would add different noise. Here each
value is a pure function of a seed, the row's key and the column name: two
64-bit hashes give two uniforms, and the Box-Muller transform turns them into a
standard normal draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1
_TWO53 = float(1 << 53)


def _uniform(seed: int, salt: str, key: list[Column], name: str) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.lit(name), *key)
    return ((h.bitwiseAND(F.lit(_MASK53))).cast("double") + F.lit(0.5)) / F.lit(_TWO53)


def gaussian(seed: int, key: list[Column], name: str, sigma: float = 1.0) -> Column:
    """Normal(0, sigma) draw determined by ``seed``, the row ``key`` and ``name``."""
    u1 = _uniform(seed, "u1", key, name)
    u2 = _uniform(seed, "u2", key, name)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return z * F.lit(float(sigma))
