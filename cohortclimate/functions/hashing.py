"""Seeded pseudo-random numbers fixed by a row's key.

A draw depends only on the seed, a purpose tag and the key columns, never on
row order or partitioning, so reruns and different cluster layouts choose the
same rows. MD5 is used because other engines compute it identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits = 52 bits, exactly representable in a double.
_HEX_DIGITS = 13
_SCALE = float(16 ** _HEX_DIGITS)


def seeded_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A number in [0, 1) drawn from the seed, the purpose and the key values."""
    text = F.concat_ws("\u001f", F.lit(str(seed)), F.lit(purpose), *keys)
    bits = F.conv(F.substring(F.md5(text), 1, _HEX_DIGITS), 16, 10).cast("double")
    return bits / F.lit(_SCALE)
