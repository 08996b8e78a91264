"""Drop rows that cannot find a partner before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2,048 bitmaps of 32,768 bits are 8 MB.
_BITMAPS, _BITS = 2_048, 32_768


def sieved(many: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Rows of ``many`` whose ``key`` is likely to occur in ``few``; none that does occur is lost.

    Every task gets bitmaps of the keys' hashes, whose size does not grow with
    ``few``. Rows that pass by chance are left to the join that follows; with
    tens of millions of different keys most rows pass. That join should be an
    inner one: Spark moves a semi join ahead of the sieve.
    """
    number = F.xxhash64(key)
    bitmap = F.pmod(number, F.lit(_BITMAPS)).cast("int")
    bit = F.pmod(F.shiftrightunsigned(number, 11), F.lit(_BITS)).cast("int")
    marked = (few.where(F.col(key).isNotNull()).groupBy(bitmap.alias("_bitmap"))
              .agg(F.bitmap_construct_agg(bit.cast("long")).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (many.withColumn("_bitmap", bitmap).join(F.broadcast(marked), "_bitmap")
            .where(F.getbit(byte, bit % 8) == 1).select(*many.columns))
