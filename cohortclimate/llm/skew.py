"""Joins for keys that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(many: DataFrame, few: DataFrame, on: list[str], how: str = "inner",
                salts: int = SALTS) -> DataFrame:
    """Join ``many`` with ``few``, which has each key once, and spread every key over several tasks.

    The rows of ``few`` are repeated ``salts`` times, so it should be the smaller
    table. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")
