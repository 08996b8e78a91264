"""Text cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Unicode white space at either end, including newlines and no-break spaces,
# which ``trim`` would leave in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Turn the empty string into null."""
    return F.nullif(c, F.lit(""))


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits of a text."""
    return F.regexp_replace(c, "[^0-9]", "")


@F.pandas_udf(ArrayType(StringType()))
def plain_words(texts: pd.Series) -> pd.Series:
    """Runs of letters and digits of any script, in lower case and without accents.

    Spark has no function that takes accents off letters. Null has no words.
    """
    return texts.map(_plain_words)


def _plain_words(text: str | None) -> list[str]:
    letters = (c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M")
    return "".join(c if unicodedata.category(c)[0] == "L" or c.isdecimal() else " "
                   for c in "".join(letters).lower()).split()
