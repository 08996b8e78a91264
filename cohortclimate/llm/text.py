"""Column expressions that split texts into words and lines.

Two notions of a word are used. *Normalised* words are runs of ASCII digits,
letters and non-ASCII characters after lower-casing A-Z only, for comparing
texts. *Spaced* words are whatever stands between ASCII white space, for
measuring texts. A null text has no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII that is neither a digit nor a lower-case letter.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACES = r"[ \t-\r]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    # lower() also changes non-ASCII letters, but is far cheaper where there are none.
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def normalised_words(text: Column) -> Column:
    """Array of normalised words in order; empty for a null text."""
    return _without_blanks(F.split(ascii_lower(text), _SEPARATORS))


def spaced_words(text: Column) -> Column:
    """Array of the words between ASCII white space; empty for a null text."""
    return _without_blanks(F.split(text, _SPACES))


def _without_blanks(parts: Column) -> Column:
    # Separators at either end of a text leave an empty part there.
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))
