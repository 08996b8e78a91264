"""The fixed-width station file.

Fields sit at fixed 1-based character positions: 1-11 id, 13-20 latitude,
22-30 longitude, 32-37 elevation, 39-40 state, 42-71 name, 73-75 GSN flag,
77-79 HCN/CRN flag and 81-85 WMO id. Positions past the end of a short line
read as blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.numeric import slice_text, try_decimal
from cohortclimate.functions.text import blank_to_null, strip_space

# (column, first position, last position), 1-based and inclusive.
STATION_FIELDS = (
    ("station", 1, 11),
    ("latitude", 13, 20),
    ("longitude", 22, 30),
    ("elevation", 32, 37),
    ("state", 39, 40),
    ("name", 42, 71),
    ("gsn_flag", 73, 75),
    ("hcn_crn_flag", 77, 79),
    ("wmo_id", 81, 85),
)
NUMBER_FIELDS = ("latitude", "longitude", "elevation")
STATION_COLUMNS = tuple(name for name, _, _ in STATION_FIELDS)


def _field_texts(line: Column) -> dict[str, Column]:
    return {name: strip_space(slice_text(line, a, b)) for name, a, b in STATION_FIELDS}


def _reject_reason(texts: dict[str, Column]) -> Column:
    bad_number = None
    for name in NUMBER_FIELDS:
        test = try_decimal(texts[name]).isNull()
        bad_number = test if bad_number is None else (bad_number | test)
    return (F.when(texts["station"] == "", F.lit("blank_id"))
             .when(bad_number, F.lit("bad_number")))


def _with_parts(lines: DataFrame, line_col: str) -> DataFrame:
    texts = _field_texts(F.col(line_col))
    return lines.select(
        F.col(line_col).alias("line"),
        *[t.alias(f"_{n}") for n, t in texts.items()],
    ).withColumn("reason", _reject_reason({n: F.col(f"_{n}") for n in texts}))


def parse_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed station rows from the lines that parse, one per distinct parsed row.

    Numbers are read from their decimal text, so 49.1234 stays 49.1234 and
    -999.9 is an ordinary value. Blank text fields are null except ``name``,
    which stays the empty string. Identical parsed rows count once; one id with
    differing fields keeps every variant.
    """
    parts = _with_parts(lines, line_col).where(F.col("reason").isNull())
    return parts.select(
        F.col("_station").alias("station"),
        *[try_decimal(F.col(f"_{n}")).alias(n) for n in NUMBER_FIELDS],
        blank_to_null(F.col("_state")).alias("state"),
        F.col("_name").alias("name"),
        *[blank_to_null(F.col(f"_{n}")).alias(n) for n in ("gsn_flag", "hcn_crn_flag", "wmo_id")],
    ).distinct()


def station_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line copy that cannot be parsed, unchanged, with its reason."""
    return (_with_parts(lines, line_col)
            .where(F.col("reason").isNotNull())
            .select("line", "reason"))
