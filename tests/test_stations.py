from cohortclimate.sources.stations import parse_station_lines, station_line_rejects

LINES = [
    "ZZ000000001  49.1234 -123.1000    4.0 BC HARBOUR POINT",
    "ZZ000000002 -33.8600  151.2000   39.0    Cedar Flat",
    "ZZ000000003  10.0000   20.0000 -999.9    Cedar Flat",
    "ZZ000000003  10.0000   20.0000 -999.9    Cedar Flat",
    "ZZ000000003  10.0000   20.0000   12.0    Cedar Flat",
    "ZZ000000004  12.3.4    20.0000    1.0    GARBLED LAT",
    "ZZ000000005 ******     20.0000    1.0    STARS",
    "ZZ000000006            20.0000    1.0    BLANK LAT",
    "            10.0000   20.0000    1.0    NO ID",
    "ZZ000000007  10.0000   20.0000    1.0",
    "ZZ000000008  10.0000   20.0000",
]


def _lines(spark):
    return spark.createDataFrame([(x,) for x in LINES], "line string")


def test_parse_keeps_decimal_text_and_distinct_rows(spark):
    rows = {(r.station, r.elevation): r for r in parse_station_lines(_lines(spark)).collect()}
    assert rows[("ZZ000000001", 4.0)].latitude == 49.1234
    assert rows[("ZZ000000001", 4.0)].name == "HARBOUR POINT"
    assert rows[("ZZ000000001", 4.0)].state == "BC"
    assert rows[("ZZ000000003", -999.9)].state is None
    # the exact repeat counts once, the differing elevation gives a second row
    assert sum(1 for k in rows if k[0] == "ZZ000000003") == 2
    # a line cut before the name keeps an empty name
    assert rows[("ZZ000000007", 1.0)].name == ""
    assert len(rows) == 5


def test_rejects_have_reasons(spark):
    got = {(r.line, r.reason) for r in station_line_rejects(_lines(spark)).collect()}
    assert got == {
        (LINES[5], "bad_number"), (LINES[6], "bad_number"), (LINES[7], "bad_number"),
        (LINES[8], "blank_id"), (LINES[10], "bad_number"),
    }
