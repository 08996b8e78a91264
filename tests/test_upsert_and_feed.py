import datetime as dt

from cohortclimate.operators.feed import conflicting_revisions
from cohortclimate.operators.upsert import latest_per_key, merge_batch

ROWS = [
    # station, date, observation, value, mflag, qflag, sflag, obstime, received_at
    ("S1", "20160101", "TMAX", 10, None, None, "a", None, dt.datetime(2016, 1, 2)),
    ("S1", "20160101", "TMAX", 12, None, None, "a", None, dt.datetime(2016, 3, 1)),
    ("S1", "20160101", "TMAX", 11, None, "X", "a", None, dt.datetime(2016, 3, 1)),
    ("S1", "20160101", "TMAX", None, None, None, "a", None, dt.datetime(2016, 3, 1)),
    ("S1", "20160102", "TMIN", 5, None, None, "a", None, dt.datetime(2016, 1, 3)),
    ("S1", "20160102", "TMIN", 5, None, None, "a", None, dt.datetime(2016, 1, 3)),
    ("S2", "20170231", "TMIN", 5, None, None, "a", None, dt.datetime(2017, 3, 3)),
    ("S2", None, "TMIN", 5, None, None, "a", None, dt.datetime(2017, 3, 3)),
    ("S2", "20160105", "PRCP", 0, "T", "X", "b", "0700", dt.datetime(2016, 1, 6)),
]
SCHEMA = ("station string, date string, observation string, value int, mflag string, "
          "qflag string, sflag string, obstime string, received_at timestamp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_delivery_wins_with_tie_breaks(spark):
    table = {(r.station, str(r.date), r.observation): r
             for r in latest_per_key(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert len(table) == 3
    assert table[("S1", "2016-01-01", "TMAX")].value == 12
    assert table[("S2", "2016-01-05", "PRCP")].qflag == "X"


def test_batches_in_any_order_and_repeated_give_same_table(spark):
    full = _rows(latest_per_key(spark.createDataFrame(ROWS, SCHEMA)))
    for order in ([ROWS[:3], ROWS[3:]], [ROWS[5:], ROWS[:5]], [ROWS[::2], ROWS[1::2], ROWS[::2]]):
        table = None
        for batch in order:
            table = merge_batch(table, spark.createDataFrame(batch, SCHEMA))
        assert _rows(table) == full


def test_readings_are_sorted_only_in_their_share(spark, capsys):
    """Input splits are dealt out as they are, so a large one never spills to be sorted first."""
    latest_per_key(spark.createDataFrame(ROWS, SCHEMA)).explain()
    after, before = capsys.readouterr().out.split("Exchange", 1)
    assert "Sort" in after and "Sort" not in before


def test_only_disputed_readings_are_grouped_in_full(spark):
    late = dt.datetime(2016, 5, 1)
    rows = [*ROWS,
            # The largest value beside a null, nulls alone, and a missing element; made up for the test.
            ("S3", "20160105", "PRCP", 2**31 - 1, None, None, "a", None, late),
            ("S3", "20160105", "PRCP", None, None, None, "a", None, dt.datetime(2016, 1, 6)),
            ("S4", "20160105", "PRCP", None, None, None, "a", None, late),
            ("S4", "20160105", "PRCP", None, None, None, "a", None, late),
            ("S5", "2016x", None, -1, None, None, "a", None, late),
            ("S5", "2016x", None, -2, None, None, "a", None, late)]
    found = conflicting_revisions(spark.createDataFrame(rows, SCHEMA))
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "S1": ("20160101", "TMAX", 4, 4, dt.datetime(2016, 1, 2), dt.datetime(2016, 3, 1), 10, 12),
        "S3": ("20160105", "PRCP", 2, 2, dt.datetime(2016, 1, 6), late, 2**31 - 1, 2**31 - 1),
        "S5": ("2016x", None, 2, 2, late, late, -2, -1)}
