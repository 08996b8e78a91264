"""Hand-worked answers for unusual but valid input."""

import datetime as dt

from cohortclimate.operators import classify, feed
from cohortclimate.plans import queries
from cohortclimate.schemas import FEED_SCHEMA
from cohortclimate.sources import files
from cohortclimate.streaming import monthly


def _readings(spark, rows):
    """(station, date, value, received_at) as TMAX readings of the feed."""
    return spark.createDataFrame(
        [(s, d, "TMAX", v, None, None, None, None, dt.datetime.fromisoformat(at + "+00:00")) for s, d, v, at in rows],
        FEED_SCHEMA)


def test_groups_without_late_readings_are_listed(spark):
    rows = _readings(spark, [("A", "20200110", 1, "2020-01-09T12:00:00"), ("B", "20200101", 1, "2020-02-05T00:00:00"),
                             ("B", "20200101", 1, "2020-01-31T00:00:00")])
    got = {r.station: (r.readings, r.late, r.max_delay_days) for r in feed.late_reading_counts(rows).collect()}
    assert got == {"A": (1, 0, -1), "B": (2, 1, 35)}


def test_late_share_counts_by_arrival_month(spark):
    rows = _readings(spark, [("A", "20200101", 1, "2020-01-31T00:00:00"), ("A", "20200101", 1, "2020-01-31T00:00:01"),
                             ("B", "20200131", None, "2020-02-01T00:00:00"), ("B", "20200230", 1, "2020-03-05T00:00:00")])
    got = [tuple(r) for r in feed.late_share_by_month(rows).orderBy("month").collect()]
    assert got == [(dt.date(2020, 1, 1), 2, 1, 0.5), (dt.date(2020, 2, 1), 1, 0, 0.0)]


def test_monthly_stream_keeps_readings_in_any_order(spark, scratch):
    batches = [[("A", "20200131", 10, "2020-02-20T00:00:00"), ("A", "20200630", 5, "2020-07-01T00:00:00")],
               # Arrived long before the newest reading above, on both sides of January's closing time.
               [("A", "20200101", 20, "2020-02-01T00:00:00"), ("A", "20200102", 30, "2020-02-29T23:59:59"),
                ("A", "20200103", 99, "2020-03-01T00:00:00")]]
    for number, rows in enumerate(batches):
        _readings(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        monthly.stream_monthly_means(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    months = {r.month.month: (r.rows, r.mean_value) for r in monthly.closed_months(spark, f"{scratch}/out").collect()}
    assert months == {1: (3, 20.0), 6: (1, 5.0)}
    assert [r.month.month for r in monthly.closed_months(spark, f"{scratch}/out", feed_ended=False).collect()] == [1]
    assert [r.late_rows for r in monthly.late_rows_dropped(spark, f"{scratch}/out").collect()] == [1]


def test_json_folder_ignores_partition_like_subfolders(spark, scratch):
    spark.range(2).coalesce(1).write.json(f"{scratch}/d")
    spark.range(5).coalesce(1).write.json(f"{scratch}/d/old=1")
    assert files.read_json_directory(spark, f"{scratch}/d").columns == ["id"]
    assert files.read_json_directory(spark, f"{scratch}/d").count() == 2


def test_naive_bayes_with_constant_features(spark):
    model = spark.createDataFrame([(c, "avg_tmax", 0.5, m, 0.0) for c, m in ((True, 20.0), (False, 10.0))],
                                  f"{classify.LABEL} boolean, feature string, prior double, mean double, variance double")
    rows = spark.createDataFrame([(19.0,), (11.0,)], "avg_tmax double")
    assert [r.nb_pred for r in classify.gaussian_nb_predict(rows, model).collect()] == [True, False]
