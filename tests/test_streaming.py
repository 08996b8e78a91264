"""Streams stopped and restarted end where one uninterrupted run or the batch job ends."""

import os

from pyspark.sql import functions as F

from cohortclimate.functions.dates import is_compact_date
from cohortclimate.operators.upsert import latest_per_key
from cohortclimate.plans import inputs
from cohortclimate.streaming import cohort_summary, monthly, observations
from cohortclimate.operators.readings import kept_condition


def _feed_in_parts(spark, data_dir, scratch, parts=4):
    feed = inputs.feed(spark, os.path.join(data_dir, "sf0.001"))
    ordered = feed.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{scratch}/feed/part{i}"
        (ordered.where(F.col("_part") == i).drop("_part").coalesce(1)
         .sortWithinPartitions("received_at").write.parquet(path))
        paths.append(path)
    return feed, paths


def _stage(paths, upto, scratch):
    """Expose the first ``upto`` parts in the source folder, as arrivals over time."""
    src = f"{scratch}/source"
    os.makedirs(src, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{src}/{i}-{f}"):
                os.link(f"{p}/{f}", f"{src}/{i}-{f}")
    return src


def test_upsert_stream_survives_restart(spark, data_dir, scratch):
    feed, paths = _feed_in_parts(spark, data_dir, scratch)
    run = f"{scratch}/run"
    for upto in (1, 3, 4):
        src = _stage(paths, upto, scratch)
        q = observations.stream_deliveries(spark, src, f"{run}/table", f"{run}/ck", max_files_per_trigger=1)
        q.awaitTermination()
    table = observations.latest_observations(spark, f"{run}/table")
    want = latest_per_key(feed)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0
    bad, undated = observations.quarantined_deliveries(spark, f"{run}/table"), feed.where(~is_compact_date(F.col("date")))
    assert undated.count() > 0
    assert bad.exceptAll(undated).count() == 0 and undated.exceptAll(bad).count() == 0


def test_additions_in_any_order_and_repeated_give_the_same_table(spark, data_dir, scratch):
    feed, paths = _feed_in_parts(spark, data_dir, scratch, parts=3)
    for part in (2, 0, 1, 0):
        observations.add_deliveries(spark.read.parquet(paths[part]), f"{scratch}/table")
    table, want = observations.latest_observations(spark, f"{scratch}/table"), latest_per_key(feed)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_monthly_stream_matches_batch(spark, data_dir, scratch):
    feed, paths = _feed_in_parts(spark, data_dir, scratch)
    run = f"{scratch}/monthly"
    for upto in (2, 4):
        src = _stage(paths, upto, scratch)
        monthly.stream_monthly_means(spark, src, f"{run}/out", f"{run}/ck",
                                     max_files_per_trigger=1).awaitTermination()
    got = monthly.closed_months(spark, f"{run}/out")
    rows = monthly.monthly_rows(feed).where(F.col("received_at") < F.col("close_at"))
    want = rows.groupBy("station", "observation", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_cohort_summary_stream_matches_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    feed, paths = _feed_in_parts(spark, data_dir, scratch)
    run = f"{scratch}/summary"
    stations, members = inputs.station_rows(spark, root), inputs.members(spark, root)
    for upto in (1, 4):
        src = _stage(paths, upto, scratch)
        cohort_summary.stream_cohort_summary(spark, src, stations, members, f"{run}/out",
                                             f"{run}/ck", max_files_per_trigger=2).awaitTermination()
    got = {(r.cohort, r.measure): r for r in cohort_summary.current_summary(spark, f"{run}/out").collect()}
    totals = (feed.where(kept_condition()).groupBy("station", "observation")
              .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("n_values"),
                   F.sum("value").alias("total")))
    want = {(r.cohort, r.measure): r for r in cohort_summary.summarise(totals, stations, members).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k].n == want[k].n
        assert (got[k].mean is None and want[k].mean is None) or abs(got[k].mean - want[k].mean) < 1e-9
