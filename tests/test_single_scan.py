"""Statistics read the feed once, however often they go over the profiles."""

import os

import pytest

from cohortclimate.plans import inputs, jobs, queries


@pytest.mark.parametrize("query", [
    queries.histogram_cohort, queries.histogram_shared, queries.kernel_density, queries.box_summary,
    queries.box_outliers, queries.levene_test, queries.infer_cohorts, jobs.box_random])
def test_feed_is_read_once(spark, data_dir, monkeypatch, query):
    root = os.path.join(data_dir, "sf0.001")
    feed = inputs.feed(spark, root)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(inputs, "feed", lambda *_: feed.mapInArrow(counted, feed.schema))
    query(spark, root).collect()
    assert read.value == feed.count()
