"""Physical plans keep filters and column pruning at the scan and avoid needless shuffles."""

import os

from cohortclimate.operators import readings
from cohortclimate.plans import inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_pushes_filters_and_never_shuffles_readings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(readings.extract_observations(inputs.feed(spark, root),
                                               inputs.station_rows(spark, root)))
    scan = [line for line in plan.splitlines() if "daily_readings" in line][0]
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,20150101)" in scan
    assert "IsNull(qflag" in scan
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in scan
    assert "BroadcastHashJoin" in plan
    # the only shuffle is inside the small station side, below the broadcast
    readings_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in readings_side


def test_profiles_combine_readings_before_any_join(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(inputs.station_profiles(spark, root))
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    partial = next(i for i, line in enumerate(lines) if "partial_count(1)" in line)
    assert partial > join  # the partial aggregate sits below (feeds) the join
