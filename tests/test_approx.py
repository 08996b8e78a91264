"""Approximate queries stay within their stated error of exact brute-force answers."""

import os

import numpy as np

from cohortclimate.plans import queries
from tests.helpers import duck


def test_stations_per_day_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(str(r.date), r.observation): (r.rows, r.stations)
           for r in queries.approx_stations_per_day(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT CAST(CAST(try_strptime(date, '%Y%m%d') AS DATE) AS VARCHAR), observation,
               count(*), count(DISTINCT station)
        FROM daily_readings
        WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
          AND qflag IS NULL
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, obs, rows, stations in exact:
        g_rows, g_stations = got[(day, obs)]
        assert g_rows == rows
        assert abs(g_stations - stations) <= max(1, 0.05 * stations)


def test_station_quantiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r.station, r.observation): r for r in
           queries.approx_station_quantiles(spark, root).collect()}
    values = duck(root).execute("""
        SELECT station, observation, value FROM daily_readings
        WHERE date >= '20150101' AND date <= '20181231' AND regexp_full_match(date, '[0-9]{8}')
          AND try_strptime(date, '%Y%m%d') IS NOT NULL AND qflag IS NULL
          AND observation IN ('TMAX', 'TMIN', 'PRCP') AND value IS NOT NULL""").fetchall()
    groups = {}
    for s, o, v in values:
        groups.setdefault((s, o), []).append(v)
    checked = 0
    for key, r in got.items():
        xs = np.sort(np.array(groups[key]))
        n = len(xs)
        assert r.n % n == 0  # one copy per station row of the id
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(xs, q, "left"), np.searchsorted(xs, q, "right")
            assert q in xs
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
        checked += 1
    assert checked > 0
