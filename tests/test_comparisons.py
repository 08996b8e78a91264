from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortclimate.functions.tails import t_bound
from cohortclimate.operators import cities, inference, profiles

STATIONS = "station string, name string"
OBSERVATIONS = "name string, station string, observation string, value int, date date"


def test_t_bound_matches_published_quantiles(spark):
    rows = spark.createDataFrame([(1.0,), (4.0,), (1000.0,), (0.0,), (None,)], "df double")
    found = [r[0] for r in rows.select(t_bound(0.95, F.col("df"))).collect()]
    assert found[:3] == pytest.approx([12.7062047, 2.7764451, 1.9623391], rel=1e-7)
    assert found[3:] == [None, None]


def test_difference_interval_known_answer(spark):
    values = spark.createDataFrame(
        [("a", "popular", v) for v in (1.0, 2.0, 3.0, None)] + [("a", "unpopular", v) for v in (2.0, 4.0, 6.0)]
        + [("constant", c, 5.0) for c in ("popular", "popular", "unpopular")] + [("one side", "popular", 1.0)],
        "measure string, cohort string, value double")
    for side, sign in ((F.col("cohort") == "popular", 1), (F.col("cohort") == "unpopular", -1)):
        found = {r.measure: r for r in inference.difference_intervals(values, ["measure"], side).collect()}
        a = found["a"]
        assert (a.n, a.df1, a.difference) == (6, 4, -2 * sign)
        assert a.std_error == pytest.approx(1.2909944)
        assert sorted((sign * a.lower, sign * a.upper)) == pytest.approx([-5.5843754, 1.5843754])
        assert (found["constant"].difference, found["constant"].std_error, found["constant"].lower) == (0, None, None)
        assert found["one side"].difference is None


def test_span_profiles_count_only_their_own_days(spark):
    rows = [("A", "S1", element, value, date(2015, 1, day)) for element, value, day in (
        ("TMAX", 100, 1), ("TMAX", 300, 5), ("TMIN", None, 1), ("TMIN", 50, 5), ("PRCP", 7, 1), ("PRCP", 7, 1))]
    spans = [(date(2015, 1, 1), date(2015, 1, 1)), (date(2015, 1, 1), date(2015, 1, 9)),
             (date(2015, 1, 5), date(2015, 1, 9)), (date(2020, 1, 1), date(2020, 1, 9))]
    found = profiles.span_profiles(spark.createDataFrame(rows, OBSERVATIONS), spans).collect()
    assert {(r.span_end.day, r.avg_tmax, r.avg_tmin, r.avg_prcp) for r in found} == {
        (1, 10.0, None, 7.0), (9, 20.0, 5.0, 7.0)}


def test_monthly_cycle_weighs_months_of_all_years_together(spark):
    kept = spark.createDataFrame(
        [("S1", "TMAX", 100, date(2015, 1, 1)), ("S1", "TMAX", 200, date(2016, 1, 9)),
         ("S1", "TMIN", None, date(2015, 1, 1)), ("S1", "PRCP", 4, date(2015, 2, 1)),
         ("S2", "TMAX", 100, date(2015, 1, 1))], "station string, observation string, value int, date date")
    stations = spark.createDataFrame([("S1", "A"), ("S1", "A"), ("S1", "B"), ("S2", "C")], STATIONS)
    members = spark.createDataFrame([("S1", "popular"), ("S2", "popular")], "station string, cohort string")
    found = profiles.monthly_cycle(kept, stations, members).collect()
    assert sorted((r.name, r.month, r.measure, r.value) for r in found) == [
        ("A", 1, "avg_tmax", 15.0), ("A", 2, "avg_prcp", 4.0),
        ("B", 1, "avg_tmax", 15.0), ("B", 2, "avg_prcp", 4.0)]


def test_city_climate_matches_names_and_keeps_cities_without_stations(spark):
    ranked = spark.createDataFrame([(1, "Rome ", "X", 30), (2, "OSLO", "Y", 20), (3, "Zürich", "Z", 10), (4, None, "Z", 5)],
                                   "rank long, city string, country string, arrivals long")
    listed = spark.createDataFrame(
        [("S1", " rome"), ("S1", "Rome"), ("S1", "Oslo"), ("S2", "Rome"), ("S3", "Zurich"), ("S4", None),
         ("S5", "Rome")], "station string, city string")
    members = spark.createDataFrame([("S1", "popular"), ("S2", "popular"), ("S3", "popular"), ("S4", "popular"),
                                     ("S5", "unpopular")], "station string, cohort string")
    found_profiles = spark.createDataFrame(
        [("A", "S1", 10.0, None, 3.0), ("B", "S1", 20.0, None, 3.0)],
        "name string, station string, avg_tmax double, avg_tmin double, avg_prcp double")
    found = cities.city_climate(ranked, listed, members, found_profiles).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("Rome ", "X", 30, 2, 2, 15.0, None, 3.0), ("OSLO", "Y", 20, 1, 2, 15.0, None, 3.0),
        ("Zürich", "Z", 10, 0, 0, None, None, None), (None, "Z", 5, 0, 0, None, None, None)]


def test_arrivals_correlation_known_answer(spark):
    rows = [(10, 1.0, 5.0, None), (20, 2.0, 5.0, 1.0), (20, 4.0, 5.0, None), (90, 3.0, 5.0, None)]
    table = spark.createDataFrame(rows, "arrivals long, avg_tmax double, avg_tmin double, avg_prcp double")
    found = {r.measure: (r.n, r.pearson, r.spearman) for r in cities.arrivals_correlation(table).collect()}
    # Ranks 1, 2.5, 2.5, 4 against 1, 2, 4, 3.
    assert found["avg_tmax"] == (4, pytest.approx(0.3492151), pytest.approx(0.6324555))
    assert found["avg_tmin"] == (4, None, None)
    assert found["avg_prcp"] == (1, None, None)
