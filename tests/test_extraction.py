"""Extraction and profiles on hand-made rows, through the CSV and text file readers."""

import os

from cohortclimate.plans.jobs import extract_from_files
from cohortclimate.operators import profiles, readings
from cohortclimate.sources.stations import parse_station_lines

CSV = """ZZ000000001,20141231,TMAX,900,,,S,
ZZ000000001,20150101,TMAX,100,,,S,0700
ZZ000000001,20181231,TMAX,205,,,S,
ZZ000000001,20190101,TMAX,900,,,S,
ZZ000000001,20160601,TMAX,999,,X,S,
ZZ000000001,20160601,TMIN,-35,,,S,
ZZ000000001,20160602,TMIN,,,,S,
ZZ000000001,20160601,PRCP,0,T,,S,
ZZ000000001,20160602,PRCP,51,,,S,
ZZ000000001,20160601,SNOW,10,,,S,
ZZ000000002,20160601,TMAX,250,,,S,
ZZ000000002,20160601,TMIN,150,,,S,
ZZ000000003,20160601,TMAX,300,,,S,
ZZ000000003,20160601,TMIN,200,,,S,
ZZ000000003,20160601,PRCP,,,,S,
ZZ000000009,20160601,TMAX,100,,,S,
ZZ000000001,20170231,TMAX,100,,,S,
ZZ000000001,2O160512,TMAX,100,,,S,
"""
STATIONS = """ZZ000000001  49.1234 -123.1000    4.0 BC HARBOUR POINT
ZZ000000002 -33.8600  151.2000   39.0    Cedar Flat
ZZ000000003  10.0000   20.0000 -999.9    Cedar Flat
"""


def test_extract_and_profile(spark, scratch):
    with open(os.path.join(scratch, "readings.csv"), "w") as f:
        f.write(CSV)
    with open(os.path.join(scratch, "stations.txt"), "w") as f:
        f.write(STATIONS)
    out = extract_from_files(spark, f"{scratch}/readings.csv", f"{scratch}/stations.txt",
                             f"{scratch}/enriched")
    rows = out.collect()
    assert len(rows) == 11
    assert {r.date for r in rows} <= {"2015-01-01", "2018-12-31", "2016-06-01", "2016-06-02"}
    first = [r for r in rows if r.date == "2015-01-01"][0]
    assert (first.latitude, first.longitude, first.elevation) == (49.1234, -123.1, 4.0)
    assert any(f.endswith(".json.gz") for f in os.listdir(f"{scratch}/enriched"))

    raw = spark.read.schema("station string, date string, observation string, value int, "
                            "mflag string, qflag string, sflag string, obstime string"
                            ).csv(f"{scratch}/readings.csv")
    stations = parse_station_lines(spark.read.text(f"{scratch}/stations.txt")
                                   .withColumnRenamed("value", "line"))
    prof = {r.station: r for r in profiles.station_profiles(readings.kept_readings(raw),
                                                             stations).collect()}
    assert set(prof) == {"ZZ000000001", "ZZ000000003"}
    assert prof["ZZ000000001"].avg_tmax == 15.25
    assert prof["ZZ000000001"].avg_tmin == -3.5
    assert prof["ZZ000000001"].avg_prcp == 25.5
    assert prof["ZZ000000003"].avg_prcp is None
    assert prof["ZZ000000003"].name == "Cedar Flat"


def test_quarantine_and_extraction_cover_the_input(spark, scratch):
    with open(os.path.join(scratch, "readings.csv"), "w") as f:
        f.write(CSV)
    raw = (spark.read.schema("station string, date string, observation string, value int, "
                             "mflag string, qflag string, sflag string, obstime string")
           .csv(f"{scratch}/readings.csv")
           .selectExpr("*", "timestamp'2020-01-01 00:00:00' AS received_at"))
    stations = parse_station_lines(spark.createDataFrame(
        [(x,) for x in STATIONS.splitlines()], "line string"))
    q = {(r.date, r.observation, r.station): r.reason
         for r in readings.quarantine_readings(raw, stations).collect()}
    assert q[("20141231", "TMAX", "ZZ000000001")] == "out_of_range"
    assert q[("20160601", "SNOW", "ZZ000000001")] == "other_element"
    assert q[("20160601", "TMAX", "ZZ000000009")] == "unknown_station"
    assert q[("20170231", "TMAX", "ZZ000000001")] == "bad_date"
    assert q[("2O160512", "TMAX", "ZZ000000001")] == "bad_date"
    kept = readings.extract_observations(raw, stations).count()
    assert kept + len(q) == raw.count()


def test_describe_and_infer_jobs_write_every_table(spark, data_dir, scratch):
    from cohortclimate.plans.jobs import describe_job, infer_job
    root = os.path.join(data_dir, "sf0.01")
    d = describe_job(spark, root, f"{scratch}/describe")
    i = infer_job(spark, root, f"{scratch}/infer")
    for name in list(d) + [f"../infer/{n}" for n in i]:
        assert os.path.exists(f"{scratch}/describe/{name}/_SUCCESS")


def test_prediction_records_key_order_nulls_and_rounding(spark, scratch):
    import json
    from cohortclimate.plans.classification import prediction_records
    df = spark.createDataFrame(
        [("Ä POINT", "S1", 1.123456789049, -0.5, None, True),
         ("B", "S2", 2.00000000005, 3.0, 4.25, False)],
        "name string, station string, avg_tmax double, avg_tmin double, avg_prcp double, "
        "is_popular boolean")
    prediction_records(df, f"{scratch}/pred")
    lines = []
    for f in sorted(os.listdir(f"{scratch}/pred")):
        if f.endswith(".json"):
            with open(f"{scratch}/pred/{f}", encoding="utf-8") as fh:
                lines += [line for line in fh if line.strip()]
    records = [json.loads(line) for line in lines]
    assert all(list(r) == ["name", "station", "avg_tmax", "avg_tmin", "avg_prcp", "is_popular"]
               for r in records)
    by = {r["station"]: r for r in records}
    assert by["S1"]["avg_prcp"] is None and by["S1"]["name"] == "Ä POINT"
    assert by["S1"]["avg_tmax"] == 1.123456789
    assert by["S2"]["avg_tmax"] == 2.0
