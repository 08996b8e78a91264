import math

from cohortclimate.operators.sampling import balanced_folds, exact_split, seeded_sample


def _profiles(spark, n, parts=3):
    return spark.createDataFrame([(f"N{i % 7}", f"S{i:05d}", float(i)) for i in range(n)],
                                 "name string, station string, x double").repartition(parts)


def test_exact_split_sizes_and_stability(spark):
    for n in (0, 1, 5, 15, 101, 1000):
        df = _profiles(spark, n)
        split = {(r.name, r.station): r.split for r in
                 exact_split(df, ["name", "station"], 0.2, 42).collect()}
        assert len(split) == n
        assert sum(1 for v in split.values() if v == "valid") == math.ceil(n * 2 / 10)
        again = {(r.name, r.station): r.split for r in
                 exact_split(_profiles(spark, n, 7), ["name", "station"], 0.2, 42).collect()}
        assert again == split


def test_seeded_sample_is_reproducible_and_capped(spark):
    df = _profiles(spark, 2000)
    a = {r.station for r in seeded_sample(df, ["name", "station"], 0.05, 42, 20).collect()}
    b = {r.station for r in seeded_sample(df.repartition(11), ["name", "station"], 0.05, 42, 20).collect()}
    c = {r.station for r in seeded_sample(df, ["name", "station"], 0.05, 43, 20).collect()}
    assert a == b and len(a) == 20 and a != c


def test_sample_without_seed_draws_anew(spark):
    df = spark.range(2000)
    draws = [{r.id for r in seeded_sample(df, ["id"], 0.1).collect()} for _ in range(2)]
    assert draws[0] != draws[1] and all(100 < len(draw) < 300 for draw in draws)


def test_folds_are_balanced_and_follow_the_keys_only(spark):
    rows = [(f"n{i % 50}", f"s{i}", i % 3 == 0) for i in range(1003)]
    schema = "name string, station string, label boolean"
    keys = ["name", "station"]
    first = balanced_folds(spark.createDataFrame(rows, schema), keys, 5).collect()
    changed = [(n, s, not label) for n, s, label in reversed(rows)]
    second = balanced_folds(spark.createDataFrame(changed, schema).repartition(7), keys, 5).collect()
    assert [sum(r.fold == k for r in first) for k in range(5)] == [201, 201, 201, 200, 200]
    assert {(r.station, r.fold) for r in first} == {(r.station, r.fold) for r in second}
    assert balanced_folds(spark.createDataFrame([], schema), keys, 5).count() == 0
