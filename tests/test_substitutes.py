"""Nearest substitutes on the globe against a comparison of all pairs."""

import math
import random

import pytest

from cohortclimate.operators.substitutes import nearest_substitutes

POSITIONS = "station string, latitude double, longitude double"


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def found(spark, wanted, candidates, positions):
    rows = nearest_substitutes(
        spark.createDataFrame([(s, "popular") for s in wanted], "station string, cohort string"),
        spark.createDataFrame([(s,) for s in candidates], "station string"),
        spark.createDataFrame(positions, POSITIONS)).collect()
    assert len(rows) == len(wanted) and all(r.cohort == "popular" for r in rows)
    return {r.station: (r.substitute, r.distance_km) for r in rows}


def test_substitutes_equal_all_pairs(spark):
    rng = random.Random(2)
    # Coarse degrees give many equal distances; ids come up with several positions.
    positions = [(f"{kind}{rng.randrange(size):03}", float(rng.randrange(-9, 10) * 10), float(rng.randrange(-18, 19) * 10))
                 for kind, size in (("w", 30), ("c", 250)) for _ in range(size)]
    wanted = sorted({s for s, *_ in positions if s[0] == "w"})
    candidates = sorted({s for s, *_ in positions if s[0] == "c"})
    rows = found(spark, wanted, candidates, positions)
    for station in wanted:
        pairs = [(kilometres(p, q), other) for s, *p in positions if s == station for other, *q in positions if other[0] == "c"]
        metres, expected = min((round(d * 1000), other) for d, other in pairs)
        assert rows[station][0] == expected
        assert rows[station][1] == pytest.approx(min(d for d, other in pairs if other == expected), abs=1e-6)


def test_meridian_ties_and_unusable_positions(spark):
    positions = [("date line", 0.0, 179.9), ("c9", 0.0, -179.9), ("c1", 0.0, 179.0), ("pole", 90.0, 0.0),
                 ("c3", 89.9, 10.0), ("c2", 89.900001, -120.0), ("lost", 91.0, 0.0), ("unknown", None, 5.0)]
    wanted = ["date line", "pole", "lost", "unknown", "absent"]
    rows = found(spark, wanted, ["c1", "c2", "c3", "c9", "nowhere"], positions)
    assert rows["date line"] == ("c9", pytest.approx(kilometres((0, 0), (0, 0.2))))
    assert rows["pole"][0] == "c2"
    assert [rows[s] for s in wanted[2:]] == [(None, None)] * 3
    assert found(spark, ["pole"], [], positions) == {"pole": (None, None)}
    assert found(spark, [], ["c1"], positions) == {}


def test_smallest_id_wins_within_a_metre(spark):
    positions = [("w", 0.0, 0.0), ("b", 0.0, 1.0), ("a", 0.0, -1.000002)]  # a is 22 cm farther away
    assert found(spark, ["w"], ["a", "b"], positions)["w"][0] == "a"
