"""Near-duplicate components against a comparison of all pairs."""

import random

from cohortclimate.llm import minhash_dedup
from tests.llm.corpus import _LOWER, frame, texts


def shingles(text):
    w = (text or "").translate(_LOWER).split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    names = [i for i, _ in rows]
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    for _ in rows:
        names = [min([names[i], *(names[j] for j in linked[i])]) for i in range(len(rows))]
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, names))


def components(df):
    return sorted((r["_doc_id"], r["n_shingles"], r["component"]) for r in minhash_dedup.near_duplicates(df).collect())


def test_components_equal_all_pairs(spark):
    rows = list(enumerate(texts()))
    assert components(frame(spark, rows)) == expected(rows)
    assert components(frame(spark, rows).limit(0)) == []


def test_repeated_rows_and_ids(spark):
    rows = [(5, "a b c d e f g"), (5, "a b c d e f g"), (5, "other words stand here now"), (2, "A b\tc d e  f g"), (9, "")]
    assert components(frame(spark, rows)) == expected(rows)


def test_chains_are_found_across_blocks(spark, monkeypatch):
    """Each text is like the next one but not like those further on, so few are like the first of a bucket."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", 3)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(120)]
    chain = []
    for i in range(12):
        words[i * 10] = f"new{i}"
        chain.append(" ".join(words))
    order = rng.sample(range(12), 12)
    rows = [(order[i], text) for i, text in enumerate(chain)] + [(50 + i, f"alone {i} " * 4) for i in range(3)]
    result = components(frame(spark, rows))
    assert result == expected(rows)
    assert {c for i, _, c in result if i < 12} == {0}


def test_first_sets_are_repeated_only_for_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 4)
    small, large = [(1, 100, k, 3) for k in (100, 101, 102)], [(2, 200, k, 10) for k in range(200, 210)]
    met = spark.createDataFrame(small + large, "bucket long, leader long, node long, n long")
    pairs, leaders = minhash_dedup._dealt_pairs(met)
    parts = {r.leader: r.parts for r in leaders.collect()}
    assert parts == {100: 1, 200: 3}
    found = pairs.collect()
    assert sorted((r.leader, r.node) for r in found) == [(lead, k) for _, lead, k, _ in small + large if k != lead]
    assert all(0 <= r.part < parts[r.leader] for r in found)


def test_many_near_copies_of_one_text(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 3)
    words = [f"w{k}" for k in range(150)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(20)] + [(30, "another text with other words")]
    assert components(frame(spark, rows)) == expected(rows)
