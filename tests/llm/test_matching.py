"""Operators that compare documents, against brute-force versions on small corpora."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from cohortclimate.llm import (backoff_scores, decontamination, license_scan, line_dedup, ngram_join,
                               suffix_dedup)
from cohortclimate.llm.components import connected_components
from cohortclimate.llm.sieve import sieved
from cohortclimate.session import work_root
from tests.llm.corpus import documents, frame, texts, words


def keyed(df, *columns):
    return {row["_doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}


def test_contamination_equals_brute_force(spark):
    corpus = texts()
    # A long item, one of twelve words, one word, and items that cannot match or have no words.
    passages = [" ".join(words(corpus[3])[5:40]), " ".join(words(corpus[4])[:12]), "ONE", "never there", None, ""]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    got = keyed(decontamination.contamination(documents(spark), items), "n_words", "n_hit", "items", "contaminated")
    for i, text in enumerate(corpus):
        w, hit, found = words(text), set(), set()
        for item, passage in enumerate(passages):
            p = words(passage)
            size = min(13, len(p))
            windows = {tuple(p[k:k + size]) for k in range(len(p) - size + 1)} if p else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert got[i] == (len(w), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(w))


def test_decontamination_removes_documents_or_spans(spark):
    docs = frame(spark, [(1, "Keep, this: " + "a b c d e f g h i j k l m." + " tail!"), (2, None), (2, None)])
    items = spark.createDataFrame([(1, "A B C D E F G H I J K L M")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()] == [2, 2]
    cut = {r.text for r in decontamination.remove_spans(docs, items).collect()}
    assert {" ".join(words(t)) for t in cut} == {"keep this tail", ""}
    none = items.limit(0)
    assert decontamination.remove_contaminated(docs, none).count() == 3
    assert decontamination.remove_contaminated(docs.limit(0), items).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    seen, expected = [], []

    def near(a, b):
        if a == b or min(len(a), len(b)) < 10:
            return a == b
        return (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or \
            abs(len(a) - len(b)) == 1 and any(
                max(a, b, key=len)[:k] + max(a, b, key=len)[k + 1:] == min(a, b, key=len)
                for k in range(max(len(a), len(b))))

    for text in texts():
        kept = []
        for line in (text.split("\n") if text is not None else []):
            w = words(line)
            if len(line.split()) < 5 or not any(near(w, other) for other in seen):
                kept.append(line)
            if len(line.split()) >= 5:
                seen.append(w)
        expected.append(None if text is None else "\n".join(kept))
    docs = documents(spark)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == expected
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_say_different_things_stay(spark):
    lines = ["Anna was born in Paris in 1934", "The room costs 90 dollars a night",
             "The museum on the northern bank of the river opened its doors in 1921 for everyone",
             "The train to the coast leaves from the northern platform every morning at seven"]
    other = [lines[0].replace("1934", "1921"), lines[1].replace("90", "50"), lines[2].replace("1921", "1934"),
             lines[3].replace("morning", "evening"), f"{lines[3]} 30"]
    got = line_dedup.remove_repeated_lines(frame(spark, [(1, "\n".join(lines)), (2, "\n".join(other))]))
    first, second = [r.text.split("\n") for r in got.orderBy("doc_id").collect()]
    # Only one word without digits in a long line is an edit.
    assert (first, second) == (lines, [*other[:3], other[4]])
    short = frame(spark, [(1, "Home page"), (2, "Home page")])
    assert {r.text for r in line_dedup.remove_repeated_lines(short, min_words=2).collect()} == {"Home page", ""}


def test_long_lines_of_few_words_go_when_repeated(spark):
    chinese = "本网站的所有内容均受版权保护未经许可不得转载或复制"
    other = "今天早上我们沿着河边走了很久然后在桥下吃了一顿午饭"
    lines = [chinese, other, f"{other} {chinese}", "All rights reserved worldwide.", "https://example.org/list/page/1",
             "Introduction", "第一章绪论"]
    again = [*lines[:5], chinese.replace("网", "站"), other[::-1], f"{other[::-1]} {chinese}",
             "All rights reserved elsewhere.", "https://example.org/list/page/2", *lines[5:]]
    got = line_dedup.remove_repeated_lines(frame(spark, [(1, "\n".join(lines)), (2, "\n".join(again))]))
    first, second = [r.text.split("\n") for r in got.orderBy("doc_id").collect()]
    # One edited character is a repeat; other lines with one word in common, and short headings, are not.
    assert (first, second) == (lines, again[6:])


def test_lines_within_one_edit_share_an_end():
    rng = random.Random(5)
    for n in [*range(2, 40), 63, 64, 65, 200]:
        line = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        edited = [line[:k] + change + line[k + 1:] for k in range(n) for change in ([], ["new"], ["new", line[k]])]
        others = [" ".join(e) for e in edited if len(e) > 1]
        first, *rest = line_dedup._end_keys(pa.array([", ".join(line).upper(), *others])).to_pylist()
        assert all(set(first) & set(keys) for keys in rest)
    assert line_dedup._end_keys(pa.array([None, "", "one", "..."])).to_pylist() == [[]] * 4


def test_different_lines_are_not_stored_with_their_text(spark):
    rng = random.Random(6)
    rows = [(i, "\n".join(" ".join(f"{rng.getrandbits(40):x}" for _ in range(60)) for _ in range(20))) for i in range(100)]
    stored = lambda: sum(f.stat().st_size for f in Path(work_root(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    assert line_dedup.repeated_lines(frame(spark, rows)).count() == 0
    assert stored() - before < sum(len(text) for _, text in rows) / 4


def test_sieve_keeps_every_match_and_drops_most_others(spark):
    many, few = spark.range(20_000), spark.range(0, 20_000, 40)
    passed = {r.id for r in sieved(many, few, "id").collect()}
    assert set(range(0, 20_000, 40)) <= passed and len(passed) < 600
    assert sieved(many, few.limit(0), "id").count() == 0


def test_similar_documents_equal_brute_force(spark):
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
            for w in map(words, texts())]
    alike = [[j for j, b in enumerate(sets) if j != i and (a == b or 5 * len(a & b) >= 4 * len(a | b))]
             for i, a in enumerate(sets)]
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[i], *(classes[j] for j in alike[i])]) for i in range(len(sets))]
    got = keyed(ngram_join.similar_documents(documents(spark)), "class_id", "n_links")
    assert got == {i: (classes[i], len(alike[i])) for i in range(len(sets))}
    kept = ngram_join.keep_one_per_group(documents(spark)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(classes))
    assert ngram_join.keep_one_per_group(documents(spark).limit(0)).count() == 0


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    base = [f"w{k}" for k in range(80)]
    rows = [(i, " ".join([*base[:40], f"new{i}", *base[40:]])) for i in range(20)]
    got = keyed(ngram_join.similar_documents(frame(spark, rows)), "class_id", "n_links")
    assert got == {i: (0, 19) for i in range(20)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_licence_phrases_and_notices(spark):
    rows = [(1, "The MIT License, and mit-license. Apache\nlicense; GNU General Public License"),
            (2, "Redistribution and use in source and (almost) binary forms, with or without modification, are "
                "permitted provided the following conditions are met"), (3, None), (4, "general license public")]
    got = keyed(license_scan.license_summary(frame(spark, rows)), "n_base", "first_word", "last_word",
                "base_labels", "labels")
    assert got == {1: (4, 1, 9, "apache,gpl,mit", "apache,gpl,mit"), 2: (0, None, None, "", "bsd-text"),
                   3: (0, None, None, "", ""), 4: (0, None, None, "", "")}
    assert license_scan.license_summary(frame(spark, rows).limit(0)).count() == 0


def test_similar_licences_are_told_apart(spark):
    expected = {
        "Licensed under the Mozilla Public License, Version 2.0": "mpl-2.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache License (the License), Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "It is licensed under the GNU General Public License v3 or later": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
        "the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License": "gpl,lgpl-2.1",
        "the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of "
        "the License": "gpl,gpl-3.0",
        "GNU LGPL, or GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "GNU Affero General Public License, version 3": "agpl-3.0,gpl",
        "made available under the terms of the Eclipse Public License 2.0": "epl-2.0",
        "made available under the terms of the Eclipse Public License v1.0": "epl-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice appears": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted. THE SOFTWARE IS PROVIDED AS IS": "",
        "# SPDX-License-Identifier: MIT\nimport os": "mit",
        "# SPDX-License-Identifier: MIT-0": "",
        "# SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "Licensed under CC BY 4.0": "cc-by-4.0",
        "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
        "Licensed under CC BY-NC-SA 4.0": "",
        "under the Apache License, Version 2.0": "apache,apache-2.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation": "bsl-1.0",
    }
    got = keyed(license_scan.license_summary(frame(spark, list(enumerate(expected)))), "labels")
    assert {text: got[i][0] for i, text in enumerate(expected)} == expected


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    texts = [[rng.choice("mit apache general public license the".split()) for _ in range(n)]
             for n in (0, 1, 2, 3, 40, 40, 40, 60_000)]
    got = keyed(license_scan.license_summary(frame(spark, [(i, " ".join(words)) for i, words in enumerate(texts)])),
                "n_words", "n_base", "first_word", "last_word", "base_labels")
    for i, words in enumerate(texts):
        places = sorted((at, label) for label, phrase in phrases.items() for at in range(len(words))
                        if words[at:at + len(phrase)] == phrase)
        assert got[i] == (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                          ",".join(sorted({label for _, label in places})))


def test_benchmark_passage_in_a_very_long_text(spark):
    passage = [f"p{i}" for i in range(20)]
    words = [f"w{i % 977}" for i in range(150_000)]
    words[70_000:70_000] = passage
    words += passage[:13]
    items = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    found = decontamination.contamination(frame(spark, [(1, " ".join(words))]), items).first()
    assert (found.n_words, found.n_hit, found.items, found.contaminated) == (150_033, 33, ["a"], False)


@pytest.mark.parametrize("common", [1, 30, 200, 500_000])
def test_backoff_scores_equal_brute_force(spark, common):
    corpus = [words(t) for t in texts()]
    single = Counter(w for doc in corpus for w in doc)
    pairs = Counter(p for doc in corpus for p in zip(doc, doc[1:]))
    got = keyed(backoff_scores.backoff_scores(documents(spark), common=common), "n_words", "n_seen", "score")
    for i, doc in enumerate(corpus):
        own, total, seen = Counter(zip(doc, doc[1:])), 0.0, 0
        for before, word in zip([None, *doc], doc):
            others = pairs[before, word] - own[before, word]
            seen += others > 0
            total += math.log(others / single[before]) if others > 0 else \
                math.log(0.4 * single[word] / single.total())
        assert got[i][:2] == (len(doc), seen)
        assert got[i][2] is None if not doc else abs(got[i][2] - total / len(doc)) < 1e-9


def test_repeated_rows_are_scored_singly(spark):
    docs = frame(spark, [(1, "one two three four"), (1, "one two three four"), (None, "one two"), (None, None)])
    rows = sorted((r[2], r[3], round(r[4], 9) if r[4] else None) for r in backoff_scores.backoff_scores(docs).collect())
    assert [r[:2] for r in rows] == [(0, 0), (2, 1), (4, 1), (4, 1)]
    assert rows[2] == rows[3]
    assert backoff_scores.backoff_scores(docs.limit(0)).count() == 0


def test_word_pairs_travel_as_three_numbers(spark):
    counts = spark.createDataFrame([(7, 2), (8, 90), (9, 30)], "word long, n long").repartition(3)
    known = backoff_scores._numbered(counts)
    assert {r.word: r.id for r in known.collect()} == {8: 1, 9: 2, 7: 3}
    words = spark.createDataFrame([(5, [8, 9, 50, 7, 60, 61])], "_document long, words array<long>")
    placed = backoff_scores._placed_pairs(words, known)
    assert [kind for _, kind in placed.dtypes] == ["bigint"] * 3
    ids = backoff_scores._IDS
    assert {(r.place, r.other) for r in placed.collect()} == {
        (1, None), (ids + 2, None), (50, 2), (50, ids + 3), (60, 3), (61, 60)}


def test_word_pairs_are_counted_from_one_sort(spark):
    known = spark.createDataFrame([(8, 1, 0.5)], "word long, id long, log_n double")
    # Two documents have the common pair 1, 1, one of them twice; one has a rare word twice.
    pair = backoff_scores._IDS + 1
    placed = spark.createDataFrame([(5, pair, None), (5, pair, None), (6, pair, None), (6, 50, 1), (6, 50, 1)],
                                   "_document long, place long, other long")
    scored = backoff_scores._scored_pairs(placed, known, -1.0)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Aggregate(")) == (1, 0)
    assert sorted((r._document, r.seen, round(r.score, 9)) for r in scored.collect()) == [
        (5, True, -0.5), (5, True, -0.5), (6, False, round(math.log(2) - 1, 9)), (6, False, round(math.log(2) - 1, 9)),
        (6, True, round(math.log(2) - 0.5, 9))]


def test_repeated_strings_equal_brute_force(spark):
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone),
                       bytes(b for k, b in enumerate(data) if k not in gone))
    columns = ("n_bytes", "n_removed", "n_spans", "kept")
    for batches in (1, 3):
        assert keyed(suffix_dedup.remove_repeats(documents(spark), batches=batches), *columns) == expected
    assert suffix_dedup.remove_repeats(documents(spark).limit(0)).count() == 0


def test_repeated_strings_shuffle_the_texts_once(spark, capsys):
    rows = [(1, "a" * 70), (1, "a" * 80), (None, "a" * 90), (3, "b" + "a" * 60), (4, "a" * 49)]
    found = suffix_dedup.remove_repeats(frame(spark, rows), batches=2)
    # Equal ids are not earlier than each other, and a missing one than none.
    assert sorted(r.n_removed for r in found.collect()) == [0, 0, 0, 0, 60]
    found.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(block" in line]
    # The texts go out once, the marks of runs once and those of runs and strings once.
    assert len([line for line in exchanges if "Reused" not in line]) == 3
