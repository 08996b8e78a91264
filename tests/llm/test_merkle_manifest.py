"""Manifest trees against a plain reduction of all leaves."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortclimate.llm import merkle_manifest
from tests.llm.corpus import frame, texts

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def reduced(nodes):
    """Root of a list of nodes, and per node its siblings up to the root."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place - place % 8
            siblings[k] += nodes[start:place] + nodes[place + 1:start + 8]
            at[k] = place // 8
        nodes = [digest("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf(row)))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: reduced([node for _, node in sorted(groups[lang])]) for lang in names}
    root, above = reduced([trees[lang][0] for lang in names])
    return sorted((i, node, trees[lang][0], root, "".join(below + outer))
                  for lang, outer in zip(names, above)
                  for (i, node), below in zip(sorted(groups[lang]), trees[lang][1]))


def proofs(docs, claimed=None, levels=4):
    leaves = docs.withColumn("leaf", merkle_manifest.leaf_digest(*COLUMNS))
    if claimed is not None:
        leaves = leaves.withColumn("received", claimed)
    return merkle_manifest.manifest(leaves, "lang", "doc_id", levels=levels,
                                    claimed="received" if claimed is not None else None)


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_plain_reduction(spark, levels):
    corpus = texts()
    docs = frame(spark, [(i, corpus[i % len(corpus)]) for i in range(75)]).withColumn(
        "lang", F.when(F.col("doc_id") == 70, "a b").when(F.col("doc_id") == 71, "é").when(
            F.col("doc_id") > 71, "de").otherwise(F.col("lang")))
    found = proofs(docs, levels=levels).withColumn("siblings", merkle_manifest.proof_siblings(F.col("proof"))).collect()
    got = sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in found)
    assert got == expected(docs.collect())
    assert all(r.folded_root == r.root for r in found)


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = frame(spark, [(i, "Text") for i in range(20)])
    changed = F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    assert {r.doc_id for r in proofs(docs, changed).collect() if r.folded_root != r.root} == set(range(0, 20, 3))


def test_single_rows_repeated_rows_and_empty_tables(spark):
    one = frame(spark, [(1, None)])
    row = proofs(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == ""
    twice = one.union(one)
    assert [r.root for r in proofs(twice).collect()] == [digest(row.leaf * 2)] * 2
    assert proofs(one.limit(0)).count() == 0
