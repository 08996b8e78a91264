"""Group near-duplicate documents by MinHash signatures.

A document is its set of distinct word 5-grams. A signature holds the minima of
``BANDS * ROWS`` universal hash functions over the set, and its bands are the
buckets in which similar sets meet. Every link is confirmed on the full sets, and
documents joined by a chain of links form a component.

Equal sets are folded into one first. Then each set of a bucket is compared with
the bucket's first one only, which already joins most groups of copies, however
large. What remains are buckets whose other members still belong to different
components. Those are compared with each other in pairs of blocks, skipping every
pair that is connected by then, so no link is lost and no task holds more than two
blocks. Pairs are never written out; a task returns at most one link per set.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from cohortclimate.llm.components import connected_components
from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.skew import salted_join
from cohortclimate.llm.storage import written
from cohortclimate.llm.text import ascii_lower, spaced_words

WORDS = 5
# Sets that share this part of their union, in percent, are near duplicates.
PERCENT = 85
# Two sets 85 % alike miss each other in all bands once in a million times.
BANDS, ROWS = 24, 5
BLOCK = 256
_MINIMA = BANDS * ROWS
_PART = 4096
# Minima in common vary around the true similarity; this many deviations below it are no match.
_DEVIATIONS = 6


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = PERCENT) -> DataFrame:
    """One row per input row: document key, ``n_shingles`` and ``component``.

    ``component`` is the least document id that a chain of links reaches, and
    ``n_shingles`` the size of the document's set. A text of fewer than ``WORDS``
    words has one n-gram of all its words. Null texts and texts without words have
    an empty set and are linked with nothing, not even each other. Repeated rows
    are copies of each other. Null ids are never the least. Texts may be of any
    length; an empty table gives no rows.
    """
    signed = written(docs.select(*document_key(doc_id, text), _signature(_word_hashes(text)).alias("s"))
                     .select(*KEY, "s.*"))
    sets = written(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(*KEY)).alias("place"), F.min(KEY[0]).alias("least_id"),
        F.any_value("minima").alias("minima"))
        .withColumn("node", F.monotonically_increasing_id()))
    groups = connected_components(_links(docs, sets, doc_id, text, percent))
    placed = sets.select("digest", "node", "least_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("least"))
    known = salted_join(placed.select("digest", "component"), least, ["component"]).drop("component")
    return (salted_join(signed.select(*KEY, "n_shingles", "digest"), known, ["digest"], "left")
            .select(*KEY, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least"))
                    .otherwise(F.col(KEY[0])).alias("component")))


def _word_hashes(text: str) -> Column:
    return F.transform(spaced_words(ascii_lower(F.col(text))), lambda word: F.xxhash64(word))


def _shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, from its word hashes."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    if not len(words):
        return words
    length = min(WORDS, len(words))
    hashes = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        hashes = (hashes ^ words[k:k + len(hashes)]) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


@F.pandas_udf(StructType([StructField("n_shingles", LongType()), StructField("digest", BinaryType()),
                          StructField("minima", BinaryType())]))
def _signature(texts: pd.Series) -> pd.DataFrame:
    """Size, digest and hash minima of the n-gram set of each text."""
    # Multiply-add-shift is universal: odd factors, any offsets, the upper half of the product.
    random = np.random.default_rng(13)
    factors, offsets = (random.integers(0, 1 << 63, (_MINIMA, 1), dtype=np.uint64) for _ in range(2))
    factors = factors * np.uint64(2) + np.uint64(1)

    def sign(words: np.ndarray) -> tuple[int, bytes, bytes]:
        found = _shingles(words)
        least = np.full(_MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
        for start in range(0, len(found), _PART):
            np.minimum(least, (found[start:start + _PART] * factors + offsets).min(axis=1), out=least)
        return (len(found), hashlib.md5(found.tobytes()).digest(),
                (least >> np.uint64(32)).astype(np.uint32).tobytes())

    return pd.DataFrame([sign(words) for words in texts], columns=["n_shingles", "digest", "minima"])


@F.pandas_udf(BinaryType())
def _shingle_bytes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda words: _shingles(words).tobytes())


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _links(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Confirmed links (a, b) between sets, enough to connect every component."""
    width = 4 * ROWS
    buckets = F.array(*(F.xxhash64(F.lit(k), F.substring("minima", k * width + 1, width)) for k in range(BANDS)))
    members = sets.select("node", F.explode(buckets).alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = written(salted_join(members, crowded, ["bucket"]))
    full = written(join_keyed(
        # Texts take less room on their way than the hashes of their words.
        docs.select(*document_key(doc_id, text), F.col(text).alias("_text")),
        sets.join(met.select("node").distinct(), "node", "left_semi").select("node", "minima", "place.*"),
        "inner").dropDuplicates(["node"])
        .select("node", "minima", _shingle_bytes(_word_hashes("_text")).alias("shingles")))

    with_leader = written(_linked_to_leader(met, full, percent))
    groups = connected_components(with_leader)
    return with_leader.unionByName(_linked_in_blocks(met, groups, full, percent))


def _linked_to_leader(met: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of a bucket and its first set."""
    @F.pandas_udf(BooleanType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    pairs, leaders = _dealt_pairs(met)
    leading = leaders.join(full.select(F.col("node").alias("leader"), F.col("shingles").alias("leading")), "leader")
    both = pairs.join(full.select("node", "shingles"), "node").join(
        leading.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), ["leader", "part"])
    return both.where(alike("shingles", "leading")).select(F.col("node").alias("a"), F.col("leader").alias("b"))


def _dealt_pairs(met: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every set with each of its first sets, as (node, leader, part), and (leader, parts).

    A first set has one part per ``BLOCK`` sets of its largest bucket. It is sent out
    once per part, so most are sent once and none brings all its pairs to one task.
    """
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    pairs = met.where("node <> leader").groupBy("node", "leader").agg(F.max(parts).alias("parts"))
    return (pairs.select("node", "leader", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")),
            pairs.groupBy("leader").agg(F.max("parts").alias("parts")))


def _linked_in_blocks(met: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between sets of a bucket that are not connected through first sets."""
    others = written(met.where("node <> leader").select("bucket", "node")
                     .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    open_buckets = others.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        "bucket", F.least(own, other), F.greatest(own, other)))
    placed = (salted_join(others, open_buckets.select("bucket", "n"), ["bucket"])
              .select("node", "component", F.explode(tasks).alias("task"))
              .join(full, "node"))
    return (placed.repartition("task").sortWithinPartitions("task")
            .mapInArrow(_comparison(percent), "a long, b long"))


def _comparison(percent: int):
    """Compare the sets of each task; rows of a task arrive one after another."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, members = None, []
        for batch in batches:
            found = []
            for row in batch.select(["task", "node", "component", "minima", "shingles"]).to_pylist():
                if row["task"] != task:
                    found += _joined(members, percent)
                    task, members = row["task"], []
                members.append(row)
            yield _as_batch(found)
        yield _as_batch(_joined(members, percent))

    return compare


def _as_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["a", "b"])


def _joined(members: list[dict], percent: int) -> list[tuple[int, int]]:
    """Links that connect sets of different components, at most one fewer than there are sets."""
    if len(members) < 2:
        return []
    minima = np.stack([np.frombuffer(m["minima"], np.uint32) for m in members])
    shingles = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    groups = np.array([m["component"] for m in members])
    part = percent / 100
    enough = part - _DEVIATIONS * math.sqrt(part * (1 - part) / _MINIMA)
    links = []
    for i in range(1, len(members)):
        for j in np.flatnonzero((minima[:i] == minima[i]).mean(axis=1) >= enough):
            if groups[i] != groups[j] and _alike(shingles[i], shingles[j], percent):
                groups[groups == groups[i]] = groups[j]
                links.append((members[i]["node"], members[j]["node"]))
    return links
