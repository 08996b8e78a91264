"""Join documents whose sets of word n-grams are similar.

Documents with the same set are first folded into one, so thousands of copies
cost as much as one text. MinHash signatures of the sets are cut into bands;
sets that agree on a band meet in a bucket and are verified on their full
n-gram sets. The number of bands follows from the recall asked for at the
similarity threshold.

A bucket is dealt out in pairs of blocks of about ``BLOCK`` sets, so no task
holds more than two blocks. A task returns one row per set, its number of links
and one link of a spanning forest, never the pairs themselves. Verifying costs
the square of the number of *different* texts in a bucket, as counting their
links requires.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.components import connected_components
from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.storage import written
from cohortclimate.llm.text import normalised_words

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
ROWS = 4  # signature rows per band: fewer let dissimilar sets meet, more need more bands
BLOCK = 256
_COLUMNS = 4096


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """Bands needed so that sets of this similarity share one with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per input row: document key, ``class_id``, ``first`` and ``n_links``.

    ``n_links`` counts the other documents with an n-gram set at least
    ``similarity`` alike (Jaccard). Documents joined by a chain of links form a
    class, named by its least document id; ``first`` is the key of its first
    document. A text of fewer than ``WORDS`` words has one n-gram of all its
    words; texts without words, null ones included, are copies of each other.
    """
    signed = written(docs.select(*document_key(doc_id, text), _signature(bands_for(similarity, recall))(
        F.transform(normalised_words(F.col(text)), lambda w: F.xxhash64(w))).alias("s"))
        .select(*KEY, F.struct(*KEY).alias("place"), "s.digest", "s.bands"))
    sets = written(signed.groupBy("digest").agg(
        F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
        .withColumn("set_id", F.monotonically_increasing_id()))
    links = written(_verified(docs, _meetings(sets), similarity, doc_id, text))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    classed = (sets.select("digest", "place", "copies", "set_id")
               .join(counts, "set_id", "left")
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    firsts = classed.groupBy("component").agg(F.min("place").alias("first"))
    known = classed.join(firsts, "component").select(
        "digest", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select(*KEY, "digest").join(known, "digest").select(
        *KEY, F.col(f"first.{KEY[0]}").alias("class_id"), "first", "n_links")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first document of each class of similar ones.

    Documents are ordered by id, null first. Of repeated rows one stays.
    """
    firsts = similar_documents(docs, doc_id, text).select("first.*").distinct()
    keyed = docs.select("*", *document_key(doc_id, text))
    return join_keyed(keyed, firsts, "left_semi").dropDuplicates([*KEY]).select(*docs.columns)


def _ngrams(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, from its word hashes."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    grams = np.zeros(count, dtype=np.uint64)
    for k in range(min(WORDS, len(words))):
        grams = (grams ^ words[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def _signature(bands: int):
    """UDF from word hashes to a digest of the n-gram set and the hashes of its bands."""
    random = np.random.default_rng(5)
    mask, factor = (random.integers(0, 1 << 63, (bands * ROWS, 1), dtype=np.uint64) for _ in range(2))
    factor = factor * np.uint64(2) + np.uint64(1)
    mixing = random.integers(0, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(words: np.ndarray) -> tuple[bytes, np.ndarray]:
        grams = _ngrams(words)
        least = np.full(bands * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
        for start in range(0, len(grams), _COLUMNS):
            part = (grams[start:start + _COLUMNS] ^ mask) * factor
            np.minimum(least, part.min(axis=1), out=least)
        joined = ((least ^ (least >> np.uint64(31))).reshape(bands, ROWS) * mixing).sum(axis=1, dtype=np.uint64)
        return hashlib.md5(grams.tobytes()).digest(), joined.view(np.int64)

    @F.pandas_udf("digest binary, bands array<bigint>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sign(words) for words in texts], columns=["digest", "bands"])

    return signature


def _meetings(sets: DataFrame) -> DataFrame:
    """The tasks in which each set is compared: (set_id, place, copies, bands, tasks).

    A task is a pair of blocks of one bucket. A bucket whose sets all agree on an
    earlier band as well has nothing new to verify and is left out.
    """
    one = sets.select("set_id", F.posexplode("bands").alias("band", "bucket"))
    crowded = one.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = written(one.join(crowded, ["band", "bucket"]).join(sets.select("set_id", "bands"), "set_id"))
    n_bands = len(met.select("bands").first()["bands"]) if met.take(1) else 0
    settled = [F.when(F.col("band") > k, F.min(F.get("bands", F.lit(k))) == F.max(F.get("bands", F.lit(k))))
               for k in range(n_bands)]
    fresh = (met.groupBy("band", "bucket").agg(F.coalesce(*(
        F.when(same, True) for same in settled), F.lit(False)).alias("settled"))
        .where("not settled").drop("settled"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.xxhash64("band", "bucket", F.least(own, other), F.greatest(own, other)).alias("task"),
        F.when(own < other, 1).when(own > other, 2).otherwise(0).alias("side"), F.col("band")))
    placed = (met.join(fresh, ["band", "bucket"]).select("set_id", tasks.alias("tasks"))
              .groupBy("set_id").agg(F.flatten(F.collect_list("tasks")).alias("tasks")))
    return placed.join(sets.select("set_id", "place", "copies", "bands"), "set_id")


def _verified(docs: DataFrame, meetings: DataFrame, similarity: float,
              doc_id: str, text: str) -> DataFrame:
    """(set_id, root, links) of every set with links, once per task that found some."""
    of_set = meetings.select(*(F.col(f"place.{key}").alias(key) for key in KEY),
                             "set_id", "copies", "bands", "tasks")
    hashes = F.transform(normalised_words(F.col("_text")), lambda w: F.xxhash64(w))
    members = (join_keyed(docs.select(F.col(text).alias("_text"), *document_key(doc_id, text)),
                          of_set, "inner")
               .select("set_id", "copies", "bands", hashes.alias("words"), "tasks")
               .select("set_id", "copies", "bands", "words", F.explode("tasks").alias("t"))
               .select("t.*", "set_id", "copies", "bands", "words"))
    return (members.repartition("task").sortWithinPartitions("task")
            .mapInArrow(_comparison(similarity), "set_id long, root long, links long"))


def _comparison(similarity: float):
    """Compare the sets of each task; rows of a task arrive one after another."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, members = None, {}
        for batch in batches:
            found = []
            for row in _rows(batch):
                if row[0] != task:
                    found += _links(members, similarity)
                    task, members = row[0], {}
                members[row[3]] = row  # a repeated document row brings its set twice
            yield _as_batch(found)
        yield _as_batch(_links(members, similarity))

    return compare


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(task, side, band, set_id, copies, bands, words) with arrays as views of the batch."""
    plain = [batch.column(name).to_numpy(zero_copy_only=False)
             for name in ("task", "side", "band", "set_id", "copies")]
    lists = []
    for name in ("bands", "words"):
        column = batch.column(name)
        ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        lists.append([values[a:b] for a, b in zip(ends[:-1], ends[1:])])
    return zip(*(column.tolist() for column in plain), *lists)


def _as_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      names=["set_id", "root", "links"])


def _links(members: dict[int, tuple], similarity: float) -> list[tuple[int, int, int]]:
    """Per set with links: its id, the least set it is connected to here, and how many documents."""
    if len(members) < 2:
        return []
    _, sides, at, ids, copies, bands, words = zip(*members.values())
    grams = [_ngrams(w) for w in words]
    sizes = np.array([len(g) for g in grams], dtype=np.float64)
    shared = _intersections(grams)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    side = np.array(sides)
    if side.any():  # two blocks: each is compared within itself elsewhere
        linked &= side[:, None] != side
    signatures = np.stack(bands)
    for k in range(at[0]):  # pairs that agree on an earlier band are counted there
        linked &= signatures[:, k][:, None] != signatures[:, k]
    order = np.argsort(ids)
    linked, names, weight = linked[np.ix_(order, order)], np.array(ids)[order], np.array(copies)[order]
    roots = np.arange(len(names))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(names)).min(axis=1))
        if (lower == roots).all():
            break
        roots = lower
    links = linked @ weight
    return [(int(names[i]), int(names[roots[i]]), int(links[i])) for i in np.flatnonzero(links)]


def _intersections(grams: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from the n-grams that several sets have."""
    values = np.concatenate(grams)
    owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    runs = np.diff(np.append(starts, len(values)))
    column = np.repeat(np.cumsum(runs > 1) - 1, runs)
    several = np.repeat(runs > 1, runs)
    column, owners = column[several], owners[several]
    shared = np.zeros((len(grams), len(grams)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        block = np.zeros((len(grams), _COLUMNS), dtype=np.float32)
        block[owners[a:b], column[a:b] - start] = 1
        shared += block @ block.T
    return shared.astype(np.float64)
