"""Find and remove benchmark passages in training documents.

Every run of ``WINDOW`` words of a benchmark item is a window that must not
appear in training data; a shorter item is one window as a whole. The
normalised word n-grams of the items form a small table that is broadcast. A
document looks up only every ``step``-th of its own n-grams, spaced so that
any window it could share contains exactly one of them; each hit is then
verified word by word against the windows around it.

The n-gram table is broadcast in parts of about ``MAX_BROADCAST_ROWS`` rows,
one scan of the documents per part, so a benchmark collection of any size
works with bounded memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.text import normalised_words

WINDOW = 13
GRAM = 5
# A row holds one n-gram with at most 21 words around it.
MAX_BROADCAST_ROWS = 200_000


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per input row: how much of a document consists of benchmark windows.

    Columns: the document key (see ``keys``), ``n_words``, ``n_hit`` words
    inside any occurrence of a window, ``spans`` (start, length) of those
    occurrences, ``items`` with an occurring window as strings, and
    ``contaminated``: at least a twentieth of the words are hit. Null and empty
    texts have no words and are clean. Items without words are ignored, and an
    item without an id counts as the id ''.
    """
    found = _occurrences(docs, items, doc_id, text, item_id, item_text).groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"))
    every = docs.select(*document_key(doc_id, text),
                        F.size(normalised_words(F.col(text))).cast("long").alias("n_words"))
    hit_words = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return (join_keyed(every, found)
            .select(*KEY, "n_words",
                    F.coalesce(F.size(hit_words), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>"))
                    .alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated",
                        (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", **item_columns: str) -> DataFrame:
    """``docs`` without its contaminated rows; all columns and other rows stay."""
    bad = contamination(docs, items, doc_id, text, **item_columns).where("contaminated").select(*KEY)
    keyed = docs.select("*", *document_key(doc_id, text))
    return join_keyed(keyed, bad, "left_anti").drop(*KEY)


def remove_spans(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                 text: str = "text", **item_columns: str) -> DataFrame:
    """``docs`` with the benchmark words cut out of its texts; every row stays.

    The white space and punctuation between words is kept.
    """
    hits = (contamination(docs, items, doc_id, text, **item_columns).where("n_hit > 0")
            .select(*KEY, F.col("spans").alias("_spans")).dropDuplicates([*KEY]))
    keyed = docs.select("*", *document_key(doc_id, text))
    joined = join_keyed(keyed, hits).drop(*KEY)
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
    between = F.split(F.col(text), word)
    words = F.array_remove(F.split(F.col(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")
    kept = F.transform(words, lambda w, i: F.when(
        F.exists("_spans", lambda s: (s["start"] <= i) & (i < s["start"] + s["length"])), "").otherwise(w))
    pieces = F.zip_with(between, kept, lambda gap, w: F.concat(gap, F.coalesce(w, F.lit(""))))
    return (joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text))
                              .otherwise(F.array_join(pieces, ""))).drop("_spans"))


def _occurrences(docs: DataFrame, items: DataFrame, doc_id: str, text: str,
                 item_id: str, item_text: str) -> DataFrame:
    """Every place where a benchmark window stands in a document."""
    windows = (items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                            normalised_words(F.col(item_text)).alias("words"))
               .where(F.size("words") > 0)
               .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())  # at most 13
    grams = _item_grams(windows, lengths)
    parts = -(-grams.count() // MAX_BROADCAST_ROWS)
    words = docs.select(*document_key(doc_id, text), normalised_words(F.col(text)).alias("words"))
    looked_up = words.select(*KEY, F.explode(_document_grams(lengths)).alias("gram"))
    # Rows of a frequent n-gram are spread over the parts as well, so each part keeps its size.
    part = F.pmod(F.xxhash64("item", "gram"), F.lit(max(1, parts)))
    return reduce(DataFrame.unionByName, (
        _verified(looked_up, F.broadcast(grams.where(part == k))) for k in range(max(1, parts))))


def _gram_and_step(length: int) -> tuple[int, int]:
    """n-gram size and spacing such that each run of ``length`` words holds exactly one."""
    size = min(GRAM, (length + 1) // 2)
    return size, length - size + 1


def _document_grams(lengths: list[int]) -> Column:
    """Spaced n-grams of a document for each window length that occurs.

    Each comes with the words that can share a window with it, so that work grows
    in proportion to the length of a text.
    """
    def spaced(length: int) -> Column:
        size, step = _gram_and_step(length)
        last = F.floor((F.size("words") - size) / step).cast("int")
        at = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda k: k * step)
        return F.when(F.size("words") >= length, F.transform(at, lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("at"),
            F.xxhash64(F.slice("words", i + 1, size)).alias("hash"),
            F.greatest(i - (step - 1), F.lit(0)).alias("from"),
            F.slice("words", F.greatest(i - (step - 1), F.lit(0)) + 1, size + 2 * (step - 1)).alias("near"))))

    empty = F.array().cast("array<struct<length:int,at:int,hash:bigint,from:int,near:array<string>>>")
    return F.concat(empty, *(F.coalesce(spaced(length), empty) for length in lengths))


def _item_grams(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Every n-gram of the items with the words that can share a window with it."""
    def grams(length: int) -> Column:
        size, step = _gram_and_step(length)

        def gram(i: Column) -> Column:
            before = F.least(i, F.lit(step - 1))
            return F.struct(F.lit(length).alias("length"),
                            F.xxhash64(F.slice("words", i + 1, size)).alias("hash"),
                            before.alias("before"),
                            F.slice("words", i - before + 1, before + size + step - 1).alias("around"))

        return F.when(F.col("length") == length,
                      F.transform(F.sequence(F.lit(0), F.size("words") - size), gram))

    if not lengths:
        return windows.select("item", F.expr(
            "named_struct('length', 0, 'hash', 0L, 'before', 0, 'around', words) AS gram")).limit(0)
    return windows.select("item", F.explode(F.coalesce(*map(grams, lengths))).alias("gram")).distinct()


def _verified(looked_up: DataFrame, grams: DataFrame) -> DataFrame:
    """Windows that stand around a shared n-gram, compared word by word."""
    inside = grams.select("item", F.col("gram").alias("of_item"))
    pairs = looked_up.join(inside, (F.col("gram.hash") == F.col("of_item.hash"))
                           & (F.col("gram.length") == F.col("of_item.length")))
    first = F.col("gram.at") - F.col("of_item.before")
    length = F.col("gram.length")
    starts = F.filter(F.sequence(F.lit(0), F.col("of_item.before")), lambda j: (
        (first + j >= 0) & (j + length <= F.size("of_item.around"))
        & (F.slice("gram.near", F.greatest(first + j, F.lit(0)) - F.col("gram.from") + 1, length)
           == F.slice("of_item.around", j + 1, length))))
    return pairs.select(*KEY, "item", length.alias("length"),
                        F.explode(F.transform(starts, lambda j: first + j)).alias("start"))
