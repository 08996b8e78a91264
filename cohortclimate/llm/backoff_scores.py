"""Score documents with a stupid-backoff language model of the whole corpus.

A word scores how often it follows the word before it, relative to how often that
word occurs. A document's own pairs are taken off their counts, so that it is scored
by what the *other* documents contain. Where no other document has the pair, the word
scores ``BACKOFF`` times its share of all words.

Every pair of every document is shuffled once, to the place where its count is summed.
It travels as three numbers that compress well: one for its document, and small ones for
frequent words.
That place is chosen so that the counts of its words are at hand there too: words
with a share of at least 1 in ``COMMON`` are known everywhere (there cannot be more than
``COMMON`` of them), and pairs with a rarer word go to the place of that word, where all
its occurrences meet. Only if both words are rare and another document has the pair,
the count of the first is looked up afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.llm.keys import KEY, document_key
from cohortclimate.llm.storage import written
from cohortclimate.llm.text import normalised_words

BACKOFF = 0.4
COMMON = 500_000
# Numbers of common words start at 1 and stay below this; 0 stands for the start of a text.
_IDS = 1 << 20
# One number for a document's key, which is two columns.
_DOCUMENT = "_document"


def backoff_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """One row per input row: document key, ``n_words``, ``n_seen`` and ``score``.

    ``n_seen`` counts the words whose pair another document has. ``score`` is the
    mean natural logarithm per word, null for a text without words. Repeated rows of
    a document get equal results and are not each other's evidence.
    """
    if not 0 < common < _IDS:
        raise ValueError(f"common must lie between 1 and {_IDS - 1}")
    number = F.xxhash64(*document_key(doc_id, text)).alias(_DOCUMENT)
    words = docs.select(number, F.transform(normalised_words(F.col(text)), lambda w: F.xxhash64(w)).alias("words"))
    counts = written(words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 1
    known = written(_numbered(counts.where(F.col("n") * common >= total)))

    sums = written(_scored_pairs(_placed_pairs(words, known), known, math.log(BACKOFF / total))
                   .groupBy(_DOCUMENT, "pending")
                   .agg(F.count("*").alias("n_words"), F.count_if("seen").alias("n_seen"), F.sum("score").alias("score")))
    late = (sums.where("pending is not null").join(counts, F.col("pending") == F.col("word"))
            .withColumn("score", F.col("score") - F.col("n_seen") * F.log("n")).select(sums.columns))
    per_document = sums.where("pending is null").unionByName(late).groupBy(_DOCUMENT).agg(
        *(F.sum(c).alias(c) for c in ("n_words", "n_seen", "score")))
    every = docs.select(*document_key(doc_id, text), number).withColumn(
        "copies", F.count("*").over(Window.partitionBy(_DOCUMENT)))
    return every.join(per_document, _DOCUMENT, "left").select(
        *KEY, *(F.coalesce((F.col(c) / F.col("copies")).cast("long"), F.lit(0)).alias(c) for c in ("n_words", "n_seen")),
        (F.col("score") / F.col("n_words")).alias("score"))


def _numbered(counts: DataFrame) -> DataFrame:
    """(word, id, log_n) of the common words, numbered from the most frequent one on."""
    return counts.coalesce(1).sortWithinPartitions(F.desc("n")).select(
        "word", (F.monotonically_increasing_id() + 1).alias("id"), F.log("n").alias("log_n"))


def _placed_pairs(words: DataFrame, known: DataFrame) -> DataFrame:
    """Document number, ``place`` and ``other`` of every word with the word before it.

    Two common words: both numbers in ``place``, null in ``other``. One rare word: that
    word in ``place``, the number of the common one in ``other``, plus ``_IDS`` if it comes
    second. Two rare words: the second in ``place``, the first in ``other``.
    """
    followed = F.transform("words", lambda w, i: F.struct(F.get("words", i - 1).alias("before"), w.alias("word")))
    second = F.broadcast(known.select("word", F.col("id").alias("second")))
    first = F.broadcast(known.select(F.col("word").alias("before"), F.col("id").alias("first")))
    pairs = (words.select(_DOCUMENT, F.explode(followed).alias("p")).select(_DOCUMENT, "p.*")
             .join(second, "word", "left").join(first, "before", "left")
             .withColumn("first", F.when(F.col("before").isNull(), 0).otherwise(F.col("first"))))
    both = F.col("first") * _IDS + F.col("second")  # null unless both are common
    place = F.coalesce(both, F.when(F.col("second").isNull(), F.col("word")).otherwise(F.col("before")))
    other = F.when(both.isNull(), F.coalesce(F.col("second") + _IDS, F.col("first"), F.col("before")))
    return pairs.select(_DOCUMENT, place.alias("place"), other.alias("other"))


def _scored_pairs(placed: DataFrame, known: DataFrame, log_share: float) -> DataFrame:
    """Document number and ``score`` of every pair, and whether another document has it (``seen``).

    ``pending`` holds the first word where the score still lacks the logarithm of its count.
    """
    other = F.col("other")
    comes_first = other.isNotNull() & other.between(_IDS, 2 * _IDS - 1)  # the rare word does
    # All three counts follow this one order, so a task holds its pairs once.
    pair = ["place", "other"]
    ordered = placed.repartition("place").sortWithinPartitions(*pair, _DOCUMENT)
    own = F.count("*").over(Window.partitionBy(*pair, _DOCUMENT))
    counted = ordered.withColumns({
        "others": F.count("*").over(Window.partitionBy(*pair)) - own,
        "at_place": F.count_if(~comes_first).over(Window.partitionBy("place"))})
    judged = counted.withColumns({
        "first": F.when(other.isNull(), F.shiftright("place", 20)).when(other.between(0, _IDS - 1), other),
        "second": F.when(other.isNull(), F.col("place").bitwiseAND(F.lit(_IDS - 1))).when(comes_first, other - _IDS)})

    def logs(of: str) -> DataFrame:
        return F.broadcast(known.select(F.col("id").alias(of), F.col("log_n").alias(f"log_{of}")))

    rare = F.log("at_place")
    seen = (F.col("others") > 0) & F.coalesce(F.col("first") != 0, F.lit(True))
    pending = seen & F.col("first").isNull() & F.col("second").isNull()
    log_first: Column = F.coalesce("log_first", F.when(comes_first, rare), F.lit(0.0))
    score = F.when(seen, F.log("others") - log_first).otherwise(F.coalesce("log_second", rare) + log_share)
    return (judged.join(logs("first"), "first", "left").join(logs("second"), "second", "left")
            .select(_DOCUMENT, seen.alias("seen"), score.alias("score"), F.when(pending, other).alias("pending")))
