"""Remove lines that repeat an earlier line of the corpus, up to one edited word.

Two lines are within the edit bound if inserting, deleting or replacing one word
makes their normalised words equal. In scripts that put no spaces between words,
such as Chinese or Thai, every character counts as a word. The bound depends on the
length: lines of fewer than ``EDIT_WORDS`` words differ in meaning by a single one,
so only their exact repeats go. A word with a digit is never an edit, because lines
that state different numbers or dates say different things.

Each distinct line emits a hash of itself
and of every variant with one word left out; two lines within the bound always
share such a key. Before that, lines are narrowed to those that begin or end
like another line: one edit leaves the first or the second half of a line
untouched, so no pair is lost. Narrowing moves hashes only; the text of a line is
read again if it is compared word by word.

Per key only the earliest line is looked at, never pairs of lines, so a line
pattern that a third of the corpus follows costs one row per line. Matches are
verified word by word. A line goes if any earlier line lies within the bound,
judged on the corpus as it came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.sieve import sieved
from cohortclimate.llm.skew import salted_join
from cohortclimate.llm.storage import written
from cohortclimate.llm.text import normalised_words

# Lines with fewer characters and fewer words, such as headings and list marks,
# repeat without being copies.
MIN_CHARS, MIN_WORDS = 20, 5
# Lines with at least this many words may differ in one of them.
EDIT_WORDS = 10
# Thai and Lao, Myanmar, Khmer, Japanese kana and Chinese characters.
_UNSPACED = (r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
             r"\x{20000}-\x{3FFFF}])")
_WHOLE = -1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Per byte the character that normalised words have for it (0 between words), and a number for that character.
_NORMALISED = np.array([ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else byte * (byte > 127)
                        for byte in range(256)], dtype=np.uint8)
_SCRAMBLED = np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64)


def _at_least_words(n: int) -> str:
    """Pattern of a line with at least ``n`` spaced words."""
    return r"^[ \t-\r]*(?:[^ \t-\r]+[ \t-\r]+){%d}[^ \t-\r]" % (n - 1)


def _at_least_chars(n: int) -> str:
    """Pattern of a line with at least ``n`` characters between its first and last visible one."""
    return r"^[ \t-\r]*[^ \t-\r][^\n]{%d,}?[^ \t-\r]" % (n - 2)


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                   min_words: int = MIN_WORDS, edit_words: int = EDIT_WORDS) -> DataFrame:
    """The lines to remove: document key and ``removed`` line numbers from 0, one row per document.

    Lines are ordered by document id (null first), text hash and line number.
    Repeated rows of a document count as one document. Lines with fewer than
    ``min_chars`` characters and fewer than ``min_words`` words stay.
    """
    long_enough = F.col("line").rlike(_at_least_chars(min_chars)) | F.col("line").rlike(_at_least_words(min_words))
    split = _split_lines(docs, doc_id, text)
    comparable = split.where(long_enough).select("place", "digest", _comparable(F.col("line"), edit_words).alias("line"))
    lines = written(comparable.mapInArrow(_with_ends, StructType(
        [comparable.schema["place"], comparable.schema["digest"], StructField("ends", ArrayType(LongType()))])))
    distinct = lines.groupBy("digest").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    judged = (distinct.join(_near_earlier(split, lines, edit_words), "digest", "left")
              .where((F.col("n") > 1) | F.col("near").isNotNull())
              .select("digest", F.when(F.col("near").isNull(), F.col("place")).alias("kept")))
    return (salted_join(lines.select("place", "digest"), judged, ["digest"], salts=4)
            .where(~F.col("place").eqNullSafe(F.col("kept")))
            .groupBy(*(F.col(f"place.{key}").alias(key) for key in KEY))
            .agg(F.collect_set("place.line_no").alias("removed")))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                          min_words: int = MIN_WORDS, edit_words: int = EDIT_WORDS) -> DataFrame:
    """``docs`` without its repeated lines; every row and column stays.

    A text may lose all its lines and become empty. Null texts stay null.
    """
    keyed = docs.select("*", *document_key(doc_id, text))
    repeated = repeated_lines(docs, doc_id, text, min_chars, min_words, edit_words)
    joined = join_keyed(keyed, repeated.withColumnRenamed("removed", "_removed"))
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_removed", i))
    return (joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text))
                              .otherwise(F.array_join(kept, "\n")))
            .select(*docs.columns))


def _split_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line with its place in the corpus and its digest."""
    # Keys are taken first, so that a text is hashed once and does not travel with each of its lines.
    return (docs.select(*document_key(doc_id, text), F.split(F.col(text), "\n").alias("lines"))
            .select(*KEY, F.posexplode("lines").alias("line_no", "line"))
            .select(F.struct(*KEY, "line_no").alias("place"), "line", F.unhex(F.md5("line")).alias("digest")))


def _near_earlier(split: DataFrame, lines: DataFrame, edit_words: int) -> DataFrame:
    """Digests of lines that have an earlier, different line within the edit bound."""
    ends = lines.select(F.explode("ends").alias("end"), F.xxhash64("digest").alias("line_id"))
    shared = written(ends.groupBy("end").agg(F.min("line_id").alias("least"), F.max("line_id").alias("most"))
                     .where("least < most").select("end"))
    alike = written(sieved(ends, shared, "end").join(shared, "end").select("line_id").distinct())
    texts = sieved(split.withColumn("line_id", F.xxhash64("digest")), alike, "line_id")
    candidates = written(texts.join(alike, "line_id")
                         .groupBy("digest").agg(F.min("place").alias("place"), F.any_value("line").alias("line"))
                         .select("digest", "place", normalised_words(_comparable(F.col("line"), edit_words)).alias("words")))

    hashes = F.transform("words", lambda word: F.xxhash64(word))
    keys = candidates.select("digest", "place", F.posexplode(_deletion_keys(hashes)).alias("slot", "variant"))
    keys = keys.withColumn("slot", F.col("slot") + _WHOLE)
    met = keys.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1").select("variant")
    keys = written(keys.join(met, "variant", "left_semi"))

    pairs = _earliest_matches(keys).where("earlier < place").select("digest", "earlier").distinct()
    own = candidates.select("digest", F.col("words").alias("own_words"))
    other = candidates.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    return (pairs.join(own, "digest").join(other, "earlier")
            .where(_within_one_edit(F.col("own_words"), F.col("earlier_words")))
            .select("digest", F.lit(True).alias("near")).distinct())


def _comparable(line: Column, edit_words: int) -> Column:
    """The line with spaces around characters that count as words; null if it has too few words to be compared."""
    enough = _at_least_words(edit_words)
    unspaced = (F.octet_length(line) > F.char_length(line)) & line.rlike(_UNSPACED)
    apart = F.regexp_replace(line, _UNSPACED, " $1 ")
    # Only lines that need it pay for taking characters apart.
    return F.when(unspaced, F.when(apart.rlike(enough), apart)).when(line.rlike(enough), line)


def _with_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each line by hashes of its first and of its last words; lines within one edit share at least one."""
    for batch in batches:
        # Few lines at a time keep the arrays small.
        for at in range(0, len(batch), 1_000):
            part = batch.slice(at, 1_000)
            yield pa.RecordBatch.from_arrays([part["place"], part["digest"], _end_keys(part["line"])],
                                             names=["place", "digest", "ends"])


def _end_keys(lines: pa.Array) -> pa.Array:
    column = lines.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    limits = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    chars = _NORMALISED[np.frombuffer(data or b"", np.uint8)[limits[0]:limits[-1]]]
    limits = limits - limits[0]

    # A word starts after a separator and at the start of a line.
    inside = chars > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = limits[:-1][limits[:-1] < len(chars)]
    starts[heads] = inside[heads]

    # From here on positions count the characters of words only.
    position = np.zeros(len(chars) + 1, np.int64)
    np.cumsum(inside, out=position[1:])
    limits, letters = position[limits], _SCRAMBLED[chars[inside]]
    word_at = np.append(position[:-1][starts], len(letters))
    # Powers are kept for the next lines, in lengths that are powers of two.
    room = 1 << len(letters).bit_length()
    letters *= _powers(_BASE, room)[:len(letters)]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters, out=sums[1:])
    back = _powers(_INVERSE, room)
    word_no = np.searchsorted(word_at[:-1], limits)
    n = np.diff(word_no)

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (sums[end] - sums[start]) * back[start]

    def both_ends(size: np.ndarray) -> list[np.ndarray]:
        mark = size.astype(np.uint64)
        return [hashed(limits[:-1], word_at[word_no[:-1] + size]) * _BASE + mark,
                hashed(word_at[word_no[1:] - size], limits[1:]) * _INVERSE + mark]

    # A line of n words can differ from one of n words (a replaced word) or of n - 1 words (an inserted one).
    size, shorter = _end_size(n), _end_size(np.maximum(n - 1, 0))
    keys = np.stack([*both_ends(size), *both_ends(shorter)], axis=1)
    used = np.stack([size > 0] * 2 + [(shorter > 0) & (shorter < size)] * 2, axis=1)
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(used.sum(axis=1)))).astype(np.int32),
                                    keys[used].view(np.int64))


def _end_size(n: np.ndarray) -> np.ndarray:
    """How many words count as an end of a line of ``n``: half of them, less up to a quarter of that.

    Rounding gives most lines the same size as lines with one word less, which halves their keys.
    """
    half = n // 2
    step = 1 << np.maximum(np.log2(np.maximum(half, 1)).astype(np.int64) - 2, 0)
    return half - half % step


@lru_cache(maxsize=4)
def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n - 1``, modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@F.pandas_udf(ArrayType(LongType()))
def _deletion_keys(lines: pd.Series) -> pd.Series:
    """Per line the hash of all its words, then of the words without each one in turn."""
    def keys(words: np.ndarray) -> np.ndarray:
        values = np.asarray(words, dtype=np.int64).view(np.uint64)
        powers = np.cumprod(np.full(len(values), _BASE, dtype=np.uint64))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values * powers, dtype=np.uint64)))
        without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
        return np.concatenate((sums[-1:], without)).view(np.int64)

    return lines.map(keys)


def _earliest_matches(keys: DataFrame) -> DataFrame:
    """Each line with the earliest line that shares one of its keys in a way one edit explains.

    Without the same word slot, two lines are equal or differ in that word. A
    whole line equal to a variant of another lacks that one word.
    """
    same_slot = keys.groupBy("variant", "slot").agg(F.min("place").alias("earlier"))
    by_kind = same_slot.groupBy("variant").agg(
        F.min(F.when(F.col("slot") == _WHOLE, F.col("earlier"))).alias("whole"),
        F.min(F.when(F.col("slot") != _WHOLE, F.col("earlier"))).alias("shortened"))
    rows = keys.select("digest", "place", "variant", "slot")
    return (rows.join(same_slot, ["variant", "slot"]).select("digest", "place", "earlier")
            .unionByName(rows.join(by_kind, "variant").select(
                "digest", "place", F.when(F.col("slot") == _WHOLE, F.col("shortened"))
                .otherwise(F.col("whole")).alias("earlier"))))


def _within_one_edit(a: Column, b: Column) -> Column:
    """Whether two word arrays are equal after at most one inserted, deleted or replaced word without digits."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    differs = F.filter(F.sequence(F.lit(0), longer - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    at = F.coalesce(F.get(differs, F.lit(0)), longer)
    rest = lambda words: F.slice(words, at + F.size(words) - shorter + F.when(longer == shorter, 1).otherwise(0) + 1, longer)
    # The word that only one line has, or both words of a replacement.
    edited = lambda words: F.when(F.size(words) == longer, F.get(words, at))
    stated = F.coalesce(F.concat(F.coalesce(edited(a), F.lit("")), F.coalesce(edited(b), F.lit(""))).rlike("[0-9]"), F.lit(False))
    return (longer - shorter <= 1) & ((at >= longer) | ((rest(a) == rest(b)) & ~stated))
