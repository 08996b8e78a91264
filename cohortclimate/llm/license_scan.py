"""Find licence notices by diagonal voting.

Every pair of neighbouring words of a document is looked up among the pairs of
a small set of licence templates. A hit votes for a diagonal: the word of the
document at which the template would have to start. Diagonals a few words apart
belong to one notice with inserted or missing words and are merged; the share of
template pairs they cover tells how complete the notice is. Licences share most
of their wording, so the words of the document there must also have what tells
the licence apart: its name, version and conditions. Phrases count only where
all their words stand together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.text import normalised_words

GRAM = 2
MAX_SHIFT = 3       # words inserted or missing between two diagonals of one notice
MIN_COVERAGE = 0.6  # share of a template's word pairs that a notice must have


@dataclass(frozen=True)
class Template:
    """Normalised words of a notice; an exact one must stand word for word.

    ``deciding`` is a regular expression that the document's words at the notice
    must match. They are joined by blanks, with one at either end.
    """

    label: str
    words: str
    exact: bool = False
    deciding: str = ""


# Words up to the first number, which is the version.
_VERSION = r" (?:[^0-9 ]+ )*?v?%d "
_GPL = r"(?<! lesser| library| affero) general public" + _VERSION
GNU = (("gpl-2.0", "general public", _VERSION % 2), ("gpl-3.0", "general public", _VERSION % 3),
       ("lgpl-2.1", "lesser general public", _VERSION % 2 + "1 "), ("lgpl-3.0", "lesser general public", _VERSION % 3),
       ("agpl-3.0", "affero general public", _VERSION % 3))
# Identifiers that source files name after "SPDX-License-Identifier:".
SPDX = ("mit", "apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "mpl-2.0", "epl-1.0", "epl-2.0",
        "isc", "bsd-2-clause", "bsd-3-clause", "unlicense", "bsl-1.0", "cc0-1.0", "cc-by-4.0", "cc-by-nc-4.0")


def _identifier(name: str) -> Template:
    words = name.replace("-", " ").replace(".", " ")
    return Template(name, f"spdx license identifier {words}", deciding=f" identifier {words} (?!0 )")  # mit-0 isn't mit


# Phrases that name a licence, then opening words of common licence texts.
TEMPLATES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this "
                         "software and associated documentation files",
             deciding=r"^(?!.* or organization )"),  # the Boost licence has these words
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are "
                         "permitted provided that the following conditions are met"),
    Template("apache-2.0", "licensed under the apache license version 2 0", deciding=" apache" + _VERSION % 2),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", deciding=_GPL % 3),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", deciding=_GPL % 2),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", deciding=" by nc(?! sa | nd )" + _VERSION % 4),
    Template("cc-by-4.0", "licensed under cc by 4 0", deciding=" by(?! nc | sa | nd )" + _VERSION % 4),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", deciding=" mozilla" + _VERSION % 2),
    Template("mpl-2.0", "licensed under the mozilla public license version 2 0", deciding=" mozilla" + _VERSION % 2),
    # The version follows the name, or the words of the usual notice.
    *(Template(label, f"gnu {name} license{words}", deciding=f"(?<! lesser| library| affero) {name}{version}")
      for label, name, version in GNU
      for words in ("", " as published by the free software foundation either version")),
    Template("epl-1.0", "the eclipse public license", deciding=" eclipse public" + _VERSION % 1),
    Template("epl-2.0", "the eclipse public license", deciding=" eclipse public" + _VERSION % 2),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted provided that the above copyright notice",
             deciding=" granted provided that "),  # 0BSD asks for no notice
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             deciding=" unencumbered "),
    Template("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of "
                        "the software and accompanying documentation covered by this license",
             deciding=" or organization "),
    *map(_identifier, SPDX),
)


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per notice found: document key, ``label``, ``exact``, ``start`` word and ``coverage``.

    Repeated rows of a document give its notices once. Null and empty texts
    have none. Work and memory grow in proportion to the length of a text: only
    word pairs that some template has leave its row, each with the words near it.
    """
    words = docs.select(*document_key(doc_id, text), normalised_words(F.col(text)).alias("words"))
    starts = F.slice("words", 1, F.greatest(F.size("words") - (GRAM - 1), F.lit(0)))
    pairs = F.transform(starts, lambda w, i: F.struct(
        i.alias("at"), F.xxhash64(w, F.get("words", i + 1)).alias("hash")))
    grams = _template_grams(docs.sparkSession, templates)
    known = [row["hash"] for row in grams.select("hash").distinct().collect()]
    reach = max(len(template.words.split()) for template in templates) + MAX_SHIFT
    near = F.transform(F.filter(pairs, lambda pair: pair["hash"].isin(known)), lambda pair: F.struct(
        pair["at"].alias("at"), pair["hash"].alias("hash"), F.greatest(pair["at"] - reach, F.lit(0)).alias("from"),
        F.slice("words", F.greatest(pair["at"] - reach, F.lit(0)) + 1, 2 * reach).alias("near")))
    hits = (words.select(*KEY, F.inline(near))
            .join(F.broadcast(grams), "hash")
            .where(F.slice("near", F.col("at") - F.col("from") + 1, GRAM) == F.col("gram"))
            .select(*KEY, "template", "label", "exact", "n_grams", "place",
                    "deciding", (F.col("at") - F.col("place")).alias("diagonal"), _words_there().alias("there")))
    votes = hits.groupBy(*KEY, "template", "label", "exact", "n_grams", "deciding", "diagonal").agg(
        F.collect_set("place").alias("places"), F.any_value("there").alias("there"))
    # A template's diagonals in one document are at most as many as its words.
    along = Window.partitionBy(*KEY, "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10 ** 9).over(along) > MAX_SHIFT)
    merged = (votes.withColumn("notice", F.sum(apart.cast("int")).over(along))
              .groupBy(*KEY, "template", "label", "exact", "n_grams", "deciding", "notice")
              .agg(F.min("diagonal").alias("start"),
                   F.sort_array(F.collect_list(F.struct("diagonal", "there"))).alias("spans"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found")))
    coverage = F.col("found") / F.col("n_grams")
    return (merged.withColumn("coverage", coverage)
            .where(F.when(F.col("exact"), F.col("found") == F.col("n_grams"))
                   .otherwise(F.col("coverage") >= MIN_COVERAGE))
            .where((F.col("deciding") == "") | F.regexp_like(_span_text(), F.col("deciding")))
            .select(*KEY, "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "coverage"))


def _words_there() -> Column:
    """The document's words where the template lies on a diagonal, and a few after it."""
    diagonal = F.col("at") - F.col("place")
    start = F.greatest(diagonal, F.lit(0))
    length = diagonal + F.col("n_grams") + (GRAM - 1 + MAX_SHIFT) - start
    return F.when(F.col("deciding") != "", F.slice("near", start - F.col("from") + 1, length))


def _span_text() -> Column:
    """The document's words from the first to the last diagonal of a notice, between blanks."""
    def part(span: Column, i: Column) -> Column:
        # Up to where the next diagonal's words begin.
        following = F.get("spans", i + 1)["diagonal"]
        own = F.greatest(following, F.lit(0)) - F.greatest(span["diagonal"], F.lit(0))
        return F.when(following.isNull(), span["there"]).otherwise(F.slice(span["there"], 1, own))

    return F.concat(F.lit(" "), F.array_join(F.flatten(F.transform("spans", part)), " "), F.lit(" "))


def license_summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: document key, ``n_words`` and what notices the text has.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact phrases, ``labels`` all notices; ``score`` is the best coverage, 0
    without a notice.
    """
    found = license_notices(docs, doc_id, text).groupBy(*KEY).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    every = docs.select(*document_key(doc_id, text),
                        F.size(normalised_words(F.col(text))).cast("long").alias("n_words"))
    return join_keyed(every, found).fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """The word pairs of all templates with their places; a few hundred rows by construction."""
    rows = []
    for number, template in enumerate(templates):
        words = template.words.split()
        grams = [words[i:i + GRAM] for i in range(len(words) - GRAM + 1)]
        rows += [(number, template.label, template.exact, template.deciding, len(grams), i, gram)
                 for i, gram in enumerate(grams)]
    table = spark.createDataFrame(
        rows, "template int, label string, exact boolean, deciding string, n_grams int, place int, gram array<string>")
    return table.withColumn("hash", F.xxhash64(F.get("gram", F.lit(0)), F.get("gram", F.lit(1))))
