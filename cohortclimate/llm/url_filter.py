"""Allow and block lists for web addresses.

A rule names a host and the start of a path. It covers that host with all its
subdomains, and every path that begins with the rule's. Each address is
expanded into the suffixes of its host, and for those that rules name into the
path prefixes of the lengths found there. Both expressions meet the rules on the
first four bytes of their SHA-256 digest; the full digest then confirms a match,
and the longest rule wins. Lists of any size lead to the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.keys import KEY, document_key, join_keyed
from cohortclimate.llm.text import ascii_lower
from cohortclimate.operators.joins import bounded_broadcast

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, else ''."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, else ''."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: page key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and action. The longest rule that
    fits decides; of equally long ones the longer host, and of repeated ones
    ``block`` before ``allow``. Without a fitting rule ``rule`` is null and the
    verdict is ``default``. A null address or one without ``://`` has an empty
    host and path, and no rule fits it. Rules without a host are ignored.
    """
    addresses = pages.select(*document_key(page_id, url), url_host(F.col(url)).alias("host"),
                             url_path(F.col(url)).alias("path"))
    found = _matches(addresses, rules)
    best = found.groupBy(*KEY).agg(F.max("rank").alias("best"))
    return (join_keyed(addresses, best)
            .select(*KEY, "host", "path",
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def _matches(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that fit an address, ranked so that the greatest one decides."""
    listed = (rules.where(F.length("host") > 0)
              .select("host", F.coalesce("path", F.lit("")).alias("path"), "action")
              .withColumn("rule", F.concat("host", "path")))
    most_labels = listed.agg(F.max(F.size(F.split("host", r"\."))))
    suffixes = _host_suffixes(F.col("host"), most_labels.first()[0] or 1)
    named = (listed.groupBy(F.col("host").alias("named"))
             .agg(F.collect_set(F.length("path")).alias("lengths")))  # at most as many as the longest path has characters
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")),
                           lambda n: F.concat("named", F.substring("path", F.lit(1), n)))
    ranked = listed.select("rule", F.struct(
        F.length("rule").alias("length"), F.length("host").alias("host_length"),
        (F.col("action") == "block").alias("blocks"), "rule", "action").alias("rank"))
    hosts = _on_digest(addresses.select(*KEY, "path", F.explode(suffixes).alias("suffix")), "suffix", named, "named")
    return _on_digest(hosts.select(*KEY, F.explode(prefixes).alias("expression")), "expression", ranked, "rule")


def _host_suffixes(host: Column, most_labels: int) -> Column:
    """The endings of a host with up to ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                       lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def _on_digest(expressions: DataFrame, expression: str, rules: DataFrame, rule: str) -> DataFrame:
    """Join on the start of the digests of two columns, then compare the whole digests."""
    left = expressions.withColumn("digest", F.sha2(expression, 256))
    right = rules.withColumn("rule_digest", F.sha2(rule, 256))
    return (left.withColumn("short", _short(F.col("digest")))
            .join(bounded_broadcast(right.withColumn("rule_short", _short(F.col("rule_digest")))),
                  F.col("short") == F.col("rule_short"))
            .where(F.col("digest") == F.col("rule_digest")))


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, _SHORT_DIGITS), 16, 10).cast("long")
