"""Mix documents from many sources to target shares of tokens.

Tokens are summed per cell, a combination of source, language and topic.
Iterative proportional fitting scales the cells until each source, language and
topic has its target share of all tokens. A document is then sampled with a
probability in proportion to its cell's scale, so the expected tokens of the
sample have the fitted shares.

The sample's size is given. A value with fewer tokens than its share of the
sample stays whole and the others make up for it, so a rare value never shrinks
the sample.

Only the table of cells is iterated on; its steps are partial sums and joins.
Each round is written and read again, so that its plan and Spark's estimate of its
size start anew instead of growing with every round.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.functions.hashing import seeded_uniform
from cohortclimate.llm.storage import written
from cohortclimate.llm.text import spaced_words
from cohortclimate.operators.joins import bounded_broadcast

STRATA = ("source", "lang", "topic")
# Targets flatten the natural shares by this power: 1 keeps them, 0 makes them equal.
FLATTENING = 0.9
TOLERANCE, MAX_ROUNDS = 0.001, 30
# Share of all tokens that a balanced mix keeps.
KEPT = 0.7
# Shares of a balanced mix, in which every source has the same share.
LANG_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
TOPIC_SHARES = {"general": 0.7, "legal": 0.1, "tables": 0.1, "contacts": 0.1}
# Cells beside whole ones keep at least this part of the rate that their values need.
LEAST = 0.1
# Fitting ends when a round leaves more than this part of the gap.
STALLED = 0.95

# Marker patterns of topics, tried in this order.
TOPICS = (
    ("legal", r"(?i)licen[cs]e|copyright|warrant"),
    ("tables", r"\|[^|\n]*\|[^|\n]*\|"),
    ("contacts", r"@[0-9A-Za-z-]+\.|\+?[0-9][0-9 ()-]{7,}[0-9]"),
)


def topic(text: Column) -> Column:
    """A coarse topic read from marker patterns; ``general`` without one or for null."""
    found = reduce(lambda case, t: F.when(text.rlike(t[1]), t[0]).otherwise(case),
                   reversed(TOPICS), F.lit("general"))
    return F.coalesce(F.when(text.isNotNull(), found), F.lit("general"))


def mixing_rates(measured: DataFrame, targets: dict[str, DataFrame] | None = None,
                 strata: tuple[str, ...] = STRATA, tokens: str = "n_tokens",
                 keep: float | None = None) -> DataFrame:
    """Per cell: its ``tokens`` and the ``rate`` in [0, 1] at which to sample it.

    ``targets`` gives per stratum a table (value, share). Without one, and for
    values it leaves out, a value's share is its natural share of tokens to the
    power ``FLATTENING``. Shares are scaled to a sum of 1. Null is a value like
    any other. Cells without tokens get the rate 1,
    as their documents do not change the mix. An empty table gives no cells.

    ``keep`` is the share of all tokens to sample. Values too small for their
    target are then sampled whole. Where the targets of several strata exclude
    each other, the rates come as close as they can. Without ``keep`` every
    target is met exactly, and the rarest value limits the size of the sample.
    """
    cells = written(measured.groupBy(*strata).agg(F.sum(F.coalesce(tokens, F.lit(0))).alias("tokens")))
    for name in strata:
        cells = _with_share(cells, name, (targets or {}).get(name))
    wanted = reduce(and_, (F.col(f"_share_{name}") > 0 for name in strata))
    cells = written(cells.withColumn("fitted", F.when(wanted, F.col("tokens")).otherwise(0).cast("double")))
    total, available = cells.agg(F.sum("tokens"), F.sum("fitted")).first()
    size = min((1.0 if keep is None else keep) * (total or 0), available or 0.0)
    for name in strata:
        cells = _with_target(cells, name, size, whole=keep is not None)
    cells = written(
        cells.withColumn("held", reduce(or_, (F.col(f"_whole_{name}") for name in strata)))
        .withColumn("most", F.when(F.lit(keep is not None), F.col("tokens").cast("double")))
        .withColumn("least", F.col("most") * LEAST * F.least(F.lit(1.0), *(f"_rate_{name}" for name in strata))))
    gap = float("inf")
    for _ in range(MAX_ROUNDS):
        for name in strata:
            cells = _scaled(cells, name)
        cells = written(cells)
        before, gap = gap, _largest_gap(cells, strata)
        if gap <= TOLERANCE or gap > STALLED * before:
            break
    ratio = F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens"))
    top = (cells.agg(F.max(ratio)).first()[0] or 1.0) if keep is None else 1.0
    return cells.select(*strata, "tokens", F.coalesce(ratio / F.lit(top), F.lit(1.0)).alias("rate"))


def balanced_targets(measured: DataFrame) -> dict[str, DataFrame]:
    """Target shares of a balanced mix for ``mixing_rates``."""
    def table(shares: dict[str, float]) -> DataFrame:
        return measured.sparkSession.createDataFrame(list(shares.items()), "value string, share double")

    sources = measured.select(F.col("source").alias("value")).distinct().withColumn("share", F.lit(1.0))
    return {"source": sources, "lang": table(LANG_SHARES), "topic": table(TOPIC_SHARES)}


def sample_mix(measured: DataFrame, rates: DataFrame, strata: tuple[str, ...] = STRATA,
               doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """``measured`` with its sampling ``rate`` and whether it is ``sampled``.

    The draw depends on the seed and the document id only, so it is the same on
    every run and for repeated rows of an id.
    """
    cells = rates.select(*(F.col(name).alias(f"_{name}") for name in strata), "rate")
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in strata))
    draw = seeded_uniform(seed, "mix", F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    return (measured.drop("rate", "sampled").join(bounded_broadcast(cells), same, "left")
            .drop(*(f"_{name}" for name in strata))
            .withColumn("sampled", draw < F.col("rate")))


def measured_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``topic`` and its number of words as ``n_tokens``."""
    return (docs.withColumn("topic", topic(F.col(text)))
            .withColumn("n_tokens", F.size(spaced_words(F.col(text))).cast("long")))


def _with_share(cells: DataFrame, name: str, target: DataFrame | None) -> DataFrame:
    """Add the share that each value of a stratum should have, not yet scaled to a sum of 1."""
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    values = cells.groupBy(F.col(name).alias("_value")).agg(F.sum("tokens").alias("_mass"))
    share = F.pow(F.col("_mass") / F.lit(max(total, 1)), F.lit(FLATTENING))
    if target is not None:
        given = target.select(F.col("value").alias("_given"), F.col("share").alias("_share"))
        values = values.join(given, F.col("_value").eqNullSafe(F.col("_given")), "left")
        share = F.coalesce("_share", share)
    values = values.select("_value", share.alias(f"_share_{name}"))
    return cells.join(values, cells[name].eqNullSafe(values["_value"]), "left").drop("_value")


def _with_target(cells: DataFrame, name: str, size: float, whole: bool) -> DataFrame:
    """Add the tokens that the cells of each value of a stratum should sum to.

    With ``whole``, values that have fewer tokens than their share of ``size``
    give all of them, and the rest is shared out among the others.
    """
    values = cells.where("fitted > 0").groupBy(F.col(name).alias("_value")).agg(
        F.sum("fitted").alias("_mass"), F.first(f"_share_{name}").alias("_share"))
    level, small = 0.0, F.lit(False)
    while True:
        given, shares = values.agg(F.sum(F.when(small, F.col("_mass")).otherwise(0.0)),
                                   F.sum(F.when(~small, F.col("_share")).otherwise(0.0))).first()
        higher = (size - given) / shares if shares else level
        if higher <= level * (1 + 1e-9):
            break
        level = higher
        if not whole:
            break
        small = F.col("_mass") <= F.col("_share") * F.lit(level)
    to = F.when(small, F.col("_mass")).otherwise(F.col("_share") * F.lit(level))
    values = values.select("_value", to.alias(f"_to_{name}"), (to / F.col("_mass")).alias(f"_rate_{name}"),
                           small.alias(f"_whole_{name}"))
    return (cells.join(values, cells[name].eqNullSafe(values["_value"]), "left").drop("_value")
            .fillna(0.0, [f"_to_{name}", f"_rate_{name}"]).fillna(False, [f"_whole_{name}"]))


def _sums(cells: DataFrame, name: str) -> DataFrame:
    return cells.groupBy(F.col(name).alias("_value")).agg(
        F.sum("fitted").alias("_sum"), F.sum(F.when(F.col("held"), F.col("fitted")).otherwise(0.0)).alias("_held"),
        F.first(f"_to_{name}").alias("_wanted"))


def _scaled(cells: DataFrame, name: str) -> DataFrame:
    """Scale the cells that are not held so that each value of one stratum has its target."""
    sums = _sums(cells, name).drop("_wanted")
    free = F.col("_sum") - F.col("_held")
    factor = F.when(free > 0, F.greatest(F.col(f"_to_{name}") - F.col("_held"), F.lit(0.0)) / free).otherwise(0.0)
    # Null bounds do not count.
    scaled = F.greatest(F.least(F.col("fitted") * factor, F.col("most")), F.col("least"))
    return (cells.join(sums, cells[name].eqNullSafe(sums["_value"]))
            .withColumn("fitted", F.when(F.col("held") | (F.col("fitted") == 0), F.col("fitted")).otherwise(scaled))
            .drop("_value", "_sum", "_held"))


def _largest_gap(cells: DataFrame, strata: tuple[str, ...]) -> float:
    """Largest relative distance between a sum and its target."""
    gaps = reduce(DataFrame.unionByName, (
        _sums(cells, name).where("_wanted > 0")
        .select(F.abs(F.col("_sum") / F.col("_wanted") - 1).alias("gap")) for name in strata))
    return gaps.agg(F.max("gap")).first()[0] or 0.0
