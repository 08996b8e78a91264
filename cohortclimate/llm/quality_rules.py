"""Document quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is judged once; the outcome is one
integer per document in which bit *b* is set if the rule with that bit failed.
A policy is a named, versioned set of rules. Applying a policy, changing it or
asking what a rule contributes only compares bits of the stored ledger and
never reads a text again.

Everything runs inside one row, so no document depends on another and nothing
is shuffled until an ablation sums the ledger.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.text import spaced_words

_WINDOW = 3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A rule with its fixed bit; ``fails`` is SQL over the measures."""

    name: str
    bit: int
    fails: str


# Bits are stored in ledgers: give a new rule the next free bit, never reuse one.
RULES = (
    Rule("too_few_words", 0, "n_words < 50"),
    Rule("mostly_repeated_windows", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > 2 * n_words"),
    Rule("mostly_upper_case", 3, "2 * n_upper > word_chars"),
    Rule("endless_words", 4, "word_chars > 30 * n_words"),
)

# Versions are never edited once used; a change is a new version.
POLICIES = {
    "base": ("too_few_words", "mostly_repeated_windows"),
    "v1": ("too_few_words", "mostly_repeated_windows", "many_symbols", "mostly_upper_case",
           "endless_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return reduce(lambda mask, name: mask | bits[name], POLICIES[policy], 0)


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures and ``failed_rules``.

    One row per input row, repeated rows included; other columns are kept, and
    a column already called ``quality`` is replaced. A null or empty text
    measures zero everywhere and fails ``too_few_words`` only.

    Measures: ``n_words`` words between white space; ``word_chars`` characters
    in them; ``n_symbols`` characters of ``#*$%&|<>``; ``n_upper`` upper-case
    letters; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words inside a three-word window that occurs more than
    once in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Each step is its own projection so that arrays used several times are built once.
    steps = (
        docs.withColumn("quality", F.struct(spaced_words(body).alias("words")))
        .withColumn("quality", F.struct(
            F.size("quality.words").cast("long").alias("n_words"),
            F.char_length(F.array_join("quality.words", "")).cast("long").alias("word_chars"),
            _count_only(body, r"#*$%&|<>").alias("n_symbols"),
            _count_only(body, r"\p{Lu}").alias("n_upper"),
            _repeated_lines(body).alias("n_dup_lines"),
            F.transform("quality.words", lambda word: F.xxhash64(word)).alias("hashes")))
        .withColumn("quality", F.col("quality").withField(
            "windows", _sorted_windows(F.col("quality.hashes"))))
        .withColumn("quality", F.col("quality").withField(
            "repeats", _repeat_starts(F.col("quality.windows"))))
        .withColumn("quality", F.col("quality").withField(
            "n_repeat_words", _covered(F.col("quality.repeats"))))
        .withColumn("quality", F.struct(*(F.col(f"quality.{name}") for name in MEASURES)))
    )
    judged = steps.withColumn("quality", F.col("quality").withField("failed_rules", _failure_bits()))
    # Filters stay above an explode. Below it, Spark would put the expression of every
    # measure into the filter, once for each use and each use within that.
    others = [F.col(name) for name in judged.columns if name != "quality"]
    return judged.select(*others, F.explode(F.array("quality")).alias("quality"))


def passes(policy: str, ledger: str = "quality") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(f"{ledger}.failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes, from stored bits alone.

    Per rule: ``n_failed`` documents that fail it, and ``n_only`` documents
    that fail no other rule of the policy, which would come back without it.
    An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    chosen = [rule for rule in RULES if rule.name in POLICIES[policy]]
    failed = F.col("quality.failed_rules").bitwiseAND(F.lit(mask))
    sums = ledger.agg(*(
        F.struct(F.count_if(failed.bitwiseAND(F.lit(1 << rule.bit)) != 0).alias("n_failed"),
                 F.count_if(failed == 1 << rule.bit).alias("n_only")).alias(rule.name)
        for rule in chosen))
    return sums.select(F.inline(F.array(*(
        F.struct(F.lit(rule.name).alias("rule"), f"{rule.name}.n_failed", f"{rule.name}.n_only")
        for rule in chosen))))


def _failure_bits() -> Column:
    def judged(condition: str) -> Column:
        for name in MEASURES:
            condition = condition.replace(name, f"quality.{name}")
        return F.expr(condition)

    return reduce(Column.bitwiseOR, (
        F.when(judged(rule.fails), F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0).cast("long"))
        for rule in RULES))


def _count_only(text: Column, characters: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _sorted_windows(hashes: Column) -> Column:
    """(hash, start) of every word window, equal windows side by side."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (_WINDOW - 1), F.lit(0)))
    return F.sort_array(F.transform(starts, lambda first, i: F.struct(
        F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, _WINDOW))).alias("window"),
        i.alias("start"))))


def _repeat_starts(windows: Column) -> Column:
    """Starts, in order, of the windows that occur more than once."""
    same = lambda window, j: F.coalesce(F.get(windows, j)["window"] == window["window"], F.lit(False))
    repeated = F.filter(windows, lambda window, j: same(window, j - 1) | same(window, j + 1))
    return F.sort_array(F.transform(repeated, lambda window: window["start"]))


def _covered(starts: Column) -> Column:
    """Number of words inside the windows that begin at ``starts``."""
    own = F.transform(starts, lambda start, j: F.least(
        F.lit(_WINDOW), F.coalesce(F.get(starts, j + 1) - start, F.lit(_WINDOW))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, words: total + words)
