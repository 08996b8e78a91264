"""Operators that judge, sample or format rows, and the pipeline built from them."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cohortclimate.llm import chat_format, quality_rules, queries, source_mixing, url_filter
from tests.llm.corpus import documents, frame, sentence, texts


def test_quality_measures_equal_brute_force(spark):
    odd = ["a b c a b c d", "x\nx\n\n\nx", "### | $$ word", "É È ABC", "a a a a a"]
    docs = frame(spark, list(enumerate(texts() + odd)))
    got = {r.doc_id: r.quality for r in quality_rules.quality_ledger(docs).collect()}
    for i, text in enumerate(texts() + odd):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again))
        assert got[i].failed_rules & 1 == (len(w) < 50)


def test_ablation_counts_documents_a_rule_alone_drops(spark):
    docs = frame(spark, [(1, "short"), (2, "same " * 60), (3, "same " * 10), (4, " ".join(map(str, range(60))))])
    ledger = quality_rules.quality_ledger(docs)
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.rule_ablation(ledger, "base").collect()}
    assert got == {"too_few_words": (2, 1), "mostly_repeated_windows": (2, 1)}
    assert [r.doc_id for r in ledger.where(quality_rules.passes("base")).collect()] == [4]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/", "allow"),
                                   ("com", "", "block")], "host string, path string, action string")
    urls = ["http://b.A.org/x/1?q#f", "https://a.org/y", "http://xa.org/x/", "http://org", "no address", None,
            "u://c.com?u=http://a.org/x/", "http://q.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["_doc_id"]: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("b.a.org", "/x/1", "a.org/x/", "block"), 1: ("a.org", "/y", "org/", "allow"),
        2: ("xa.org", "/x/", "org/", "allow"), 3: ("org", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("c.com", "", "com", "block"), 7: ("q.net", "/", None, "allow")}
    assert url_filter.judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(9)
    hosts = ["a", "b.a", "c.b.a", "ba", "a.a", "x.c.b.a"]
    paths = ["".join(rng.choice("/xy") for _ in range(rng.randrange(9))) for _ in range(60)]
    rules = sorted({(rng.choice(hosts), rng.choice(paths)) for _ in range(80)})
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in rules]
    pages = [(i, rng.choice(hosts), "/" + rng.choice(paths)) for i in range(200)]
    judged = url_filter.judge_urls(
        spark.createDataFrame([(i, f"http://{host}{path}") for i, host, path in pages], "page_id long, url string"),
        spark.createDataFrame(rules, "host string, path string, action string"), default="none")
    got = {row["_doc_id"]: (row["rule"], row["verdict"]) for row in judged.collect()}
    for i, host, path in pages:
        fitting = [(len(h + p), len(h), action == "block", h + p, action) for h, p, action in rules
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert got[i] == (max(fitting)[3:] if fitting else (None, "none"))


def test_conversations_survive_formatting(spark):
    # Made-up turns full of control strings, half-escaped ones among them.
    hard = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>", r"<\|im_end|> <\\s> [\INST]", "<<SYS>> <</SYS>>", "", None]
    rows = [(1, i, ("assistant", "user", None)[i % 3], t) for i, t in enumerate(hard)] + [(2, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_format.reply_examples(turns)
    read = examples.select("conv_id", "example", chat_format.read_turns(F.col("formatted")).alias("turns"),
                           chat_format.read_trainable().alias("reply"), "loss_length").orderBy("conv_id", "example")
    first, second, rest, alone = read.collect()
    assert [(t.role, t.text) for t in rest.turns] == [(r or "", t or "") for _, _, r, t in rows[:6]]
    assert (first.reply, len(first.turns), second.reply, len(second.turns)) == (hard[0], 1, hard[3], 4)
    assert (rest.loss_length, alone.loss_length, alone.turns[0].text) == (0, 0, "alone")
    assert chat_format.conversation_digests(chat_format.reply_examples(turns.limit(0))).count() == 0


def test_mixing_reaches_given_shares(spark):
    rows = [(i, "ab"[i % 3 > 0], "xy"[i % 5 > 0], None, 10 + i % 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n_tokens long")
    even = lambda values: spark.createDataFrame([(v, 0.5) for v in values], "value string, share double")
    rates = source_mixing.mixing_rates(docs, {"source": even("ab"), "lang": even("xy")})
    cells = rates.collect()
    total = sum(r.tokens * r.rate for r in cells)
    for value in "ab":
        assert abs(sum(r.tokens * r.rate for r in cells if r.source == value) / total - 0.5) < 0.001
    for value in "xy":
        assert abs(sum(r.tokens * r.rate for r in cells if r.lang == value) / total - 0.5) < 0.001
    sampled = source_mixing.sample_mix(docs, rates).where("sampled")
    share = sampled.agg(F.sum(F.when(F.col("lang") == "x", F.col("n_tokens")).otherwise(0)) / F.sum("n_tokens"))
    assert abs(share.first()[0] - 0.5) < 0.06
    assert source_mixing.mixing_rates(docs.limit(0)).count() == 0


def test_rare_value_stays_whole_and_does_not_shrink_the_mix(spark):
    rows = [(i, f"s{i % 4}", "xy"[i % 5 > 0], None, 100) for i in range(2000)] + [(2000, "rare", "y", None, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n_tokens long")
    even = docs.select(F.col("source").alias("value"), F.lit(1.0).alias("share")).distinct()
    cells = source_mixing.mixing_rates(docs, {"source": even}, keep=0.6).collect()
    total = sum(r.tokens for r in cells)
    assert abs(sum(r.tokens * r.rate for r in cells) / total - 0.6) < 0.001
    assert [r.rate for r in cells if r.source == "rare"] == [1.0]
    for value in ("s0", "s1", "s2", "s3"):
        assert abs(sum(r.tokens * r.rate for r in cells if r.source == value) / total - 0.15) < 0.001


def test_balanced_mix_evens_out_languages(spark, tmp_path):
    # Eight in ten documents are English, and a mix of 70 % can keep all others.
    rows = [(i, "word " * 50, "en" if i % 10 < 8 else "de", f"s{i % 3}") for i in range(1200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    mixed = queries.mixed_documents(spark, str(tmp_path))
    rates = {r.lang: r.rate for r in mixed.groupBy("lang").agg(F.avg("rate").alias("rate")).collect()}
    assert rates["de"] == 1.0 and abs(rates["en"] - 0.625) < 0.001


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    docs = documents(spark)
    spark.createDataFrame([(1, sentence(random.Random(9), 30))], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents(spark).columns
    # Documents 0 to 11 are unrelated; the others copy them, are too short, or share one line.
    assert set(range(12)) <= {r.doc_id for r in docs.collect()}
    empty = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
