"""Held-out accuracy of the trained models, and odd or empty input to every operator."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, license_scan, line_rules, mixing, page_text, quality, simhash, toxicity, url_filter
from shelfwise.llm.common import fold, read_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def balanced_accuracy(rows, label: str) -> float:
    right = {c: [r.predicted == c for r in rows if r[label] == c] for c in (0, 1)}
    return sum(sum(v) / len(v) for v in right.values()) / 2


@pytest.mark.parametrize(("job", "label", "least"), [(toxicity.toxic_documents, "toxic", 0.9), (quality.document_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    rows = job(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    assert balanced_accuracy(rows, label) >= least


def test_line_rules_keep_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = line_rules.document_rules(spark, folder).where("n_words >= 50").join(read_table(spark, folder, "labels"), "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.2


def test_urls_without_a_rule_are_blocked_only_on_spam_hosts(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.1", "pages")
    site = F.regexp_extract(url_filter.url_parts(F.col("url"))[0], r"[^.]+\.[^.]+\.[^.]+$", 0)
    held_out = fold(site, 5) == 0
    judged = url_filter.filter_urls(spark, pages, holdout=held_out).where("rule is null")
    for rows in (judged.join(pages.where(held_out), "page_id", "left_semi").collect(), url_filter.filter_urls(spark, pages).where("rule is null").collect()):
        spam = [r.verdict for r in rows if any(w in r.host for w in url_filter.SPAM_WORDS)]
        clean = [r.verdict for r in rows if not any(w in r.host for w in url_filter.SPAM_WORDS)]
        assert len(clean) > 200 and len(spam) > 20
        assert clean.count("block") <= 0.02 * len(clean)
        assert spam.count("block") >= 0.98 * len(spam)


def test_urls_are_judged_by_given_examples(spark, data_root):
    rng = random.Random(8)
    # Made up: what tells the two kinds apart is the form of their paths, not a listed word.
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3))
    good = lambda: f"https://{word()}.example/{word()}/{word()}-{word()}"
    bad = lambda: f"https://{word()}.example/{rng.randrange(10**9)}/win{rng.randrange(10**5)}"
    examples = spark.createDataFrame([(f(), f is good) for f in (good, bad) for _ in range(300)] + [(None, True), (good(), None)], "url string, accepted boolean")
    held_out = [(n, good() if n % 2 else bad()) for n in range(200)]
    judged = url_filter.filter_urls(spark, spark.createDataFrame(held_out, "page_id int, url string"), examples=examples).collect()
    right = sum((r.verdict == "allow") == bool(r.page_id % 2) for r in judged)
    assert len(judged) == 200 and right >= 190


def test_a_listed_word_inside_another_is_no_sign_of_spam(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.1", "pages").select("page_id", "url")
    more = ["https://alphabets.example.com/en/1", "https://tibets-history.example.com/en/2", "https://best-bets.example.com/en/3"]
    more = spark.createDataFrame([(-n, url) for n, url in enumerate(more, 1)], "page_id long, url string")
    found = url_filter.filter_urls(spark, pages.unionByName(more)).where("page_id < 0").collect()
    assert {r.page_id: r.verdict for r in found} == {-1: "allow", -2: "allow", -3: "block"}


def test_toxic_sentence_is_located():
    insult, plain = "You utter nitwit.", "The weather is mild."  # made up for the test
    texts = [" ".join([plain] * 5 + [insult] * (i % 2) + [f"Number {i} is here."]) for i in range(60)]
    model = toxicity.fit(texts, [i % 2 for i in range(60)])
    score, found = toxicity.score_text(f"{plain} {insult} {plain}", model, toxicity._WordWeights(model.weights), 0.0)
    assert score > 0.5
    assert [(f["start"], f["end"]) for f in found] == [(20, 37)]


def test_factorisation_identity():
    import numpy as np

    rng = np.random.default_rng(3)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)), np.zeros(1), np.ones(1))
    ids, x = np.arange(9), rng.normal(size=9)
    pairs = sum(machine.factors[i] @ machine.factors[j] * x[i] * x[j] for i in range(9) for j in range(i))
    assert machine.logits(ids, x, np.array([0]))[0][0] == pytest.approx(0.3 + machine.linear @ x + pairs)


def test_scoring_keeps_no_memory_of_words():
    import tracemalloc

    import pyarrow as pa

    machine = quality.fit(["good words here", "| # bad"], [1, 0], steps=2)
    batches = lambda: (pa.array([" ".join(f"w{b}x{t}x{i}" for i in range(500)) for t in range(40)]) for b in range(6))
    tracemalloc.start()
    try:
        kept = [tracemalloc.get_traced_memory()[0] for _ in quality.score_batches(machine, batches(), rows_at_once=8)]
    finally:
        tracemalloc.stop()
    assert kept[-1] - kept[0] < 1_000_000  # 100,000 words more


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a " * 50_000, "en", "s", 9)]])
def test_empty_and_odd_tables(spark, rows):
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, 1, 0), (None, None, None)] if rows else [], LABELS)
    items = spark.createDataFrame([(1, None)] if rows else [], "item_id long, text string")
    n = len(rows)
    assert docs.select(toxicity.toxicity(toxicity.train(docs, labels), F.col("text")).alias("t")).where("t.score between 0 and 1").count() == n
    assert docs.select(line_rules.text_rules(line_rules.train(docs, labels), F.col("text")).alias("t")).where("t.kept is not null").count() == n
    assert quality.keep_good(spark, docs, labels).count() == n
    assert license_scan.scan_licenses(spark, docs).count() == n
    assert simhash.near_duplicates(spark, docs).count() == n
    assert decontaminate.drop_contaminated(spark, docs, items).count() == n
    assert mixing.mix(spark, docs, labels).count() >= n
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    assert page_text.main_text(spark, pages).count() == n
    assert url_filter.filter_urls(spark, pages).count() == n
