"""Operators with exact results against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from shelfwise.llm import decontaminate, license_scan, line_rules, mixing, page_text, simhash, tokens, url_filter

WORDS = "the of and to cc by general public license all rights reserved été A 9 b# | Licensed under NC 4.0 ends. x\n y\n\n".split(" ")
SCHEMA = "doc_id long, text string, row_key string, lang string"


def made_up_texts(n: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([0, 1, 2, 5, 40, 120]))) for _ in range(n)]
    return [None, "", " \n\t ", "\xa0", texts[5], texts[5], "word " * 30_000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and ordinary texts, with repeated rows and columns named like the operators' own."""
    rows = [(i, t, "x", "en") for i, t in enumerate(made_up_texts(60, 1))]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", "x", None), (None, None, None, None)], SCHEMA).repartition(3)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_license_phrases_stand_where_a_plain_search_finds_them(spark, docs):
    found = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in license_scan.scan_licenses(spark, docs).collect()}
    expected = set()
    for row in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row.text or ""))
        at = [(i, label) for p, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in at] or [None]
        expected.add((row.doc_id, len(words), len(at), min(places), max(places), ",".join(sorted({label for _, label in at}))))
    assert found == expected


def test_license_notice_with_an_extra_word_is_one_span(spark):
    text = "Text. This work is licensed under the very same GNU General Public License, version 3. More"
    rows = license_scan.scan_licenses(spark, spark.createDataFrame([(1, text), (2, "This work is fine")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "gpl", 2: ""}


def test_license_templates_may_have_any_length(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [(1, "Before. " + " ".join(words) + " after"), (2, " ".join(words[:150])), (3, " ".join(words[:200] + ["more"] + words[200:]))]
    rows = license_scan.scan_licenses(spark, spark.createDataFrame(texts, "doc_id long, text string"), [("long", " ".join(words))]).collect()
    assert {r.doc_id: (r.labels, round(r.score, 2)) for r in rows} == {1: ("long", 1.0), 2: ("", 0.0), 3: ("long", 0.99)}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    got = simhash.near_duplicates(spark, docs.where("doc_id is not null")).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    kept = simhash.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted(set(component.values()))


def test_chains_of_links_are_one_group(spark):
    rng = random.Random(4)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), 3)))
    signed = [p - (1 << 64) if p >> 63 else p for p in chain]
    groups = simhash.fingerprint_groups(spark, spark.createDataFrame([(p,) for p in signed], "print long"))
    assert groups.select("root").distinct().count() == 1


def test_keys_are_not_gathered_on_the_driver(spark, capsys):
    from pyspark.sql import functions as F

    simhash.links(spark.range(1000).select(F.xxhash64("id").alias("print"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprint_tables_are_not_gathered_on_the_driver(spark, capsys):
    docs = spark.createDataFrame([(1, "one and the same text"), (2, "one and the same text"), (3, None)], "doc_id long, text string")
    for found in (simhash.near_duplicates(spark, docs), simhash.keep_one_of_each(spark, docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_token_table_gives_back_every_text(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_tokens(docs, f"{scratch_dir}/tokens", path)
    got = sorted(tokens.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    expected = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in docs.collect())
    for row in got:
        ids = tuple(int.from_bytes(row.ids[i : i + 4], "little") for i in range(0, len(row.ids), 4))
        assert (row.start, row.n_tokens) == (start, len(ids))
        expected[(row.doc_id, ids)] -= 1
        start += len(ids)
    assert set(expected.values()) == {0}
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(r.doc_id for r in got if r.doc_id is not None)


def test_line_counts_match_plain_search(docs):
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = line_rules.read_lines(row.text)[0]
        assert tuple(counts.values()) == (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_viterbi_finds_the_best_of_all_labellings():
    import itertools

    import numpy as np

    rng = np.random.default_rng(2)
    for n in range(1, 8):
        field = line_rules.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        x = rng.normal(size=(n, 3))
        score = lambda y: sum(x[i] @ field.weights * y[i] for i in range(n)) + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(field.decode(x).astype(int)) == max(itertools.product((0, 1), repeat=n), key=score)


def test_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([5, 6, 9, 17, 33, 70, 150])] + [(98, None), (99, "")]
    long = [word() for _ in range(6000)]
    rows, expected = [(0, None), (1, ""), (2, " ".join(long))], set()
    for i, text in items[:7]:
        for at in (0, 1234, 6000):
            doc_id = 10 * (i + 1) + at % 7
            rows.append((doc_id, " ".join(long[:at]) + " " + text.upper().replace(" ", ", ") + ". " + " ".join(long[at:])))
            expected.add((doc_id, i))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contained_items(spark, docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.containment for r in found} == {1.0}
    assert {r.doc_id for r in decontaminate.drop_contaminated(spark, docs, table).collect()} == {0, 1, 2}


def test_short_benchmark_items_are_found_where_their_words_stand_in_a_row(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "blue whale"), (4, "to be or not"), (5, "?"), (6, None)], "item_id long, text string")
    texts = ["It is Paris, of course, as all know.", "The blue-whale is a large animal.", "A whale is blue and very large.", "To be, or not to be", "paris", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contained_items(spark, docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(0, 1, 1.0), (1, 2, 1.0), (3, 4, 1.0), (4, 1, 1.0)]


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://net": ("net", "", None, None),
        "http://www.example.com/de/a#b": ("www.example.com", "/de/a", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "ftp://a.org/fr/?q=://": ("a.org", "/fr/", "org/fr/", "allow"),
        "no scheme.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, text string")
    rows = {r.page_id: r for r in url_filter.filter_urls(spark, pages).collect()}
    assert len(rows) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict or verdict is None and rows[i].verdict in ("allow", "block")


def test_recurring_part_of_a_site_goes_and_shared_paragraphs_stay(spark):
    page = "<html><body><div><i>Our shop</i> is open</div><article><h1>T{0}</h1><p>Said by all&amp;sundry.<p>Own  {0}<div>Like us</div></article></body>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(6)] + [(9, "http://b.example/", page.format(9)), (10, None, None), (11, "", "")]
    out = page_text.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in out}
    assert texts[3] == "T3\nSaid by all&sundry.\nOwn 3"
    assert texts[9] == "T9\nSaid by all&sundry.\nOwn 9\nLike us"
    assert texts[10] == texts[11] == ""


def test_site_part_goes_from_every_place_it_stands_in(spark):
    page = "<article><div>Like us</div><p>Own {0}</p><div>Like us</div></article>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(6)]
    out = page_text.main_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text, r.n_templates) for r in out} == {(i, f"Own {i}", 1) for i in range(6)}


def test_rates_reach_the_target_shares(spark):
    rng = random.Random(6)
    words = {"en": ["the", "and", "of", "with"], "de": ["der", "und", "von", "mit"]}
    rows = [(i, " ".join(rng.choices(words["en" if i % 5 else "de"] + (words["de"] if i % 7 == 0 else []), k=50)), "en" if i % 5 else "de") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "en")], "doc_id long, text string, domain string")
    rates = mixing.document_rates(spark, docs, docs.limit(150), {"en": 0.5, "de": 0.5}).collect()
    assert len(rates) == 202
    totals = {d: sum(r.rate * r.n_words * r.shares[d] for r in rates) for d in ("en", "de")}
    assert totals["en"] == pytest.approx(totals["de"], rel=0.01)
    assert min(r.rate for r in rates) >= 0


def test_fold_is_the_checksum_of_the_id(spark):
    from pyspark.sql import functions as F

    from shelfwise.llm.common import fold

    rows = spark.range(50).select("id", fold(F.col("id"), 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in rows)


def test_each_notice_gets_its_own_label_only(spark):
    texts = list(enumerate(f"Words before. {text}. Words after, in a row" for _, text in license_scan.TEMPLATES))
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, (label, _) in enumerate(license_scan.TEMPLATES):
        assert set(found[i].labels.split(",")) == {label, *filter(None, found[i].base_labels.split(","))}
    plain = [(1, "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
             (2, "MIT: Released under the MIT License. Licensed under the Apache License, Version 2.0.")]
    rows = license_scan.scan_licenses(spark, spark.createDataFrame(plain, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "gpl", 2: "apache,mit"}


def test_stages_give_back_columns_named_like_their_own(spark):
    names = ["row_key", "copies", "repeat", "copy_of_row", "row", "lang"]
    rows = [(i, f"the {i} word and {i * 7} of text {i % 5} here " * (i + 1), *(f"{n}{i}" for n in names)) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, "the 3 word and 21 of text 3 here"), (2, "word")], "item_id long, text string")
    labels = spark.createDataFrame([(i,) for i in range(12)], "doc_id long")
    targets = {"lang1": 0.5, "lang2": 0.5}
    for out in (simhash.keep_one_of_each(spark, docs), decontaminate.drop_contaminated(spark, docs, items), mixing.mix(spark, docs, labels, targets)):
        assert out.columns == docs.columns
        kept = {tuple(r) for r in out.collect()}
        assert kept and kept <= set(rows)
    assert {r.doc_id for r in decontaminate.drop_contaminated(spark, docs, items).collect()} == set(range(12)) - {3}


def test_rates_reach_the_targets_by_true_domain(spark):
    rng = random.Random(7)
    common = [f"c{i}" for i in range(30)]
    own = {d: [f"{d}{i}" for i in range(60)] for d in ("en", "de", "fr")}
    rows = []
    for i in range(600):
        domain = rng.choices(["en", "de", "fr"], [6, 3, 1])[0]
        rows.append((i, " ".join(rng.choices(own[domain] + common, k=rng.randint(20, 80))), domain))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    goal = {"en": 0.5, "de": 0.2, "fr": 0.3}
    rates = mixing.document_rates(spark, docs, docs.where("doc_id < 200"), goal).collect()
    totals = Counter()
    for r in rates:
        totals[rows[r.doc_id][2]] += r.rate * r.n_words
    assert all(abs(totals[d] / totals.total() - share) < 0.02 for d, share in goal.items())
    with pytest.warns(UserWarning, match="instead of"):
        mixing.document_rates(spark, docs.where("domain = 'en'"), docs.where("doc_id < 200"), {"en": 0.5, "fr": 0.5})


def test_repeated_rows_add_one_to_a_labelled_sample(spark):
    from shelfwise.llm.common import labelled_sample

    docs = spark.createDataFrame([(1, "a")] * 500 + [(2, "b"), (3, None), (4, "x" * 300_000), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (4, 0), (None, 1)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 10)
    assert sample[["doc_id", "text", "label"]].values.tolist() == [[1, "a", 1], [2, "b", 0]]
