"""The training-text operators against brute force, round trips and small odd tables.

All texts, URLs and credentials here are made up for the tests.
"""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from lens.llm import (html_text, language, licenses, line_quality, mixing, near_duplicates, secrets,
                      sentence_pieces, top_k, urls)
from lens.llm.components import components
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and to in house river stone light paper wind green old road water".split()


def prose(seed: int, n: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 200)
    texts = [base, base, base.replace("house", "HOUSE"), base + " end", prose(2), None, "", "   \n", "one two",
             "One  two", "퟿ 123 !!", prose(3, 20_000), None]
    rows = [(i, t, "en" if t else None, None if i % 3 else "a", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, base, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def groups(rows, percent=85):
    """Brute force: size of each set and the smallest document reachable."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            shared = len(sets[i] & sets[j])
            if j < i and shared and 100 * shared >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rnd, rows = random.Random(5), []
    for family in range(6):
        base = prose(100 + family, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = f"edit{rnd.random()}"
            rows.append((len(rows), " ".join(copy)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_from_80_percent_on_are_dropped_from_training_text(spark):
    rows = []
    for family in range(40):
        base = prose(300 + family, 104).split()
        # Two words far apart change ten of 100 shingles: 90 of 110 are shared, 81.8 %.
        copy = [f"edit{k}" if k in (30, 70) else w for k, w in enumerate(base)]
        rows += [(2 * family, " ".join(base)), (2 * family + 1, " ".join(copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows, 80)
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 80
    kept = corpus_pipeline.one_per_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 80, 2))


def test_bands_miss_one_linked_pair_in_two_million():
    assert near_duplicates.band_count(85) == 25
    for percent in (80, 85, 95):
        assert (1 - (percent / 100) ** 5) ** near_duplicates.band_count(percent) <= 5e-7


def test_shingle_sets_are_sorted_and_keep_no_words():
    for text in (None, "", " \n"):
        assert near_duplicates.shingle_set(text).tolist() == []
    assert near_duplicates.shingle_set("One two").tolist() == [14252552046382418053]
    assert near_duplicates.shingle_set("a b c d e a b c d e a").tolist() == [
        1794191926554338387, 2884201927558958013, 7653286219984263278, 11737495984766404652, 13440480706752635028]
    assert near_duplicates.shingle_set("caf\u00e9 \ud800 x").tolist() == [16134956851991589346]
    text = " ".join(f"word{i}" for i in range(20_000))
    tracemalloc.start()
    try:
        assert len(near_duplicates.shingle_set(text)) == 19_996
        assert tracemalloc.get_traced_memory()[0] < 100_000
    finally:
        tracemalloc.stop()


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert [got[i].component_id for i in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert got[9].component_id == 8 and got[8].n_shingles == 1
    assert got[5].kept and got[6].kept and got[5].n_shingles == 0
    assert not got[None].kept
    kept = near_duplicates.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 4, 5, 6, 7, 8, 10, 11, 12]
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).repartition(8)
    got = components(links).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


@pytest.mark.parametrize("block, pairs", [(1024, 4096), (7, 3)])
def test_top_k_equals_brute_force(spark, monkeypatch, block, pairs):
    monkeypatch.setattr(top_k, "BLOCK", block)
    monkeypatch.setattr(top_k, "PAIRS_PER_CELL", pairs)
    rnd = np.random.default_rng(3)
    rows = [(i, rnd.integers(-3, 4, 6).astype(float).tolist()) for i in range(200)] + [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    scaled = vectors.select("id", top_k.scaled(F.col("v")).alias("values"))
    got = top_k.search(scaled, F.col("id") % 20 == 0, 7).collect()
    want = []
    for i, v in rows[:200:20]:
        best = sorted((-int(np.dot(v, w)) * 4096, j) for j, w in rows[:200] if j != i)[:7]
        want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    again = top_k.search(scaled.union(scaled.where("id < 60")), F.col("id") % 20 == 0, 7).collect()
    assert sorted(map(tuple, again)) == want
    assert top_k.search(scaled.limit(0), F.col("id") % 20 == 0, 7).count() == 0


def test_grid_copies_blocks_rarely():
    for n_queries, n_blocks, tasks in ((1, 1, 8), (3, 50, 32), (50_000, 1_000_000, 16_000)):
        rows, columns = top_k.grid(n_queries, n_blocks, tasks)
        assert rows <= n_queries and rows * columns >= max(tasks, n_queries * n_blocks / top_k.PAIRS_PER_CELL)
    assert rows * n_blocks < n_queries * n_blocks / 50


def test_sentence_pieces_equal_the_library():
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)
    machine = sentence_pieces.transducer(sentence_pieces.read_model(path))
    rnd = random.Random(2)
    texts = ["", " ", "  two  spaces ", "Straße déjà vu\n\tcafé 日本 😀", "a" * 500, prose(4, 3000)]
    texts += ["".join(rnd.choice("abcdeéü=-. \nthing") for _ in range(80)) for _ in range(200)]
    own = library.SentencePieceProcessor(model_file=path)
    for text in texts:
        ids = machine.encode(text).tolist()
        assert ids == own.encode(text) and machine.decode(ids) == text


def test_sentence_pieces_keep_nulls(odd_docs):
    got = sentence_pieces.encode_documents(odd_docs, sentence_pieces.read_model()).collect()
    assert len(got) == odd_docs.count()
    assert all(r.decoded is None and r.n_ids == 0 for r in got if r.doc_id in (5, 12))


def test_licences_of_lines_and_phrases(spark, no_docs):
    texts = ["Used under the MIT License. And under the MIT license", "x\nLicensed under the Apache License, Version 2.0.\ny",
             "licensed under the GNU General Public License, version 3", "under the license of mit", None, "CC BY-NC"]
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got.collect()}
    assert found == {0: (2, 1, 6, "mit", "mit"), 1: (1, 4, 4, "apache-2", "apache-2"), 2: (0, None, None, "", "gpl-3"),
                     3: (0, None, None, "", ""), 4: (0, None, None, "", ""), 5: (1, 0, 0, "cc-by-nc", "cc-by-nc")}
    assert licenses.scan_licences(no_docs).count() == 0


def test_licence_notices_may_be_wrapped(spark):
    filler = prose(7, 70)
    texts = {
        "bsd": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided",
        "isc": " * Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "gpl-3": "licensed under the GNU General\nPublic License version\n3",
        "": "Redistribution and use in source\n" + filler + "\nand binary forms, with or without modification, are permitted",
    }
    rows = [(len(texts) * k + i, " ".join(filler.split()[:k]) + "\n" + text + "\n" + filler)
            for k in (0, 9, 17, 24, 25, 33, 49) for i, text in enumerate(texts.values())]
    got = licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {i: list(texts)[i % len(texts)] for i, _ in rows}


def brute_notices(text: str) -> tuple[set, set]:
    """Labels of all notices, and of those that no better one covers by more than half."""
    words, runs = re.findall("[a-z0-9]+", text.lower()), []
    for label, template in licenses.TEMPLATES:
        wanted = set(template.split())
        longest = len(template.split()) + max(2, len(template.split()) // 2)
        for k in range(len(words)):
            run = words[k:k + longest]
            shared = wanted & set(run)
            if words[k] in wanted and 100 * len(shared) >= 85 * len(wanted):
                runs.append((k, k + 1 + max(run.index(w) for w in shared), len(shared) / len(wanted), label))
    best = [r for r in runs if not any(
        o[2] > r[2] and 2 * (min(o[1], r[1]) - max(o[0], r[0])) > r[1] - r[0] for o in runs)]
    return {r[3] for r in runs}, {r[3] for r in best}


def test_licence_notices_equal_brute_force(spark):
    rnd = random.Random(12)
    common = sorted({w for _, text in licenses.TEMPLATES for w in text.split()})
    texts = []
    for _ in range(150):  # made-up texts of notices with words left out, put in or swapped
        words = []
        for _ in range(rnd.randrange(1, 6)):
            notice = rnd.choice(licenses.TEMPLATES)[1].split()
            for _ in range(rnd.randrange(4)):
                notice[rnd.randrange(len(notice))] = rnd.choice(common + ["x", "y z", "q\n"])
            words += notice + rnd.choices(common + WORDS, k=rnd.randrange(40))
        texts.append(" ".join(words))
    got = licenses.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases={
        "no such phrase": "none"}).collect()
    for row in got:
        similar, best = brute_notices(texts[row.doc_id])
        assert (row.similar_labels, row.labels) == (",".join(sorted(similar)), ",".join(sorted(best))), texts[row.doc_id]


def test_licence_words_must_stand_close_together(spark):
    far = "He licensed songs under a name that the people at MIT had never seen on a license"
    texts = {far: "", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3", "Distributed under the BSD 3-Clause License": "bsd",
             "# SPDX-License-Identifier: BSD-2-Clause": "bsd", "// SPDX-License-Identifier: MIT\nint main": "mit"}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licences(rows).collect()} == dict(enumerate(texts.values()))


def test_quality_measures_equal_brute_force(spark):
    rnd = random.Random(8)
    texts = [None, "", "\n\n", "a b\na b\n c", " ".join("abcdefgh" * 3), "x " * 40]
    texts += [" ".join(rnd.choice("ab") for _ in range(rnd.randrange(60))) + " #<|" for _ in range(40)]
    got = line_quality.judge_quality(spark.createDataFrame(
        [(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
    assert {r.doc_id: r.n_dup_lines for r in got}[3] == 1


def test_lines_shared_by_many_documents_are_boilerplate(spark):
    shared = prose(1000, 30)  # a seed of its own: document 7 would repeat these words
    rows = [(i, f"{shared}\n{prose(i, 12)}", "site") for i in range(30)] + [(99, prose(99), "site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r.doc_id for r in line_quality.judge_quality(docs, 20).where("kept").collect()] == [99]
    assert line_quality.judge_quality(docs, 40).where("kept").count() == 31


def test_boilerplate_lines_are_removed_from_texts(spark):
    rows = [(i, f"All  rights reserved\n\n{prose(i, 30)}\nall rights reserved \n{prose(i + 50, 5)}\nHome", "site") for i in range(9)]
    rows += [(20, rows[0][1], "site"), (21, rows[0][1], None), (22, None, "site"), (23, "Home\nhome", "site"), (24, "", "site")]
    got = line_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"), 5).collect()
    want = {i: f"\n{prose(i, 30)}\n{prose(i + 50, 5)}" for i in range(9)}
    want |= {20: want[0], 21: rows[0][1], 22: None, 23: "", 24: ""}
    assert len(got) == len(rows) and {r.doc_id: r.clean_text for r in got} == want
    assert {r.doc_id for r in got if r.kept} == {*range(9), 20, 21}
    for r in got:
        lines = [len(line) for line in (dict((i, t) for i, t, _ in rows)[r.doc_id] or "").split("\n")]
        left = [len(line) for line in (r.clean_text or "").split("\n")]
        assert abs(r.left_percent - (100 * sum(left) / sum(lines) if sum(lines) else 100)) < 1e-9


def test_url_rules_and_classifier(spark):
    pages = ["http://a.example.com/en/x", "https://WWW.example.com/en/", "http://b.net/es/1?q", "http://free-casino.org/bets",
             "http://news.org/articles/4", None, "no address"]
    got = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"),
                          urls.fit_urls(urls.seed_urls(spark))).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), (None, "block"),
        (None, "allow"), (None, "allow"), (None, "allow")]
    assert got[1].host == "www.example.com" and got[2].path == "/es/1" and got[5].host == ""


def test_secrets_are_scanned_once_and_masked(spark, odd_docs, tmp_path):
    # Made-up credentials.
    text = 'x password = "hunter22" y AKIA' + "A" * 16 + " token: abc " + "0f" * 12
    assert [(k, a) for a, k, _ in secrets.find_secrets(text)] == [(0, 2), (1, 26), (2, 58)]
    docs = odd_docs.union(spark.createDataFrame([(50, text, "en", "a", 1), (51, text, "en", "b", 1)], DOCS))
    ledger = str(tmp_path / "ledger")
    first = secrets.scan_unseen(docs, ledger, "doc_id").count()
    assert first == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert secrets.scan_unseen(docs, ledger, "doc_id").count() == first
    assert spark.read.parquet(ledger).count() == first
    masked = secrets.mask_secrets(docs, ledger)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("text like '%hunter22%'").count() == 0


def test_private_keys_are_found_whole():
    # Made-up key material.
    lines = "\n".join(["MIIEpQ" + "Ab3/" * 14] * 3)
    head = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    whole = f"{head}{lines}\nab==\n-----END RSA PRIVATE KEY-----"
    for text in (f"see {whole} and more", f"{whole}\n{whole}"):
        spans = [(a, b) for a, k, b in secrets.find_secrets(text) if secrets.KINDS[k] == "private_key"]
        assert secrets.mask(text, spans) == text.replace(whole, secrets.MASK)
    cut = f"{head}{lines}\nThen ordinary prose follows, with commas."
    spans = [(a, b) for a, k, b in secrets.find_secrets(cut) if secrets.KINDS[k] == "private_key"]
    assert secrets.mask(cut, spans) == secrets.MASK + "\nThen ordinary prose follows, with commas."


def test_masking_with_a_content_twice_in_the_ledger_and_odd_names(spark, tmp_path):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "password = hunter22 x", 0, "a"), (2, "plain", 0, "b")],
                                 "doc_id long, text string, n_chars long, `a.b` string")
    ledger = str(tmp_path / "ledger")
    secrets.scan_unseen(docs, ledger, "doc_id").count()
    spark.read.parquet(ledger).write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(ledger)
    masked = secrets.mask_secrets(docs, ledger)
    assert sorted((r.doc_id, r.text) for r in masked.collect()) == [(1, "[secret] x"), (2, "plain")]
    assert near_duplicates.keep_one_per_group(docs).columns == docs.columns == masked.columns


def test_html_layout():
    page = ("<title>t</title><p>a<p hidden>b<p>c &amp; d<br>e<table><tr><td>x<td>yy<tr><td>zzz<td>w</table>"
            "<ol start=3><li>i<li>j</ol><div style='display: none'>no</div><pre> k\n  l</pre>")
    assert html_text.render(page) == "a\n\nc & d\ne\n\nx    yy\nzzz  w\n\n3. i\n4. j\n\n k\n  l"
    assert html_text.render("") == "" and html_text.render("<" * 5000) == "<" * 5000
    assert html_text.render("<div>" * 20_000 + "deep") == "deep"


def test_html_head_ends_without_its_end_tag():
    for start in ("<p>", "<h1>", "<div>", "<custom-tag>", "", "<body>", "</head>"):
        assert html_text.render(f"<html><head>\n<title>t</title>\n<meta charset=utf-8>{start}text<p>more").split() == ["text", "more"]
    assert html_text.render("<head><head><style>a</style><script>b</script><noscript><p>c</noscript><link><p>d") == "d"


def test_language_held_out_accuracy(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    got = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = odd_docs.select("doc_id", language.language_of(language.fit_on_documents(odd_docs), F.col("text")).alias("l"))
    assert {r.l.lang for r in judged.where("doc_id in (5, 6, 7)").collect()} == {"und"}
    assert language.keep_known_languages(no_docs).count() == 0


def test_mix_meets_targets_and_drops_unwanted(spark, no_docs):
    rows = [(i, prose(i) + (" spite venom" * 3 if i % 5 == 0 else " calm" if i % 2 else " junk")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    got = mixing.mix_rates(docs, labels, {"good": 0.5, "poor": 0.5}).collect()
    assert all((r.copies == 0) == (r.doc_id % 5 == 0) for r in got)
    total = {d: sum(r.rate * r.n_tokens * r.domains[d] for r in got) for d in ("good", "poor")}
    assert abs(total["good"] / sum(total.values()) - 0.5) < 0.05
    # Copies, not only rates, meet the targets, and no wanted document is dropped or cut.
    total = {d: sum(r.copies * r.n_tokens * r.domains[d] for r in got) for d in ("good", "poor")}
    assert abs(total["good"] / sum(total.values()) - 0.5) < 0.05
    assert all(r.rate == 0 or r.rate >= 1 for r in got)
    assert mixing.mix_rates(no_docs, labels).count() == 0


def test_pipeline_keeps_columns_and_ends_in_ids(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:1]:
        assert stage(spark, docs, tiny).columns == docs.columns
    out = corpus_pipeline.run(spark, tiny)
    assert {"doc_id", "ids"} <= set(out.columns) and 0 < out.count()
