"""Phrase collocations and the count automaton behind them, against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from lens.llm import collocations
from lens.llm.count_automaton import CountAutomaton


def brute_force(docs, least=30, top=2000):
    f, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    good = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= least}
    covered = defaultdict(int)
    for (lang, words), a in good.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = lang, words[i:i + n]
                covered[part] = max(covered[part], a)
    rows = defaultdict(list)
    for (lang, words), a in good.items():
        if 100 * covered[lang, words] < 80 * a:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score) for lang in sorted(rows)
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows[lang])[:top], 1)]


def made_up_texts(seed=3, n=220):
    rnd = random.Random(seed)
    words = ["new", "York", "NEW", "york", "state", "of", "the", "art", "é", "a\x01b", "日本", "x" * 40]
    docs = []
    for i in range(n):
        parts = [rnd.choice(["new york city", "of the", "state of the art", rnd.choice(words), rnd.choice(words)]) for _ in range(60)]
        docs.append((rnd.choice(["en", "en", "fr", None]), "".join(p + rnd.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for p in parts)))
    return docs + [("en", None), ("en", ""), (None, " . "), ("odd", "once"), docs[0]]


def test_phrases_equal_brute_force(spark):
    docs = made_up_texts()
    rows = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "rank long, lang string, text string").repartition(5)
    for nodes in (10**9, 900):  # one range, and many that cut through common beginnings
        got = collocations.collocations(rows, range_nodes=nodes)
        assert [tuple(r) for r in got.orderBy("lang", "rank").collect()] == brute_force(docs)
    few = collocations.collocations(rows, least=40, per_language=5).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in few] == brute_force(docs, 40, 5)


def test_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(none).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None), (None, "two words")], none.schema)).count() == 0


def test_cut_and_united_automata_hold_the_same_counts():
    texts, some = collocations.Runs(), collocations.Runs()
    for i, (lang, text) in enumerate(made_up_texts(8, 40)):
        for runs in (texts, some)[:1 + i % 2]:
            runs.add(lang or "und", text or "")
    whole = texts.count()
    counts = whole.counts()
    rnd = random.Random(1)
    for n in (0, 1, 5, 60):
        bounds = sorted(rnd.sample(sorted(counts), n))
        parts = [CountAutomaton.unpack(part.pack()) for _, part in whole.cut(bounds)]
        assert CountAutomaton.union(parts).counts() == counts
        assert sum(len(part.counts()) for part in parts) == len(counts)
        others = dict(some.count().cut(bounds))
        for number, part in whole.cut(bounds):
            if number in others:
                assert set(others[number].counts()) <= set(part.counts())
    assert CountAutomaton.of_counts(counts).counts() == counts
    found = whole.find(CountAutomaton.of_counts({(b"en", b"new"): 1, (b"en", b"none"): 1, (b"xx",): 1}))
    assert [list(at >= 0) for at in found] == [[True, False], [True, False]]
