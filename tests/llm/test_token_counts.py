"""Token counts against the tokenizer library. All texts are made up for the tests."""

import pickle
import random

import pytest

from lens.llm import token_counts
from lens.llm.token_counts import TokenCounter
from tokenizers import Tokenizer

PARTS = ["<|endoftext|>", "<|endof", "|>", " ", "  ", "\n", "\t", "a", "The", " river", "é", "'s", "'ll", "'", "12", "#!", "日本", "😀",
         "　", "\x1c", "\u0085", "​", "\U000323b0", "՘"]


def texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(PARTS, k=rnd.randrange(40))) for _ in range(n)]


def library_counts(given: list[str]) -> list[int]:
    library = Tokenizer.from_str(token_counts.read_tokenizer())
    return [len(found) for found in library.encode_batch(given, add_special_tokens=False)]


@pytest.mark.parametrize("part", [1 << 20, 5])
def test_counts_equal_the_library(monkeypatch, part):
    monkeypatch.setattr(token_counts, "PART", part)
    monkeypatch.setattr(token_counts, "REMEMBERED", 20)
    given = texts(1, 1500) + ["", "word " * 30_000, " " * 3000, "x" * 3000]
    counter = pickle.loads(pickle.dumps(TokenCounter(token_counts.read_tokenizer(), {"The": 1})))
    assert [counter.count(text) for text in given] == library_counts(given)


def test_counts_of_a_table(spark):
    given = texts(2, 60) + [None, "", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "`a.b` long, text string, n_tokens string")
    got = docs.select("`a.b`", token_counts.token_count(docs).alias("n")).collect()
    assert [r.n for r in sorted(got)] == library_counts([t or "" for t in given])
    none = docs.limit(0)
    assert none.select(token_counts.token_count(none)).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(token_counts.read_tokenizer().replace('"add_prefix_space":false', '"add_prefix_space":true')
                     .replace('"add_prefix_space": false', '"add_prefix_space": true'))
