"""Token counts of whole texts, by a table of frequent pre-tokens and a cache for the rest.

A byte-level BPE tokenizer cuts a text into pre-tokens (words, numbers, runs of
signs or white space) and encodes each alone, so a text's count is the sum over
its pre-tokens. A few thousand of them make up most of any text: their lengths
are sent to all workers once. A worker encodes any other pre-token when it first
meets it and remembers the length for a while. Nothing is shuffled by pre-token.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import cached_property

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lens.llm.common import read_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: The table of frequent pre-tokens has at most so many entries, found in about so many texts. Both only affect speed.
TABLE_ENTRIES, TABLE_TEXTS = 1 << 15, 5000
#: A worker remembers so many other pre-tokens, none longer than this.
REMEMBERED, REMEMBERED_LENGTH = 1 << 17, 64
#: Longer texts are cut into parts of about so many characters, between two pre-tokens.
PART = 1 << 20

#: How byte-level BPE cuts text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter(dict):
    """Counts tokens as the tokenizer with the given definition (JSON) does, without added special tokens.

    The mapping itself holds the lengths of the frequent pre-tokens.
    """

    def __init__(self, definition: str, frequent: dict[str, int] | None = None):
        super().__init__(frequent or {})
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        if (parts["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or parts["normalizer"]
                or before.get("add_prefix_space") or not before.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.definition, self.rare = definition, {}
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in sorted(parts["added_tokens"], key=lambda t: -len(t["content"]))) or "(?!)")
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def __reduce__(self):
        return TokenCounter, (self.definition, dict(self))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(PRE_TOKENS)

    def splits_alike(self, part: str) -> bool:
        """Whether the pattern and the tokenizer class all characters alike, which differing Unicode versions may not."""
        if part.isascii():
            return True
        characters = set(part)
        for character in characters.difference(self.alike, self.unlike):
            probe = f"a{character}1{character}#{character} "
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            same = spans == [m.span() for m in self.pattern.finditer(probe)]
            (self.alike if same else self.unlike).add(character)
        return self.unlike.isdisjoint(characters)

    def __missing__(self, piece: str) -> int:
        count = self.rare.get(piece)
        if count is None:
            count = len(self.tokenizer.encode(piece, add_special_tokens=False))
            if len(piece) <= REMEMBERED_LENGTH:
                if len(self.rare) >= REMEMBERED:
                    self.rare.clear()
                self.rare[piece] = count
        return count

    def parts(self, text: str):
        """The text between special tokens, in parts that end where a pre-token ends."""
        for part in self.special.split(text):
            start = 0
            while len(part) - start > PART and (cut := regex.search(r"(?<=\S)(?= \S)", part, pos=start + PART)):
                yield part[start:cut.start()]
                start = cut.start()
            yield part[start:]

    def count(self, text: str) -> int:
        """The number of tokens of a text; a special token's own text is one token."""
        total = sum(1 for _ in self.special.finditer(text))
        for part in self.parts(text):
            if self.splits_alike(part):
                total += sum(map(self.__getitem__, self.pattern.findall(part)))
            else:
                total += len(self.tokenizer.encode(part, add_special_tokens=False))
        return total


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition; by default that of the byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def with_frequent(counter: TokenCounter, texts: DataFrame) -> TokenCounter:
    """``counter`` with the table of pre-tokens that are frequent in a sample of ``texts`` (one column)."""
    share = min(1.0, TABLE_TEXTS / max(1, texts.count()))

    def met(batches):
        for batch in batches:
            found = Counter()
            for text in batch.iloc[:, 0].dropna():
                for part in counter.parts(text):
                    found.update(counter.pattern.findall(part))
            yield pd.DataFrame(found.most_common(TABLE_ENTRIES), columns=["piece", "n"]).astype({"n": "int64"})

    top = texts.sample(share, seed=1).mapInPandas(met, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")) \
        .where(F.length("piece") <= REMEMBERED_LENGTH).orderBy(F.desc("n"), "piece").limit(TABLE_ENTRIES).collect()
    return TokenCounter(counter.definition, {r.piece: counter[r.piece] for r in top})


def token_count(docs: DataFrame, text: str = "text", definition: str | None = None) -> Column:
    """The number of tokens (long) of column ``text`` of ``docs``; 0 for null and empty texts."""
    column = docs[f"`{text}`"]
    counter = with_frequent(TokenCounter(definition or read_tokenizer()), docs.select(column))
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = shared.value
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(column)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is longer than a context of TOKEN_LIMIT tokens.

    Null texts count as empty. Repeated rows are counted alike.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(docs).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
