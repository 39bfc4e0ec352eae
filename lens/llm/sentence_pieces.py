"""SentencePiece encoding and decoding with a weighted transducer.

A model file compiles to a transducer: the normaliser writes spaces as a mark
and puts one before the text, each piece is an arc that reads its characters and
writes its id, and characters without a piece are read as bytes. A text is
composed with it character by character, and the path of least total weight
(tropical semiring) gives the ids. For unigram models an arc weighs its negative
score. For BPE models the weight is 0 if merging would leave the two neighbouring
pieces apart, and infinite otherwise, so the only path left is the merged one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lens.llm.common import read_table

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
#: Encoded words, and pairs of pieces, that a task remembers.
REMEMBERED = 1 << 18
#: Characters after which a task passes on the documents encoded so far.
SLICE_CHARACTERS = 1 << 21


def _fields(data: bytes):
    """(number, value) of the fields of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, data[at:at + size]
            at += size


class PieceTransducer:
    """The transducer of one SentencePiece model, given as the bytes of its file.

    Supports unigram and BPE models without character rewriting rules; other
    models raise ValueError.
    """

    def __init__(self, model: bytes):
        parts: dict[int, list] = {}
        for number, value in _fields(model):
            parts.setdefault(number, []).append(value)
        trainer = dict(_fields(parts.get(2, [b""])[0]))
        normaliser = dict(_fields(parts.get(3, [b""])[0]))
        self.kind = {1: "unigram", 2: "bpe"}.get(trainer.get(3, 1))
        if not self.kind or normaliser.get(2) or trainer.get(24):
            raise ValueError("only unigram and BPE models without rewriting rules are supported")
        self.mark_first = bool(normaliser.get(3, 1))
        self.squeeze = bool(normaliser.get(4, 1))
        self.written: list[bytes] = []  # what each id decodes to
        self.arcs: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        for number, piece in enumerate(parts.get(1, [])):
            fields = dict(_fields(piece))
            text, kind = fields.get(1, b"").decode(), fields.get(3, 1)
            score = float(np.frombuffer(fields.get(2, bytes(4)), "<f4")[0])
            self.written.append(text.replace(SPACE, " ").encode() if kind in (1, 4) else b"")
            if kind == 6:
                self.bytes[int(text[3:5], 16)] = number
            elif kind in (1, 4):
                self.arcs[text] = (number, score)
            elif kind == 2:
                self.unknown = number
        self.number = {text: number for text, (number, _) in self.arcs.items()}
        self.longest = max(map(len, self.arcs), default=1)
        # The longest piece that starts each start of a piece, and a tree that finds these starts in a word.
        self.starts: dict[str, str] = {}
        self.tree = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text in self.arcs:
            self.tree.add_word(text)
            for end in range(1, len(text) + 1):
                if (start := text[:end]) not in self.starts:
                    self.starts[start] = start if start in self.arcs else self.starts.get(start[:-1], "")
        characters = "".join(text for text in self.arcs if len(text) == 1)
        self.stray = re.compile(f"([^{re.escape(characters)}])" if characters else "(?s)(.)")
        for byte, number in self.bytes.items():
            self.written[number] = bytes((byte,))
        lowest = min((score for _, score in self.arcs.values()), default=0.0)
        self.fallback_weight = 10.0 - lowest
        # Where no piece holds a mark after another character, words are independent.
        if any(SPACE in text.lstrip(SPACE) for text in self.arcs):
            self.words = re.compile(r"(?s).+")
        else:
            self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.apart = lru_cache(maxsize=REMEMBERED)(self._apart)
        self.known: dict[str, tuple[int, ...]] = {}

    def normalise(self, text: str) -> str:
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.mark_first and text else "") + text.replace(" ", SPACE)

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best pair first, ends in just these two."""
        parts = [*left, *right]
        while True:
            best, at = None, 0
            for i in range(len(parts) - 1):
                arc = self.arcs.get(parts[i] + parts[i + 1])
                if arc and (best is None or arc[1] > best):
                    best, at = arc[1], i
            if best is None:
                return parts == [left, right]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _path(self, word: str) -> tuple[int, ...]:
        """The ids on the path of least weight through a normalised word."""
        pieces = self._free_path(word) if self.kind == "bpe" else self._light_path(word)
        try:
            return tuple(map(self.number.__getitem__, pieces))
        except KeyError:  # a character without a piece
            ids: list[int] = []
        for piece in pieces:
            if piece in self.number:
                ids.append(self.number[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(self.unknown)
        return tuple(ids)

    def _light_path(self, word: str) -> list[str]:
        """Pieces of least total weight, by the best way to each position."""
        weight, last = [0.0], [""]
        for end in range(1, len(word) + 1):
            weight.append(weight[end - 1] + self.fallback_weight)
            last.append(word[end - 1])
            for start in range(max(0, end - self.longest), end):
                arc = self.arcs.get(word[start:end])
                if arc and weight[start] - arc[1] < weight[end]:
                    weight[end], last[end] = weight[start] - arc[1], word[start:end]
        pieces, at = [], len(word)
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        return pieces[::-1]

    def _free_path(self, word: str) -> list[str]:
        """Pieces whose neighbours all stay apart, which is a path of weight 0.

        The search goes depth first, longest arc first. Only one such path leads
        to any position, so a position that leads nowhere is never tried again.
        A character without a piece never merges and parts the word.
        """
        if self.stray.search(word):
            return [piece for k, part in enumerate(self.stray.split(word)) if part
                    for piece in ([part] if k % 2 else self._free_path(part))]
        starts, apart, find = self.starts, self.apart, self.tree.longest_prefix
        pieces, dead, at, before = [], set(), 0, ""
        piece = starts[word[:find(word)]]
        while True:
            while piece and (dead and at + len(piece) in dead or before and not apart(before, piece)):
                piece = starts.get(piece[:-1])
            if piece:
                pieces.append(piece)
                at += len(piece)
                if at == len(word):
                    return pieces
                before, rest = piece, word[at:]
                piece = starts[rest[:find(rest)]]
            else:
                dead.add(at)
                piece = pieces.pop()
                at -= len(piece)
                before, piece = pieces[-1] if pieces else "", starts.get(piece[:-1])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        known = self.known
        words = self.words.findall(self.normalise(text))
        new = {word: self._path(word) for word in set(words).difference(known)}
        if len(known) < REMEMBERED:
            known.update(new)
            ids = map(known.__getitem__, words)
        else:  # what came first holds the frequent words
            ids = (known.get(word) or new[word] for word in words)
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def forget(self) -> None:
        """Free the memory of words and pairs met so far."""
        self.known.clear()
        self.apart.cache_clear()

    def decode(self, ids) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.mark_first and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, once for each Python process."""
    return PieceTransducer(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, their number, and the text decoded from them, for each row of ``docs``.

    Null texts have null ids and a null decoded text, and count as 0 ids. Both
    directions run in one pass over the rows, which leaves each task in small
    slices, so that long texts do not pile up as ids.
    """
    def encode(batches):
        machine = transducer(model)
        for batch in batches:
            ids, decoded, size = [], [], 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py()
                ids.append(None if text is None else machine.encode(text))
                decoded.append(None if text is None else machine.decode(ids[-1].tolist()))
                size += len(text or "")
                if size >= SLICE_CHARACTERS or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(row - len(ids), len(ids)), pa.array(ids, pa.list_(pa.int32())),
                        pa.array([0 if i is None else len(i) for i in ids], pa.int32()),
                        pa.array(decoded, pa.string())], ["doc_id", "ids", "n_ids", "decoded"])
                    ids, decoded, size = [], [], 0
        machine.forget()  # the worker may go on to other tasks

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, n_ids int, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as ids of the default model, and decoded again."""
    return encode_documents(read_table(spark, data_dir, "documents"), read_model())
