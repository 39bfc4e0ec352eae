"""Counts of word sequences as a weighted acyclic automaton.

A path from the start reads a sequence and ends in a node that weighs its count.
Sequences with the same beginning share its path. The nodes are kept level by
level in the byte order of their sequences, as arrays, so building, uniting,
cutting and composing automata are a few array operations for each level.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

#: Parent node in the level above, label (place of the word in ``words``), and weight of each node.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]
Path = tuple[bytes, ...]


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class CountAutomaton:
    def __init__(self, words: list[bytes], levels: list[Level]):
        self.words, self.levels = words, levels  # words sorted and distinct

    @classmethod
    def of_counts(cls, counts: dict[Path, int]) -> CountAutomaton:
        """The automaton of given sequences and their weights."""
        words = sorted({word for path in counts for word in path})
        place = {word: i for i, word in enumerate(words)}
        paths = [([place[word] for word in path], weight) for path, weight in counts.items()]
        node, levels = np.zeros(len(paths), np.int64), []
        for depth in range(max(map(len, counts), default=0)):
            here = np.array([i for i, (path, _) in enumerate(paths) if len(path) > depth])
            keys = node[here] * len(words) + [paths[i][0][depth] for i in here]
            found, node[here] = np.unique(keys, return_inverse=True)
            weights = np.zeros(len(found), np.int64)
            for i in here:
                if len(paths[i][0]) == depth + 1:
                    weights[node[i]] = paths[i][1]
            levels.append((found // len(words), found % len(words), weights))
        return cls(words, levels)

    @classmethod
    def of_runs(cls, words: list[bytes], first: np.ndarray, labels: np.ndarray, left: np.ndarray,
                longest: int) -> CountAutomaton:
        """Counts all runs of up to ``longest`` words of a text, each behind a first label of its own.

        ``labels`` are the text's words as places in ``words``, ``first`` the
        label before a run that starts there, and ``left`` how many words may
        follow from there, itself included.
        """
        starts, node, levels = np.flatnonzero(left > 0), np.zeros(len(labels), np.int64), []
        for depth in range(longest + 1):
            starts = starts[left[starts] >= depth]
            keys = node[starts] * len(words) + (labels[starts + depth - 1] if depth else first[starts])
            found, node[starts], counts = np.unique(keys, return_inverse=True, return_counts=True)
            levels.append((found // len(words), found % len(words), counts))
        return cls(words, levels)

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        """All sequences of the parts, with their weights summed."""
        words = sorted(set().union(*[part.words for part in parts]))
        place = {word: i for i, word in enumerate(words)}
        labels = [np.fromiter(map(place.__getitem__, part.words), np.int64, len(part.words)) for part in parts]
        nodes, levels = [np.zeros(1, np.int64)] * len(parts), []
        for depth in range(max((len(part.levels) for part in parts), default=0)):
            holding = [i for i, part in enumerate(parts) if len(part.levels) > depth]
            keys = [nodes[i][parts[i].levels[depth][0]] * len(words) + labels[i][parts[i].levels[depth][1]] for i in holding]
            found, node = np.unique(np.concatenate(keys), return_inverse=True)
            weights = np.zeros(len(found), np.int64)
            np.add.at(weights, node, np.concatenate([parts[i].levels[depth][2] for i in holding]))
            for i, own in zip(holding, np.split(node, np.cumsum([len(k) for k in keys])[:-1])):
                nodes[i] = own
            levels.append((found // len(words), found % len(words), weights))
        return cls(words, levels)

    def _keys(self, depth: int) -> np.ndarray:
        """Parent and label of each node as one number; ascending."""
        return self.levels[depth][0].astype(np.int64) * len(self.words) + self.levels[depth][1]

    def _before(self, bound: Path, keys: list[np.ndarray]) -> list[int]:
        """How many nodes of each level come before the beginning of ``bound`` of their length."""
        places, parent, exact = [], 0, True
        for depth, own in enumerate(keys):
            label = bisect_left(self.words, bound[depth]) if exact and depth < len(bound) else 0
            key = parent * len(self.words) + label
            parent = int(np.searchsorted(own, key))
            exact = (exact and depth < len(bound) and parent < len(own) and own[parent] == key
                     and label < len(self.words) and self.words[label] == bound[depth])
            places.append(parent)
        return places

    def cut(self, bounds: list[Path]) -> Iterator[tuple[int, CountAutomaton]]:
        """The automaton's parts between the sorted ``bounds``, each with the number of its range.

        A sequence belongs to the range after the last bound whose beginning of
        the same length is not greater. Parts also hold the beginnings of their
        sequences that belong elsewhere, with weight 0.
        """
        keys = [self._keys(depth) for depth in range(len(self.levels))]
        places = [[0] * len(keys), *[self._before(bound, keys) for bound in bounds], [len(k) for k in keys]]
        for number, (starts, ends) in enumerate(zip(places, places[1:])):
            if starts == ends:
                continue
            taken, low, high = [], 0, 0
            for depth in reversed(range(len(keys))):
                parents, labels, weights = self.levels[depth]
                start, end = starts[depth], ends[depth]
                # ``low`` and ``high`` bound the parents of the nodes taken below.
                low, high = (min(start, low), max(end, high)) if high > low else (start, end)
                own = np.arange(low, high)
                taken.append((parents[low:high], labels[low:high], np.where((own >= start) & (own < end), weights[low:high], 0), low))
                low, high = (int(parents[low]), int(parents[high - 1]) + 1) if high > low else (0, 0)
            taken.reverse()
            used = np.unique(np.concatenate([labels for _, labels, _, _ in taken]))
            yield number, CountAutomaton([self.words[i] for i in used], [
                (parents - (taken[depth - 1][3] if depth else 0), np.searchsorted(used, labels), weights)
                for depth, (parents, labels, weights, _) in enumerate(taken) if len(labels)])

    def find(self, asked: CountAutomaton) -> list[np.ndarray]:
        """Compose with ``asked``: for each of its nodes the place of the same sequence here, or -1."""
        place = {word: i for i, word in enumerate(self.words)}
        labels = np.array([place.get(word, -1) for word in asked.words], np.int64)
        at, found = np.zeros(1, np.int64), []
        for depth, (parents, marks, _) in enumerate(asked.levels):
            above, label = at[parents], labels[marks]
            own = self._keys(depth) if depth < len(self.levels) else np.zeros(0, np.int64)
            keys = above * len(self.words) + label
            places = np.minimum(np.searchsorted(own, keys), max(len(own) - 1, 0))
            hit = (above >= 0) & (label >= 0) & (own[places] == keys if len(own) else False)
            at = np.where(hit, places, -1)
            found.append(at)
        return found

    def paths(self, depth: int, node: np.ndarray) -> Iterator[Path]:
        """The sequences that end in the given nodes of a level."""
        path = []
        for level in reversed(range(depth + 1)):
            path.append([self.words[i] for i in self.levels[level][1][node]])
            node = self.levels[level][0][node]
        return zip(*reversed(path))

    def counts(self, least: int = 1) -> dict[Path, int]:
        """The sequences that weigh at least ``least``, and their weights."""
        found: dict[Path, int] = {}
        for depth, (_, _, weights) in enumerate(self.levels):
            node = np.flatnonzero(weights >= least)
            found.update(zip(self.paths(depth, node), weights[node].tolist()))
        return found

    def pack(self) -> bytes:
        levels = [(_small(np.diff(parents, prepend=0)), _small(labels), _small(weights)) for parents, labels, weights in self.levels]
        lengths = _small(np.fromiter(map(len, self.words), np.int64, len(self.words)))
        return zstandard.compress(pickle.dumps((b"".join(self.words), lengths, levels)), 3)

    @classmethod
    def unpack(cls, data: bytes) -> CountAutomaton:
        text, lengths, levels = pickle.loads(zstandard.decompress(data))
        ends = np.cumsum(lengths, dtype=np.int64).tolist()
        return cls([text[a:b] for a, b in zip([0, *ends], ends)], [
            (np.cumsum(parents, dtype=np.int64), labels.astype(np.int64), weights.astype(np.int64))
            for parents, labels, weights in levels])


def united(packed: Iterable[bytes]) -> CountAutomaton:
    return CountAutomaton.union([CountAutomaton.unpack(data) for data in packed])
