"""Linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

OUTSIDE = "O"


def shape(word: str) -> str:
    """Letters become x or X, digits d with their number; runs over four get a plus."""
    kinds = ("d" if "0" <= c <= "9" else "X" if c.isupper() else "x" if c.isalpha() else c
             for c in word[:200])
    found = []
    for kind, run in groupby(kinds):
        length = sum(1 for _ in run)
        found.append(kind + ("+" if length > 4 else str(length) if kind == "d" else ""))
    return "".join(found)


def word_features(shapes: list[str], digits: list[int], k: int, before: str,
                  after: str) -> tuple[str, ...]:
    """What the model sees of word ``k``: its own and its neighbours' shapes, and clue words."""
    left = shapes[k - 1] if k else "<" + before
    right = shapes[k + 1] if k + 1 < len(shapes) else ">" + after
    own = shapes[k]
    return ("bias", f"own {own}", f"left {left}", f"right {right}", f"before {before}",
            f"signs {''.join(sorted(set(own) - set('dxX+0123456789')))}",
            f"digits {min(digits[k], 20)}", f"all digits {min(sum(digits), 24)}",
            f"letters {'x' in own or 'X' in own}", f"words {min(len(shapes), 6)}")


@dataclass
class Chain:
    """A sequence of words and the words around it, with labels when it is an example."""

    words: list[str]
    before: str = ""
    after: str = ""
    labels: list[str] = field(default_factory=list)

    def features(self) -> list[tuple[str, ...]]:
        shapes = [shape(w) for w in self.words]
        digits = [sum("0" <= c <= "9" for c in w) for w in self.words]
        clues = [w.lower().strip(".,:;()\"'")[:20] for w in (self.before, self.after)]
        return [word_features(shapes, digits, k, *clues) for k in range(len(self.words))]


class ConditionalRandomField:
    """Labels are scored by their word's features and by the label before them."""

    def __init__(self, labels: list[str], features: Iterable[str]):
        self.labels = labels
        self.index = {f: k for k, f in enumerate(sorted(set(features)))}
        self.weights = np.zeros((len(self.index), len(labels)))
        self.moves = np.zeros((len(labels) + 1, len(labels)))  # the last row starts a chain
        for a, first in enumerate([*labels, OUTSIDE]):
            for b, second in enumerate(labels):
                if second[0] == "I" and first[1:] != second[1:]:
                    self.moves[a, b] = -1e4  # a span can't begin with its inside

    def _scores(self, features: tuple[str, ...]) -> np.ndarray:
        known = [self.index[f] for f in features if f in self.index]
        return self.weights[known].sum(axis=0)

    @classmethod
    def fit(cls, chains: list[Chain], l2: float = 0.02, steps: int = 150,
            rate: float = 0.3) -> ConditionalRandomField:
        """Maximise the labels' penalised likelihood by AdaGrad steps over all chains."""
        seen = [c.features() for c in chains]
        labels = sorted({label for c in chains for label in c.labels} | {OUTSIDE})
        model = cls(labels, (f for chain in seen for word in chain for f in word))
        known = [[[model.index[f] for f in word] for word in chain] for chain in seen]
        truth = [[labels.index(label) for label in c.labels] for c in chains]
        past = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
        for _ in range(steps):
            slopes = [-l2 * model.weights, np.where(model.moves > -1e3, -l2 * model.moves, 0)]
            for words, right in zip(known, truth):
                model._add_slope(words, right, slopes)
            for values, slope, squares in zip((model.weights, model.moves), slopes, past):
                squares += slope ** 2
                values += rate * slope / np.sqrt(squares)
        return model

    def _add_slope(self, words: list[list[int]], right: list[int], slopes: list[np.ndarray]) -> None:
        """Add observed minus expected counts of one chain, by the forward-backward algorithm."""
        scores = np.array([self.weights[w].sum(axis=0) for w in words])
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        moves = self.moves[:-1]
        ahead[0] = scores[0] + self.moves[-1]
        for k in range(1, len(words)):
            ahead[k] = scores[k] + np.logaddexp.reduce(ahead[k - 1][:, None] + moves, axis=0)
        for k in range(len(words) - 2, -1, -1):
            back[k] = np.logaddexp.reduce(moves + scores[k + 1] + back[k + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for k, word in enumerate(words):
            gain = -np.exp(ahead[k] + back[k] - total)
            gain[right[k]] += 1
            slopes[0][word] += gain
            if k:
                slopes[1][:-1] -= np.exp(ahead[k - 1][:, None] + moves + scores[k] + back[k] - total)
                slopes[1][right[k - 1], right[k]] += 1
            else:
                slopes[1][-1] += gain

    def decode(self, chains: list[Chain]) -> list[list[str]]:
        """Most likely labels of many chains, by Viterbi steps that all chains take together."""
        if not chains:
            return []
        known: dict[tuple[str, ...], np.ndarray] = {}
        order = sorted(range(len(chains)), key=lambda k: -len(chains[k].words))
        lengths = np.array([len(chains[k].words) for k in order])
        seen = [chains[k].features() for k in order]
        best, ways = None, []
        for at in range(lengths[0]):
            active = int(np.searchsorted(-lengths, -at))
            for chain in seen[:active]:
                if chain[at] not in known:
                    known[chain[at]] = self._scores(chain[at])
            scores = np.array([known[chain[at]] for chain in seen[:active]])
            if best is None:
                best = scores + self.moves[-1]
                continue
            options = best[:active, :, None] + self.moves[:-1]
            ways.append(options.argmax(axis=1))
            best[:active] = options.max(axis=1) + scores
        found: list[list[str]] = [[] for _ in chains]
        for row, k in enumerate(order):
            label = int(best[row].argmax())
            path = [label]
            for step in range(lengths[row] - 2, -1, -1):
                label = int(ways[step][row, label])
                path.append(label)
            found[k] = [self.labels[label] for label in reversed(path)]
        return found
