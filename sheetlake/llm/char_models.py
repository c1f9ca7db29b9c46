"""Class-conditional Kneser-Ney models over the characters of words.

Two classes, toxic and ordinary, each have their own counts of the longest n-grams. Every
shorter n-gram is counted once for both classes together, so an expression that is rare in
one class falls back to counts that both share and gives no false evidence for either.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

START, END = "\x02", "\x03"


def _grams(word: str, order: int) -> list[str]:
    padded = START + word + END
    return [padded[max(0, i - order + 1):i + 1] for i in range(1, len(padded))]


def _contexts(grams: Mapping[str, int]) -> dict[str, tuple[int, int]]:
    """Total count and number of distinct next characters of every context."""
    found: dict[str, tuple[int, int]] = {}
    for gram, n in grams.items():
        total, kinds = found.get(gram[:-1], (0, 0))
        found[gram[:-1]] = (total + n, kinds + 1)
    return found


def _continuations(grams: Iterable[str]) -> Counter:
    """For every shorter n-gram, how many distinct characters stand before it."""
    counts: Counter = Counter()
    level = set(grams)
    while level:
        shorter = [g[1:] for g in level if len(g) > 1]
        counts.update(shorter)
        level = set(shorter)
    return counts


class ClassRatio:
    """Log-likelihood ratio of words: toxic minus ordinary.

    An n-gram that neither class has seen contributes the ratio of the two backoff weights,
    which depends on its context alone. So two tables hold all that scoring needs.
    """

    def __init__(self, toxic: Mapping[str, int], ordinary: Mapping[str, int], order: int = 6,
                 discount: float = 0.75):
        """``toxic`` and ``ordinary`` map each word to the number of documents that hold it."""
        classes = []
        for words in (toxic, ordinary):
            counts: Counter = Counter()
            for word, n in words.items():
                for gram in _grams(word, order):
                    counts[gram] += n
            classes.append((counts, _contexts(counts)))
        shared = _continuations(classes[0][0].keys() | classes[1][0].keys())
        shared_contexts = _contexts(shared)
        floor = 1.0 / max(2, len({g[-1] for g in shared}))
        known: dict[str, float] = {"": floor}

        def mixed(gram: str, lower: float, counts: Mapping, contexts: Mapping) -> float:
            total, kinds = contexts.get(gram[:-1], (0, 0))
            if not total:
                return lower
            return (max(counts.get(gram, 0) - discount, 0.0) + discount * kinds * lower) / total

        def backoff(gram: str) -> float:
            if gram not in known:
                known[gram] = mixed(gram, backoff(gram[1:]), shared, shared_contexts)
            return known[gram]

        def weight(context: str, contexts: Mapping) -> float:
            total, kinds = contexts.get(context, (0, 0))
            return discount * kinds / total if total else 1.0

        (toxic_counts, toxic_in), (ordinary_counts, ordinary_in) = classes
        self.order = order
        self.seen = {g: math.log(mixed(g, backoff(g[1:]), toxic_counts, toxic_in)
                                 / mixed(g, backoff(g[1:]), ordinary_counts, ordinary_in))
                     for g in toxic_counts.keys() | ordinary_counts.keys()}
        self.unseen = {c: math.log(weight(c, toxic_in) / weight(c, ordinary_in))
                       for c in toxic_in.keys() | ordinary_in.keys()}

    def of(self, word: str) -> float:
        total = 0.0
        for gram in _grams(word, self.order):
            value = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if value is None else value
        return total
