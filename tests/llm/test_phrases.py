"""Phrase scores against brute force over all phrases of invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sheetlake.llm import phrases


def _brute_force(rows, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= 30}
        covered = {q[i:j] for q, f in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * f >= 80 * found[q[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def _texts(seed):
    chance = random.Random(seed)
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), ("de", "Alone")]
    for lang, size in (("en", 60), ("de", 25), (None, 12), ("und", 12)):
        words = [f"{chance.choice('AbcdéÖ')}{i}" for i in range(size)]
        idioms = [[chance.choice(words) for _ in range(chance.randint(2, 6))] for _ in range(12)]
        weights = [1 / (i + 1) for i in range(size)]
        for _ in range(150):
            text = []
            while len(text) < 40:
                text += chance.choice(idioms) if chance.random() < 0.5 else chance.choices(words, weights)
                text[-1] += chance.choice(["", "", "", "", ".", ",", "\n", "!"])
            rows.append((lang, chance.choice([" ", "  ", "\t"]).join(text)))
    return rows


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_phrases_match_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(phrases, "FRONTIER", 1)  # so that the first score asked for must be lowered
    rows = _texts(top)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(4)
    assert sorted(tuple(r) for r in phrases.strongest_phrases(docs, top).collect()) == _brute_force(rows, top)


def test_no_texts_have_no_phrases(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
