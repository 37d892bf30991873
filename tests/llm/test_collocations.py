"""Collocations against counts of every phrase in plain Python, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from sightline.llm.collocations import find_collocations


def plain_collocations(rows, least=10, inside=50, top=2000):
    words, counts = Counter(), {}
    for _, lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            own.update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * frequent[q]}
        best = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(2)
    common = ["the", "The", "of", "a", "new", "york", "é", "É", "city", "zeta", "q\x0b", "x y"]
    found = [(0, None, None), (1, "en", ""), (2, None, " \t.. ,"), (3, "en", "the of " * 400)]
    for i in range(4, 250):
        words = [r.choice(common if r.random() < 0.6 else [f"w{k}" for k in range(40)]) + r.choice([" "] * 6 + ["  ", "\t", ". ", "\n", ", ", "!"]) for _ in range(r.randint(1, 80))]
        found.append((i, r.choice(["en", "de", None]), "new york city ".join(["".join(words[:9]), "".join(words[9:])])))
    return found


@pytest.mark.parametrize("budget", [4_000_000, 2000, 200])
def test_phrases_have_their_exact_counts_whatever_the_groups(spark, rows, budget):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    assert sorted(tuple(r) for r in find_collocations(docs, budget=budget).collect()) == plain_collocations(rows)


def test_best_phrases_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(tuple(r) for r in find_collocations(docs, top=5).collect()) == plain_collocations(rows, top=5)
    assert find_collocations(docs.limit(0)).count() == 0
