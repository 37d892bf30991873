"""Repeated passages against a search of every window, on small made-up texts."""

import random

import pytest

from sightline.llm import repeated_passages
from sightline.llm.repeated_passages import remove_repeats


def every_window(rows, size):
    """Bytes left of each text, and how many went, by looking up every window in order."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - size + 1):
            window = data[at:at + size]
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        found[doc_id] = (sum(gone), bytes(x for x, g in zip(data, gone) if not g))
    return found


def made_up(seed):
    """Null, empty, periodic and short texts, and texts glued from shared parts that are cut anywhere."""
    r = random.Random(seed)
    parts = ["".join(r.choice("abcdeé ") for _ in range(r.randint(50, 700))) for _ in range(20)]
    rows = [(0, None), (1, ""), (2, "a" * 3000), (3, "ab" * 500 + "x" + "ab" * 300), (4, parts[0]), (5, parts[0]), (6, "x" * 99)]
    for i in range(7, 80):
        cuts = [(r.choice(parts), r.randint(0, 600), r.randint(0, 600)) for _ in range(r.randint(0, 4))]
        rows.append((i, "".join(p[k:k + n] + r.choice(["", "x", "yz"]) for p, k, n in cuts)))
    return rows


@pytest.mark.parametrize("size, chunk", [(100, 1 << 18), (64, 150)])
def test_every_repeated_window_goes(spark, monkeypatch, size, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    rows = made_up(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (sum(s.stop - s.start for s in r.repeats), bytes(r.kept_bytes)) for r in remove_repeats(docs, size).collect()}
    assert got == every_window(rows, size)


def test_rows_without_or_with_the_same_id(spark):
    a, b = ("".join(random.Random(i).choices("abcdef", k=200)) for i in (1, 2))
    rows = [(1, a, "clash"), (1, a, "clash"), (1, b, "clash"), (None, a, "clash"), (None, b + "end", None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, repeats string")).collect()
    assert sorted((r.doc_id or 0, r.text, bytes(r.kept_bytes).decode()) for r in got) == sorted([(1, a, a), (1, a, a), (1, b, b), (0, a, ""), (0, b + "end", "end")])
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
