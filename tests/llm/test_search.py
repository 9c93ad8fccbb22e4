"""Ranked documents equal a plain scan that scores every document for every query."""

import math
import random
import re

import pytest

from slaterank.llm import search

DOCS, ITEMS = "doc_id long, text string, rank int", "item_id long, text string, score int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, depth):
    split = [(i, terms(t)) for i, t, _ in docs if terms(t)]
    total, length = len(split), sum(len(t) for _, t in split)
    found = set()
    for item in {i for i, t, _ in items if t}:
        asked = {w for i, t, _ in items if i == item for w in terms(t)}
        weight = {}
        for w in asked:
            df = sum(w in t for _, t in split)
            weight[w] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
        scores = []
        for doc, t in split:
            m = 50 + 50 * len(t) * total // length
            s = sum(weight[w] * (10**9 * t.count(w) // (1000 * t.count(w) + 20 * m)) for w in asked if w in t)
            if s:
                scores.append((-s, doc))
        found |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:depth], 1)}
    return found


@pytest.fixture(scope="module")
def tables():
    """Made-up texts over few words, so that many documents tie; with odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "ÉA", "x-Y", "Z9", "\x1c", "ß."]

    def text(n):
        return " ".join(words[int(rng.paretovariate(0.6)) % len(words)] for _ in range(n))

    docs = [(i, text(rng.randrange(1, 60)), 0) for i in range(700)]
    docs += [(i, docs[5][1], 0) for i in range(700, 900)]
    docs += [(900, None, 0), (901, "", 0), (902, "... ?", 0), (903, text(30_000), 0)]
    items = [(i, text(12), 0) for i in range(12)] + [(12, None, 0), (13, "unheard-of", 0), (3, text(4), 0)]
    return docs, items


def found(spark, docs, items, depth):
    rows = search.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), depth)
    rows = [tuple(r) for r in rows.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("depth", [1, 7, 5000])
def test_equals_a_scan(spark, tables, depth):
    assert found(spark, *tables, depth) == scan(*tables, depth)


def test_ranges_and_blocks_change_nothing(spark, tables, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 100)
    monkeypatch.setitem(search.best_documents.__globals__, "RANGE_CELLS", 50)
    assert found(spark, *tables, 20) == scan(*tables, 20)


def test_treap_holds_every_cell():
    import numpy as np

    rng = np.random.default_rng(4)
    grid = rng.integers(1, 100, (37, 90)) * (rng.random((37, 90)) < 0.3)
    rows, columns = grid.nonzero()
    treap = search.Treap(rows, columns, grid[rows, columns])
    asked = np.array([0, 5, 6, 36])
    sums = grid[asked].sum(0)
    for depth in (1, 10, 90):
        at, got = treap.best(asked, 0, depth)
        assert sorted(got)[-depth:] == sorted(sums[sums > 0])[-depth:]
        assert (sums[at] == got).all()


def test_empty_tables(spark, tables):
    docs, items = tables
    for a, b in (([], items), (docs, []), ([], [])):
        assert found(spark, a, b, 5) == set()
