import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kopeck.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scores_of_all(docs, items, k):
    """Every document scored against every item, term by term."""
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        found = []
        for doc, own in counts:
            m = 100 - 50 + 50 * own.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(split(text)) if own[t]
            )
            if score > 0:
                found.append((-score, doc is not None, doc))
        found.sort(key=lambda f: (f[0], f[1], f[2] or 0))
        rows += [(item, rank, doc, -minus) for rank, (minus, _, doc) in enumerate(found[:k], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def made_up():
    """Invented words with very common and rare ones, so that many scores tie."""
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5_000)] + ["École", "ÉCOLE", "中文", "A1", "a1"]
    docs = [(i, rng.choice([" ", "-", "_\n"]).join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(900)]
    docs += [(900 + i, docs[5][1]) for i in range(80)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(40)]
    return docs, items


@pytest.mark.parametrize(("first_read", "entries"), [(ranking.FIRST_READ, ranking.LIST_ENTRIES), (2, 700)])
def test_equals_scores_of_all(spark, monkeypatch, made_up, first_read, entries):
    docs, items = made_up
    monkeypatch.setattr(ranking, "FIRST_READ", first_read)
    monkeypatch.setattr(ranking, "LIST_ENTRIES", entries)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranking.search(*tables, k=7).collect())) == scores_of_all(docs, items, 7)


def test_queries_in_several_passes(spark, monkeypatch, made_up):
    docs, items = made_up
    monkeypatch.setattr(ranking, "QUERY_BYTES", 500)
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranking.search(*tables, k=3).collect())) == scores_of_all(docs, items, 3)


def test_reads_stop_early():
    """A list's tail isn't read once nothing in it can matter."""

    class Watched:
        def __init__(self, values):
            self.values, self.furthest = values, 0

        def __len__(self):
            return len(self.values)

        def __getitem__(self, at):
            if isinstance(at, slice):
                self.furthest = max(self.furthest, min(at.stop, len(self)))
            return self.values[at]

    n = 400_000
    points = np.arange(n, 0, -1)
    lists = [(Watched(np.arange(n)), points)]
    found, scores = ranking.best_documents(lists, n, 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == points[:5].tolist()
    assert lists[0][0].furthest < n / 10


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "quick dog É"), (1, "river"), (2, None), (3, ""), (4, "absent"), (None, "word a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    joined = [(1, "quick dog É river"), *items[2:5]]
    got = sorted(tuple(r) for r in ranking.search(odd_docs, table).collect() if r["item_id"] is not None)
    assert got == scores_of_all(docs, joined, 50)
    assert ranking.search(no_docs, table).count() == 0
    assert ranking.search(odd_docs, table.limit(0)).count() == 0
