import os
import random
import tempfile
from collections import Counter

import numpy as np
from pyspark import TaskContext

from kopeck.llm import suffixes
from kopeck.llm.suffixes import LENGTH, remove_repeats, sort_suffixes


def plain(rows):
    """(id, kept bytes, removed bytes) by remembering every string seen so far."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1):
            if data[i : i + LENGTH] in seen:
                gone[i : i + LENGTH] = True
            seen.add(data[i : i + LENGTH])
        out.append((doc, bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum())))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeats(docs).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"] - len(r["kept"])) for r in got) == plain(rows)
    for r in got:
        assert sum(s["stop"] - s["start"] for s in r["removed"]) == r["n_bytes"] - len(r["kept"])


def test_matches_brute_force(spark):
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(n))

    passages = [prose(n) for n in (15, 20, 25, 30, 60, 200)]
    rows = []
    for i in range(150):
        parts = [rng.choice([prose(rng.randrange(1, 30)), rng.choice(passages)]) for _ in range(rng.randrange(5))]
        text = " ".join(parts)
        if text and rng.random() < 0.4:  # a changed letter in a copy
            at = rng.randrange(len(text))
            text = text[:at] + "Z" + text[at + 1 :]
        rows.append((i, text))
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    check(spark, rows)


def test_repetitive_and_short_texts(spark):
    check(spark, [(1, "a" * 500), (2, "ab" * 300), (3, "ba" * 60 + "a" * 150), (4, None), (5, ""), (6, "x" * 99), (7, "x" * 100)])


def test_crowded_anchors_are_spread(spark, monkeypatch):
    """Texts around a common passage: no key may gather a row from each of them."""
    rng = random.Random(6)
    passage = " ".join(str(i * i) for i in range(60))

    def prose(n):
        return "".join(rng.choice("abcde ") for _ in range(n))

    ends = [prose(150) for _ in range(40)]
    rows = [(i, prose(150) + passage + (rng.choice(ends) if i % 3 else prose(150))) for i in range(300)]
    monkeypatch.setattr(suffixes, "CROWDED", 50)
    folder = tempfile.mkdtemp(prefix="compared-")
    compare = suffixes._compare

    def counted(batches):
        tables = list(batches)
        keys = Counter(k for b in tables for k in b.column(0).to_pylist())
        with open(os.path.join(folder, str(TaskContext.get().taskAttemptId())), "w") as file:
            file.write(str(max(keys.values(), default=0)))
        yield from compare(iter(tables))

    monkeypatch.setattr(suffixes, "_compare", counted)
    check(spark, rows)
    largest = [int(open(os.path.join(folder, name)).read()) for name in os.listdir(folder)]
    assert 0 < max(largest) <= 50


def test_repeated_rows_are_one_document(spark):
    text = " ".join(str(i * i) for i in range(300))
    rows = [(1, "start " + text[:600]), (2, text), (3, text[300:] + " end"), (3, text[300:] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r["doc_id"], bytes(r["kept"])) for r in remove_repeats(docs).collect())
    once = [(i, kept) for i, kept, _ in plain(rows[:3])]
    assert got == [*once, once[-1]]


def test_texts_without_id_stay_apart(spark):
    """Different texts under no id or the same one lose only what each of them repeats."""
    passage = " ".join(str(i * i) for i in range(80))
    own = [" ".join(str(i * i * i + n) for i in range(50 + 20 * n)) for n in range(4)]
    rows = [(None, own[0] + passage), (None, passage[:130]), (None, own[1]), (5, own[2] + passage), (5, own[3])]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string")
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]).decode()) for r in remove_repeats(docs).collect()]
    for doc, text in [rows[2], rows[2], rows[4]]:
        got.remove((doc, len(text), text))
    assert sorted(n for _, n, _ in got) == sorted(len(rows[i][1]) for i in (0, 1, 3))
    assert "".join(kept for _, _, kept in got).count(passage[10:120]) == 1
    assert all(any(kept.startswith(own[n][:-5]) for _, _, kept in got) for n in (0, 2))


def test_suffix_order():
    rng = random.Random(2)
    strings = np.array([[rng.choice([0, 0, 0, 0, 1, 255]) if i > 10 else 7 for i in range(30)] for _ in range(400)], np.uint8)
    strings = np.concatenate([strings, strings[:50]])
    group = np.array([rng.randrange(3) for _ in strings])
    order, head = sort_suffixes(strings, group)
    got = [(group[i], bytes(strings[i])) for i in order]
    assert got == sorted(got)
    assert [i == 0 or got[i] != got[i - 1] for i in range(len(got))] == head.tolist()


def test_odd_rows(odd_docs, no_docs):
    got = remove_repeats(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert remove_repeats(no_docs).count() == 0
