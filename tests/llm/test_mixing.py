import re

import pytest

from kopeck.llm.mixing import mix, route, source_targets


def test_targets_share_what_a_cap_cuts_off():
    targets = source_targets({"a": 10, "b": 100, None: 90})
    assert targets["a"] == 20
    assert targets["b"] == pytest.approx(280 * 2 / 3)
    assert targets[None] == pytest.approx(280 / 3)


def test_flow_repeats_only_what_it_must():
    patterns = {("a",): 10, ("a", "b"): 10, ("b",): 10}
    used = route(patterns, {"a": 18, "b": 12})
    assert sum(u[0] for u in used.values()) == 30
    assert all(u[1] == 0 for u in used.values())
    used = route(patterns, {"a": 30, "b": 5})
    assert sum(map(sum, used.values())) == 35
    assert used[("a",)][0] == used[("a", "b")][0] == 10


def test_flow_takes_back_words_sent_to_the_wrong_source():
    assert route({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 10}) == {("a", "b"): [10, 0], ("a",): [10, 0]}


def test_mix_meets_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "repeat('w ', cast(1 + id % 40 as int)) as text",
        "case when id % 3 = 0 then 'hot' when id % 3 = 1 then concat('s', id % 7) end as source",
    )
    rows = mix(docs).collect()
    assert len(rows) == 3000
    assert all(r["size"] == 1 + r["doc_id"] % 40 and r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    for source in {r["sources"][0] for r in rows}:
        own = [r for r in rows if r["sources"][0] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
    assert sorted(rows, key=str) == sorted(mix(docs).collect(), key=str)


def test_odd_rows(odd_docs, no_docs):
    got = mix(odd_docs).collect()
    assert len(got) == odd_docs.count()
    words = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in odd_docs.collect()}
    assert all(r["size"] == words[r["doc_id"]] for r in got)
    assert mix(no_docs).count() == 0
