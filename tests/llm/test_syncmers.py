import random

from pyspark.sql import functions as F

from kopeck.llm.syncmers import K, align, anchors, containment, fingerprint, likeness


def test_anchors_do_not_depend_on_context(spark):
    passage = " ".join(f"w{i * 7919 % 1000}" for i in range(200))
    rows = [(0, passage), (1, "some other words before " + passage + " and after")]
    got = dict(spark.createDataFrame(rows, "doc_id int, text string").select("doc_id", anchors()).collect())
    inside = {(a["position"], a["hash"]) for a in got[0]}
    moved = {(a["position"] - 4, a["hash"]) for a in got[1]}
    assert inside <= moved
    gaps = [b["position"] - a["position"] for a, b in zip(got[0], got[0][1:])]
    assert max(gaps) <= K - 1  # no stretch of text is without an anchor


def test_passage_in_a_long_text_is_aligned(spark):
    passage = [f"p{i}" for i in range(60)]
    long = [f"x{i}" for i in range(3000)] + passage + [f"y{i}" for i in range(3000)]
    rows = [(1, " ".join(["own", "start", *passage]), " ".join(long)), (2, " ".join(passage), "nothing in common with it at all")]
    found = align(spark.createDataFrame(rows, "pair_id int, a string, b string")).collect()
    assert [(r["pair_id"], r["shift"]) for r in found] == [(1, 2998)]
    assert found[0]["matches"] > 10 and found[0]["first"] < 2 + K and found[0]["last"] > 62 - 2 * K


def test_likeness(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(" ".join(words), " ".join(words[:200] + [f"x{i}" for i in range(100)]), " ".join(f"y{i}" for i in range(300)))]
    docs = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
    same, near, far = docs.select(likeness("a", "a"), likeness("a", "b"), likeness("a", "c")).first()
    assert same == 1 and far == 0 and 0.3 < near < 0.7


def test_likeness_is_that_of_all_anchors(spark):
    """Estimates from fingerprints against the sets of all anchors, for texts of many lengths."""
    rng = random.Random(5)
    rows = []
    for n in (40, 150, 200, 250, 1000, 6000):
        words = [f"w{rng.random()}" for _ in range(n)]
        rows.append((" ".join(words), " ".join(words[: n // 2] + [f"x{rng.random()}" for _ in range(n // 2)])))
    docs = spark.createDataFrame(rows, "a string, b string")
    found = docs.select(anchors("a"), anchors("b"), fingerprint("a").alias("f"), fingerprint("b").alias("g")).select("*", likeness("f", "g"))
    for a, b, _, _, estimate in found.collect():
        a, b = ({x["hash"] for x in side} for side in (a, b))
        assert abs(estimate - len(a & b) / len(a | b)) < 0.2


def test_passage_in_a_text_fifty_times_as_long(spark):
    passage = " ".join(f"p{i}" for i in range(400))
    around = [" ".join(f"{side}{i}" for i in range(10_000)) for side in "xy"]
    rows = [(passage, f"{around[0]} {passage} {around[1]}", " ".join(around))]
    docs = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
    inside, absent, null = docs.withColumn("n", F.lit(None).cast("string")).select(
        containment("a", "b"), containment("a", "c"), containment("a", "n")
    ).first()
    assert inside > 0.8 and absent == null == 0


def test_texts_without_spaces(spark):
    """Made-up texts; one changed character must leave most of a fingerprint as it is."""
    rng = random.Random(3)
    for low, high in [(0x4E00, 0x5E00), (0x0E01, 0x0E2E), (0x20000, 0x20400), (0x61, 0x7A)]:
        text = "".join(chr(rng.randint(low, high)) for _ in range(400))
        rows = [(text, text[:200] + chr(low) + text[201:], text[::-1])]
        docs = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
        near, far = docs.select(likeness("a", "b"), likeness("a", "c")).first()
        assert near > 0.7 and far < 0.2


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", fingerprint().alias("f")).collect()
    assert all(r["f"] for r in rows)
    got = {r["doc_id"]: r["f"] for r in rows}
    assert got[None] == got[3] == got[4]
    assert got[0] == got[2] != got[1]
    assert no_docs.select(fingerprint()).count() == 0
    null = odd_docs.select(F.lit(None).cast("string").alias("x"), fingerprint().alias("f")).select(likeness("x", "f"))
    assert null.first()[0] == 0
