import hashlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from kopeck.llm.exact_dedup import bucket_directory, build_index, find_copies


def fold(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def test_matches_brute_force_with_tiny_buckets(odd_docs):
    rows = odd_docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[fold(r["text"])].append(r["doc_id"])
    want = []
    for r in rows:
        ids = groups[fold(r["text"])]
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(fold(r["text"]).encode()).hexdigest()
        want.append((r["doc_id"], keep, len(ids), r["doc_id"] == keep, digest))
    got = [tuple(r) for r in find_copies(odd_docs, capacity=2).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(no_docs):
    assert find_copies(no_docs).count() == 0


def test_directory_splits_only_overfull_buckets():
    directory = bucket_directory({0b000: 5, 0b001: 5, 0b010: 1, 0b100: 2, 0b111: 3}, capacity=6, max_depth=3)
    assert directory == {0b000: "000", 0b001: "001", 0b010: "01", 0b100: "1", 0b111: "1"}


def test_hot_bucket_is_chained_over_pages(spark):
    docs = spark.range(50).selectExpr("id as doc_id", "'same text' as text")
    index = build_index(docs, capacity=10, max_depth=4)
    assert index.select("bucket").distinct().count() == 1
    assert index.select("page").distinct().count() > 1
