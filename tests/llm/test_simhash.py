import random

import pytest
import xxhash

from kopeck.llm.components import connected_components
from kopeck.llm.simhash import covering_masks, fingerprint, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance):
    """Component label of each (id, value) pair, by comparing all pairs."""
    label = {i: i for i, _ in values}
    changed = True
    while changed:
        changed = False
        for i, x in values:
            for j, y in values:
                if (x ^ y).bit_count() <= distance and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_definition(odd_docs):
    for row in odd_docs.collect():
        assert fingerprint(row["text"]) == plain_fingerprint(row["text"])


@pytest.mark.parametrize("distance", [2, 4])
def test_masks_cover_every_pair_within_distance(distance):
    masks = covering_masks(distance)
    rng = random.Random(1)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(flipped & m == 0 for m in masks)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(25):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            values.add(at)
            for b in rng.sample(range(64), rng.randrange(1, 4)):
                at ^= 1 << b
    nodes = list(enumerate(sorted(values)))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in nodes]
    edges = link_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long"), 2)
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert {i: found.get(i, i) for i, _ in nodes} == smallest_reachable(nodes, 2)


def test_components_of_odd_rows(odd_docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in odd_docs.collect()]
    label = smallest_reachable([r for r in rows if r[0] is not None], 2)
    label[None] = label[3]  # no text, like document 3
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in near_duplicates(odd_docs).collect()}
    assert got == {i: (f, label[i]) for i, f in rows}


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0
