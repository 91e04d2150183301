"""SimHash near-duplicates through covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set. Near-duplicates have fingerprints that differ in few bits.

Candidates come from ``2 ** (d + 1) - 1`` tables for a largest distance ``d``.
Every bit position carries a non-zero code of ``d + 1`` bits, and table ``v``
keeps the positions whose code has an odd number of bits in common with ``v``.
Any ``d`` differing positions leave some ``v`` that is orthogonal to all their
codes, so two fingerprints within the distance agree on everything that table
keeps: no pair can be missed.

Fingerprints that share a table entry are linked exactly, without forming
pairs: two of them lie within an even distance ``d`` if and only if changing up
to ``d / 2`` bits of each can give the same value. Rows therefore grow with the number of fingerprints, not with the square
of a group's size, and copies of one fingerprint are a single row throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.llm.components import connected_components
from kopeck.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 18
#: Row b lists the eight bits of byte b, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8").view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            counts[8 * byte : 8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ BYTE_BITS
    majority = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id and fingerprint (the 64 bits as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any two values within ``distance`` agree under at least one."""
    codes = range(1, 2 ** (distance + 1))
    return [
        sum(1 << bit for bit in range(64) if (codes[bit % len(codes)] & v).bit_count() % 2) for v in codes
    ]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def link_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``nodes`` has one row per distinct fingerprint, with its node number.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(distance)])
    entries = nodes.select("fingerprint", "node", F.posexplode(masks).alias("table", "mask")).select(
        "node", "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("entry")
    )
    shared = (
        entries.groupBy("table", "entry")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    candidates = entries.join(shared, ["table", "entry"], "left_semi").select("fingerprint", "node").distinct()
    changes = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    moved = candidates.select(
        "node", F.explode(F.array(*[F.lit(_signed(c)) for c in changes])).alias("change"), "fingerprint"
    ).select("node", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("value"))
    # Fingerprints are distinct, so at most len(changes) of them meet in one value.
    met = moved.groupBy("value").agg(F.sort_array(F.collect_list("node")).alias("nodes")).filter("size(nodes) > 1")
    return met.select(F.explode(F.expr("slice(nodes, 2, size(nodes))")).alias("a"), F.expr("nodes[0]").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents linked by fingerprints that differ in at most ``max_distance`` bits.

    Takes doc_id and text; other columns are ignored. Returns one row per
    document: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    id in its group. Texts are split at ASCII white space and A-Z is lower-cased.
    A text of fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint zero and is linked like any other. Rows that
    repeat an id are members like others. A group whose ids are all null has a
    null component_id. ``max_distance`` must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    marked = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edges = stored(link_fingerprints(nodes.filter("node is not null"), max_distance), "simhash-links")
    grouped = (
        nodes.join(connected_components(edges), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return marked.join(grouped, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
