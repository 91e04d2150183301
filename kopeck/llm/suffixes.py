"""Removing repeated passages with sorted suffixes.

Every string of ``LENGTH`` bytes is kept where it occurs first and removed
wherever it occurs again. Comparing all suffixes of a corpus would move each text
a hundred times over, so strings are first brought together by an anchor: the
piece of ``PIECE`` bytes inside them with the smallest hash. Equal strings have
equal anchors, at the same place within them. Neighbouring strings share an
anchor, and form its region.

1. Regions with the same bytes as an earlier one are repeated as a whole. Tasks
   find those among their own rows first, so a passage that fills a third of the
   corpus is moved once per task.
2. An anchor with a single region has nothing left to compare.
3. Only for anchors with several different regions, such as at the borders of a
   copied passage, the texts of the regions are gathered and their suffixes are
   sorted: by a multikey quicksort down to a shallow depth, then by blind tries,
   which look at nothing but the places where suffixes branch.
4. An anchor with very many regions, such as the border of a passage in a third of
   all documents, would outgrow one task. Its strings are dealt out one by one,
   by 128-bit digests, and tasks send only the earliest of equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.storage import stored

#: Bytes of the strings that may occur only once.
LENGTH = 100
PIECE = 24
#: Depth in bytes at which sorting goes over to blind tries.
SHALLOW = 16
#: Suffixes sorted at a time, which bounds memory.
SORTED_AT_ONCE = 400_000
#: Regions of an anchor from which its strings are dealt out one by one.
CROWDED = 5_000
#: Stands for a null id; sorts before all others.
NO_ID = -(1 << 63)

_BYTE_VALUES = np.random.default_rng(7).integers(1 << 62, size=256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of ``PIECE`` (24) bytes, put together from runs of 8 and 16."""
    by_length, size = {1: _BYTE_VALUES[data]}, 1
    factor = _ODD
    while size < 16:
        h = by_length[size]
        by_length[2 * size] = h[:-size] * factor + h[size:]
        size, factor = 2 * size, factor * _ODD
    h = by_length[16][: len(data) - PIECE + 1] * factor + by_length[8][16:]
    h ^= h >> np.uint64(31)
    h *= _ODD
    return h ^ (h >> np.uint64(29))


def anchor_regions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings in a text: hash, first and last string start, and place of the anchor."""
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    hashes = _piece_hashes(data)
    # The upper half of the hash decides, and the leftmost piece among equals.
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    pieces, size = LENGTH - PIECE + 1, 1
    while 2 * size <= pieces:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[pieces - size :])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:] - 1, [len(least) - 1]])
    at = (least[first] & _LOW).astype(np.int64)
    return hashes[at], first, last, at


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def _ranks(ids: np.ndarray, twins: np.ndarray) -> np.ndarray:
    """Numbers in the order of documents; rows with the same id and twin share one."""
    order = np.lexsort((twins, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(_starts(ids[order], twins[order]))
    return ranks


#: ``twin``, a hash of the text, tells apart documents that have the same id or none.
REGIONS = "done boolean, key long, region long, id long, twin long, first int, last int, at int"


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions of all texts; those repeated within the batch are joined to longer ones and marked as done."""
    for batch in batches:
        parts = []
        ids, twins = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for number, text in enumerate(batch.column(2)):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            key, first, last, at = anchor_regions(np.frombuffer(data, np.uint8))
            spans = zip(first.tolist(), (last + LENGTH).tolist(), (at - first).tolist())
            region = np.array([xxhash.xxh3_64_intdigest(data[a:b], seed) for a, b, seed in spans], np.uint64)
            parts.append((key.view(np.int64), region.view(np.int64), np.full(len(key), number), first, last, at))
        if not parts:
            continue
        key, region, row, first, last, at = map(np.concatenate, zip(*parts))
        doc, ids, twins = _ranks(ids, twins)[row], ids[row], twins[row]
        order = np.lexsort((first, doc, region, key))
        new = _starts(key[order], region[order])
        origin = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.zeros(len(order), bool)
        again[order] = (doc[order] != doc[origin]) | (first[order] != first[origin])
        rows = [np.zeros((~again).sum(), bool), *(c[~again] for c in (key, region, ids, twins, first, last, at))]
        heads = np.flatnonzero(again & (_starts(row) | np.concatenate([[True], ~again[:-1]])))
        tails = np.flatnonzero(again & np.concatenate([_starts(row)[1:] | ~again[1:], [True]]))
        mixed = (first[heads] * 0x9E3779B1 + ids[heads] + twins[heads]).astype(np.int64)
        done = [np.ones(len(heads), bool), mixed, mixed, ids[heads], twins[heads], first[heads], last[tails], first[heads]]
        columns = [np.concatenate(c) for c in zip(rows, done)]
        kinds = [pa.bool_(), *[pa.int64()] * 4, *[pa.int32()] * 3]
        names = [c.split()[0] for c in REGIONS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def sort_suffixes(strings: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the rows of a byte matrix within their groups.

    Returns the order and, along it, where a string differs from the one before.
    """
    order = np.argsort(group, kind="stable")
    tie = np.cumsum(_starts(group[order]))
    words = strings[:, : SHALLOW // 8 * 8].copy().view(">u8").astype(np.uint64)
    for depth in range(words.shape[1]):  # multikey quicksort, eight bytes at a time
        word = words[order, depth]
        step = np.lexsort((word, tie))
        order, tie = order[step], np.cumsum(_starts(tie[step], word[step]))
    settled = np.zeros(len(order), bool)
    while True:  # one path of every blind trie at a time
        head = _starts(tie)
        alone = head & np.concatenate([head[1:], [True]])
        todo = np.flatnonzero(~alone & ~settled)
        if not len(todo):
            return order, head
        own = tie[todo]
        new = _starts(own)
        path = order[todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]]
        mine, other = strings[order[todo]], strings[path]
        differs = mine != other
        branch = differs.argmax(axis=1)
        same = ~differs[np.arange(len(todo)), branch]
        byte = mine[np.arange(len(todo)), branch].astype(np.int64)
        less = byte < other[np.arange(len(todo)), branch]
        width = strings.shape[1]
        # Smaller suffixes come first that branch off early; larger ones, that branch off late.
        place = np.where(same, width, np.where(less, branch, 2 * width - branch)) * 256 + np.where(same, 0, byte)
        step = np.lexsort((place, own))
        order[todo] = order[todo][step]
        settled[todo] = same[step]
        fresh = _starts(own[step], place[step])
        starts = head.copy()
        starts[todo] = fresh
        tie = np.cumsum(starts)


def _repeated_strings(key, doc, first, at, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (row, first, last) of strings that an earlier row of the same key holds at the same place.

    Rows are sorted by key, document and first.
    """
    counts = np.array([len(t) for t in texts]) - LENGTH + 1
    row = np.repeat(np.arange(len(key)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    base = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(buffer, LENGTH)
    number = np.cumsum(_starts(key))[row]
    start = first[row] + offset
    place = start - at[row]  # from the anchor
    group = number * 2 * LENGTH + place + LENGTH
    again = np.zeros(len(row), bool)
    edges = np.concatenate([np.arange(0, len(row), SORTED_AT_ONCE), [len(row)]])
    by_group = np.argsort(group, kind="stable")
    borders = np.flatnonzero(_starts(group[by_group]))
    cuts = np.unique(np.concatenate([borders[np.searchsorted(borders, edges[:-1], "right") - 1], [len(row)]]))
    for low, high in zip(cuts, cuts[1:]):
        some = by_group[low:high]
        order, head = sort_suffixes(windows[base[row[some]] + offset[some]], group[some])
        members = some[order]
        earliest = np.minimum.reduceat(members, np.flatnonzero(head))[np.cumsum(head) - 1]
        again[members] = (doc[row[members]] != doc[row[earliest]]) | (start[members] != start[earliest])
    new = _starts(row)
    heads = np.flatnonzero(again & (new | np.concatenate([[True], ~again[:-1]])))
    tails = np.flatnonzero(again & np.concatenate([new[1:] | ~again[1:], [True]]))
    return row[heads], start[heads], start[tails]


def _repeated_digests(key, doc, first, rest) -> np.ndarray:
    """Which strings equal an earlier one by both halves of their digests, ``key`` and ``rest``."""
    order = np.lexsort((first, doc, rest, key))
    new = _starts(key[order], rest[order])
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    again[order] = (doc[order] != doc[earliest]) | (first[order] != first[earliest])
    return again


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeated strings of complete keys; rows are those of ``COMPARED``, sorted by key, document and first."""
    held = None

    def found(table: pa.Table) -> pa.RecordBatch:
        size = pc.fill_null(pc.binary_length(table.column(5)), 0).to_numpy()
        known, single, region = (table.filter(pa.array(m)) for m in (size == 0, size == DIGEST_HALF, size >= LENGTH))
        runs = [tuple(known.column(i).to_numpy() for i in (1, 2, 3, 4))]
        if single.num_rows:
            key, ids, twins, first = (single.column(i).to_numpy() for i in range(4))
            rest = np.frombuffer(b"".join(single.column(5).to_pylist()), np.int64)
            again = _repeated_digests(key, _ranks(ids, twins), first, rest)
            runs.append((ids[again], twins[again], first[again], first[again]))
        if region.num_rows:
            key, ids, twins, first, at = (region.column(i).to_numpy().astype(np.int64) for i in range(5))
            row, start, stop = _repeated_strings(key, _ranks(ids, twins), first, at, region.column(5).to_pylist())
            runs.append((ids[row], twins[row], start, stop))
        columns = map(np.concatenate, zip(*runs))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        names = ["id", "twin", "first", "last"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        key = held.column(0).to_numpy()
        if not len(key):
            continue
        complete = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if complete:
            yield found(held.slice(0, complete))
            held = held.slice(complete)
    if held is not None and held.num_rows:
        yield found(held)


def _packed(docs: DataFrame) -> DataFrame:
    """Columns id, twin and packed, the compressed bytes of each text, which take less room on their way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [compressor.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "twin", "packed"])

    return docs.mapInArrow(pack, "id long, twin long, packed binary")


#: Bytes of a digest beside those that are the key.
DIGEST_HALF = 8
#: What is compared under a key. ``bytes`` is the text of a region, or half the digest of a
#: single string, or null for a run that is known to be repeated; ``at`` is then its last string.
COMPARED = "key long, id long, twin long, first int, at int, bytes binary"


def _compared(*columns) -> pa.RecordBatch:
    kinds = [*[pa.int64()] * 3, pa.int32(), pa.int32(), pa.binary()]
    names = [c.split()[0] for c in COMPARED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _single_strings(regions: list[tuple[int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """The earliest of equal strings in regions (id, twin, first, bytes), and the runs of all others."""
    counts = np.array([len(text) - LENGTH + 1 for *_, text in regions])
    row = np.repeat(np.arange(len(regions)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    ids, twins, first = (np.array(c, np.int64)[row] for c in list(zip(*regions))[:3])
    start = first + offset
    digest = xxhash.xxh3_128_digest
    digests = b"".join([digest(text[i : i + LENGTH]) for *_, text in regions for i in range(len(text) - LENGTH + 1)])
    key, rest = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    again = _repeated_digests(key, _ranks(ids, twins), start, rest)
    sent = np.flatnonzero(~again)
    halves = [digests[16 * i + DIGEST_HALF : 16 * i + 16] for i in sent.tolist()]
    yield _compared(key[sent], ids[sent], twins[sent], start[sent], start[sent], halves)
    new = _starts(row)
    heads = np.flatnonzero(again & (new | np.concatenate([[True], ~again[:-1]])))
    tails = np.flatnonzero(again & np.concatenate([new[1:] | ~again[1:], [True]]))
    mixed = start[heads] * 0x9E3779B1 + ids[heads] + twins[heads]  # these need no comparison and go anywhere
    yield _compared(mixed, ids[heads], twins[heads], start[heads], start[tails], [None] * len(heads))


def _region_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of regions; those of crowded anchors are taken apart into strings."""
    unpack = zstandard.ZstdDecompressor()
    crowded, strings = [], 0
    for batch in batches:
        rows = []
        for doc, twin, packed, regions in zip(*(c.to_pylist() for c in batch.columns)):
            data = unpack.decompress(packed)
            for r in regions:
                text = data[r["first"] : r["last"] + LENGTH]
                if not r["crowded"]:
                    rows.append((r["key"], doc, twin, r["first"], r["at"], text))
                    continue
                crowded.append((doc, twin, r["first"], text))
                strings += len(text) - LENGTH + 1
                if strings >= SORTED_AT_ONCE:
                    yield from _single_strings(crowded)
                    crowded, strings = [], 0
        if rows:
            yield _compared(*zip(*rows))
    if crowded:
        yield from _single_strings(crowded)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for doc, _, packed, runs in zip(*(c.to_pylist() for c in batch.columns)):
            data = unpack.decompress(packed)
            removed, kept, at = [], [], 0
            for run in sorted(runs or [], key=lambda r: r["first"]):
                start, stop = run["first"], run["last"] + LENGTH
                if removed and start <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(stop, removed[-1]["stop"])
                else:
                    removed.append({"start": start, "stop": stop})
            for span in removed:
                kept.append(data[at : span["start"]])
                at = span["stop"]
            rows.append((None if doc == NO_ID else doc, len(data), b"".join([*kept, data[at:]]), removed))
        if rows:
            span_list = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            kinds = [pa.int64(), pa.int64(), pa.binary(), span_list]
            names = ["doc_id", "n_bytes", "kept", "removed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or at an earlier place of the
    same one; strings don't cross documents. Takes doc_id and text; other columns
    are ignored. Returns doc_id, n_bytes, kept (the remaining UTF-8 bytes) and
    removed, the removed runs as (start, stop). A null text counts as empty, a
    null id as the smallest. Different texts under one id, or under none, are
    documents of their own, in the order of a hash; rows that repeat both id and
    text are one document, so they don't count as repeats of each other.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    texts = docs.select(doc_id, F.xxhash64("text").alias("twin"), "text")
    by_key = Window.partitionBy("done", "key").orderBy("region", "id", "twin", "first")
    whole_key = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_region = Window.partitionBy("done", "key", "region").orderBy("id", "twin", "first")
    regions = (
        texts.mapInArrow(_regions, REGIONS)
        .withColumn("several", F.first("region").over(whole_key) != F.last("region").over(whole_key))
        .withColumn("crowded", F.count("*").over(whole_key) > CROWDED)
        .withColumn("origin", F.first(F.struct("id", "twin", "first")).over(by_region))
        .withColumn("again", F.col("done") | (F.struct("id", "twin", "first") != F.col("origin")))
        .filter("again or several")
        .select("again", "crowded", "key", "id", "twin", "first", "last", "at")
    )
    regions = stored(regions, "repeat-regions")
    region = F.struct("key", "first", "last", "at", "crowded")
    open_regions = regions.filter("not again").groupBy("id", "twin").agg(F.collect_set(region).alias("regions"))
    gathered = _packed(texts).join(open_regions, ["id", "twin"]).select("id", "twin", "packed", "regions")
    runs = (
        gathered.mapInArrow(_region_texts, COMPARED)
        .repartition("key")
        .sortWithinPartitions("key", "id", "twin", "first")
        .mapInArrow(_compare, "id long, twin long, first int, last int")
    )
    repeats = regions.filter("again").select("id", "twin", "first", "last").union(runs)
    per_doc = repeats.groupBy("id", "twin").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    return (
        _packed(texts).join(per_doc, ["id", "twin"], "left").select("id", "twin", "packed", "runs")
        .mapInArrow(_cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:int,stop:int>>")
    )
