"""Ranked search: the documents that match each of a set of queries best.

A document earns points for every query term it holds, more for rare terms and
for repeats, fewer if it is long. The documents are dealt out to tasks. Each task
keeps, per term, its documents in descending order of the points they earn
there, and answers a query by reading the query's lists from the top, never
looking a document up. What was read gives a document's lower score; the next
points of the lists it wasn't met in yet are the most that it can still earn.
Reading goes on until the lower and upper score agree for every document that
could be among the best, so scores, ties and membership are exact. The tasks'
best documents are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.storage import stored
from kopeck.llm.text import text_or_empty

#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
#: Entries of the lists that a task holds at once.
LIST_ENTRIES = 4_000_000
#: Entries first read of each list; every further read is four times as long.
FIRST_READ = 1 << 10
#: Parts in which an item's finds are ranked before they are ranked together.
FINAL_PARTS = 32
#: Turns UTF-8 text to lower case (A-Z only) and everything but ASCII letters, digits and other scripts to spaces.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return (text or b"").translate(FOLDED).split()


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums of points above 0, and those sums, equal ones by number.

    ``lists`` holds document numbers below ``size`` and their points, most points first.
    """
    read, step = 0, FIRST_READ
    documents, points, source = [], [], []
    while True:
        for i, (found, gained) in enumerate(lists):
            documents.append(found[read : read + step])
            points.append(gained[read : read + step])
            source.append(np.full(len(documents[-1]), i))
        read, step = read + step, step * 4
        documents, points, source = ([np.concatenate(parts)] for parts in (documents, points, source))
        ceilings = np.array([gained[read] if read < len(gained) else 0 for _, gained in lists])
        # Sums of whole numbers far below 2**53, so doubles hold them exactly.
        lower = np.bincount(documents[0], points[0], size)
        upper = lower + ceilings.sum() - np.bincount(documents[0], ceilings[source[0]], size)
        floor = np.partition(lower, size - k)[size - k] if size > k else 0
        contenders = np.flatnonzero(upper >= max(floor, 1))
        if (lower[contenders] == upper[contenders]).all():
            order = np.lexsort((contenders, -lower[contenders]))[:k]
            return contenders[order], lower[contenders[order]].astype(np.int64)


def _term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the numbered terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                held.append(list(counts))
                times.append(list(counts.values()))
            lists = pa.list_(pa.int32())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, lists), pa.array(times, lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary"))
    return texts.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>")


def _best_of_tasks(
    counts: DataFrame, queries: dict[int | None, list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int
) -> DataFrame:
    """The best documents of each query among those that one task holds at a time."""

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        order = pc.sort_indices(table, sort_keys=[("doc_id", "ascending")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        held, times = (table[c].combine_chunks() for c in ("terms", "times"))
        documents = np.repeat(np.arange(len(table)), held.value_lengths().to_numpy())
        term, tf = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * table["n_terms"].to_numpy() * n_docs // n_terms
        points = weights[term] * (10**9 * tf // (1000 * tf + 20 * length[documents]))
        order = np.lexsort((-points, term))
        term, documents, points = term[order], documents[order], points[order]
        ends = np.searchsorted(term, np.arange(len(weights) + 1))
        items, chosen, scores = [], [], []
        for item, wanted in queries.items():
            lists = [(documents[a:b], points[a:b]) for a, b in zip(ends[wanted], ends[np.add(wanted, 1)]) if a < b]
            if lists:
                found, score = best_documents(lists, len(table), k)
                items += [item] * len(found)
                chosen.append(found)
                scores.append(score)
        at = np.concatenate(chosen) if chosen else np.array([], np.int64)
        ids = table["doc_id"].combine_chunks().take(pa.array(at))
        score = pa.array(np.concatenate(scores) if scores else at, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), ids, score], ["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, entries = [], 0
        for batch in batches:
            rows.append(batch)
            entries += len(batch) + len(batch.column("terms").flatten())
            if entries >= LIST_ENTRIES:
                yield search(rows)
                rows, entries = [], 0
        if rows:
            yield search(rows)

    return counts.mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank from 1, doc_id and score.

    Takes doc_id and text of ``docs``, item_id and text of ``items``; other columns
    are ignored. Null texts hold no terms. Only documents with a score above 0 are
    ranked; equal scores go by ascending doc_id, null first. Rows that repeat a
    doc_id are documents of their own. Rows that repeat an item_id are one item.
    """
    spark = docs.sparkSession
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = spark.range(0).select(*[F.col("id").alias(c) for c in ("item_id", "doc_id", "score")])
    for i in range(passes):
        numbers: dict[bytes, int] = {}
        queries: dict[int | None, set[int]] = {}
        for item, text in items.where(part == i).select(F.col("item_id").cast("long"), F.col("text").cast("binary")).collect():
            queries.setdefault(item, set()).update(numbers.setdefault(t, len(numbers)) for t in terms(text))
        counts = stored(_term_counts(docs, numbers), "term-counts")
        n_docs, n_terms = counts.agg(F.count(F.when(F.col("n_terms") > 0, 1)), F.sum("n_terms")).first()
        holders = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        if not holders:
            continue
        weights = np.zeros(len(numbers), np.int64)
        for term, held in holders:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        wanted = {item: sorted(own) for item, own in queries.items() if own}
        found = found.unionByName(_best_of_tasks(counts, wanted, weights, n_docs, n_terms, k))
    # Ranked in parts first: an item's finds grow with the number of tasks.
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(FINAL_PARTS)))
    for keys in (["item_id", "part"], ["item_id"]):
        order = Window.partitionBy(keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
