"""Mixing sources to target weights with a min-cost flow.

Documents may belong to several sources. Those that belong to the same set of
sources are interchangeable for the mix, so they are first summed by that
membership pattern. A flow then routes each pattern's words to the quotas of its
sources. A first copy of a text is free, and every further copy costs more, so
texts repeat only where a quota cannot be met otherwise. Finally each pattern
takes documents in a seeded random order up to the words its flow grants.

Only the pattern sums reach the driver: one row per distinct set of sources.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.storage import local_table, stored
from kopeck.llm.text import WORD, text_or_empty

SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: Most times a document may appear.
MAX_COPIES = 2
SEED = 17
#: Leading bits of the seeded hash by which a pattern's documents are dealt out.
ORDER_BITS = 12


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
    most: float = MAX_COPIES,
) -> dict[str | None, float]:
    """Words each source should give, by weights that repeat over the sources in order, null last.

    No target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight, until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), order, {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], copies: int = MAX_COPIES) -> dict[tuple, list[int]]:
    """Words each pattern gives in its first, second, ... copy, by a min-cost flow.

    ``patterns`` maps sets of sources to their words. The flow meets as much of
    the quotas as it can with as few repetitions as it can.
    """
    used = {p: [0] * copies for p in patterns}
    sent: dict[tuple, int] = {}  # words from a pattern to a source
    open_quota = dict(quotas)
    members: dict[str | None, list[tuple]] = {}
    for p in patterns:
        for s in p:
            members.setdefault(s, []).append(p)
    # Copies are opened in order of cost. Augmenting from the cheapest open copy along paths
    # that may take back words sent before keeps the flow of least cost at every step.
    for copy in range(copies):
        for p in patterns:
            while used[p][copy] < patterns[p]:
                came: dict = {("p", p): None}
                queue, end = deque([("p", p)]), None
                while queue and end is None:
                    kind, x = here = queue.popleft()
                    if kind == "p":
                        steps = [("s", s) for s in x]
                    elif open_quota.get(x, 0) > 0:
                        end = here
                        break
                    else:
                        steps = [("p", q) for q in members[x] if sent.get((q, x), 0) > 0]
                    for step in steps:
                        if step not in came:
                            came[step] = here
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [(b[1], a[1]) for a, b in zip(path, path[1:]) if a[0] == "s"]
                amount = min(patterns[p] - used[p][copy], open_quota[end[1]], *(sent[k] for k in back))
                for a, b in zip(path, path[1:]):
                    key, sign = ((a[1], b[1]), 1) if a[0] == "p" else ((b[1], a[1]), -1)
                    sent[key] = sent.get(key, 0) + sign * amount
                used[p][copy] += amount
                open_quota[end[1]] -= amount
    return used


def mix(docs: DataFrame, sources: Column | None = None, seed: int = SEED) -> DataFrame:
    """How often each document appears in a mix that follows the source weights.

    Takes doc_id, text and source, or an array of sources per document in
    ``sources``. Returns doc_id, sources (sorted), size (words), copies and
    taken (size times copies), plus the table of targets as ``source_size`` and
    ``target`` of the first source. A null text has size 0, a null source is a
    source of its own, and a document with an empty array of sources is not
    taken. Rows that repeat an id are dealt with one by one. The same rows and
    seed give the same mix.
    """
    member = F.array("source") if sources is None else sources
    sized = stored(
        docs.select(
            "doc_id",
            F.array_sort(F.array_distinct(member)).alias("sources"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw"),
        ),
        "mix-sizes",
    )
    spark = docs.sparkSession
    patterns = {tuple(r["sources"]): r["n"] for r in sized.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    sizes: dict[str | None, int] = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    targets = source_targets(sizes)
    flow = route(patterns, {s: round(t) for s, t in targets.items()})
    rows = [
        {"sources": list(p), "granted": flow[p], "source_size": sizes.get(p[0]) if p else None,
         "target": targets.get(p[0]) if p else None}
        for p in patterns
    ]
    grants = local_table(
        spark, rows, "sources array<string>, granted array<bigint>, source_size bigint, target double"
    )
    return _draw(sized, grants)


def _draw(sized: DataFrame, grants: DataFrame) -> DataFrame:
    """Give out copies in seeded order until each pattern's grant is used up.

    A document's place in that order is the sum of all sizes before it. It is
    added up within slices of the order, and over the slices' totals, so no task
    sorts a whole pattern.
    """
    sized = sized.withColumn("slice", F.shiftrightunsigned("draw", 64 - ORDER_BITS))
    slices = sized.groupBy("sources", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("sources").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("sources", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("sources", "slice").orderBy("draw", "doc_id", "size")
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    middle = F.col("start") + F.col("within") + F.col("size") / 2
    copies = F.size(F.filter("granted", lambda g: middle < g))
    return (
        sized.withColumn("within", within)
        .join(slices, ["sources", "slice"])
        .join(grants, "sources")
        .select("doc_id", "sources", "size", "source_size", "target", copies.cast("long").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )
