"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node in ``edges`` (a, b).

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours, and
    itself, to the smallest. Every round is written to shared storage.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("other > node")
        small_input = large.select(F.greatest("other", "least").alias("a"), F.least("other", "least").alias("b"))
        small = _to_smallest(small_input.filter("a != b").distinct())
        links = stored(
            small.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(small.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .filter("a != b")
            .distinct(),
            "components",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(members.select("component", "component").distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link of a node next to the smallest of the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    return links.join(smallest, "a").select(
        F.col("a").alias("node"), F.col("b").alias("other"), F.least("a", "smallest").alias("least")
    )
