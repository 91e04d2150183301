"""The tree of shared beginnings of conversations.

Every beginning of a conversation, from no turn to all of them, is a node, and
conversations that begin alike share it. Nodes are told apart by chained SHA-256
digests of their turns.

Most beginnings belong to one conversation only. A count-min sketch over all
digests finds them: it never counts too few, so an estimate of one proves that
nobody shares the beginning, nor any longer one. Their nodes are written where
they are found. Only beginnings that might be shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kopeck.llm.storage import stored
from kopeck.llm.text import text_or_empty

ROOT = hashlib.sha256().digest()
#: Stands for a missing conv_id, so that it can be compared and joined.
NO_ID = -(1 << 63)
#: The sketch is kept in this many parts, which are put together by as many tasks.
SKETCH_PARTS = 16
#: Most counters in a row of the whole sketch. Beyond about half as many beginnings, more of them are shuffled.
MOST_COUNTERS = 1 << 22
#: Chance that more than the expected error is added to an estimate; it takes three rows of counters.
SKETCH_CONFIDENCE = 0.87
#: Parents with at least one in this many of all children are broadcast, so there are never more of them.
HOT_PARENTS = 10_000
#: Ids are joined to text in ranges of 2 to this power.
RANGE_BITS = 16


def beginnings(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of turns: its digest, the one before, and the bytes of the last text."""
    conv_id = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id")
    rows = turns.select(
        conv_id, F.lit(True).alias("said"), "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    if everyone is not None:
        turn = F.lit(None).cast(turns.schema["turn"].dataType).alias("turn")
        rows = rows.unionByName(
            everyone.select(conv_id, F.lit(False).alias("said"), turn, F.lit("").alias("role"), F.lit("").alias("text"))
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the latest row, until it is known whether its conversation goes on
        for batch in batches:
            done = []
            for conv, said, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != conv:
                    if held:
                        done.append((*held, True))
                    held = (conv, 0, ROOT, None, 0)
                if said:
                    done.append((*held, False))
                    role, text = role.encode(), text.encode()
                    digest = hashlib.sha256(held[2] + struct.pack("<Q", len(role)) + role + text).digest()
                    held = (conv, held[1] + 1, digest, held[2], len(text))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*held, True)))], schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int64()), ("digest", pa.binary()), ("parent", pa.binary()),
        ("n_bytes", pa.int64()), ("last", pa.bool_()),
    ])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "said", "role", "text").mapInArrow(
        run, "conv_id long, depth long, digest binary, parent binary, n_bytes long, last boolean"
    )


class Sketch:
    """A count-min sketch as Spark stores it: its multipliers, and which counters have reached two."""

    def __init__(self, data: bytes):
        _, _, rows, self.width = struct.unpack(">iqii", data[:20])
        self.factors = np.frombuffer(data, ">i8", rows, 20).astype(np.int64)
        self.repeated = np.frombuffer(data, ">i8", rows * self.width, 20 + 8 * rows).reshape(rows, -1) > 1

    def proves_single(self, keys: np.ndarray) -> np.ndarray:
        """Whether the estimate of each key is one."""
        single = np.zeros(len(keys), bool)
        for factor, repeated in zip(self.factors, self.repeated):
            mixed = factor * keys
            single |= ~repeated[((mixed + (mixed >> 32)) & 0x7FFFFFFF) % self.width]
        return single


def single_test(digests: DataFrame, column: str = "digest"):
    """A function that tells for a column of digests which of them surely occur once in ``digests``."""
    key = F.xxhash64(column)
    width = min(MOST_COUNTERS, max(1 << 12, 4 * digests.count())) // SKETCH_PARTS
    counts = F.count_min_sketch(key, F.lit(2.0 / width), F.lit(SKETCH_CONFIDENCE), F.lit(7))
    rows = digests.groupBy(F.pmod(key, F.lit(SKETCH_PARTS)).alias("part")).agg(counts.alias("sketch")).collect()
    parts = {r["part"]: Sketch(bytes(r["sketch"])) for r in rows}

    @F.arrow_udf("boolean")
    def proven(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        single = np.zeros(len(keys), bool)
        for part, sketch in parts.items():
            own = keys % SKETCH_PARTS == part
            single[own] = sketch.proves_single(keys[own])
        return pa.array(single)

    return lambda digest: proven(F.xxhash64(digest))


def _joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """Per digest the SHA-256 of its conversations' ids in ascending order, joined by commas."""
    text = F.when(F.col("conv_id") == NO_ID, "").otherwise(F.col("conv_id").cast("string"))
    ids = F.array_sort(F.collect_list(F.struct("conv_id", text.alias("text"))))["text"]
    ranges = ends.groupBy("digest", F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for digest, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest == current:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = digest, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((current, state.hexdigest()), types)], names)

    names, types = ["digest", "ends_sha256"], [pa.binary(), pa.string()]
    ordered = ranges.repartition("digest").sortWithinPartitions("digest", "range").select("digest", "ids")
    return ordered.mapInArrow(run, "digest binary, ends_sha256 string")


def _with_parent(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """``children`` with the parent node's conv_id; a parent that isn't among ``nodes`` has the child's own."""
    parents = nodes.select(F.col("digest").alias("key"), F.col("conv_id").alias("found"), "n_children")
    bound = (nodes.agg(F.sum("n_children")).first()[0] or 0) / HOT_PARENTS
    hot = parents.where(F.col("n_children") > bound).select(F.col("key").alias("parent"), F.col("found").alias("hot_found"))
    marked = children.join(F.broadcast(hot), "parent", "left")
    # Children of a hot parent are spread by their own digest, which adds nothing to what was found.
    keyed = marked.withColumn("key", F.when(F.col("hot_found").isNull(), F.col("parent")).otherwise(F.col("digest")))
    looked_up = keyed.join(parents.select("key", "found"), "key", "left")
    parent = F.when(F.col("depth") > 0, F.coalesce("hot_found", "found", "conv_id"))
    return looked_up.withColumn("parent_conv_id", parent)


def _output(nodes: DataFrame) -> DataFrame:
    def given(column: str) -> Column:
        return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(given("conv_id"), "depth", given("parent_conv_id"), *[F.col(c).cast("long") for c in counts], "ends_sha256")


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations.

    Takes conv_id, turn, role and text; other columns are ignored. Turns are
    ordered by turn, null first, then by role and text; null roles and texts count
    as empty. Turns without conv_id form one conversation, which comes before all
    others and whose id is written as an empty text. ``everyone`` may list the
    conv_id of conversations that have no turns; they belong to the root only.

    Returns conv_id (the smallest of the node's conversations), depth (its number
    of turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (bytes of text that its subtree stores
    once instead of once per conversation) and ends_sha256 (digest of the ids of
    conversations that end here, ascending, joined by commas).
    """
    rows = stored(beginnings(turns, everyone), "beginnings")
    single = single_test(rows)
    parent_single = (F.col("depth") > 0) & single("parent")
    screened = stored(rows.withColumn("single", single("digest")).withColumn("parent_single", parent_single), "screened")
    alone = screened.where("single or parent_single")
    shared = screened.where("not (single or parent_single)")

    # Nodes of one conversation, whole but for the parent of each conversation's first one.
    own_id = F.when(F.col("conv_id") == NO_ID, "").otherwise(F.col("conv_id").cast("string"))
    tails = alone.select(
        "conv_id", "depth", "digest", "parent", "parent_single", F.lit(1).alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), own_id).otherwise(""), 256).alias("ends_sha256"),
    )
    branching = tails.where("not parent_single and depth > 0")

    groups = shared.groupBy("digest", "parent", "depth", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    groups = stored(groups, "shared-nodes")
    children = groups.select("parent").unionByName(branching.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = groups.join(children.withColumnRenamed("parent", "digest"), "digest", "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "shared-nodes")

    # Each node counts once, in its smallest conversation, for all nodes on that conversation's way.
    counted = nodes.select(
        "conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf")
    )
    way = shared.select("conv_id", "depth", "digest").join(counted, ["conv_id", "depth"], "left")
    ends = alone.where("last").select("conv_id", "depth", F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("saved"), F.lit(1).alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = way.unionByName(ends).select("digest", F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"))
    totals = sums.where("digest is not null").groupBy("digest").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    grouped = (
        nodes.join(totals, "digest")
        .join(_joined_ids_sha256(shared.where("last").select("digest", "conv_id")), "digest", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )
    columns = ["conv_id", "depth", "digest", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    looked_up = _with_parent(grouped.select(columns).unionByName(branching.select(columns)), nodes)
    local = tails.where("parent_single or depth = 0")
    local = local.withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return _output(local).unionByName(_output(looked_up))
