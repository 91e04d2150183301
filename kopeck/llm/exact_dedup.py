"""Exact deduplication with an extendible-hash index on shared files.

Every document gets an index entry: a 64-bit key of its text without regard to
the case of A-Z, its id and a digest. The index is cut into buckets by the
leading bits of the key. The directory starts with one bucket and doubles as
long as a bucket holds more entries than ``capacity``; only overfull buckets
split. A bucket at the deepest level, for example one that a single repeated
text fills, chains its entries over several pages. A bucket is one range of
keys, and each page of it has one owner task. Texts that share a key are then
compared byte by byte, so those whose keys merely collide stay apart.

Only texts whose key repeats are moved between executors, and copies are
counted before they are moved, so a text that fills a third of the corpus
travels once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.llm.storage import local_table, stored
from kopeck.llm.text import fold_ascii, text_or_empty

#: Entries a bucket may hold before it splits.
BUCKET_CAPACITY = 16_384
#: Leading key bits at which buckets stop splitting; bounds the directory at 65,536 cells.
MAX_DEPTH = 16


def bucket_directory(cell_counts: dict[int, int], capacity: int, max_depth: int) -> dict[int, str]:
    """Map each deepest cell to its bucket, named by the bits all its keys start with.

    ``cell_counts`` holds the number of entries by the first ``max_depth`` key bits.
    """
    directory = {cell: "" for cell in cell_counts}
    for depth in range(1, max_depth + 1):
        sizes: dict[str, int] = {}
        for cell, bucket in directory.items():
            sizes[bucket] = sizes.get(bucket, 0) + cell_counts[cell]
        overfull = {b for b, n in sizes.items() if n > capacity and len(b) == depth - 1}
        if not overfull:
            break
        for cell, bucket in directory.items():
            if bucket in overfull:
                directory[cell] = format(cell, f"0{max_depth}b")[:depth]
    return directory


def _placement(counts: dict[int, int], capacity: int, max_depth: int) -> list[dict]:
    """Bucket of each cell, and the number of pages its entries fill."""
    directory = bucket_directory(counts, capacity, max_depth)
    sizes: dict[str, int] = {}
    for cell, bucket in directory.items():
        sizes[bucket] = sizes.get(bucket, 0) + counts[cell]
    return [{"cell": c, "bucket": b, "pages": -(-sizes[b] // capacity)} for c, b in directory.items()]


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) and return it.

    Columns: doc_id, key, text_sha256, bucket (the leading key bits it stands for) and page.
    """
    spark = docs.sparkSession
    folded = fold_ascii(text_or_empty())
    entries = stored(
        docs.select("doc_id", F.xxhash64(folded).alias("key"), F.sha2(folded, 256).alias("text_sha256")),
        "dedup-entries",
    )
    cell = F.shiftrightunsigned("key", 64 - max_depth).cast("int")
    counts = {r["cell"]: r["count"] for r in entries.groupBy(cell.alias("cell")).count().collect()}
    cells = local_table(spark, _placement(counts, capacity, max_depth), "cell int, bucket string, pages int")
    placed = (
        entries.withColumn("cell", cell)
        .join(F.broadcast(cells), "cell")  # at most 2 ** max_depth rows
        .select("doc_id", "key", "text_sha256", "bucket", F.expr("pmod(xxhash64(doc_id), pages)").alias("page"))
    )
    return stored(placed.repartition("bucket", "page").sortWithinPartitions("bucket", "key"), "dedup-index")


def find_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Takes doc_id and text; other columns are ignored. Returns one row per
    document: doc_id, keep_id (the largest id of its group), group_size, kept
    and text_sha256, the digest of the folded text. A null text counts as
    empty. Rows that repeat an id and its text all count in group_size and share
    the outcome; a null id is never kept unless the whole group lacks ids.
    An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    index = build_index(docs, capacity)
    chains = index.groupBy("bucket", "key").agg(F.count("*").alias("n")).filter("n > 1")
    chained = index.join(chains.select("bucket", "key"), ["bucket", "key"], "left_semi")
    chained_ids = chained.select(F.col("doc_id").alias("chained_id")).distinct()
    repeated = docs.join(chained_ids, F.col("doc_id").eqNullSafe(F.col("chained_id")), "left_semi")
    groups = (
        repeated.groupBy(fold_ascii(text_or_empty()).alias("folded"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(
            F.xxhash64("folded").alias("key"), F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"
        )
    )
    return index.join(groups, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(
            F.when(F.col("group_size").isNull(), F.lit(True)), F.col("doc_id").eqNullSafe(F.col("keep_id"))
        ).alias("kept"),
        "text_sha256",
    )
