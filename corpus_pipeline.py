"""The corpus pipeline: from raw documents to token ids.

``run`` drops documents in no known language, copies and near-copies, repeats or
drops documents so that sources meet their target weights, and encodes what is
left. Every stage takes (spark, docs, folder) and returns a DataFrame; it is
stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.llm import bpe, exact_dedup, language, mixing, simhash
from kopeck.llm.storage import stored
from kopeck.llm.text import fold_ascii, text_or_empty

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a name for each text that is never null and sorts by doc_id, those without id last."""
    doc_id = F.coalesce("doc_id", F.lit(0)).alias("id")
    return docs.withColumn("name", F.struct(F.isnull("doc_id").alias("no_id"), doc_id, F.xxhash64("text").alias("hash")))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be recognised, and note the language of those without one."""
    samples = language.sample_languages(docs)
    if not samples:  # no row is labelled, so there is nothing to tell languages by
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = docs.withColumn("found", language.predict_language(samples)["lang"]).filter(F.col("found") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "found")).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where rows repeat an id."""
    name = F.struct("doc_id", "text_sha256").alias("name")
    kept = exact_dedup.find_copies(docs).filter("kept").select(name)
    digests = docs.withColumn("text_sha256", F.sha2(fold_ascii(text_or_empty()), 256))
    named = digests.select(*COLUMNS, name)
    return named.join(kept, "name", "left_semi").dropDuplicates(["name"]).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by SimHash fingerprints."""
    docs = _named(docs)
    groups = simhash.near_duplicates(docs.select(F.col("name").alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("name"))
    return docs.join(kept, "name", "left_semi").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target number of words.

    Rows that repeat an id and its text each count; their copies come from one of them.
    """
    docs = _named(docs)
    mixed = mixing.mix(docs.select(F.col("name").alias("doc_id"), "text", "source")).filter("copies > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("name")).agg(F.sum("copies").cast("int").alias("mix_copies"))
    repeated = docs.dropDuplicates(["name"]).join(copies, "name").select(*COLUMNS, F.explode(F.expr("sequence(1, mix_copies)")))
    return repeated.select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with a check that they decode to its bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    done = docs.select(*COLUMNS, bpe.encode_and_decode(ranks, text_or_empty()).alias("bpe"))
    whole = F.col("bpe.decoded") == text_or_empty().cast("binary")
    return done.select("doc_id", "lang", "source", "bpe.ids", whole.alias("decodes"))


STAGES = [
    ("language ID", known_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
