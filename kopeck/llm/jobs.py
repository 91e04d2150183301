"""The operators applied to a folder of tables: ``job(spark, folder)``.

Each job reads ``<folder>/documents.parquet`` whole and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.llm import bpe, exact_dedup, language, mixing, pieces, ranking, secret_scan, simhash, suffixes, token_files
from kopeck.llm.text import text_or_empty
from kopeck.session import new_run_folder
from kopeck.sources.tables import TableFolder

#: Documents are dealt to three folds by the crc32 of their id; this one is held out of training.
HELD_OUT_FOLD = 1
#: Id that closes each document in the token files.
END_OF_TEXT = 2


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.find_copies(TableFolder(spark, folder).documents)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates by SimHash fingerprints."""
    return simhash.near_duplicates(TableFolder(spark, folder).documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix that follows the source weights."""
    return mixing.mix(TableFolder(spark, folder).documents).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == HELD_OUT_FOLD


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fold."""
    docs = TableFolder(spark, folder).documents
    found = language.identify(docs, learn=~_held_out())
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``ranks_path`` defaults to the multilingual ranks in the folder TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = TableFolder(spark, folder).documents
    done = docs.select("doc_id", bpe.encode_and_decode(path, text_or_empty()).alias("bpe"))
    return done.select(
        "doc_id",
        F.size("bpe.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("bpe.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def pieces_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model, decode the ids, and return digests of both.

    ``model_path`` defaults to the BPE model in the folder TOKENIZER_DIR.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    done = TableFolder(spark, folder).documents.select("doc_id", pieces.encode_and_decode(path).alias("pieces"))
    return done.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def token_files_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's ids to seekable files, read them back, and return a checksum of each.

    ``tokenizer_path`` defaults to the English byte-level tokenizer in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = new_run_folder(spark, "tokens")
    index = token_files.write_tokens(TableFolder(spark, folder).documents, target, path, END_OF_TEXT)
    return token_files.read_tokens(index, target, digest_only=True)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    tables = TableFolder(spark, folder)
    return ranking.search(tables.documents, tables.benchmark)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts and a digest of the basic kinds."""
    found = secret_scan.find_secrets(TableFolder(spark, folder).documents)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["order"] < len(secret_scan.BASE_RULES))
    return found.select(
        "doc_id",
        *[of(r.kind) for r in secret_scan.BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when passages that occurred earlier are removed."""
    return suffixes.remove_repeats(TableFolder(spark, folder).documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
