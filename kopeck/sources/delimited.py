"""Delimited text files: legacy-encoded extracts in, exact CSV out.

Old systems send ';'-separated files either in UTF-8 or in the DOS Cyrillic
code page CP866, and one delivery may mix both. The encoding is decided per
file: a file is UTF-8 only when every line is valid UTF-8. All files are
scanned once as ISO-8859-1, which maps each byte to one character, and each
value is then decoded with its file's encoding by a JVM-side expression
(byte round trip for UTF-8, a 128-character ``translate`` for CP866).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The upper half (bytes 0x80-0xFF) as ISO-8859-1 characters and as CP866
# characters, taken from Python's codecs.
LATIN1_HIGH = bytes(range(128, 256)).decode("latin-1")
CP866_HIGH = bytes(range(128, 256)).decode("cp866")

BYTE_CHARSET = "ISO-8859-1"


def decode_cp866(c: Column) -> Column:
    """Text read byte-for-byte as ISO-8859-1, reinterpreted as CP866."""
    return F.translate(c, LATIN1_HIGH, CP866_HIGH)


def encode_cp866(c: Column) -> Column:
    """Text turned into ISO-8859-1 characters whose bytes are its CP866 encoding."""
    return F.translate(c, CP866_HIGH, LATIN1_HIGH)


def fits_cp866(c: Column) -> Column:
    """Whether CP866 has all characters of a text; NULL fits."""
    others = F.translate(F.coalesce(c, F.lit("")), CP866_HIGH, "")
    return F.octet_length(others) == F.char_length(others)


def decode_utf8(c: Column) -> Column:
    """Text read byte-for-byte as ISO-8859-1, reinterpreted as UTF-8."""
    return F.decode(F.encode(c, BYTE_CHARSET), "UTF-8")


def file_encodings(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whether every line is valid UTF-8."""
    lines = spark.read.text(path)
    return lines.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
        F.bool_and(F.is_valid_utf8("value")).alias("_utf8")
    )


def read_legacy_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """All fields as text, each file decoded as UTF-8 or CP866.

    Column names come from the header; a blank first header becomes
    ``_c0``. Empty fields read as NULL. Adds ``_encoding``.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", BYTE_CHARSET)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)  # quoted values may hold line breaks
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    data_cols = raw.columns
    with_file = raw.select("*", F.col("_metadata.file_path").alias("_file"))
    flags = file_encodings(spark, path)
    j = with_file.join(flags, "_file", "left")
    utf8 = F.coalesce(F.col("_utf8"), F.lit(True))
    return j.select(
        *[F.when(utf8, decode_utf8(F.col(f"`{c}`"))).otherwise(decode_cp866(F.col(f"`{c}`"))).alias(c) for c in data_cols],
        F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("CP866")).alias("_encoding"),
    )


CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "quoteAll": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}


def write_csv_files(df: DataFrame, folder: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Replace ``folder`` with headed delimited files, one per task."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("sep", sep).option("encoding", encoding).csv(folder)


def write_single_csv(df: DataFrame, folder: str, sep: str = ",", encoding: str = "UTF-8") -> None:
    """Replace ``folder`` with exactly one headed delimited file.

    Meant for bounded outputs (a report or a lookup list): all rows pass
    through one task.
    """
    write_csv_files(df.coalesce(1), folder, sep, encoding)


def write_cp866_csv(df: DataFrame, folder: str, sep: str = ";") -> None:
    """Write text columns as a headed CP866 file (for exchanging with legacy systems)."""
    encoded = df.select(*[encode_cp866(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])
    write_single_csv(encoded, folder, sep=sep, encoding=BYTE_CHARSET)


def read_text_csv(
    spark: SparkSession, folder: str, sep: str = ",", schema: str | None = None, keep_empty: bool = False
) -> DataFrame:
    """Read headed delimited files; every field text unless a schema is given.

    Empty fields read as NULL, or as empty text with ``keep_empty``. With a
    schema, a value that doesn't fit its type fails the read. Without a text column
    no value holds a line break, so large files are read by several tasks.
    """
    has_text = schema is None or any(f.dataType == StringType() for f in StructType.fromDDL(schema))
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", has_text)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    df = reader.csv(folder)
    if not keep_empty:
        return df
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) if c in text else F.col(f"`{c}`") for c in df.columns])


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files written into ``folder`` (hidden and marker files excluded)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return out


def transcode_to_utf8(spark: SparkSession, source: str, folder: str, sep_in: str = ";", sep_out: str = ",") -> None:
    """Rewrite legacy delimited files as one headed, comma-separated UTF-8 file.

    Header and values are kept as text exactly; empty fields stay empty.
    """
    decoded = read_legacy_delimited(spark, source, sep=sep_in).drop("_encoding")
    write_single_csv(decoded.repartition(1), folder, sep=sep_out)  # decoding stays parallel
