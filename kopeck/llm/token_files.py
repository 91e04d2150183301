"""Token ids in seekable zstandard files.

A file holds one or more independent zstandard frames per document. It ends with
a seek table, a skippable frame that lists every frame's compressed size,
uncompressed size and checksum, so any tool that knows the seekable format can
read the file, and a reader of single documents fetches and decompresses only
their frames. Ids are little-endian unsigned integers of two bytes, or four for
larger vocabularies.

The index says where each document lies. It is a table that Spark commits with
the tasks that succeeded: files of lost or repeated attempts are in no index and
are never read.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kopeck.llm.storage import stored
from kopeck.llm.text import text_groups

#: Most ids in a frame; longer documents take several frames.
FRAME_IDS = 1 << 18
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: Says in the seek table's footer that each frame has a checksum.
HAS_CHECKSUMS = 0x80
#: Distinct pieces of text whose ids a worker remembers. Beyond that, pieces not used since it last was so are forgotten.
REMEMBERED = 500_000
#: Characters of text whose new pieces are encoded together.
GROUP = 1 << 20

INDEX_SCHEMA = (
    "doc_id long, file_order int, file string, id_bytes int, first_frame int, frames int, "
    "offset long, bytes long, table_bytes int, n_tokens long, start_in_file long"
)


class Encoder:
    """Encodes whole texts with a byte-level tokenizer file, remembering the ids of repeated pieces.

    Texts are cut where no token can span the cut: around single line breaks,
    before single spaces, and between a letter or digit and a comma or full stop.
    New pieces of many texts are encoded together, as lines of one text.
    """

    CUT = "\0"
    #: The places that are borders of tokens whatever stands around them.
    BORDERS = re.compile(r"(?<=[^\W_])(?=[,.])|(?<=\S)(?=[ \n]\S)")
    #: Pairs of punctuation marks that form one token although a simple cut lies between them.
    PAIRS = (",,", "..", ",.", ".,")
    #: Signs that never share a token with a letter or digit before them; an apostrophe may.
    SIGNS = punctuation.replace("'", "")
    #: A comma or full stop that continues the signs before it.
    JOINED = re.compile(r"[^\w\s][,.]|_[,.]")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_break = self._ids(["\n"])[0]
        self.remembered: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}  # what was remembered before that grew too large
        self.parted: set[str] = set()  # pieces with white space that a simple cut may have parted

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces."""
        self._judge(pieces)
        known = pieces.intersection(self.older)
        self.remembered.update((p, self.older[p]) for p in known)
        pieces = pieces - known
        # Signs after a word are tokens of their own, and the word is often known without them.
        ended = {p: w for p in pieces if not p[-1].isalnum() and (w := p.rstrip(self.SIGNS)) != p and w[-1:].isalnum()}
        if ended:
            pieces = pieces.difference(ended)
            parts = {*ended.values(), *(p[len(w) :] for p, w in ended.items())}
            self._learn(parts.difference(self.remembered, pieces))
        lines = [p for p in pieces if "\n" not in p and not p[-1].isspace() and not p.removeprefix(" ")[0].isspace()]
        others = list(pieces.difference(lines))
        self.remembered.update(zip(others, self._ids(others)))
        if lines:  # a line break between such pieces is always a token of its own
            data, width = self._ids(["\n".join(lines)])[0], self.dtype.itemsize
            breaks = np.flatnonzero(np.frombuffer(data, self.dtype) == np.frombuffer(self.line_break, self.dtype)) * width
            ends = [*breaks.tolist(), len(data)]
            begins = [0, *(end + width for end in ends[:-1])]
            self.remembered.update((p, data[a:b]) for p, a, b in zip(lines, begins, ends, strict=True))
        self.remembered.update((p, self.remembered[w] + self.remembered[p[len(w) :]]) for p, w in ended.items())

    def _simple_pieces(self, text: str) -> list[str] | None:
        """The text cut at every space, line break, comma and full stop; None if one of them surely isn't a border."""
        cut = self.CUT
        if cut in text or any(pair in text for pair in self.PAIRS) or "\n\n " in text or "\n\n\n" in text or text[-2:].isspace():
            return None
        marked = text.replace(" ", cut + " ").replace(",", cut + ",").replace(".", cut + ".")
        return marked.replace("\n", f"{cut}\n{cut}").split(cut)

    def _judge(self, pieces: set[str]) -> None:
        """Note the new pieces next to which a simple cut may be no border."""
        self.parted.update(p for p in pieces if p != "\n" and p.split() != [p.removeprefix(" ")])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for group in text_groups(texts, GROUP):
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [self._simple_pieces(text) for text in texts]
        new = set().union(*filter(None, split)).difference(self.remembered)
        self._judge(new)
        others = []
        for i, (text, pieces) in enumerate(zip(texts, split)):
            simple = pieces and self.parted.isdisjoint(pieces)
            if not simple or self.JOINED.search(text):
                split[i] = [text] if self.CUT in text else self.BORDERS.sub(self.CUT, text).split(self.CUT)
                others.append(split[i])
        new |= set().union(*others).difference(self.remembered)
        if len(self.remembered) + len(new) > REMEMBERED:
            self.older, self.remembered = self.remembered, {"": b""}
            new = set().union(*split) - {""}
        self._learn(new)
        for own in split:
            yield b"".join(map(self.remembered.__getitem__, own))


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Encoder(path)


class SeekableWriter:
    """Appends frames to a file and ends it with their seek table."""

    def __init__(self, sink):
        self.sink, self.offset, self.entries = sink, 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def append(self, data: bytes) -> int:
        frame = self.compressor.compress(data)
        self.sink.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.offset += len(frame)
        return len(frame)

    def finish(self) -> int:
        """Write the seek table and return its size."""
        body = b"".join(struct.pack("<III", *e) for e in self.entries)
        body += struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)
        return len(body) + 8


def read_seek_table(source, size: int, table_bytes: int) -> np.ndarray:
    """One row per frame: compressed size, uncompressed size, checksum."""
    source.seek(size - table_bytes)
    table = source.read(table_bytes)
    frames, flags, magic = struct.unpack("<IBI", table[-9:])
    if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS or len(table) != 17 + 12 * frames:
        raise ValueError("not a seekable zstandard file with checksums")
    return np.frombuffer(table, "<u4", 3 * frames, 8).reshape(-1, 3)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text, append ``end_id`` to each, and write the files in ascending doc_id order.

    ``folder`` is a URI that all executors can write to. Takes doc_id and text;
    other columns are ignored. A null text counts as empty. Rows that repeat an
    id are written next to each other, and rows without id come first. Returns
    the index, one row per document; ``start`` counts all ids written before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        width = encoder.dtype.itemsize
        rows, start = [], 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = SeekableWriter(sink)
            for batch in batches:
                texts = (text.as_py() or "" for text in batch.column(1))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                    data = ids + end
                    offset, first = writer.offset, len(writer.entries)
                    for at in range(0, len(data), FRAME_IDS * width):
                        writer.append(data[at : at + FRAME_IDS * width])
                    n = len(data) // width
                    rows.append((doc_id, first, len(writer.entries) - first, offset, writer.offset - offset, n, start))
                    start += n
            table_bytes = writer.finish()
        for at in range(0, len(rows), 10_000):
            doc, first, frames, offset, size, n, before = map(list, zip(*rows[at : at + 10_000]))
            k = len(doc)
            columns = [doc, [task.partitionId()] * k, [name] * k, [width] * k, first, frames, offset, size,
                       [table_bytes] * k, n, before]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [kinds[c.split()[1]] for c in INDEX_SCHEMA.split(", ")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
    index = stored(ordered.sortWithinPartitions("doc_id").mapInArrow(run, INDEX_SCHEMA), "token-index")
    files = index.groupBy("file_order").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file_order", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return index.join(files, "file_order").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "file", "id_bytes",
        "first_frame", "frames", "offset", "bytes", "table_bytes",
    )


def read_tokens(index: DataFrame, folder: str, digest_only: bool = False) -> DataFrame:
    """The ids of the documents in ``index``, which may be any rows of what ``write_tokens`` returned.

    Only their frames are read, and each is checked against its checksum.
    Returns doc_id, start and ids (array<long>), or with ``digest_only`` n_tokens
    and ids_crc32 over the ids as little-endian 32-bit integers instead.
    """
    wanted = ["doc_id", "start", "file", "id_bytes", "first_frame", "frames", "offset", "bytes", "table_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        decompressor = zstandard.ZstdDecompressor()
        name, source, table = None, None, None
        for batch in batches:
            out = []
            for doc_id, start, file, width, first, frames, offset, size, table_bytes in zip(
                *(c.to_pylist() for c in batch.columns)
            ):
                if file != name:
                    if source:
                        source.close()
                    source, name = store.open_input_file(f"{root}/{file}"), file
                    table = read_seek_table(source, source.size(), table_bytes)
                source.seek(offset)
                packed, at, ids = source.read(size), 0, []
                for stored_size, plain_size, checksum in table[first : first + frames].tolist():
                    data = decompressor.decompress(packed[at : at + stored_size], plain_size)
                    if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                        raise ValueError(f"{file}: a frame of document {doc_id} is damaged")
                    ids.append(np.frombuffer(data, f"<u{width}"))
                    at += stored_size
                found = np.concatenate(ids)
                payload = zlib.crc32(found.astype("<u4").tobytes()) if digest_only else found.astype(np.int64)
                out.append((doc_id, start, len(found), payload))
            if out:
                doc, begin, n, payload = map(list, zip(*out))
                columns = [pa.array(doc, pa.int64()), pa.array(begin, pa.int64())]
                columns += [pa.array(n, pa.int64()), pa.array(payload, pa.int64())] if digest_only else [
                    pa.array(payload, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names)
        if source:
            source.close()

    schema = "doc_id long, start long, " + ("n_tokens long, ids_crc32 long" if digest_only else "ids array<long>")
    names = [c.split()[0] for c in schema.split(", ")]
    return index.select(wanted).repartition("file").sortWithinPartitions("file", "offset").mapInArrow(run, schema)

