"""Byte-level BPE encoding and decoding of texts of any length.

Long texts are cut into chunks that overlap. Each chunk is split into
pre-tokens on its own, starting wherever the cut fell. Once two neighbouring
chunks agree on one boundary in their overlap, they agree on all later ones, so
the text is stitched together there. The pieces between the stitches are then
encoded one by one: their ids are those of the whole text, because no token
crosses a pre-token boundary. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split into pre-tokens, each of which is encoded separately.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Takes a whole text as one pre-token.
ANYTHING = r"(?s:.+)"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
#: Characters after a boundary that can decide whether it is one.
LOOKAHEAD = 4
#: Ids or bytes that a task gathers before it hands them on.
BLOCK = 1 << 18
IDS = pa.list_(pa.int32())


def chunk_boundaries(pattern: regex.Pattern, text: str, span: tuple[int, int]) -> list[int]:
    """Ends of the pre-tokens of one chunk, leaving out those that the text after it might change."""
    start, stop = span
    ends = [start + m.end() for m in pattern.finditer(text[start:stop], concurrent=True)]
    sure = stop if stop >= len(text) else stop - LOOKAHEAD
    return [e for e in ends if e <= sure]


def stitched_pieces(
    pattern: regex.Pattern, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, threads: int = 1
) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``chunk`` characters, only where one pre-token ends and the next begins.

    A chunk whose overlap holds no common boundary, as within a very long word,
    is joined to the next one.
    """
    if len(text) <= chunk + overlap:
        yield text
        return
    spans = [(s, min(s + chunk + overlap, len(text))) for s in range(0, len(text), chunk)]
    split = partial(chunk_boundaries, pattern, text)
    with ThreadPoolExecutor(threads) as pool:
        chunks = list(pool.map(split, spans))
    done = 0
    own = chunks[0]
    for (start, _), (_, stop), following in zip(spans[1:], spans[1:], chunks[1:]):
        # After white space, a text's end and the word that follows there split that space differently.
        common = {e for e in own if e > start and not text[e - 1].isspace()}.intersection(following)
        if common:
            cut = min(common)
            yield text[done:cut]
            done, own = cut, following
        else:
            own = split((done, stop))
    yield text[done:]


#: White space of which all but the last character before a word is one pre-token, however long it is.
LONG_SPACE = regex.compile(r"\s{1000,}")


def encode_piece(encoder: tiktoken.Encoding, single: tiktoken.Encoding, piece: str) -> Iterator[np.ndarray]:
    """The ids of a piece in parts.

    Only very long runs leave a piece this long, and the encoder's search for
    pre-tokens fails on white space of that length, so it is cut out here.
    ``single`` takes any text as one pre-token.
    """
    done = 0
    if len(piece) > 2 * CHUNK_CHARS:
        for run in LONG_SPACE.finditer(piece):
            stop = run.end() if run.end() == len(piece) else run.end() - 1
            yield encoder.encode_to_numpy(piece[done : run.start()], disallowed_special=())
            yield single.encode_to_numpy(piece[run.start() : stop], disallowed_special=())
            done = stop
    yield encoder.encode_to_numpy(piece[done:], disallowed_special=())


@lru_cache(maxsize=4)
def encoding(ranks_path: str, pattern: str = PRE_TOKEN) -> tuple[tiktoken.Encoding, regex.Pattern]:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return encoder, regex.compile(pattern)


def encode_text(text: str | None, ranks_path: str) -> np.ndarray:
    """The ids of one text, four bytes each."""
    encoder, pattern = encoding(ranks_path)
    single, _ = encoding(ranks_path, ANYTHING) if len(text or "") > 2 * CHUNK_CHARS else (None, None)
    pieces = stitched_pieces(pattern, text or "")
    return np.concatenate([ids for p in pieces for ids in encode_piece(encoder, single, p)]).astype(np.int32)


def decode_ids(ids: list[int] | np.ndarray | None, ranks_path: str) -> bytes | None:
    """The raw bytes of one list of ids, joined."""
    encoder, _ = encoding(ranks_path)
    return None if ids is None else encoder.decode_bytes(np.asarray(ids, np.int32).tolist())


def _arrays(results: Iterable, length: Callable[..., int], kind: pa.DataType) -> Iterator[pa.Array]:
    """Hand results on in arrays of about ``BLOCK`` items, so that a batch's results never pile up."""
    block, size = [], 0
    for result in results:
        block.append(result)
        size += length(result)
        if size >= BLOCK:
            yield pa.array(block, kind)
            block, size = [], 0
    yield pa.array(block, kind)


def encode(ranks_path: str, text: str | Column = "text") -> Column:
    """Token ids of each text as array<int>, without special tokens; a null text counts as empty.

    ``ranks_path`` names a file of base64 tokens and ranks that every executor can read.
    """

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = (encode_text(t.as_py(), ranks_path) for batch in batches for t in batch)
        yield from _arrays(ids, len, IDS)

    return run(text)


def decode(ranks_path: str, ids: str | Column) -> Column:
    """The bytes that token ids stand for; null ids give null."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (decode_ids(i.as_py(), ranks_path) for batch in batches for i in batch)
        yield from _arrays(texts, lambda t: len(t or b""), pa.binary())

    return run(ids)


def encode_and_decode(ranks_path: str, text: str | Column = "text") -> Column:
    """A struct of each text's ids, as ``encode`` gives them, and the bytes ``decoded`` from those ids.

    Both steps share one Python process per task, so the ids leave it only once.
    """

    def both(text: str | None) -> dict:
        ids = encode_text(text, ranks_path)
        return {"ids": ids, "decoded": decode_ids(ids, ranks_path)}

    @F.arrow_udf("ids array<int>, decoded binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (both(t.as_py()) for batch in batches for t in batch)
        yield from _arrays(results, lambda r: len(r["ids"]), pa.struct({"ids": IDS, "decoded": pa.binary()}))

    return run(text)
