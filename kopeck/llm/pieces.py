"""Encoding and decoding with SentencePiece BPE models, many words at a time.

A model joins neighbouring symbols, best score first and leftmost among equals,
until no pair forms a piece. Characters that never stand next to each other in a
piece can't be joined, so a text falls into words whose merges don't affect each
other. All new words of a batch lie in one flat array of symbols. In each round
every word joins its best pair at once, and the array closes up over the gaps.
Words without a pair leave the array.

The ids of a word are remembered, so common words are merged once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kopeck.llm.text import text_groups

SPACE = "▁"
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 500_000
#: A word takes a round per merge. From this many symbols on it is merged alone, pair by pair from a heap.
LONG_WORD = 1_000
#: Characters of text whose new words are merged together.
GROUP = 1 << 20
#: Ids that a task gathers before it hands them on.
BLOCK = 1 << 18
NO_PAIR = np.iinfo(np.int64).max


class Pieces:
    """The merge rules of a SentencePiece BPE model that writes unknown characters as bytes."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)):
            raise ValueError("the model has no pieces for single bytes")
        usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ids = {model.id_to_piece(i): i for i in usual}
        self.unknown = size  # stands for characters that are no piece; no pair holds it
        self.characters = np.full(0x110000, self.unknown, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        _, ranks = np.unique([-model.get_score(i) for i in usual], return_inverse=True)
        rank = dict(zip(usual, ranks.tolist()))
        pairs = {
            ids[piece[:at]] * (size + 1) + ids[piece[at:]]: (rank[i], i)
            for piece, i in ids.items() for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks, self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64).T
        neighbours = {(a, b) for piece in ids for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours), np.int64)
        # Spaces only begin pieces, and no longer piece holds a line break: texts can be cut there.
        cuts = not any(b == SPACE != a or "\n" in (a, b) for a, b in neighbours)
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+" if cuts else "(?s:.+)")
        self.remembered: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, closed by the model's end id."""
        end = np.array([self.model.eos_id()], np.int32).tobytes()
        for group in text_groups(texts, GROUP):
            split = [self.words.findall(self.model.normalize(text)) for text in group]
            words = set().union(*split)
            new = [w for w in words if w not in self.remembered]
            if len(self.remembered) + len(new) > REMEMBERED:
                self.remembered, new = {}, list(words)
            self.remembered.update(zip(new, self.merge(new)))
            for words in split:
                yield np.frombuffer(b"".join(map(self.remembered.__getitem__, words)) + end, np.int32)

    def merge(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, four bytes each."""
        if not words:
            return
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        starts = np.cumsum([0, *map(len, words)])
        first = np.ones(len(codes), bool)  # a part begins where the characters on both sides can't be joined
        first[1:] = ~_found(codes[:-1] << 32 | codes[1:], self.neighbours)[1]
        first[starts[:-1]] = True
        part = np.cumsum(first) - 1
        symbols = self.characters[codes].astype(np.int64)
        long = np.bincount(part)[part] >= LONG_WORD
        places, merged = self._rounds(np.flatnonzero(~long), symbols[~long], part[~long])
        done = [(places, merged)]
        for p in np.unique(part[long]):
            own = np.arange(*np.searchsorted(part, [p, p + 1]))
            kept, ids = self._one_by_one(symbols[own].tolist())
            done.append((own[kept], np.array(ids, np.int64)))
        places, ids = map(np.concatenate, zip(*done))
        order = np.argsort(places)
        places, ids = places[order], ids[order]
        ends = np.searchsorted(places, starts)
        for begin, stop in zip(ends, ends[1:]):
            own = ids[begin:stop]
            if (own == self.unknown).any():
                own = np.concatenate([
                    [self.bytes[b] for b in chr(codes[p]).encode()] if i == self.unknown else [i]
                    for p, i in zip(places[begin:stop], own)
                ])
            yield own.astype(np.int32).tobytes()

    def _rounds(self, places: np.ndarray, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all parts at once; returns where each remaining symbol begins, and the symbols, in any order."""
        done = []
        while len(symbols):
            at, found = _found(symbols[:-1] * (self.unknown + 1) + symbols[1:], self.pair_keys)
            found &= part[:-1] == part[1:]
            # Rank first, then place: the least value of a part is its best pair, the leftmost of equals.
            value = np.full(len(symbols), NO_PAIR)
            value[:-1][found] = self.pair_ranks[at[found]] * len(symbols) + np.flatnonzero(found)
            begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            best = np.minimum.reduceat(value, begins)
            open_parts = best != NO_PAIR
            left = best[open_parts] % len(symbols)
            symbols[left] = self.pair_ids[at[left]]
            active = np.repeat(open_parts, np.diff(np.r_[begins, len(symbols)]))
            done.append((places[~active], symbols[~active]))
            active[left + 1] = False
            places, symbols, part = places[active], symbols[active], part[active]
        return tuple(map(np.concatenate, zip(*done))) if done else (places, symbols)

    def _one_by_one(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Merge one long part; returns the places and ids of the symbols that remain."""
        n = len(symbols)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(at: int) -> tuple[int, int] | None:
            after = following[at]
            return self.pairs.get(symbols[at] * (self.unknown + 1) + symbols[after]) if after < n else None

        waiting = [found[0] * n + at for at in range(n) if (found := pair(at))]
        heapify(waiting)
        while waiting:
            rank, at = divmod(heappop(waiting), n)
            found = pair(at) if symbols[at] >= 0 else None
            if not found or found[0] != rank:
                continue  # one of the two was merged since
            gone = following[at]
            symbols[at], symbols[gone], following[at] = found[1], -1, following[gone]
            if following[at] < n:
                previous[following[at]] = at
            for changed in (previous[at], at):
                if changed >= 0 and (found := pair(changed)):
                    heappush(waiting, found[0] * n + changed)
        kept = [at for at, s in enumerate(symbols) if s >= 0]
        return kept, [symbols[at] for at in kept]


def _found(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would stand in the sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _blocks(rows: Iterable[dict], kind: pa.DataType) -> Iterator[pa.Array]:
    """Hand rows on in arrays of about ``BLOCK`` ids, so that results of a batch never pile up."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row["ids"])
        if size >= BLOCK:
            yield pa.array(block, kind)
            block, size = [], 0
    yield pa.array(block, kind)


def encode_and_decode(model_path: str, text: str | Column = "text") -> Column:
    """A struct of each text's ids, closed by the end id, and the text ``decoded`` from them.

    A null text counts as empty and gives the end id alone. ``model_path`` names a
    BPE model that every executor can read. Texts of any length are encoded whole.
    """
    kind = pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.string()})

    @F.arrow_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pieces(model_path)
        texts = (t.as_py() or "" for batch in batches for t in batch)
        yield from _blocks(({"ids": i, "decoded": known.model.decode(i.tolist())} for i in known.encode(texts)), kind)

    return run(text)
