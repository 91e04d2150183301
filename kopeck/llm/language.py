"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton is built over a sample of labelled text; it
recognises every substring of the sample. A text is parsed into phrases, each the
longest match that the automaton can still follow. Text in the sample's own
language needs few, long phrases. The phrase count per byte, times the
logarithm of the sample's length, estimates the cross-entropy between text and
sample; the language with the lowest estimate wins.

Texts are read as UTF-8 bytes, so every script keeps all its characters apart with
a small alphabet. They are cut into strips that all automata read side by side, one
byte of every strip at a time, so whole texts are parsed in array operations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: The sample of a language: at most so many excerpts of so many characters, each from another text.
SAMPLE_EXCERPTS = 48
EXCERPT_CHARS = 400
#: Bytes in a strip.
STRIP = 512
#: Characters parsed at a time.
BLOCK = 1 << 22


def sample_languages(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """Pairs of language and sample text, from rows (text, lang).

    Excerpts are drawn by a hash of the text, from all over the texts. Rows
    without text or language are ignored.
    """
    draw = F.xxhash64("text")
    span = F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpts = (
        labelled.filter("text is not null and lang is not null")
        .select(
            "lang",
            F.pmod(draw, F.lit(SAMPLE_EXCERPTS)).alias("slot"),
            F.substring("text", (F.pmod(F.shiftright(draw, 8), span) + 1).cast("int"), F.lit(EXCERPT_CHARS)).alias(
                "excerpt"
            ),
            draw.alias("draw"),
        )
        .groupBy("lang", "slot")
        .agg(F.min_by("excerpt", "draw").alias("excerpt"))
        .groupBy("lang")
        .agg(F.array_join(F.array_sort(F.collect_list("excerpt")), "\n").alias("sample"))
    )
    return tuple(sorted((r["lang"], r["sample"]) for r in excerpts.collect() if r["sample"].strip()))


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return steps


class Model:
    """The automata of all languages as one table.

    ``table[state + symbol]`` holds twice the next state's row, plus 1 where the
    current phrase ends before that symbol. Symbol 0 fills strips up and changes
    nothing; symbol 1 stands for every byte that no sample holds.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        folded = [_bytes(text) for _, text in samples]
        known = np.unique(np.concatenate(folded))  # at most 243, as UTF-8 never uses the other values
        self.symbols = np.ones(256, np.uint8)
        self.symbols[known] = np.arange(2, len(known) + 2)
        width = len(known) + 2
        parts, self.starts, base = [], [], 0
        for text in folded:
            steps = suffix_automaton(self.symbols[text].tolist())
            start = [steps[0].get(c, 0) for c in range(width)]
            rows = np.tile((np.array(start, np.int64) + base) * width * 2 + 1, (len(steps), 1))
            for state, row in enumerate(steps):
                for symbol, target in row.items():
                    rows[state, symbol] = (target + base) * width * 2
            rows[:, 0] = (np.arange(len(steps)) + base) * width * 2
            parts.append(rows.ravel())
            self.starts.append(base * width)
            base += len(steps)
        self.table = np.concatenate(parts).astype(np.int32 if base * width * 2 < 2**31 else np.int64)
        self.weights = np.array([math.log2(len(text) + 1) for text in folded])

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy estimate of each text (row) for each language (column)."""
        codes = [self.symbols[_bytes(t)] for t in texts]
        strips = np.array([-(-len(c) // STRIP) for c in codes])
        first = np.concatenate([[0], np.cumsum(strips)])
        grid = np.zeros((first[-1], STRIP), np.uint8)
        for code, row in zip(codes, first):
            grid.reshape(-1)[row * STRIP : row * STRIP + len(code)] = code
        grid = np.ascontiguousarray(grid.T)
        state = np.repeat(np.array(self.starts, self.table.dtype)[:, None], first[-1], axis=1)
        phrases = np.ones(state.shape, np.int32)
        for symbols in grid:
            found = self.table.take(state + symbols)
            phrases += found & 1
            state = found >> 1
        total = np.add.reduceat(phrases, first[:-1], axis=1) if len(texts) else phrases
        return (total * self.weights[:, None] / np.maximum([len(c) for c in codes], 1)).T


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode(), np.uint8)


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> Model:
    return Model(samples)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        if block and chars + len(text) > BLOCK:
            yield block
            block, chars = [], 0
        block.append(text)
        chars += len(text)
    if block:
        yield block


def predict_language(samples: tuple[tuple[str, str], ...], text: str | Column = "text") -> Column:
    """A struct of lang and score for each text, from the samples of ``sample_languages``.

    The score lies between 0 and 1: 0.5 is a tie of the two best languages, and
    with one language it is 1. A text that is null or has no letter, or any text
    where there are no samples, gets ``und`` and score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not samples or not lettered:
            return out
        model = _model(samples)
        values = np.concatenate([model.entropies(b) for b in _blocks([texts.iloc[i] for i in lettered])])
        best = values.argmin(axis=1)
        ranked = np.sort(values, axis=1)
        second = ranked[:, 1] if len(samples) > 1 else np.full(len(best), np.inf)
        out.iloc[lettered, 0] = np.array(model.languages, object)[best]
        out.iloc[lettered, 1] = 1 / (1 + ranked[:, 0] / second)
        return out

    return predict(text)


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """Learn languages from the rows where ``learn`` holds, and predict that of every row.

    Takes doc_id, text and lang. Returns doc_id, lang_pred and score, one row per
    row of ``docs``; see ``predict_language`` for texts without letters.
    """
    samples = sample_languages(docs.filter(learn).select("text", "lang"))
    return docs.select("doc_id", predict_language(samples).alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score"
    )
