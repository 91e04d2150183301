"""Document fingerprints from closed syncmers.

A text is read as a sequence of words. Of each run of ``K`` words, the pairs of
neighbouring words inside it are hashed; the run is chosen when its smallest pair
is the first or the last. Whether a run is chosen depends on nothing but its own
words, so the same passage yields the same anchors in every document, wherever it
stands. Each character counts as a word in scripts written without spaces and in
very long words, so texts without spaces have anchors like others. Anchors with
their positions align passages of two texts; a part of the anchor hashes makes a
fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.llm.text import let, text_or_empty

#: Words in a run.
K = 5
#: Characters of the longest word that stays whole.
LONGEST_WORD = 100
#: A character of a script without spaces: South-East Asian scripts, Tibetan, kana and Chinese characters.
UNSPACED = (
    r"[\u0E00-\u109F\u1780-\u17FF\u1950-\u19DF\u1A20-\u1AAF\u3040-\u30FF\u31F0-\u31FF"
    r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)
#: A fingerprint holds so many of the smallest anchor hashes, and all others below ``ALWAYS_KEPT``.
SKETCH = 64
#: A sixteenth of all hashes lie below, so fingerprints of long texts grow with them.
ALWAYS_KEPT = 1 << 59
HEX_DIGITS = 16


def _words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.char_length(text)
    spaced = F.when(is_ascii, text).otherwise(F.regexp_replace(text, UNSPACED, " $0 "))

    def too_long(word: Column) -> Column:
        return F.char_length(word) > LONGEST_WORD

    def cut(word: Column) -> Column:
        return F.when(too_long(word), F.regexp_extract_all(word, F.lit("(?s)."), F.lit(0))).otherwise(F.array(word))

    return let(
        F.split(spaced, r"[\x20\x09-\x0D]+"),
        lambda words: F.when(F.exists(words, too_long), F.flatten(F.transform(words, cut))).otherwise(words),
    )


def _with_hashes(text: Column, use: Callable[[Column, Column], Column]) -> Column:
    """Apply ``use`` to the hashes of the text's words and of its pairs of neighbouring words."""
    return let(
        F.transform(_words(text), lambda w: F.xxhash64(w)),
        lambda h: let(F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)), lambda p: use(h, p)),
    )


def _positions(h: Column, pairs: Column) -> Column:
    """Word positions at which a chosen run starts."""
    starts = F.when(F.size(h) >= K, F.sequence(F.lit(0), F.size(h) - K)).otherwise(F.array().cast("array<int>"))
    return F.filter(
        starts,
        lambda i: F.least(F.get(pairs, i), F.get(pairs, i + (K - 2)))
        <= F.least(*[F.get(pairs, i + j) for j in range(1, K - 2)]),
    )


def _run_hash(h: Column, pairs: Column, i: Column) -> Column:
    return F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(h, i + 4))


def anchors(text: str | Column = "text") -> Column:
    """The chosen runs as an array of (position, hash), position counting words from 0."""
    return _with_hashes(
        text_or_empty(text),
        lambda h, p: F.transform(
            _positions(h, p), lambda i: F.struct(i.alias("position"), _run_hash(h, p, i).alias("hash"))
        ),
    )


def align(pairs: DataFrame) -> DataFrame:
    """Passages that two texts share, however much longer one of them is.

    Takes pair_id (unique, not null) and the texts a and b. Anchors of both are
    joined by hash and grouped by how many words later they stand in b. Returns
    pair_id, shift, matches, and first and last, the word positions in a of the
    outermost matches. An anchor that occurs n times in a and m times in b gives
    n * m matches.
    """

    def side(name: str) -> DataFrame:
        return pairs.select("pair_id", F.inline(anchors(name))).toDF("pair_id", f"{name}_at", "hash")

    shift = (F.col("b_at") - F.col("a_at")).alias("shift")
    return side("a").join(side("b"), ["pair_id", "hash"]).groupBy("pair_id", shift).agg(
        F.count("*").alias("matches"), F.min("a_at").alias("first"), F.max("a_at").alias("last")
    )


def fingerprint(text: str | Column = "text") -> Column:
    """Anchor hashes of a text, smallest first, joined as hex digits; see ``SKETCH`` for which.

    A text of fewer than ``K`` words is one anchor, and so is an empty or null one.
    """
    hashes = _with_hashes(
        text_or_empty(text),
        lambda h, p: F.when(F.size(h) < K, F.array(F.xxhash64(h))).otherwise(
            F.transform(_positions(h, p), lambda i: _run_hash(h, p, i))
        ),
    )
    # Without their sign, numbers and their hex digits have the same order.
    ordered = F.array_sort(F.array_distinct(F.transform(hashes, lambda v: F.shiftrightunsigned(v, 1))))
    kept = F.filter(ordered, lambda v, i: (i < SKETCH) | (v < ALWAYS_KEPT))
    return F.array_join(F.transform(kept, lambda v: F.lpad(F.hex(v), HEX_DIGITS, "0")), "")


def _hashes(fingerprint: str) -> Column:
    return F.regexp_extract_all(F.col(fingerprint), F.lit(f".{{{HEX_DIGITS}}}"), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """Estimated share of anchors that two texts have in common, from their fingerprints.

    0 where either fingerprint is null.
    """
    both = F.slice(F.array_sort(F.array_union(_hashes(a), _hashes(b))), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(_hashes(a), _hashes(b)), both)) / F.size(both)
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def containment(part: str, whole: str) -> Column:
    """Estimated share of the anchors of one text that another, perhaps much longer one has too, from their fingerprints.

    Only hashes that the fingerprint of ``whole`` would hold are compared; 0 where
    there are none or either fingerprint is null.
    """
    always = F.lit(f"{ALWAYS_KEPT:0{HEX_DIGITS}X}")

    def share(theirs: Column) -> Column:
        held_up_to = F.greatest(F.element_at(theirs, -1), always)
        return let(
            F.filter(_hashes(part), lambda v: (F.size(theirs) < SKETCH) | (v <= held_up_to)),
            lambda own: F.try_divide(F.size(F.array_intersect(own, theirs)), F.size(own)),
        )

    return F.coalesce(F.when(F.col(part).isNotNull() & F.col(whole).isNotNull(), let(_hashes(whole), share)), F.lit(0.0))
