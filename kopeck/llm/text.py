"""Text rules shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_groups(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    yield group


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does exactly that, and faster, where all characters are ASCII.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed only once."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """The sums of the first 1, 2, 3 and so on items of an array of integers.

    Round k adds to each item the one 2**k places before it, so the work grows
    with n log n for n items.
    """

    def add(totals: Column, k: Column) -> Column:
        moved = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), k).cast("int")), totals)
        return F.zip_with(totals, F.slice(moved, F.lit(1), F.size(totals)), lambda a, b: a + b)

    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(rounds, values.cast("array<int>"), add)
