"""Finding credentials in documents through a trigram inverted index.

Each rule is a regular expression. From its syntax follows which trigrams any
match must contain: a Boolean query over trigrams. The index lists, for each
trigram that occurs in a query, the documents that contain it. Intersecting those
lists leaves few candidates, and only they are searched with the expression. A
rule without mandatory trigrams, such as one for hexadecimal strings, is searched
for in every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.llm.storage import stored
from kopeck.llm.text import let, running_totals, text_or_empty

#: A character that is never text; it marks the borders of matches.
MARK = "\ufdd0"
#: Most literal strings that a part of an expression is expanded to.
MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``head`` and ``value`` in a row, dropped if the value is shorter than ``least`` characters."""

    kind: str
    head: str
    value: str
    least: int = 0


#: Kinds in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?",
        r"[A-Za-z0-9+/_.=-]+",
        least=6,
    ),
    Rule("access", "", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", "", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Tokens with a published form.
TOKEN_RULES = (
    Rule("private_key", "", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", "", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + TOKEN_RULES

#: A query is a set of alternatives; each is a set of trigrams that must all occur. None asks for nothing.
Query = frozenset[frozenset[str]] | None


def _literals(items) -> set[str] | None:
    """All strings that a part of an expression matches, in lower case, if they are few."""
    found = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            options = {chr(arg).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in arg):
            options = {chr(c).lower() for _, c in arg}
        elif kind is op.SUBPATTERN:
            options = _literals(arg[-1])
        elif kind is op.BRANCH:
            branches = [_literals(b) for b in arg[1]]
            options = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and arg[1] <= 8:
            one = _literals(arg[2])
            options = one and {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(one, repeat=n)}
        elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
            options = {""}
        else:
            options = None
        if options is None or len(found) * len(options) > MOST_LITERALS:
            return None
        found = {a + b for a in found for b in options}
    return found


def _any_of(strings: set[str]) -> Query:
    if any(len(s) < 3 for s in strings):
        return None
    return _fewest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _fewest(alternatives) -> Query:
    """Leave out alternatives that ask for more than another one does."""
    given = set(alternatives)
    return frozenset(a for a in given if not any(b < a for b in given))


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    return _fewest(x | y for x in a for y in b)


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every match of ``pattern`` contains."""

    def of(items) -> Query:
        query, run = None, []
        for kind, arg in items:
            if _literals([*run, (kind, arg)]) is not None:
                run.append((kind, arg))
                continue
            query, run = _both(query, _any_of(_literals(run))), []
            if _literals([(kind, arg)]) is not None:
                run = [(kind, arg)]
            elif kind is op.SUBPATTERN:
                query = _both(query, of(arg[-1]))
            elif kind is op.MAX_REPEAT and arg[0] > 0:
                query = _both(query, of(arg[2]))
            elif kind is op.BRANCH:
                branches = [of(b) for b in arg[1]]
                query = _both(query, None if None in branches else _fewest(x for b in branches for x in b))
        return _both(query, _any_of(_literals(run)))

    return of(syntax.parse(pattern))


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams, stored in trigram order."""
    folded = docs.select("doc_id", F.lower(text_or_empty()).alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return stored(folded.select(F.explode(present).alias("trigram"), "doc_id").sortWithinPartitions("trigram"), "trigrams")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Columns doc_id and kinds: the rules whose trigrams the document contains."""

    def holds(query: Query) -> Column:
        def all_in(trigrams: frozenset[str]) -> Column:
            return F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(trigrams)]), "found")) == 0

        return reduce(Column.__or__, [all_in(a) for a in sorted(query, key=sorted)])

    lists = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(k)) for k, q in queries.items()]))
    return lists.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule, leftmost first and without overlaps, as (start, order, end, kind).

    Matches are marked in the text, which is then split at the marks; the lengths
    of the parts give the positions in characters.
    """
    marked = F.regexp_replace(text, f"({rule.head})({rule.value})", f"{MARK}$1{MARK}$2{MARK}")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def found(ends: Column) -> Column:
        """Every third part from the second on is a match's head, and the next one is its value."""

        def span(i: Column) -> Column:
            return F.struct(
                F.get(ends, i - 2).alias("start"), F.lit(order).alias("order"), F.get(ends, i).alias("end"), F.lit(rule.kind).alias("kind")
            )

        values = F.filter(
            F.sequence(F.lit(2), F.size(ends) - 1, F.lit(3)), lambda i: F.get(ends, i) - F.get(ends, i - 1) >= rule.least
        )
        return F.transform(values, span)

    ends = running_totals(F.transform(F.split(marked, MARK), lambda p: F.char_length(p)))
    return F.when(F.contains(marked, F.lit(MARK)), let(ends, found)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All matches of the rules in whole texts.

    Takes doc_id and text; other columns are ignored. Returns doc_id and spans,
    an array of (start, order, end, kind) sorted by start and then by the order of
    the rules; positions count characters and the end is exclusive. A null text
    counts as empty. Every row is scanned on its own, also where ids repeat or
    are null.
    """
    queries = {r.kind: trigram_query(r.head + r.value) for r in rules}
    asked = {k: q for k, q in queries.items() if q is not None}
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    if asked:
        index = build_index(texts, sorted({t for q in asked.values() for a in q for t in a}))
        found = candidates(index, asked).withColumnRenamed("doc_id", "candidate")
        texts = texts.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left").drop("candidate")
    else:
        texts = texts.withColumn("kinds", F.array().cast("array<string>"))
    # The mark gives way to another character that no rule matches.
    text = F.when(F.contains("text", F.lit(MARK)), F.replace("text", F.lit(MARK), F.lit("\ufffd"))).otherwise(F.col("text"))
    by_rule = []
    for order, rule in enumerate(rules):
        matches = spans(text, rule, order)
        if rule.kind in asked:
            matches = F.when(F.array_contains("kinds", rule.kind), matches)
        by_rule.append(F.coalesce(matches, F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return texts.select("doc_id", F.array_sort(F.concat(*by_rule)).alias("spans"))
