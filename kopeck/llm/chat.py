"""Conversations of any layout as marked-up text with a loss mask.

Data sets name their turns in many ways: one row per message, a list of
messages, or a prompt beside its answer. Each known layout is declared below by
the nested fields it consists of and the expression that turns them into
canonical turns. A table's layout is recognised by its schema fingerprint: a hash
over the paths of its nested fields. Fields that a layout doesn't use are
ignored, so extra columns do no harm.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
#: Roles whose texts are learned from.
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout, and SQL for its turns: an array of (role, text) structs."""

    fields: tuple[str, ...]
    turns: str
    #: Column that joins rows of one message each; None where a row is a conversation.
    grouped_by: str | None = None

    @property
    def fingerprint(self) -> str:
        return fingerprint(self.fields)


def _exchange(question: str, answer: str) -> str:
    return f"array(struct('user' as role, {question} as text), struct('assistant' as role, {answer} as text))"


#: Known layouts; where a table fits several, the first one counts.
LAYOUTS = (
    Layout(
        ("conv_id", "turn", "role", "text"),
        "transform(sort_array(collect_list(struct(turn, role, text))), t -> struct(t.role as role, t.text as text))",
        grouped_by="conv_id",
    ),
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' "
        "else m.`from` end as role, m.value as text))",
    ),
    Layout(
        ("instruction", "input", "output"),
        _exchange("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output"),
    ),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
    Layout(("prompt", "completion"), _exchange("prompt", "completion")),
    Layout(("question", "answer"), _exchange("question", "answer")),
)


def fingerprint(paths) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: T.DataType, prefix: str = "") -> set[str]:
    """Paths of all innermost fields, such as ``messages[].role``."""
    if isinstance(kind, T.StructType):
        head = f"{prefix}." if prefix else ""
        return set().union(*(field_paths(f.dataType, head + f.name) for f in kind)) if kind.fields else set()
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return {prefix}


def select_layout(schema: T.StructType) -> Layout:
    """The first layout whose fingerprint the schema's own fields give."""
    paths = field_paths(schema)
    for layout in LAYOUTS:
        if fingerprint(paths.intersection(layout.fields)) == layout.fingerprint:
            return layout
    raise ValueError(f"no known conversation layout has the fields {sorted(paths)}")


def canonical_turns(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key`` and turns, an array of (role, text).

    Null roles and texts count as empty. Message rows are ordered by turn, then
    role and text, with null turns first; repeated rows are repeated turns.
    """
    layout = select_layout(records.schema)
    turns = F.expr(layout.turns).alias("turns")
    if layout.grouped_by:
        found = records.groupBy(F.col(layout.grouped_by).alias(key)).agg(turns)
    else:
        found = records.select(key, turns)
    filled = F.transform(
        F.coalesce("turns", F.array()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return found.select(key, filled.alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Columns ``key`` and segments, from canonical turns.

    ``segments`` is an array of (text, learned). Its texts joined are the formatted
    conversation; the loss mask covers those where learned is true, which are the
    assistant's texts. A turn reads ``<|im_start|>role``, a line break, the escaped
    text, ``<|im_end|>`` and a line break. Roles are written URL-encoded, which leaves
    usual names as they are.
    """

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def turn(t: Column) -> Column:
        head = F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"]), t["role"] == LEARNED_ROLE),
            segment(F.lit(f"{TURN_END}\n"), F.lit(False)),
        )

    return conversations.select(key, F.flatten(F.transform("turns", turn)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(formatted: Column) -> Column:
    """The canonical turns that ``format_turns`` wrote."""
    pieces = F.split(formatted, TURN_START.replace("|", r"\|"))
    return F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"),
        ),
    )


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
