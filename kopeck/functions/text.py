"""Column rules for reading raw extract text.

Extract fields arrive as text typed by hand in an old system: padded with
spaces, written with a decimal comma, or holding placeholder tokens. Every
rule here is a Spark column expression, so the parsing runs inside
whole-stage codegen next to the scan and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for "no value" in an extract field, after trimming.
MISSING_TOKENS = ("", "NA", "#N/A")

KEY_PATTERN = r"^[0-9]+$"
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?$"
RATE_PATTERN = r"^-?[0-9]+([.,][0-9]{1,8})?$"

YMD_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
DMY_PATTERN = r"^([0-9]{1,2})([./-])([0-9]{1,2})\2([0-9]{4})$"

# Names of the date rules, keyed by the separator of a day-first date.
DMY_FORMATS = {".": "dmy_dot", "-": "dmy_dash", "/": "dmy_slash"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of a field.
WHITE_SPACE = " \t\r\n\f\u000b"


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed (tabs included)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing(c: str | Column) -> Column:
    """True when a field is NULL, empty or a placeholder token."""
    t = trimmed(c)
    return t.isNull() | t.isin(*MISSING_TOKENS)


def parse_key(c: str | Column) -> Column:
    """Surrogate key from digits-only text; NULL when missing or invalid."""
    t = trimmed(c)
    return F.when(t.rlike(KEY_PATTERN), t.try_cast("bigint"))


def key_is_valid(c: str | Column) -> Column:
    return parse_key(c).isNotNull()


def _iso_date(text: Column) -> Column:
    """Date from 'y-m-d' text with one- or two-digit month and day; NULL if it does not exist."""
    return F.try_to_date(text, "yyyy-M-d")


def parse_date_rule(c: str | Column) -> Column:
    """Struct(date, rule) for an extract date field.

    Accepted forms, tried in order: yyyy-mm-dd; day, month and year
    separated by '.', '-' or '/'; and month/day/year, used only when the
    day-first reading of a slashed date is not a real date. Day and month
    take one or two digits, the year four. Impossible dates give NULL.
    Day-first and month-first text is rewritten to year-month-day by one
    regular expression, so each branch runs a single date parse.
    """
    t = trimmed(c)
    is_dmy = t.rlike(DMY_PATTERN)
    ymd = F.when(t.rlike(YMD_PATTERN), _iso_date(t))
    day_first = F.when(is_dmy, _iso_date(F.regexp_replace(t, DMY_PATTERN, "$4-$3-$1")))
    month_first = F.when(is_dmy & t.contains("/"), _iso_date(F.regexp_replace(t, DMY_PATTERN, "$4-$1-$3")))
    sep = F.regexp_extract(t, DMY_PATTERN, 2)
    dmy_rule = (
        F.when(sep == ".", F.lit(DMY_FORMATS["."]))
        .when(sep == "-", F.lit(DMY_FORMATS["-"]))
        .otherwise(F.lit(DMY_FORMATS["/"]))
    )
    date = F.coalesce(ymd, day_first, month_first)
    rule = (
        F.when(ymd.isNotNull(), F.lit("ymd_dash"))
        .when(day_first.isNotNull(), dmy_rule)
        .when(month_first.isNotNull(), F.lit("mdy_slash"))
    )
    return F.struct(date.alias("date"), rule.alias("rule"))


def parse_date(c: str | Column) -> Column:
    """The date of an extract date field (see ``parse_date_rule``)."""
    t = trimmed(c)
    is_dmy = t.rlike(DMY_PATTERN)
    return F.coalesce(
        F.when(t.rlike(YMD_PATTERN), _iso_date(t)),
        F.when(is_dmy, _iso_date(F.regexp_replace(t, DMY_PATTERN, "$4-$3-$1"))),
        F.when(is_dmy & t.contains("/"), _iso_date(F.regexp_replace(t, DMY_PATTERN, "$4-$1-$3"))),
    )


def _decimal(c: str | Column, pattern: str, decimal_type: str) -> Column:
    t = trimmed(c)
    return F.when(t.rlike(pattern), F.regexp_replace(t, ",", ".").try_cast(decimal_type))


def parse_amount(c: str | Column, decimal_type: str = "decimal(19,2)") -> Column:
    """Amount with an optional minus and up to two decimals after '.' or ','."""
    return _decimal(c, AMOUNT_PATTERN, decimal_type)


def parse_rate(c: str | Column, decimal_type: str = "decimal(14,8)") -> Column:
    """Exchange rate with up to eight decimals after '.' or ','."""
    return _decimal(c, RATE_PATTERN, decimal_type)


def present_but_invalid(raw: str | Column, parsed: Column) -> Column:
    """True when a field holds a value that its parser rejects."""
    return ~is_missing(raw) & parsed.isNull()


def text_field(c: str | Column) -> Column:
    """A free-text extract field: trimmed, NULL read as empty text."""
    return F.coalesce(trimmed(c), F.lit(""))
