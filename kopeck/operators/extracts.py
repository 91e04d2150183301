"""Typed batches and quarantine lists from the raw text extracts.

Each parser returns one DataFrame that carries the line number ``IDX``, the
parsed typed columns and ``reason``: NULL for an accepted line, otherwise
the first rule the line breaks. Accepted rows and rejected lines are two
filters of that one plan, so both always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.text import (
    is_missing,
    parse_amount,
    parse_date,
    parse_key,
    parse_rate,
    present_but_invalid,
    text_field,
)


def _first_reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def parse_posting_extract(raw: DataFrame, *also: str) -> DataFrame:
    """Posting lines: date, two account keys and two amounts, next to the columns ``also`` as they are."""
    df = raw.select(
        *also,
        F.col("IDX").cast("bigint").alias("IDX"),
        parse_date("OPER_DATE").alias("oper_date"),
        parse_key("CREDIT_ACCOUNT_RK").alias("credit_account_rk"),
        parse_key("DEBET_ACCOUNT_RK").alias("debet_account_rk"),
        parse_amount("CREDIT_AMOUNT").alias("credit_amount"),
        parse_amount("DEBET_AMOUNT").alias("debet_amount"),
        present_but_invalid("CREDIT_AMOUNT", parse_amount("CREDIT_AMOUNT")).alias("_bad_c"),
        present_but_invalid("DEBET_AMOUNT", parse_amount("DEBET_AMOUNT")).alias("_bad_d"),
    )
    reason = _first_reason(
        (F.col("oper_date").isNull(), "bad_date"),
        (F.col("credit_account_rk").isNull() | F.col("debet_account_rk").isNull(), "bad_key"),
        (F.col("_bad_c") | F.col("_bad_d"), "bad_amount"),
    )
    return df.withColumn("reason", reason).drop("_bad_c", "_bad_d")


def parse_balance_extract(raw: DataFrame) -> DataFrame:
    """Balance lines: date, account, optional currency and optional balance."""
    df = raw.select(
        F.col("IDX").cast("bigint").alias("IDX"),
        parse_date("ON_DATE").alias("on_date"),
        parse_key("ACCOUNT_RK").alias("account_rk"),
        parse_key("CURRENCY_RK").alias("currency_rk"),
        parse_amount("BALANCE_OUT").alias("balance_out"),
        present_but_invalid("CURRENCY_RK", parse_key("CURRENCY_RK")).alias("_bad_cur"),
        present_but_invalid("BALANCE_OUT", parse_amount("BALANCE_OUT")).alias("_bad_bal"),
    )
    reason = _first_reason(
        (F.col("on_date").isNull(), "bad_date"),
        (F.col("account_rk").isNull() | F.col("_bad_cur"), "bad_key"),
        (F.col("_bad_bal"), "bad_amount"),
    )
    return df.withColumn("reason", reason).drop("_bad_cur", "_bad_bal")


def parse_account_extract(raw: DataFrame) -> DataFrame:
    """Account versions: two dates, two keys and three text columns with length limits."""
    df = raw.select(
        F.col("IDX").cast("bigint").alias("IDX"),
        parse_date("DATA_ACTUAL_DATE").alias("data_actual_date"),
        parse_date("DATA_ACTUAL_END_DATE").alias("data_actual_end_date"),
        parse_key("ACCOUNT_RK").alias("account_rk"),
        text_field("ACCOUNT_NUMBER").alias("account_number"),
        text_field("CHAR_TYPE").alias("char_type"),
        parse_key("CURRENCY_RK").alias("currency_rk"),
        text_field("CURRENCY_CODE").alias("currency_code"),
        (
            is_missing("DATA_ACTUAL_DATE")
            | is_missing("DATA_ACTUAL_END_DATE")
            | is_missing("ACCOUNT_RK")
            | is_missing("CURRENCY_RK")
        ).alias("_missing"),
    )
    reason = _first_reason(
        (F.col("_missing"), "missing"),
        (F.col("data_actual_date").isNull() | F.col("data_actual_end_date").isNull(), "bad_date"),
        (F.col("account_rk").isNull() | F.col("currency_rk").isNull(), "bad_key"),
        (
            (F.char_length("account_number") > 20)
            | (F.char_length("char_type") != 1)
            | (F.char_length("currency_code") > 3),
            "too_long",
        ),
    )
    return df.withColumn("reason", reason).drop("_missing")


def parse_rate_extract(raw: DataFrame) -> DataFrame:
    """Rate versions: start date, optional end date, currency, optional rate and ISO code."""
    df = raw.select(
        F.col("IDX").cast("bigint").alias("IDX"),
        parse_date("DATA_ACTUAL_DATE").alias("data_actual_date"),
        parse_date("DATA_ACTUAL_END_DATE").alias("data_actual_end_date"),
        parse_key("CURRENCY_RK").alias("currency_rk"),
        parse_rate("REDUCED_COURCE").alias("reduced_cource"),
        text_field("CODE_ISO_NUM").alias("code_iso_num"),
        present_but_invalid("DATA_ACTUAL_END_DATE", parse_date("DATA_ACTUAL_END_DATE")).alias("_bad_end"),
        present_but_invalid("REDUCED_COURCE", parse_rate("REDUCED_COURCE")).alias("_bad_rate"),
    )
    reason = _first_reason(
        (F.col("data_actual_date").isNull() | F.col("_bad_end"), "bad_date"),
        (F.col("currency_rk").isNull(), "bad_key"),
        (F.col("_bad_rate"), "bad_rate"),
        (F.char_length("code_iso_num") > 3, "too_long"),
    )
    return df.withColumn("reason", reason).drop("_bad_end", "_bad_rate")


PARSERS = {
    "posting_extract": parse_posting_extract,
    "balance_extract": parse_balance_extract,
    "account_extract": parse_account_extract,
    "rate_extract": parse_rate_extract,
}

BATCH_COLUMNS = {
    "posting_extract": ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"],
    "balance_extract": ["on_date", "account_rk", "currency_rk", "balance_out"],
    "account_extract": [
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
        "char_type",
        "currency_rk",
        "currency_code",
    ],
    "rate_extract": ["data_actual_date", "data_actual_end_date", "currency_rk", "reduced_cource", "code_iso_num"],
}


def accepted(parsed: DataFrame, extract: str) -> DataFrame:
    """Typed rows of the accepted lines, in the target's column order."""
    return parsed.where(F.col("reason").isNull()).select(*BATCH_COLUMNS[extract])


def rejected(parsed: DataFrame) -> DataFrame:
    """IDX and reason of every quarantined line."""
    return parsed.where(F.col("reason").isNotNull()).select("IDX", "reason")


def collapse_postings(accepted_postings: DataFrame) -> DataFrame:
    """One row per posting key; each amount is the sum of its non-NULL values."""
    return accepted_postings.groupBy("oper_date", "credit_account_rk", "debet_account_rk").agg(
        F.sum("credit_amount").cast("decimal(19,2)").alias("credit_amount"),
        F.sum("debet_amount").cast("decimal(19,2)").alias("debet_amount"),
    )


def last_delivered(parsed: DataFrame) -> DataFrame:
    """One row per posting key: its sums in the last delivery with an accepted line for it.

    Loading the deliveries one after another ends in the same rows.
    """
    key = ["oper_date", "credit_account_rk", "debet_account_rk"]
    sums = parsed.where("reason is null").groupBy(*key, "DELIVERY_NO").agg(
        F.sum("credit_amount").cast("decimal(19,2)").alias("credit_amount"),
        F.sum("debet_amount").cast("decimal(19,2)").alias("debet_amount"),
    )
    last = F.max(F.struct("DELIVERY_NO", "credit_amount", "debet_amount")).alias("last")
    return sums.groupBy(*key).agg(last).select(*key, "last.credit_amount", "last.debet_amount")


def dedupe_rates(accepted_rates: DataFrame) -> DataFrame:
    """Distinct parsed rate rows; NULL equals NULL."""
    return accepted_rates.dropDuplicates()
