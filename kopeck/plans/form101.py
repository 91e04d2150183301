"""Form 101: the monthly trial balance per chapter, ledger account and side.

For a report date d, with the month [date_from, date_to] around it:

* accounts, currencies and ledger rows are those valid on d; an account
  joins every currency row of its currency and every ledger row whose number,
  as text, equals the first five characters of the account number;
* the opening balance is the balance dated exactly date_from - 1, valued
  with the rate valid on d for foreign accounts;
* turnover is the account's rounded daily turnover summed over the month;
* groups are (chapter, num_sc, a_p) and closing balances roll the opening
  balance forward by the active or passive rule.

Several months are reported in one job by expanding each dimension row into
the report dates it is valid on, so every join is an equality join. The
account side is shuffled once, on (account_rk, date_from), for both the
balance and the turnover join.

The original procedure joined daily turnover rows before summing balances,
so an account's opening balance counted once per day with turnover.
``literal=True`` reproduces that by weighting the balance with the number of
turnover days, without multiplying rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.contracts import F101_COLUMNS, MART_MEASURE
from kopeck.functions.calendar import month_end, month_start
from kopeck.operators.validity import expand_to_report_dates
from kopeck.plans.turnover import ROUBLE_CODES, day_leg_sums

LEDGER_PREFIX_LENGTH = 5
WEIGHTED_BALANCE_TYPE = "decimal(23,2)"
# Group sums are narrowed so that roll-forward arithmetic keeps every decimal
# (Spark cuts the scale of results wider than 38 digits).
BALANCE_SUM_TYPE = "decimal(32,10)"
TURNOVER_SUM_TYPE = "decimal(28,8)"


def month_turnover(turnover: DataFrame) -> DataFrame:
    """Per account and month: summed daily turnover and the number of turnover days."""
    return turnover.groupBy("account_rk", F.trunc("oper_date", "MM").alias("date_from")).agg(
        F.sum("deb_amt_rub").cast("decimal(38,8)").alias("turn_deb"),
        F.sum("cre_amt_rub").cast("decimal(38,8)").alias("turn_cre"),
        F.count(F.lit(1)).alias("active_days"),
    )


def _account_rows(accounts: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Account versions per report date on which they are valid, with their ledger prefix and side."""
    columns = ["account_rk", "account_number", "char_type", "currency_rk", "data_actual_date", "data_actual_end_date"]
    valid = expand_to_report_dates(accounts.select(*columns), dates, "data_actual_date", "data_actual_end_date")
    return valid.select(
        "d",
        month_start(F.col("d")).alias("date_from"),
        "account_rk",
        "currency_rk",
        F.substring("account_number", 1, LEDGER_PREFIX_LENGTH).alias("num_sc"),
        F.when(F.col("char_type") == "A", 1).otherwise(2).alias("a_p"),
    )


def _with_movements(rows: DataFrame, balances: DataFrame, turnover: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Account rows with their opening balance and the month's turnover."""
    months = sorted({month_start(x) for x in dates})
    bal = balances.where(F.col("on_date").isin([m - dt.timedelta(days=1) for m in months])).select(
        "account_rk", F.date_add("on_date", 1).alias("date_from"), F.col("balance_out").alias("balance_in")
    )
    in_range = turnover.where(F.col("oper_date").between(F.lit(months[0]), F.lit(month_end(months[-1]))))
    turn = month_turnover(in_range).where(F.col("date_from").isin(months))
    key = ["account_rk", "date_from"]
    joined = rows.join(bal, key, "left").join(turn, key, "left")
    zero = F.lit(0).cast("decimal(38,8)")
    return joined.withColumns(
        {
            "turn_deb": F.coalesce("turn_deb", zero),
            "turn_cre": F.coalesce("turn_cre", zero),
            "active_days": F.coalesce("active_days", F.lit(0)),
        }
    )


def _with_dimensions(
    rows: DataFrame, currencies: DataFrame, ledger: DataFrame, rates: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Rows with every chapter, currency code and rate valid on their report date; rates may be missing."""
    validity = ["data_actual_date", "data_actual_end_date"]
    cur = expand_to_report_dates(currencies.select("currency_rk", "currency_code", *validity), dates, *validity)
    led = expand_to_report_dates(ledger.select("ledger_account", "chapter", "start_date", "end_date"), dates, "start_date", "end_date")
    rts = expand_to_report_dates(rates.select("currency_rk", "reduced_cource", *validity), dates, *validity)
    return (
        rows.join(led.select("d", F.col("ledger_account").cast("string").alias("num_sc"), "chapter"), ["d", "num_sc"])
        .join(cur.select("d", "currency_rk", "currency_code"), ["d", "currency_rk"])
        .join(rts.select("d", "currency_rk", "reduced_cource"), ["d", "currency_rk"], "left")
        .withColumn("date_to", month_end(F.col("d")))
        .withColumn("is_rouble", F.col("currency_code").isin(*ROUBLE_CODES))
    )


def form101_detail(
    accounts: DataFrame,
    currencies: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    rates: DataFrame,
    turnover: DataFrame,
    report_dates: Sequence[dt.date],
) -> DataFrame:
    """One row per matched account combination and report date.

    Columns: d, date_from, date_to, account_rk, chapter, num_sc, a_p,
    currency_code, is_rouble, balance_in, reduced_cource, turn_deb,
    turn_cre, active_days.
    """
    dates = sorted(set(report_dates))
    moved = _with_movements(_account_rows(accounts, dates), balances, turnover, dates)
    return _with_dimensions(moved, currencies, ledger, rates, dates).drop("currency_rk")


def _measures(weight: Column | None, prefix: str = "") -> list[Column]:
    """The nine opening and turnover sums over detail rows."""
    rouble = F.col("is_rouble")
    foreign = ~F.col("is_rouble")  # NULL code: neither rouble nor foreign
    bal = F.col("balance_in") if weight is None else (F.col("balance_in") * weight).cast(WEIGHTED_BALANCE_TYPE)
    bal_x_rate = bal.cast(WEIGHTED_BALANCE_TYPE) * F.col("reduced_cource")
    zero = F.lit(0)

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), zero).cast(TURNOVER_SUM_TYPE)

    def balance(c: Column) -> Column:
        return F.sum(c).cast(BALANCE_SUM_TYPE)

    return [
        balance(F.when(rouble, bal).otherwise(zero)).alias(prefix + "bal_in_rub"),
        balance(F.when(foreign, bal_x_rate).otherwise(zero)).alias(prefix + "bal_in_curr"),
        balance(F.when(rouble, bal).otherwise(bal_x_rate)).alias(prefix + "bal_in_total"),
        total(F.when(rouble, F.col("turn_deb")).otherwise(zero)).alias(prefix + "turn_deb_rub"),
        total(F.when(foreign, F.col("turn_deb")).otherwise(zero)).alias(prefix + "turn_deb_curr"),
        total(F.col("turn_deb")).alias(prefix + "turn_deb_total"),
        total(F.when(rouble, F.col("turn_cre")).otherwise(zero)).alias(prefix + "turn_cre_rub"),
        total(F.when(foreign, F.col("turn_cre")).otherwise(zero)).alias(prefix + "turn_cre_curr"),
        total(F.col("turn_cre")).alias(prefix + "turn_cre_total"),
    ]


def _closing(prefix: str = "") -> list[Column]:
    def roll(part: str) -> Column:
        bal_in = F.col(f"{prefix}bal_in_{part}")
        cre = F.col(f"{prefix}turn_cre_{part}")
        deb = F.col(f"{prefix}turn_deb_{part}")
        return F.when(F.col("a_p") == 1, bal_in - cre + deb).otherwise(bal_in + cre - deb)

    rub, curr = roll("rub"), roll("curr")
    return [rub.alias(prefix + "bal_out_rub"), curr.alias(prefix + "bal_out_curr"), (rub + curr).alias(prefix + "bal_out_total")]


GROUP = ["date_from", "date_to", "chapter", "num_sc", "a_p"]


def _to_mart(df: DataFrame, prefix: str = "") -> DataFrame:
    cols = []
    for c in F101_COLUMNS:
        if c in ("date_from", "date_to", "chapter", "num_sc"):
            cols.append(F.col(c))
        elif c == "a_p":
            cols.append(F.col("a_p").cast(MART_MEASURE).alias("a_p"))
        else:
            cols.append(F.col(prefix + c).cast(MART_MEASURE).alias(c))
    return df.select(*cols)


def form101_both_modes(detail: DataFrame) -> DataFrame:
    """Corrected and original-procedure figures per group, from one aggregation."""
    weight = F.greatest(F.col("active_days"), F.lit(1))
    sums = detail.groupBy(*GROUP).agg(
        *_measures(None), *_measures(weight, "literal_"), F.max("active_days").alias("active_days")
    )
    return sums.select("*", *_closing(), *_closing("literal_"))


def form101(
    accounts: DataFrame,
    currencies: DataFrame,
    ledger: DataFrame,
    balances: DataFrame,
    rates: DataFrame,
    turnover: DataFrame,
    report_dates: Sequence[dt.date],
    literal: bool = False,
) -> DataFrame:
    """The 17 mart columns for every report date.

    Accounts are summed by ledger prefix, side and currency before the dimensions
    are joined, so those joins see few rows. The sums are exact: a sum of balances
    times a rate is the sum of the products.
    """
    dates = sorted(set(report_dates))
    moved = _with_movements(_account_rows(accounts, dates), balances, turnover, dates)
    weight = F.greatest("active_days", F.lit(1)) if literal else F.lit(1)
    sums = moved.groupBy("d", "date_from", "num_sc", "a_p", "currency_rk").agg(
        F.sum(F.col("balance_in") * weight).cast(WEIGHTED_BALANCE_TYPE).alias("balance_in"),
        F.sum("turn_deb").alias("turn_deb"),
        F.sum("turn_cre").alias("turn_cre"),
    )
    groups = _with_dimensions(sums, currencies, ledger, rates, dates).groupBy(*GROUP).agg(*_measures(None))
    return _to_mart(groups.select("*", *_closing()))


def balance_continuity(detail: DataFrame, postings: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Groups whose opening balance plus the month's postings isn't the next opening balance, in account currency."""
    moved = (
        day_leg_sums(postings)
        .groupBy("account_rk", F.trunc("oper_date", "MM").alias("date_from"))
        .agg(F.sum("deb_sum").alias("debit"), F.sum("cre_sum").alias("credit"))
    )
    change = F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))
    group = ["chapter", "num_sc", "a_p", "currency_code"]
    sums = (
        detail.join(moved, ["account_rk", "date_from"], "left")
        .groupBy(*group, "date_from")
        .agg(
            F.sum("balance_in").alias("opening"),
            F.sum(F.when(F.col("a_p") == 1, change).otherwise(-change)).alias("change"),
        )
    )
    expected = sums.where(F.col("date_from") < F.lit(max(months))).select(
        *group, F.add_months("date_from", 1).alias("month"), (F.coalesce("opening", F.lit(0)) + F.col("change")).alias("expected")
    )
    found = sums.where(F.col("date_from") > F.lit(min(months))).select(
        *group, F.col("date_from").alias("month"), F.col("opening").alias("found")
    )
    e, f = expected.alias("e"), found.alias("f")
    same = F.col("e.month") == F.col("f.month")
    for name in group:
        same &= F.col(f"e.{name}").eqNullSafe(F.col(f"f.{name}"))
    return (
        e.join(f, same, "full")
        .where(F.coalesce("expected", F.lit(0)) != F.coalesce("found", F.lit(0)))
        .select(*[F.coalesce(f"e.{c}", f"f.{c}").alias(c) for c in [*group, "month"]], "expected", "found")
    )


def subtotals(report: DataFrame) -> DataFrame:
    """Report rows summed per first-order account, per chapter and in all; active and passive side apart."""
    measures = F101_COLUMNS[5:]
    rows = report.withColumn("account1", F.substring("num_sc", 1, 3))
    levels = {"account1": ["chapter", "account1"], "chapter": ["chapter"], "bank": []}
    parts = []
    for level, keys in levels.items():
        sums = rows.groupBy("date_from", *keys, "a_p").agg(*[F.sum(m).cast("decimal(38,8)").alias(m) for m in measures])
        parts.append(
            sums.select(
                "date_from",
                F.lit(level).alias("level"),
                *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in ("chapter", "account1")],
                "a_p",
                *measures,
            )
        )
    return reduce(DataFrame.unionByName, parts)


def overcounted_accounts(detail: DataFrame) -> DataFrame:
    """Accounts whose balance the original procedure counted once per turnover day, by Form 101 group."""
    amount = "decimal(38,10)"
    opening = F.when(F.col("is_rouble"), F.col("balance_in")).otherwise(F.col("balance_in") * F.col("reduced_cource"))
    known = F.when(F.col("currency_code").isNotNull(), opening)  # closing totals leave out a missing code
    sums = (
        detail.where("active_days > 1")
        .groupBy("date_from", "chapter", "num_sc", "a_p", "account_rk")
        .agg(
            F.max("active_days").cast("bigint").alias("active_days"),
            F.sum(opening).cast(amount).alias("bal_in_total"),
            F.coalesce(F.sum(known), F.lit(0)).cast(amount).alias("known_total"),
        )
    )
    return sums.where("bal_in_total != 0").select(
        "date_from", "chapter", "num_sc", F.col("a_p").cast(MART_MEASURE).alias("a_p"), "account_rk", "active_days",
        "bal_in_total",
        (F.col("bal_in_total") * F.col("active_days")).cast(amount).alias("literal_bal_in_total"),
        (F.col("known_total") * (F.col("active_days") - 1)).cast(amount).alias("bal_out_difference"),
    )


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per group and measure whose value differs between two reports of the same months, NULL equal to NULL."""
    group, measures = ["date_from", "chapter", "num_sc", "a_p"], F101_COLUMNS[5:]

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*group, F.struct(*measures).alias(name))

    # Both sides are grouped instead of joined: a missing chapter equals a missing chapter.
    both = side(old, "old").withColumn("new", F.lit(None)).unionByName(side(new, "new").withColumn("old", F.lit(None)))
    pairs = both.groupBy(*group).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    values = [F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in measures]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        pairs.select(*group, change.alias("change"), F.inline(F.array(*values)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*group, "measure", "change", "old_value", "new_value")
    )
