"""Daily account turnover in roubles: the turnover mart.

Every posting has a credit leg and a debit leg. A leg is valued with the
account version valid on the posting date and, through that version's
currency, with the exchange rate valid on that date (rate 1 when there is
none). Turnover is the sum of the valued legs per day and account.

Plan shape, chosen for large posting tables:

1. The postings of the range are read once and split into legs with
   ``inline``; legs are summed per (day, account, side) before any join.
   Partial aggregation runs before the shuffle, so a hot account that holds
   a tenth of all legs reaches the shuffle as one row per day and task.
2. The account versions become spans of days without overlap, and the rates
   become one value per day for each set of versions that is valid together. So
   a daily sum meets at most one row of each and needs no summing afterwards,
   which would hold every day and account in memory once more. Adaptive
   execution broadcasts a side that turns out small and splits skewed keys.
3. The product of an exact daily sum and the sum of its rates equals the sum of
   the per-leg products, so the result is exact; values are rounded once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.contracts import MART_MEASURE, TURNOVER_COLUMNS
from kopeck.operators.validity import expand_to_days

# Leg sums are held with 21 integer digits so that sum x rate stays decimal(38,10).
LEG_SUM_TYPE = "decimal(23,2)"
RATE_TYPE = "decimal(14,8)"
# Currency codes of the rouble (current and pre-1998).
ROUBLE_CODES = ("643", "810")


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per leg: posting key, side 'C' or 'D', account_rk and amount."""
    return postings.select(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        F.inline(
            F.array(
                F.struct(
                    F.lit("C").alias("side"),
                    F.col("credit_account_rk").alias("account_rk"),
                    F.col("credit_amount").alias("amount"),
                ),
                F.struct(
                    F.lit("D").alias("side"),
                    F.col("debet_account_rk").alias("account_rk"),
                    F.col("debet_amount").alias("amount"),
                ),
            )
        ),
    )


def account_rates(accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Account versions and per-day rates that can be valid within [first, last]."""
    acc = accounts.where(
        (F.col("data_actual_date") <= F.lit(last)) & (F.col("data_actual_end_date") >= F.lit(first))
    ).select(
        F.col("account_rk").alias("v_account_rk"),
        F.col("data_actual_date").alias("version_date"),
        F.col("data_actual_end_date").alias("version_end"),
        "currency_rk",
        "currency_code",
    )
    day_rates = expand_to_days(
        rates.select("currency_rk", "data_actual_date", "data_actual_end_date", "reduced_cource"),
        first,
        last,
        "data_actual_date",
        "data_actual_end_date",
        "rate_date",
    ).select(F.col("currency_rk").alias("r_currency_rk"), "rate_date", "reduced_cource")
    return acc, day_rates


def attach_version_and_rate(df: DataFrame, acc: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Left-join each (oper_date, account_rk) row to its valid versions and rates."""
    j = df.join(
        acc,
        (df["account_rk"] == acc["v_account_rk"])
        & (acc["version_date"] <= df["oper_date"])
        & (df["oper_date"] <= acc["version_end"]),
        "left",
    )
    return j.join(
        day_rates,
        (j["currency_rk"] == day_rates["r_currency_rk"]) & (j["oper_date"] == day_rates["rate_date"]),
        "left",
    )


def version_spans(accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Spans of days in [first, last] on which the same versions of an account are valid; they don't overlap.

    ``held`` lists the versions of the span: a number within it, whether the
    currency is foreign, and the currency. Copies of a version share its number.
    """
    until = F.date_add(F.least("data_actual_end_date", F.lit(last)), 1)
    versions = accounts.where(
        (F.col("data_actual_date") <= F.lit(last))
        & (F.col("data_actual_end_date") >= F.lit(first))
        & (F.col("data_actual_date") <= F.col("data_actual_end_date"))
    ).select(
        F.col("account_rk").alias("v_account_rk"),
        F.struct(
            F.struct("data_actual_date", "currency_code").alias("version"),
            (~F.coalesce(F.col("currency_code").isin(*ROUBLE_CODES), F.lit(False))).alias("foreign"),
            "currency_rk",
            F.greatest("data_actual_date", F.lit(first)).alias("since"),
            until.alias("until"),
        ).alias("v"),
    )
    edges = F.array_sort(F.array_distinct(F.flatten(F.transform("all", lambda v: F.array(v["since"], v["until"])))))
    spans = (
        versions.groupBy("v_account_rk")
        .agg(F.array_sort(F.collect_list("v")).alias("all"))
        .withColumn("edges", edges)
        .select("v_account_rk", "all", "edges", F.posexplode("edges").alias("n", "since"))
        .withColumn("until", F.get("edges", F.col("n") + 1))
        .withColumn("valid", F.filter("all", lambda v: (v["since"] <= F.col("since")) & (F.col("since") < v["until"])))
        .where("until is not null and size(valid) > 0")
        .withColumn("kinds", F.array_distinct(F.transform("valid", lambda v: v["version"])))
    )

    def numbered(v):
        number = F.array_position("kinds", v["version"]).cast("int")
        return F.struct(number.alias("number"), v["foreign"].alias("foreign"), v["currency_rk"].alias("currency_rk"))

    foreign = F.array_distinct(F.transform(F.filter("valid", lambda v: v["foreign"]), lambda v: v["version"]))
    return spans.select(
        "v_account_rk",
        "since",
        "until",
        F.transform("valid", numbered).alias("held"),
        F.size("valid").alias("held_rows"),
        F.size("kinds").alias("versions"),
        F.size(foreign).alias("foreign_versions"),
    )


def held_rates(spans: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What the rates of a day add up to for versions that are valid together; no row if none of them has a rate.

    ``above_one`` is the sum of the rates beyond the 1 that counts for a version without any.
    """
    days = expand_to_days(rates, first, last, "data_actual_date", "data_actual_end_date", "rate_date")
    day_rates = days.groupBy("currency_rk", "rate_date").agg(
        F.count("*").alias("rates"), F.sum(F.coalesce("reduced_cource", F.lit(1).cast(RATE_TYPE))).alias("rate_sum")
    )
    versions = spans.select("held").distinct().select(F.col("held").alias("r_held"), F.inline("held")).where("currency_rk is not null")
    # Both sides are gathered by currency, not joined: Spark takes the size of a join for the product of its
    # inputs, and would then shuffle the daily sums to meet what is a small table.
    version = F.struct("r_held", "number", "foreign").alias("version")
    day_rate = F.struct("rate_date", "rates", "rate_sum").alias("day_rate")
    both = versions.select("currency_rk", version).unionByName(
        day_rates.where("currency_rk is not null").select("currency_rk", day_rate), allowMissingColumns=True
    )
    return (
        both.groupBy("currency_rk")
        .agg(F.collect_list("version").alias("versions"), F.collect_list("day_rate").alias("day_rates"))
        .select("day_rates", F.inline("versions"))
        .select("r_held", "number", "foreign", F.inline("day_rates"))
        .groupBy("r_held", "rate_date", "number", "foreign")
        .agg(F.sum("rates").alias("rates"), F.sum(F.col("rate_sum") - 1).alias("above_one"))
        .groupBy("r_held", "rate_date")
        .agg(
            F.sum("above_one").cast(RATE_TYPE).alias("above_one"),
            F.max(F.col("rates") > 1).alias("several_rates"),
            F.count_if("foreign").alias("foreign_with_rate"),
        )
    )


def attach_spans(df: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each (oper_date, account_rk) row once, with the versions and rates valid for it."""
    spans = version_spans(accounts, first, last)
    valid = (F.col("account_rk") == F.col("v_account_rk")) & (F.col("since") <= F.col("oper_date")) & (F.col("oper_date") < F.col("until"))
    same = (F.col("held") == F.col("r_held")) & (F.col("oper_date") == F.col("rate_date"))
    return df.join(spans, valid, "left").join(held_rates(spans, rates, first, last), same, "left")


def _round_mart(total) -> tuple:
    rub = F.round(total, 2).cast(MART_MEASURE)
    thousands = (F.round(total, -2) * F.lit(Decimal("0.001"))).cast(MART_MEASURE)
    return thousands, rub


def day_leg_sums(postings: DataFrame) -> DataFrame:
    """Credit and debit amounts summed per (oper_date, account_rk); NULL for a side without amounts."""
    legs = posting_legs(
        postings.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    )
    return legs.groupBy("oper_date", "account_rk").agg(
        F.sum(F.when(F.col("side") == "C", F.col("amount"))).cast(LEG_SUM_TYPE).alias("cre_sum"),
        F.sum(F.when(F.col("side") == "D", F.col("amount"))).cast(LEG_SUM_TYPE).alias("deb_sum"),
    )


def value_day_sums(
    day_sums: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Turnover mart rows from per-day leg sums dated within [first, last], which hold each day and account once."""
    valued = attach_spans(day_sums, accounts, rates, first, last)
    factor = F.coalesce(F.col("held_rows") + F.coalesce("above_one", F.lit(0)), F.lit(1)).cast(RATE_TYPE)
    cre_t, cre = _round_mart(F.col("cre_sum") * factor)
    deb_t, deb = _round_mart(F.col("deb_sum") * factor)
    return valued.select(
        "oper_date",
        "account_rk",
        cre_t.alias("cre_amt_t_rub"),
        cre.alias("cre_amt_rub"),
        deb_t.alias("deb_amt_t_rub"),
        deb.alias("deb_amt_rub"),
    ).select(*TURNOVER_COLUMNS)


def daily_turnover(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Turnover mart rows for every day of [first, last]."""
    in_range = postings.where(F.col("oper_date").between(F.lit(first), F.lit(last)))
    return value_day_sums(day_leg_sums(in_range), accounts, rates, first, last)


def postings_in_roubles(postings: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every leg valued in roubles with the version and rate valid on its own date.

    One row per matched version and rate (one row for a leg with none). Versions
    and rates are looked up once per account and day, and the legs then meet them
    on both, so the legs of a busy account are spread over its days.
    """
    legs = posting_legs(postings)
    acc, day_rates = account_rates(accounts, rates, first, last)
    days = attach_version_and_rate(legs.select("oper_date", "account_rk").distinct(), acc, day_rates)
    valued = legs.join(
        days.select("oper_date", "account_rk", "version_date", "currency_rk", "reduced_cource"), ["oper_date", "account_rk"], "left"
    )
    amount_rub = F.col("amount").cast(LEG_SUM_TYPE) * F.coalesce(F.col("reduced_cource"), F.lit(1).cast("decimal(14,8)"))
    return valued.select(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "side",
        "account_rk",
        "amount",
        "version_date",
        "currency_rk",
        "reduced_cource",
        amount_rub.cast("decimal(34,10)").alias("amount_rub"),
    )


def valuation_issues(postings: DataFrame, accounts: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Legs per day and account whose value is doubtful: a version or rate is missing or matches more than once."""
    legs = posting_legs(postings).groupBy("oper_date", "account_rk").agg(
        F.count("*").alias("legs"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )
    issues = F.array(
        F.when(F.col("versions").isNull(), "no_version"),
        F.when(F.col("versions") > 1, "several_versions"),
        F.when(F.col("foreign_versions") > F.coalesce("foreign_with_rate", F.lit(0)), "no_rate"),
        F.when(F.col("several_rates"), "several_rates"),
    )
    found = attach_spans(legs, accounts, rates, first, last)
    return found.select("oper_date", "account_rk", F.explode(F.array_compact(issues)).alias("issue"), "legs", "amount")


def active_accounts(postings: DataFrame) -> DataFrame:
    """Distinct accounts with postings in every range of months.

    An account counts in a range if its last active month up to the range's end
    isn't before the range's start. So it is enough to know how many accounts were
    active in a month and then not until another one: those counts add up for any
    range, and no range reads the postings again.
    """
    legs = posting_legs(postings).select(
        "account_rk", F.trunc("oper_date", "MM").alias("month"), F.explode(F.array(F.lit("active"), F.col("side"))).alias("kind")
    )
    months = legs.distinct()
    following = F.lead("month").over(Window.partitionBy("kind", "account_rk").orderBy("month"))
    gaps = months.withColumn("next", following).groupBy("kind", "month", "next").count().checkpoint()
    first, last = gaps.agg(F.min("month"), F.max("month")).first()
    if first is None:
        schema = "from_month date, to_month date, active_accounts long, credit_accounts long, debet_accounts long"
        return postings.sparkSession.createDataFrame([], schema)

    def each_month(start, end):
        return F.explode(F.expr(f"sequence({start}, {end}, interval 1 month)"))

    begin, end = f"date'{first}'", f"date'{last}'"
    until = f"coalesce(add_months(next, -1), {end})"
    counted = gaps.withColumn("to_month", each_month("month", until)).withColumn("from_month", each_month(begin, "month"))
    grid = postings.sparkSession.range(1).select(each_month(begin, end).alias("from_month"))
    grid = grid.withColumn("to_month", each_month("from_month", end)).select("from_month", "to_month", F.lit("").alias("kind"), F.lit(0).alias("count"))
    sums = {"active_accounts": "active", "credit_accounts": "C", "debet_accounts": "D"}
    return counted.select(*grid.columns).unionByName(grid).groupBy("from_month", "to_month").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(name) for name, kind in sums.items()]
    )
