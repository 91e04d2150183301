"""Closing balances of accounts between their balance snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.plans.turnover import day_leg_sums

AMOUNT = "decimal(38,2)"


def daily_balances(postings: DataFrame, balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """The balance of every account after each day it moved, in its own currency.

    It starts from the last balance recorded before that day and adds the
    postings since. Postings are summed per day first, so an account has at most
    one row a day in the windows, however many postings it has.
    """
    moves = day_leg_sums(postings).select(
        "account_rk", F.col("oper_date").alias("day"), F.lit(None).cast("decimal(19,2)").alias("recorded"),
        F.coalesce("deb_sum", F.lit(0)).alias("deb"), F.coalesce("cre_sum", F.lit(0)).alias("cre"),
    )
    recorded = (
        balances.where("balance_out is not null")
        .groupBy("account_rk", F.col("on_date").alias("day"))
        .agg(F.max("balance_out").alias("recorded"))
        .withColumns({"deb": F.lit(0), "cre": F.lit(0)})
    )
    # A balance counts from the day after it was recorded, so it follows that day's postings.
    timeline = Window.partitionBy("account_rk").orderBy("day", F.col("recorded").isNotNull())
    base = F.last(F.when(F.col("recorded").isNotNull(), F.struct("day", "recorded")), ignorenulls=True)
    since = Window.partitionBy("account_rk", "base").orderBy("day")
    days = (
        moves.unionByName(recorded)
        .withColumn("base", base.over(timeline))
        .where("recorded is null")
        .withColumns({"turn_deb": F.sum("deb").over(since).cast(AMOUNT), "turn_cre": F.sum("cre").over(since).cast(AMOUNT)})
    )
    versions = accounts.select(
        F.col("account_rk").alias("version_of"), "data_actual_date", "data_actual_end_date", "char_type"
    )
    valid = (F.col("account_rk") == F.col("version_of")) & F.col("day").between(
        F.col("data_actual_date"), F.col("data_actual_end_date")
    )
    key = ["account_rk", "day", "base", "turn_deb", "turn_cre"]
    latest = F.max(F.when(F.col("version_of").isNotNull(), F.struct("data_actual_date", "char_type")))
    a_p = F.when(F.col("version")["char_type"] == "A", 1).when(F.col("version").isNotNull(), 2)
    grown = F.col("turn_deb") - F.col("turn_cre")
    start = F.col("base")["recorded"]
    return (
        days.join(versions, valid, "left")
        .groupBy(*key)
        .agg(latest.alias("version"))
        .withColumn("a_p", a_p)
        .select(
            "account_rk",
            F.col("day").alias("oper_date"),
            "a_p",
            F.col("base")["day"].alias("base_date"),
            start.alias("base_balance"),
            "turn_deb",
            "turn_cre",
            F.when(F.col("a_p") == 1, start + grown).when(F.col("a_p") == 2, start - grown).cast(AMOUNT).alias("balance"),
        )
    )
