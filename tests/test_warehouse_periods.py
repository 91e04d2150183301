"""Replacing periods, reopening a warehouse and logging refreshes (all figures made up)."""

import datetime as dt
from decimal import Decimal as D

from kopeck.jobs import new_warehouse
from kopeck.plans.loads import load_extract
from kopeck.plans.turnover import daily_turnover
from kopeck.contracts import CONTRACTS, TURNOVER_COLUMNS

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def turnover(spark, *days):
    rows = [(d, i, D(1), D(1), D(1), D(1)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, CONTRACTS["dm_account_turnover_f"].schema)


def days(wh):
    return sorted(r["oper_date"] for r in wh.read("dm_account_turnover_f").collect())


def test_replace_all_leaves_only_the_new_rows(spark):
    wh = new_warehouse(spark)
    wh.replace_all("dm_account_turnover_f", turnover(spark, JAN, FEB))
    wh.replace_all("dm_account_turnover_f", turnover(spark, FEB, FEB))
    assert days(wh) == [FEB, FEB]
    wh.truncate(["dm_account_turnover_f"])
    assert days(wh) == []


def test_all_repeated_keys_are_listed(spark):
    wh = new_warehouse(spark)
    raw = spark.range(4000).selectExpr(
        "id as IDX", "'31.01.2018' as ON_DATE", "string(id % 2000) as ACCOUNT_RK", "'1' as CURRENCY_RK", "'5' as BALANCE_OUT"
    )
    result = load_extract(wh, "balance_extract", raw, "run-1")
    assert (result.status, wh.read("ft_balance_f").count()) == ("failed", 0)
    listed = wh.read("load_rejects").where("reason = 'repeated_key'")
    assert listed.select("key_text").distinct().count() == 2000


def test_thousands_are_exact(spark):
    posting = [(JAN, 1, 2, D("97113525100"), D("97113525100"))]
    postings = spark.createDataFrame(posting, CONTRACTS["ft_posting_f"].schema)
    empty = [spark.createDataFrame([], CONTRACTS[t].schema) for t in ("md_account_d", "md_exchange_rate_d")]
    rows = daily_turnover(postings, *empty, JAN, JAN).select(*TURNOVER_COLUMNS).where("account_rk = 1").collect()
    assert rows[0]["cre_amt_t_rub"] == D("97113525.1")
