"""Valued postings, doubtful values, activity by period and table comparison (all figures made up)."""

import datetime as dt
import itertools
import random
from decimal import Decimal as D

from kopeck.contracts import CONTRACTS
from kopeck.plans.audit import table_status
from kopeck.plans.turnover import active_accounts, daily_turnover, postings_in_roubles, valuation_issues
from kopeck.sources.delimited import fits_cp866

OPEN = dt.date(2999, 12, 31)


def day(text):
    return dt.date.fromisoformat(f"2018-{text}")


def table(spark, name, rows):
    return spark.createDataFrame(rows, CONTRACTS[name].schema)


def detail(spark):
    """Account 1 in roubles, 2 in dollars, 3 with two versions from 10 January, 4 unknown."""
    postings = [(day("01-05"), 1, 2, D(10), D(10)), (day("01-12"), 3, 4, None, D(4)), (day("01-12"), 2, 2, D(1), D(2)), (day("02-01"), 2, 1, D(7), D(7))]
    versions = [(day("01-01"), OPEN, 1, "1", "A", 643, "643"), (day("01-01"), OPEN, 2, "2", "A", 840, "840"),
                (day("01-01"), OPEN, 3, "3", "A", 643, "643"), (day("01-10"), OPEN, 3, "3", "A", 840, "840")]
    rates = [(day("01-01"), day("01-31"), 840, D(60), None), (day("01-11"), day("01-20"), 840, D(61), None), (day("02-03"), day("02-01"), 840, D(9), None)]
    return table(spark, "ft_posting_f", postings), table(spark, "md_account_d", versions), table(spark, "md_exchange_rate_d", rates)


def test_postings_in_roubles(spark):
    rows = postings_in_roubles(*detail(spark), day("01-05"), day("02-01")).collect()
    got = sorted((f"{r['oper_date']:%m-%d}", r["side"], r["account_rk"], r["currency_rk"], r["amount_rub"]) for r in rows if r["amount"])
    assert got == sorted([
        ("01-05", "C", 1, 643, D(10)), ("01-05", "D", 2, 840, D(600)), ("01-12", "D", 4, None, D(4)),
        ("01-12", "C", 2, 840, D(60)), ("01-12", "C", 2, 840, D(61)), ("01-12", "D", 2, 840, D(120)), ("01-12", "D", 2, 840, D(122)),
        ("02-01", "C", 2, 840, D(7)), ("02-01", "D", 1, 643, D(7)),
    ])
    assert sorted(r["version_date"] for r in rows if r["account_rk"] == 3) == [day("01-01"), day("01-10"), day("01-10")]


def test_valuation_issues(spark):
    rows = valuation_issues(*detail(spark), day("01-05"), day("02-01")).collect()
    assert sorted((f"{r['oper_date']:%m-%d}", *r[1:]) for r in rows) == [
        ("01-12", 2, "several_rates", 2, D(3)), ("01-12", 3, "several_rates", 1, None), ("01-12", 3, "several_versions", 1, None),
        ("01-12", 4, "no_version", 1, D(4)), ("02-01", 2, "no_rate", 1, D(7)),
    ]


def days_summed(df):
    """How often a plan sums rows by day and account."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [oper_date")


def test_turnover_with_several_versions_and_rates(spark):
    rows = daily_turnover(*detail(spark), day("01-05"), day("02-01"))
    assert sorted((f"{r['oper_date']:%m-%d}", r["account_rk"], r["cre_amt_rub"], r["deb_amt_rub"]) for r in rows.collect()) == [
        ("01-05", 1, D(10), None), ("01-05", 2, None, D(600)), ("01-12", 2, D(121), D(242)), ("01-12", 3, None, None),
        ("01-12", 4, None, D(4)), ("02-01", 1, None, D(7)), ("02-01", 2, D(7), None),
    ]
    assert days_summed(rows) == 1  # each sum holds every day and account in memory


def test_turnover_of_versions_in_different_currencies(spark):
    """The versions of account 3 count with 1 and with both dollar rates."""
    postings, accounts, rates = detail(spark)
    moved = table(spark, "ft_posting_f", [(day("01-09"), 3, 9, D(2), None), (day("01-10"), 3, 9, D(2), None), (day("01-11"), 3, 9, D(2), None)])
    rows = daily_turnover(moved, accounts, rates, day("01-01"), day("01-31")).where("account_rk = 3").collect()
    assert {r["oper_date"].day: r["cre_amt_rub"] for r in rows} == {9: D(2), 10: D(122), 11: D(244)}


def test_valuation_issues_sum_each_day_once(spark):
    assert days_summed(valuation_issues(*detail(spark), day("01-05"), day("02-01"))) == 1


def test_active_accounts_of_every_range(spark):
    rng = random.Random(2)
    months = [dt.date(2017 + m // 12, m % 12 + 1, 1) for m in range(10, 18)]
    rows = [(rng.choice(months[:3] + months[5:]) + dt.timedelta(rng.randint(0, 27)), rng.randint(1, 30), rng.randint(20, 40), D(1), None) for _ in range(60)]
    rows += [(months[0], 1, 2, None, None), (months[-1], 1, 1, None, None)]
    want = []
    for first, last in itertools.combinations_with_replacement(months, 2):
        inside = [r for r in rows if first <= r[0].replace(day=1) <= last]
        credit, debet = {r[1] for r in inside}, {r[2] for r in inside}
        want.append((first, last, len(credit | debet), len(credit), len(debet)))
    assert sorted(map(tuple, active_accounts(table(spark, "ft_posting_f", rows)).collect())) == want
    assert active_accounts(table(spark, "ft_posting_f", [])).count() == 0


def test_table_status(spark):
    at = [dt.datetime(2018, 1, d) for d in range(1, 6)]
    events = [("r1", "a", "finish", at[0]), ("r2", "a", "failed", at[1]), ("r3", "a", "failed", at[2]), ("r3", "b", "failed", at[2]),
              ("r2", "c", "failed", at[1]), ("r3", "c", "finish", at[3]), ("r4", "c", "start", at[4])]
    rows = [(run, "table", name, action, when, None) for run, name, action, when in events]
    status = table_status(table(spark, "logs_events", rows)).orderBy("table_name").collect()
    assert [tuple(r) for r in status] == [
        ("a", "r3", at[2], "failed", "r1", 2), ("b", "r3", at[2], "failed", None, 1), ("c", "r3", at[3], "ok", "r3", 0)]


def test_text_that_fits_cp866(spark):
    texts = spark.createDataFrame([("Рубль №1",), ("€",), (None,), ("日",)], "t string")
    assert [r[0] for r in texts.select(fits_cp866(texts["t"])).collect()] == [True, False, True, False]
