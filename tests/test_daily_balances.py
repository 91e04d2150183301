"""Balances between snapshots, against a plain recount (all figures made up)."""

import datetime as dt
from decimal import Decimal as D

from kopeck.plans.balances import daily_balances

DAYS = [dt.date(2018, 1, d) for d in range(1, 10)]


def recount(postings, balances, versions):
    """Every account and day it moved, counted leg by leg."""
    legs = [(c, day, D(0), ca or D(0)) for day, c, _, ca, _ in postings]
    legs += [(d, day, da or D(0), D(0)) for day, _, d, _, da in postings]
    out = set()
    for account, day in {(a, d) for a, d, _, _ in legs}:
        base = max(((d, b) for d, a, b in balances if a == account and d < day and b is not None), default=(None, None))
        since = [x for x in legs if x[0] == account and x[1] <= day and (base[0] is None or x[1] > base[0])]
        deb, cre = sum(x[2] for x in since), sum(x[3] for x in since)
        valid = max(((s, t) for s, e, a, t in versions if a == account and s <= day <= e), default=None)
        a_p = None if valid is None else 1 if valid[1] == "A" else 2
        grown = None if base[1] is None or a_p is None else base[1] + (deb - cre) * (1 if a_p == 1 else -1)
        out.add((account, day, a_p, *base, deb, cre, grown))
    return out


def test_daily_balances(spark):
    postings = [
        (DAYS[0], 1, 2, D("10.00"), D("10.00")),
        (DAYS[2], 1, 2, D("5.50"), None),
        (DAYS[2], 2, 1, D("1.00"), D("1.25")),
        (DAYS[4], 1, 1, D("3.00"), D("4.00")),
        (DAYS[6], 2, 3, D("7.00"), D("7.00")),
        (DAYS[8], 3, 1, None, D("2.00")),
    ]
    balances = [(DAYS[0], 1, D("100.00")), (DAYS[2], 1, D("90.00")), (DAYS[3], 1, None), (DAYS[5], 2, D("-4.00"))]
    versions = [(DAYS[0], DAYS[8], 1, "A"), (DAYS[0], DAYS[6], 2, "A"), (DAYS[5], DAYS[8], 2, "P"), (DAYS[7], DAYS[8], 3, "А")]
    found = daily_balances(
        spark.createDataFrame(
            postings,
            "oper_date date, credit_account_rk bigint, debet_account_rk bigint, "
            "credit_amount decimal(19,2), debet_amount decimal(19,2)",
        ),
        spark.createDataFrame(balances, "on_date date, account_rk bigint, balance_out decimal(19,2)"),
        spark.createDataFrame(
            versions, "data_actual_date date, data_actual_end_date date, account_rk bigint, char_type string"
        ),
    ).collect()
    assert len(found) == len({(r["account_rk"], r["oper_date"]) for r in found})
    assert {tuple(r) for r in found} == recount(postings, balances, versions)
