"""Renewing only what a load affects (all figures made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from kopeck.jobs import new_warehouse
from kopeck.operators.validity import changed_validity, expand_to_days

OPEN = dt.date(2999, 12, 31)


def day(text):
    return dt.date.fromisoformat(f"2018-{text}")


MONTHS = [day("01-01"), day("02-01"), day("03-01")]
ROWS = {
    "ft_posting_f": [(day(d), a, b, D(amount), D(amount)) for d, a, b, amount in [
        ("01-10", 1, 2, 100), ("01-20", 2, 3, 50), ("02-05", 1, 3, 70), ("02-15", 3, 2, 30), ("03-10", 1, 2, 10)]],
    "ft_balance_f": [(dt.date(2017, 12, 31), a, 643, D(1000)) for a in (1, 2, 3)] + [(day("01-31"), 3, 840, D(20))],
    "md_account_d": [(day("01-01"), OPEN, a, f"40702{c}{a:012d}", "A", c, str(c)) for a, c in ((1, 643), (2, 643), (3, 840))],
    "md_exchange_rate_d": [(day("01-01"), day("01-31"), 840, D(60), "840"), (day("02-01"), OPEN, 840, D(61), "840")],
    "md_currency_d": [(c, day("01-01"), OPEN, str(c), None) for c in (643, 840)],
}


CHANGES = {
    # What a load writes, the turnover rows it changes, and the months of Form 101 that are built anew.
    "a posting": ("ft_posting_f", [(day("02-05"), 1, 3, D(71), D(70))], {("02-05", 1)}, [2]),
    "a new posting": ("ft_posting_f", [(day("02-06"), 1, 2, D(5), D(5))], {("02-06", 1), ("02-06", 2)}, [2]),
    "a balance": ("ft_balance_f", [(day("01-31"), 1, 643, D(7))], set(), [2]),
    "a closed rate": ("md_exchange_rate_d", [(day("02-01"), day("02-10"), 840, D(61), "840")], {("02-15", 3)}, [2, 3]),
    "an account in another currency": (
        "md_account_d", [(day("01-01"), OPEN, 3, "40702643000000000003", "A", 643, "643")],
        {("01-20", 3), ("02-05", 3), ("02-15", 3)}, [1, 2, 3]),
    "an account's side": ("md_account_d", [(day("01-01"), OPEN, 1, "40702643000000000001", "P", 643, "643")], set(), [1, 2, 3]),
    "nothing": ("ft_posting_f", ROWS["ft_posting_f"][:1], set(), []),
}


def test_version_that_ends_before_it_starts_has_no_days(spark):
    versions = [(day("01-10"), day("01-05")), (day("01-08"), day("01-09"))]
    table = spark.createDataFrame(versions, "start date, end date")
    days = expand_to_days(table, day("01-01"), day("01-31"), "start", "end", "d").select("d").collect()
    assert sorted(r["d"] for r in days) == [day("01-08"), day("01-09")]


def test_changed_validity(spark):
    schema = "k int, start date, end date"
    old = [(1, day("01-01"), OPEN), (2, day("01-01"), day("01-31")), (3, day("01-01"), day("01-02")), (5, day("01-09"), None)]
    new = [(1, day("01-01"), day("03-01")), (2, day("01-01"), day("01-31")), (4, day("02-01"), day("02-02")), (5, day("01-09"), day("01-10"))]
    spans = changed_validity(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k"], "start", "end")
    assert sorted(map(tuple, spans.collect())) == [
        (1, day("03-02"), OPEN), (3, day("01-01"), day("01-02")), (4, day("02-01"), day("02-02")), (5, day("01-09"), day("01-10"))]
