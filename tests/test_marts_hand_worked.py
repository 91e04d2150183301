"""Turnover and Form 101 on a small hand-worked ledger (all figures made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from kopeck.operators.extracts import collapse_postings
from kopeck.plans.form101 import balance_continuity, form101
from kopeck.plans.turnover import daily_turnover

JAN1, JAN31 = dt.date(2018, 1, 1), dt.date(2018, 1, 31)


@pytest.fixture(scope="module")
def ledger(spark):
    accounts = spark.createDataFrame(
        [
            (JAN1, JAN31, 1, "30102643000000000001", "A", 1, "643"),
            (JAN1, JAN31, 2, "30111840000000000002", "P", 2, "840"),
            (JAN1, JAN31, 3, "30114978000000000003", "A", 3, "978"),
        ],
        "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
        "char_type string, currency_rk bigint, currency_code string",
    )
    currencies = spark.createDataFrame(
        [(1, JAN1, JAN31, "643", "RUB"), (2, JAN1, JAN31, "840", "USD"), (3, JAN1, JAN31, "978", "EUR")],
        "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, code_iso_char string",
    )
    rates = spark.createDataFrame(
        [
            (JAN1, dt.date(2018, 1, 9), 2, D("50"), "840"),
            (dt.date(2018, 1, 10), JAN31, 2, D("60"), "840"),
        ],
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), code_iso_num string",
    )
    ledger = spark.createDataFrame(
        [("A", n, JAN1, JAN31) for n in (30102, 30111, 30114)],
        "chapter string, ledger_account int, start_date date, end_date date",
    )
    balances = spark.createDataFrame(
        [(dt.date(2017, 12, 31), 1, 1, D("1000")), (dt.date(2017, 12, 31), 2, 2, D("12")), (dt.date(2017, 12, 31), 3, 3, D("20"))],
        "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(19,2)",
    )
    raw = spark.createDataFrame(
        [
            (dt.date(2018, 1, 9), 2, 1, D("4"), D("200")),
            (dt.date(2018, 1, 9), 2, 1, D("1"), D("50")),
            (dt.date(2018, 1, 10), 1, 2, D("120"), D("2")),
            (dt.date(2018, 1, 10), 99, 3, D("7"), D("7")),
        ],
        "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(19,2), debet_amount decimal(19,2)",
    )
    return dict(accounts=accounts, currencies=currencies, rates=rates, ledger=ledger, balances=balances, postings=collapse_postings(raw))


def test_turnover(ledger):
    rows = daily_turnover(ledger["postings"], ledger["accounts"], ledger["rates"], JAN1, JAN31).collect()
    got = {(r.oper_date.day, r.account_rk): (r.cre_amt_t_rub, r.cre_amt_rub, r.deb_amt_t_rub, r.deb_amt_rub) for r in rows}
    assert got == {
        (9, 1): (None, None, D("0.3"), D("250")),
        (9, 2): (D("0.3"), D("250"), None, None),
        (10, 1): (D("0.1"), D("120"), None, None),
        (10, 2): (None, None, D("0.1"), D("120")),
        (10, 3): (None, None, D("0.0"), D("7")),
        (10, 99): (D("0.0"), D("7"), None, None),
    }


def _report(ledger, literal):
    turnover = daily_turnover(ledger["postings"], ledger["accounts"], ledger["rates"], JAN1, JAN31)
    rows = form101(
        ledger["accounts"], ledger["currencies"], ledger["ledger"], ledger["balances"], ledger["rates"], turnover, [JAN1], literal
    ).collect()
    return {
        r.num_sc: (
            int(r.a_p),
            (r.bal_in_rub, r.bal_in_curr, r.bal_in_total),
            (r.turn_deb_rub, r.turn_deb_curr, r.turn_deb_total),
            (r.turn_cre_rub, r.turn_cre_curr, r.turn_cre_total),
            (r.bal_out_rub, r.bal_out_curr, r.bal_out_total),
        )
        for r in rows
    }


def test_form101_default(ledger):
    got = _report(ledger, literal=False)
    assert got["30102"] == (1, (1000, 0, 1000), (250, 0, 250), (120, 0, 120), (1130, 0, 1130))
    assert got["30111"] == (2, (0, 600, 600), (0, 120, 120), (0, 250, 250), (0, 730, 730))
    assert got["30114"] == (1, (0, None, None), (0, 7, 7), (0, 0, 0), (0, None, None))


def test_form101_literal_counts_balance_per_active_day(ledger):
    got = _report(ledger, literal=True)
    assert got["30102"] == (1, (2000, 0, 2000), (250, 0, 250), (120, 0, 120), (2130, 0, 2130))
    assert got["30111"] == (2, (0, 1200, 1200), (0, 120, 120), (0, 250, 250), (0, 1330, 1330))
    assert got["30114"] == (1, (0, None, None), (0, 7, 7), (0, 0, 0), (0, None, None))


def test_form101_null_code_and_overlapping_versions(spark, ledger):
    accounts = spark.createDataFrame(
        [
            (JAN1, JAN31, 1, "30102643000000000001", "A", 1, "643"),
            (dt.date(2017, 6, 1), JAN31, 1, "30102643000000000001", "A", 1, "643"),
            (JAN1, JAN31, 4, "30111000000000000004", "P", 4, "000"),
        ],
        ledger["accounts"].schema,
    )
    currencies = ledger["currencies"].union(
        spark.createDataFrame([(4, JAN1, JAN31, None, "XXX")], ledger["currencies"].schema)
    )
    rates = ledger["rates"].union(spark.createDataFrame([(JAN1, JAN31, 4, D("2"), None)], ledger["rates"].schema))
    balances = ledger["balances"].union(
        spark.createDataFrame([(dt.date(2017, 12, 31), 4, 4, D("30"))], ledger["balances"].schema)
    )
    changed = ledger | dict(accounts=accounts, currencies=currencies, rates=rates, balances=balances)
    got = _report(changed, literal=False)
    # Both versions of account 1 are valid, so its balance and turnover count twice, and each leg is valued by both.
    assert got["30102"] == (1, (2000, 0, 2000), (1000, 0, 1000), (480, 0, 480), (2520, 0, 2520))
    # A currency without code is neither rouble nor foreign: it is in the opening total, but not in the
    # closing total, which adds up the rouble and foreign parts.
    assert got["30111"] == (2, (0, 0, 60), (0, 0, 0), (0, 0, 0), (0, 0, 0))


def test_balance_continuity(spark):
    feb1 = dt.date(2018, 2, 1)
    detail_schema = (
        "date_from date, account_rk bigint, chapter string, num_sc string, a_p int, currency_code string, "
        "balance_in decimal(19,2), reduced_cource decimal(14,8)"
    )
    rows = [
        (JAN1, 1, "A", "30102", 1, "840", D("100"), D("50")), (feb1, 1, "A", "30102", 1, "840", D("110"), D("60")),
        (JAN1, 2, "A", "30111", 2, "643", D("10"), None), (feb1, 2, "A", "30111", 2, "643", None, None),
        (JAN1, 3, None, "30114", 1, "978", D("7"), None),
    ]
    postings = spark.createDataFrame(
        [(dt.date(2018, 1, 9), 9, 1, D("15"), D("15")), (dt.date(2018, 1, 10), 1, 9, D("5"), D("5"))],
        "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(19,2), debet_amount decimal(19,2)",
    )
    found = balance_continuity(spark.createDataFrame(rows, detail_schema), postings, [JAN1, feb1]).collect()
    assert {(r.num_sc, r.month, r.expected, r.found) for r in found} == {
        ("30111", feb1, D("10"), None), ("30114", feb1, D("7"), None)
    }
