"""Extract text rules on odd field values (all values made up)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kopeck.functions.text import parse_amount, parse_date_rule, parse_key, parse_rate
from kopeck.operators.extracts import parse_posting_extract, rejected


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_dates(spark):
    cases = {
        "05.02.2018": (dt.date(2018, 2, 5), "dmy_dot"),
        " 2018-02-05 ": (dt.date(2018, 2, 5), "ymd_dash"),
        "5-2-2018": (dt.date(2018, 2, 5), "dmy_dash"),
        "05/02/2018": (dt.date(2018, 2, 5), "dmy_slash"),
        "12/31/2017": (dt.date(2017, 12, 31), "mdy_slash"),
        "31.12.2999": (dt.date(2999, 12, 31), "dmy_dot"),
        "31.02.2018": (None, None),
        "2018-13-01": (None, None),
        "31.12.18": (None, None),
        "31/11/2018": (None, None),
        "n/a": (None, None),
        "": (None, None),
        None: (None, None),
    }
    rows = _one_column(spark, list(cases)).select("v", parse_date_rule("v").alias("p")).collect()
    assert {r.v: (r.p.date, r.p.rule) for r in rows} == cases


def test_keys_and_amounts(spark):
    df = _one_column(spark, [" 1001 ", "NA", "#N/A", "12a", "-5", "0042", ""])
    keys = {r.v: r.k for r in df.select("v", parse_key("v").alias("k")).collect()}
    assert keys == {" 1001 ": 1001, "NA": None, "#N/A": None, "12a": None, "-5": None, "0042": 42, "": None}
    amounts = _one_column(spark, ["73232,22", "-1.5", "10", "1.234", "1,2,3", " 7.00 "])
    got = {r.v: r.a for r in amounts.select("v", parse_amount("v").alias("a")).collect()}
    assert got == {"73232,22": D("73232.22"), "-1.5": D("-1.5"), "10": D("10"), "1.234": None, "1,2,3": None, " 7.00 ": D("7")}
    rates = _one_column(spark, ["14,46669722", "0.123456789", "1234567.1"])
    got = {r.v: r.a for r in rates.select("v", parse_rate("v").alias("a")).collect()}
    assert got == {"14,46669722": D("14.46669722"), "0.123456789": None, "1234567.1": None}


def test_posting_rejects_first_reason(spark):
    raw = spark.createDataFrame(
        [
            (1, "31.02.2018", "x", "2", "1", "1"),
            (2, "01.02.2018", "#N/A", "2", "bad", "1"),
            (3, "01.02.2018", "1", "2", "bad", "1"),
            (4, "01.02.2018", "1", "2", "NA", ""),
            (5, "01.02.2018", "1", "2", "1,5", "2.25"),
        ],
        "IDX bigint, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string",
    )
    parsed = parse_posting_extract(raw)
    assert {r.IDX: r.reason for r in rejected(parsed).collect()} == {1: "bad_date", 2: "bad_key", 3: "bad_amount"}
    ok = parsed.where(F.col("reason").isNull()).orderBy("IDX").collect()
    assert [(r.credit_amount, r.debet_amount) for r in ok] == [(None, None), (D("1.5"), D("2.25"))]
