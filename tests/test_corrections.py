"""Taking deliveries back and reloading repaired lines (made-up lines)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kopeck import jobs
from kopeck.contracts import CONTRACTS
from kopeck.plans.audit import AuditLog
from kopeck.plans.corrections import reload_repaired, withdraw_delivery
from kopeck.plans.loads import load_deliveries, load_one

LINE = "IDX bigint, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string"
DAY, LATER = dt.date(2018, 1, 5), dt.date(2018, 3, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def held(spark):
    amounts = [(DAY, 1, 1, D(1), D(1)), (DAY, 2, 2, D(2), None), (LATER, 8, 9, D(2), D(2))]
    return spark.createDataFrame(amounts, CONTRACTS["ft_posting_f"].schema)


def test_withdrawn_delivery_leaves_no_trace(spark):
    lines = [
        (1, "2018-01-05", "1", "1", "10", "10", 2),  # returns to the row from before
        (2, "2018-01-05", "2", "2", "5", "5", 1),
        (3, "2018-01-05", "2", "2", "6", "6", 2),  # returns to delivery 1
        (4, "2018-01-05", "3", "3", "7", "7", 2),  # set again by delivery 3
        (5, "2018-01-05", "3", "3", "8", "8", 3),
        (6, "2018-02-07", "4", "4", "9", "9", 2),  # goes, and its month with it
        (7, "2018-01-05", "5", "5", "1", "", 1),
        (8, "2018-01-05", "5", "5", "1", "", 2),  # equal amounts
        (9, "2018-01-05", "2", "2", "bad", "1", 3),  # rejected, so delivery 2 is the last one
    ]
    deliveries = spark.createDataFrame(lines, LINE + ", DELIVERY_NO bigint")
    wh, without = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    audit = AuditLog(wh)
    load_deliveries(wh, deliveries, audit, held(spark))
    load_deliveries(without, deliveries.where("DELIVERY_NO != 2"), AuditLog(without), held(spark))
    changes = withdraw_delivery(wh, deliveries, 2, audit, held(spark))
    assert rows(changes) == [
        (DAY, 1, 1, "restored", D(1), D(1)), (DAY, 2, 2, "restored", D(5), D(5)), (dt.date(2018, 2, 7), 4, 4, "removed", None, None),
    ]
    after = rows(wh.over("ft_posting_f", held(spark)))
    assert after == rows(without.over("ft_posting_f", held(spark)))
    assert withdraw_delivery(wh, deliveries, 2, audit, held(spark)).count() == 0
    assert withdraw_delivery(wh, deliveries, 99, audit, held(spark)).count() == 0
    assert rows(wh.over("ft_posting_f", held(spark))) == after
    assert audit.read().where("scope = 'withdrawal' and detail = 'delivery 2'").count() == 2


def test_repaired_lines_count_as_if_sent_right(spark):
    lines = [
        (1, "2018-01-05", "1", "1", "10", "10"),
        (2, "2018-01-05", "1", "1", "x", "3"),  # adds to line 1
        (3, "", "8", "9", "4", "4"),  # replaces the row from before
        (4, "2018-01-05", "", "1", "4", "4"),  # not repaired
        (5, "?", "7", "7", "1", "1"),  # new
    ]
    extract = spark.createDataFrame(lines, LINE)
    date = F.when(F.col("OPER_DATE").isin("", "?"), "2018-03-01").otherwise(F.col("OPER_DATE"))
    repaired = extract.withColumns({"OPER_DATE": date, "CREDIT_AMOUNT": F.expr("nullif(CREDIT_AMOUNT, 'x')")})
    wh, at_once = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    audit = AuditLog(wh)
    load_one(wh, "posting_extract", extract, audit, held(spark))
    load_one(at_once, "posting_extract", repaired, AuditLog(at_once), held(spark))
    changes = reload_repaired(wh, repaired, audit, held(spark)).select("credit_account_rk", "change", "credit_amount", "debet_amount")
    assert rows(changes) == [(1, "update", D(10), D(13)), (7, "insert", D(1), D(1)), (8, "update", D(4), D(4))]
    assert rows(wh.over("ft_posting_f", held(spark))) == rows(at_once.over("ft_posting_f", held(spark)))
    assert rows(wh.read("load_rejects").select("IDX", "reason")) == [(4, "bad_key")]
    assert reload_repaired(wh, repaired, audit, held(spark)).count() == 0
