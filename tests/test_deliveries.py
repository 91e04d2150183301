"""Backlogs of deliveries, failed imports and per-account differences (made-up lines)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kopeck import jobs
from kopeck.contracts import CONTRACTS
from kopeck.plans.audit import AuditLog
from kopeck.plans.loads import load_deliveries, load_one
from kopeck.session import new_run_folder

LINES = "IDX bigint, DELIVERY_NO bigint, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, " \
        "CREDIT_AMOUNT string, DEBET_AMOUNT string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_backlog_ends_like_single_loads(spark):
    lines = spark.createDataFrame(
        [
            (1, 2, "2018-01-05", "1", "2", "7", "7"),
            (2, 1, "2018-01-05", "1", "2", "3", "3"),
            (3, 1, "2018-01-05", "1", "2", "4", "4"),
            (4, 3, "2018-01-05", "1", "2", "bad", "1"),
            (5, 1, "2018-02-05", "1", "3", "9", "9"),
            (6, 10, "2018-02-05", "1", "3", "", "8"),
            (7, 2, "2018-02-06", "5", "5", "1", "1"),
        ],
        LINES,
    )
    held = spark.createDataFrame(
        [(dt.date(2018, 1, 5), 1, 2, D(1), D(1)), (dt.date(2018, 3, 1), 8, 9, D(2), D(2))],
        CONTRACTS["ft_posting_f"].schema,
    )
    at_once, one_by_one = jobs.new_warehouse(spark), jobs.new_warehouse(spark)
    for wh in (at_once, one_by_one):
        wh.import_table("ft_posting_f", held)
    log = AuditLog(at_once)
    result = load_deliveries(at_once, lines, log)
    for number in (1, 2, 3, 10):
        load_one(one_by_one, "posting_extract", lines.where(F.col("DELIVERY_NO") == number), AuditLog(one_by_one))

    found = rows(at_once.read("ft_posting_f"))
    assert found == rows(one_by_one.read("ft_posting_f"))
    assert (dt.date(2018, 2, 5), 1, 3, None, D(8)) in found and len(found) == 4
    assert (result.rows_read, result.rows_rejected) == (7, 1)
    assert rows(at_once.read("load_rejects").select("delivery_no", "IDX", "reason")) == [(3, 4, "bad_amount")]
    events = log.read().where("scope = 'table'").groupBy("detail").agg(F.count("*").alias("n")).collect()
    assert {r["detail"]: r["n"] for r in events} == {f"delivery {n}": 2 for n in (1, 2, 3, 10)}
    load_deliveries(at_once, lines, log)
    assert rows(at_once.read("ft_posting_f")) == found


def test_account_differences_add_up_to_those_of_groups(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    group = ["chapter", "num_sc", "a_p"]
    parts = jobs.f101_literal_vs_default_by_account(spark, folder).groupBy(*group).agg(
        F.sum(F.col("literal_bal_in_total") - F.col("bal_in_total")).alias("opening"), F.sum("bal_out_difference").alias("closing")
    )
    whole = jobs.f101_mode_difference(spark, folder)
    found = {tuple(r[c] for c in group): (r["opening"], r["closing"]) for r in parts.collect()}
    assert found
    for r in whole.collect():
        opening, closing = found[tuple(r[c] for c in group)]
        assert abs(opening - ((r["literal_bal_in_total"] or 0) - (r["bal_in_total"] or 0))) < D("0.000001")
        assert abs(closing - ((r["literal_bal_out_total"] or 0) - (r["bal_out_total"] or 0))) < D("0.000001")


def test_report_from_extracts_equals_report_from_loaded_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    report = jobs.extracts_to_f101(spark, folder)
    loaded = new_run_folder(spark, "loaded")
    tables = {
        "ft_posting_f": jobs.load_posting_extract, "ft_balance_f": jobs.load_balance_extract,
        "md_account_d": jobs.load_account_extract, "md_exchange_rate_d": jobs.load_rate_extract,
        "md_currency_d": jobs.upsert_currency_directory, "md_ledger_account_s": jobs.upsert_ledger_directory,
    }
    for name, load in tables.items():
        load(spark, folder).write.parquet(f"{loaded}/{name}.parquet")
    assert rows(report) == rows(jobs.f101_multi_month(spark, loaded))
