"""Upserts, period replacement and failed loads on a scratch warehouse (made-up rows)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from kopeck.jobs import new_warehouse
from kopeck.plans.audit import AuditLog
from kopeck.plans.loads import load_extract
from kopeck.sources.warehouse import KeyConflict, check_unique, replace_by_key, split_by_key

SCHEMA = "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(19,2), debet_amount decimal(19,2)"
EXTRACT_SCHEMA = "IDX bigint, OPER_DATE string, CREDIT_ACCOUNT_RK string, DEBET_ACCOUNT_RK string, CREDIT_AMOUNT string, DEBET_AMOUNT string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_adds_and_is_idempotent(spark):
    wh = new_warehouse(spark)
    wh.import_table(
        "ft_posting_f",
        spark.createDataFrame(
            [(dt.date(2018, 1, 5), 1, 2, D("10"), D("10")), (dt.date(2018, 2, 5), 1, 2, D("20"), D("20"))], SCHEMA
        ),
    )
    batch = spark.createDataFrame(
        [(dt.date(2018, 1, 5), 1, 2, D("11"), None), (dt.date(2018, 3, 1), 3, 4, D("5"), D("5"))], SCHEMA
    )
    wh.upsert("ft_posting_f", batch)
    first = _rows(wh.read("ft_posting_f"))
    wh.upsert("ft_posting_f", batch)
    assert _rows(wh.read("ft_posting_f")) == first
    assert first == [
        (dt.date(2018, 1, 5), 1, 2, D("11.00"), None),
        (dt.date(2018, 2, 5), 1, 2, D("20.00"), D("20.00")),
        (dt.date(2018, 3, 1), 3, 4, D("5.00"), D("5.00")),
    ]


def test_repeated_key_fails_and_leaves_target(spark):
    wh = new_warehouse(spark)
    wh.import_table(
        "ft_balance_f",
        spark.createDataFrame([(dt.date(2018, 1, 31), 1, 1, D("5"))], "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(19,2)"),
    )
    before = _rows(wh.read("ft_balance_f"))
    raw = spark.createDataFrame(
        [(1, "31.01.2018", "1", "1", "7"), (2, "2018-01-31", "1", "1", "7")],
        "IDX bigint, ON_DATE string, ACCOUNT_RK string, CURRENCY_RK string, BALANCE_OUT string",
    )
    audit = AuditLog(wh)
    result = load_extract(wh, "balance_extract", raw, audit.new_run_id(), audit)
    assert result.status == "failed" and "1 repeated keys" in result.error
    assert _rows(wh.read("ft_balance_f")) == before
    events = {(r.scope, r.action_type, r.table_name) for r in audit.read().collect()}
    assert ("table", "failed", "ft_balance_f") in events


def test_posting_load_sums_repeats_and_reloads_idempotently(spark):
    wh = new_warehouse(spark)
    wh.import_table("ft_posting_f", spark.createDataFrame([(dt.date(2018, 1, 5), 1, 2, D("10"), D("10"))], SCHEMA))
    raw = spark.createDataFrame(
        [
            (1, "05.01.2018", "1", "2", "1,50", "NA"),
            (2, "2018-01-05", " 1", "2 ", "2.5", ""),
            (3, "05.01.2018", "1", "2", "1,50", "NA"),
            (4, "31.02.2018", "1", "2", "1", "1"),
        ],
        EXTRACT_SCHEMA,
    )
    audit = AuditLog(wh)
    for _ in range(2):
        result = load_extract(wh, "posting_extract", raw, audit.new_run_id(), audit)
        assert result.status == "ok" and result.rows_rejected == 1 and result.rows_written == 1
        assert _rows(wh.read("ft_posting_f")) == [(dt.date(2018, 1, 5), 1, 2, D("5.50"), None)]


def test_check_unique_lists_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k bigint, v string")
    with pytest.raises(KeyConflict) as e:
        check_unique("t", df, ["k"])
    assert e.value.keys.collect() == [("1",)]


def test_an_upsert_shuffles_the_rows_once_and_keeps_repeats_and_empty_keys(spark):
    columns = "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(19,2), debet_amount decimal(19,2)"
    key = ["oper_date", "credit_account_rk", "debet_account_rk"]
    day, one, two = dt.date(2018, 1, 5), D("1.00"), D("2.00")
    current = spark.createDataFrame([(day, 1, 1, one, one), (day, 2, 2, one, one), (day, 2, 2, one, one), (day, None, 3, one, one)], columns)
    batch = spark.createDataFrame([(day, 1, 1, two, two), (day, None, 3, two, two)], columns)
    merged = replace_by_key(current, batch, key, "oper_date")
    found = sorted((r["credit_account_rk"] or 0, r["credit_amount"]) for r in merged.collect())
    assert found == [(0, one), (0, two), (1, two), (2, one), (2, one)]
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange ") == 1


def test_replaced_keys_are_found_without_a_join(spark, monkeypatch):
    wh = new_warehouse(spark)
    january, february = dt.date(2018, 1, 5), dt.date(2018, 2, 5)
    held = [(january, 1, 2, D(1), D(1)), (january, 3, 4, D(2), D(2)), (january, 5, None, D(3), D(3)), (february, 1, 2, D(4), D(4))]
    wh.import_table("ft_posting_f", spark.createDataFrame(held, SCHEMA))
    plans, write = [], wh.write_months

    def noted(name, df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(name, df, **options)

    monkeypatch.setattr(wh, "write_months", noted)
    rows = spark.createDataFrame([(january, 1, 2, None, D(9)), (january, 3, 4, None, None), (january, 5, None, None, None), (february, 1, 2, None, None)], SCHEMA)
    wh.replace_keys("ft_posting_f", rows, rows.where("debet_amount = 9"))
    assert [tuple(r) for r in wh.read("ft_posting_f").orderBy("credit_account_rk").collect()] == [(january, 1, 2, None, D(9)), held[2]]
    assert "Join" not in plans[0]  # a join would shuffle the whole table once more


def test_an_upsert_shuffles_only_rows_that_may_be_replaced(spark):
    day, key = dt.date(2018, 1, 5), ["oper_date", "credit_account_rk", "debet_account_rk"]
    held = spark.range(5000).selectExpr("date'2018-01-05' oper_date", "id credit_account_rk", "if(id = 7, null, 2) debet_account_rk", "id amount")
    batch = held.where("id % 50 = 0").select(*key)
    near, others = (part.select("credit_account_rk").collect() for part in split_by_key(held, batch, key, 100))
    assert sorted(r[0] for r in near + others) == list(range(5000))
    assert set(range(0, 5000, 50)) <= {r[0] for r in near}
    assert len(near) < 1000

    wh = new_warehouse(spark)
    wh.import_table("ft_posting_f", held.selectExpr(*key, "amount credit_amount", "amount debet_amount"))
    wh.upsert("ft_posting_f", spark.createDataFrame([(day, 1, 2, D(0), None), (day, 7, None, D(0), None)], SCHEMA))
    found = wh.read("ft_posting_f")
    assert found.count() == 5001 and found.where("debet_amount is null").count() == 2
    assert found.where("credit_account_rk in (1, 7)").count() == 3
