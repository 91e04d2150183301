"""Loading directory tables from files and deliveries (all lines made up)."""

import datetime as dt

import pytest

from kopeck.jobs import new_warehouse
from kopeck.plans.loads import load_legacy_file
from kopeck.session import new_run_folder

JAN = dt.date(2018, 1, 1)
HEADER = "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR"


def legacy_file(spark, *lines):
    folder = new_run_folder(spark, "lines")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    return folder


@pytest.mark.parametrize("first_header", ["", " ", "N"])
def test_first_column_is_dropped_under_any_header(spark, first_header):
    wh = new_warehouse(spark)
    path = legacy_file(spark, f"{first_header};{HEADER}", "1;7;01.01.2018;;036;AUD", "2;8;01.01.2018;31.12.2018;;")
    result = load_legacy_file(wh, path, "md_currency_d", "run")
    assert result.error is None
    got = sorted(tuple(r) for r in wh.read("md_currency_d").collect())
    assert got == [(7, JAN, None, "036", "AUD"), (8, JAN, dt.date(2018, 12, 31), "", "")]


def test_lines_that_do_not_fit_are_set_aside(spark):
    wh = new_warehouse(spark)
    path = legacy_file(spark, f";{HEADER}", "1;7;01.01.2018;;036;AUD", "2;8;;;036;AUD", "3;9;01.01.2018;31.02.2018;;", "4;1x;01.01.2018;;;")
    result = load_legacy_file(wh, path, "md_currency_d", "run")
    assert (result.status, result.rows_read, result.rows_rejected, result.rows_written) == ("ok", 4, 3, 1)
    rejects = wh.read("load_rejects").orderBy("IDX").select("IDX", "column_name", "reason").collect()
    assert [tuple(r) for r in rejects] == [
        (2, "DATA_ACTUAL_DATE", "missing"), (3, "DATA_ACTUAL_END_DATE", "bad_date"), (4, "CURRENCY_RK", "bad_number")
    ]


def test_absent_column_fails(spark):
    wh = new_warehouse(spark)
    result = load_legacy_file(wh, legacy_file(spark, ";CURRENCY_RK", "1;7"), "md_currency_d", "run")
    assert result.status == "failed" and "data_actual_date" in result.error


DELIVERY = "IDX bigint, CURRENCY_RK string, DATA_ACTUAL_DATE string, DATA_ACTUAL_END_DATE string, CURRENCY_CODE string, CODE_ISO_CHAR string"
