"""Exact CSV round trips and legacy encodings (all values made up)."""

import datetime as dt
from decimal import Decimal as D

from kopeck.contracts import CONTRACTS
from kopeck.jobs import new_warehouse
from kopeck.session import new_run_folder
from kopeck.sources.delimited import data_files, read_legacy_delimited, read_text_csv, write_cp866_csv, write_csv_files, write_single_csv


def _mart_rows(spark):
    base = [dt.date(2018, 2, 1), dt.date(2018, 2, 28), "А", "30102", D("1")]
    measures = [D("123456789012345.12345678"), D("0"), None, D("-0.00000001")] + [D("1.5")] * 8
    odd = [dt.date(2018, 2, 1), dt.date(2018, 2, 28), 'x,"y"\nz', "00123", D("2")] + [None] * 12
    return spark.createDataFrame([base + measures, odd], CONTRACTS["dm_f101_round_f"].schema)


def test_cp866_and_utf8_files_read_alike(spark):
    df = spark.createDataFrame([("1", "Расчеты в пути; счёт", "036"), ("2", "", "А")], "n string, name string, code string")
    root = new_run_folder(spark, "legacy")
    write_cp866_csv(df, f"{root}/a")
    write_single_csv(df, f"{root}/b", sep=";")
    got = read_legacy_delimited(spark, f"{root}/*/*.csv").collect()
    by_enc = {(r._encoding, r.n): (r.name, r.code) for r in got}
    assert by_enc[("CP866", "1")] == by_enc[("UTF-8", "1")] == ("Расчеты в пути; счёт", "036")
    assert by_enc[("CP866", "2")][1] == "А"


def test_exported_numbers_are_written_and_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 3000, numPartitions=3).selectExpr("id", "date'2018-01-01' as day")
    write_csv_files(rows, f"{tmp_path}/parts")
    assert len(data_files(spark, f"{tmp_path}/parts")) == 3
    write_single_csv(rows, f"{tmp_path}/one")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for folder in ("parts", "one"):
            back = read_text_csv(spark, f"{tmp_path}/{folder}", schema="id bigint, day date")
            assert back.rdd.getNumPartitions() > 3
            assert back.exceptAll(rows).isEmpty() and back.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
