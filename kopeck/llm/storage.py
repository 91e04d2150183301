"""Intermediate tables of the jobs, kept where every executor can read them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kopeck.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the reread table.

    Later steps then read the finished rows instead of repeating the work
    behind them, also after an executor is lost.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of rows the driver already holds, made without Python on the executors."""
    table = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(table))
