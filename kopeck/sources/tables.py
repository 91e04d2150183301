"""Reading the detail tables, extracts and lookups from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kopeck.contracts import CONTRACTS


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The whole table; a declared table is read with its own columns and types, without looking into the files first."""
        declared = CONTRACTS.get(name)
        reader = self.spark.read.schema(declared.schema) if declared else self.spark.read
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
