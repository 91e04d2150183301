"""The warehouse: detail, mart and log layers as Parquet tables under one root folder.

Tables with a date key are stored by the calendar month of that date, so an
upsert or a mart rebuild writes only the months it touches. New months go to new
folders. A short list then names every folder that counts, and each new list
replaces the one before as a whole: all months of a write come into force
together, or none does. A reader takes the list once, so it never sees old and
new months mixed, and a job may read the table that it replaces. One job at a
time may write a table.

Tables without a date key are catalog tables.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kopeck.contracts import CONTRACTS

PART = "part_month"
#: Folder of a table's numbered lists of month folders; the last one counts.
IN_FORCE = "in_force"
LAYERS = ("ds", "dm", "logs")
#: Bits that note which keys a batch holds: so many per key, up to 64 MB in all.
BITS_PER_KEY = 16
MOST_BITS = 1 << 29


class KeyConflict(Exception):
    """A batch holds keys more than once; nothing was written. ``keys`` lists them all, as text."""

    def __init__(self, table: str, keys: DataFrame, count: int):
        super().__init__(f"{table}: {count} repeated keys, listed in load_rejects")
        self.table = table
        self.keys = keys


def month_of(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "MM")


class Warehouse:
    """The tables of one warehouse, stored under ``root``.

    ``prefix`` names the databases (``<prefix>_ds``, ``<prefix>_dm``,
    ``<prefix>_logs``), so several warehouses can share a session. A table is
    created when it is first used. If an earlier session left its files under
    ``root``, the table is opened with them instead.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "kopeck"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._ready: set[str] = set()
        self._lists: dict[str, tuple[int, list[str]]] = {}

    # ----- layout -------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def _qualified(self, name: str) -> str:
        return f"{self.database(CONTRACTS[name].layer)}.{name}"

    def table(self, name: str) -> str:
        """Catalog name of a table, which exists afterwards.

        For a table stored by month it is a view of the months now in force.
        """
        if CONTRACTS[name].period_column:
            self._create_database(name)
            columns = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in CONTRACTS[name].types.items())
            nothing = ", ".join(f"NULL AS {c}" for c in CONTRACTS[name].columns)
            sources = [f"parquet.`{self.location(name)}/{f}`" for f in self.folders(name)]
            sources = sources or [f"(SELECT {nothing}) WHERE false"]
            query = " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")
        elif name not in self._ready:
            self._open(name)
            self._ready.add(name)
        return self._qualified(name)

    def location(self, name: str) -> str:
        return f"{self.root}/{CONTRACTS[name].layer}/{name}"

    def _create_database(self, name: str) -> None:
        layer = CONTRACTS[name].layer
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.root}/{layer}'")

    def _open(self, name: str) -> None:
        self._create_database(name)
        if self.spark.catalog.tableExists(self._qualified(name)):
            return
        cols = ", ".join(f"`{n}` {t}" for n, t in CONTRACTS[name].types.items())
        place = f" LOCATION '{self.location(name)}'" if self._names_in(self.location(name)) else ""
        self.spark.sql(f"CREATE TABLE {self._qualified(name)} ({cols}) USING parquet{place}")

    def _path(self, name: str) -> tuple:
        """A path and its file system, as Hadoop sees them."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names_in(self, folder: str) -> list[str]:
        """Names of the files and folders in ``folder``; none if it doesn't exist."""
        path, files = self._path(folder)
        return [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []

    def create(self, names: Iterable[str] | None = None) -> DataFrame:
        """Create or open the typed tables (idempotent); returns what exists."""
        for name in names or CONTRACTS:
            self.table(name)
        return self.describe()

    def describe(self) -> DataFrame:
        """One row per warehouse table: layer, name, key, partitioning, column count."""
        rows = []
        for name, c in CONTRACTS.items():
            if self.spark.catalog.tableExists(self._qualified(name)):
                rows.append((c.layer, name, ",".join(c.key), c.period_column, len(c.columns), self.location(name)))
        return self.spark.createDataFrame(
            rows,
            "layer string, table_name string, key_columns string, partitioned_by string, columns int, location string",
        )

    def truncate(self, names: Iterable[str] | None = None) -> None:
        for name in names or CONTRACTS:
            if CONTRACTS[name].period_column:
                if self.folders(name):
                    self.put_in_force(name, [])
            elif self.spark.catalog.tableExists(self._qualified(name)):
                self.replace_all(name, self.spark.createDataFrame([], CONTRACTS[name].schema))

    def drop(self) -> None:
        """Empty every table, and drop the tables and layers of this warehouse from the catalog."""
        self.truncate()
        for layer in LAYERS:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(layer)} CASCADE")
        self._ready.clear()

    # ----- months in force ----------------------------------------------
    def folders(self, name: str) -> list[str]:
        """The folders that make up a table, as ``<load>/part_month=<month>``."""
        lists = f"{self.location(name)}/{IN_FORCE}"
        number = max((int(n) for n in self._names_in(lists) if n.isdigit()), default=0)
        if self._lists.get(name, (0, []))[0] != number:
            path, files = self._path(f"{lists}/{number}")
            with closing(files.open(path)) as source:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
            self._lists[name] = number, json.loads(text)
        return self._lists[name][1] if number else []

    def put_in_force(self, name: str, folders: Iterable[str]) -> None:
        """Make ``folders`` the whole table, in one step: the old list counts until the new one gets its number."""
        lists = f"{self.location(name)}/{IN_FORCE}"
        number = max((int(n) for n in self._names_in(lists) if n.isdigit()), default=0) + 1
        draft, files = self._path(f"{lists}/draft-{uuid.uuid4().hex}")
        with closing(files.create(draft)) as sink:
            sink.write(bytearray(json.dumps(list(folders)).encode()))
        if not files.rename(draft, self._path(f"{lists}/{number}")[0]):
            raise RuntimeError(f"{name}: another job wrote the table at the same time")

    def _write_folders(self, name: str, df: DataFrame, gather: bool = True) -> list[str]:
        """Store rows in new folders, one per month, which don't count yet.

        Without ``gather`` every task writes its own files, and no row is shuffled.
        """
        load = f"load-{uuid.uuid4().hex[:12]}"
        target = f"{self.location(name)}/{load}"
        typed = [F.col(n).cast(t).alias(n) for n, t in CONTRACTS[name].types.items()]
        month = F.col(PART) if PART in df.columns else month_of(CONTRACTS[name].period_column).alias(PART)
        rows = df.select(*typed, month)
        rows = rows.hint("rebalance", PART) if gather else rows
        rows.write.partitionBy(PART).parquet(target)
        return [f"{load}/{month}" for month in self._names_in(target) if month.startswith(PART)]

    # ----- reads --------------------------------------------------------
    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        schema = CONTRACTS[name].schema
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.location(name)}/{f}" for f in folders])

    def read(self, name: str) -> DataFrame:
        """The whole table as it is now; later writes don't change what the result holds."""
        if CONTRACTS[name].period_column:
            return self.read_folders(name, self.folders(name))
        return self.spark.table(self.table(name)).select(*CONTRACTS[name].columns)

    def read_months(self, name: str, first: dt.date, last: dt.date) -> DataFrame:
        """Rows whose period date lies in [first, last]; only the folders of those months are read."""
        folders = [f for f in self.folders(name) if (m := month_of_folder(f)) and first.replace(day=1) <= m <= last]
        return self.read_folders(name, folders).where(
            F.col(CONTRACTS[name].period_column).between(F.lit(first), F.lit(last))
        )

    # ----- writes -------------------------------------------------------
    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(n).cast(t).alias(n) for n, t in CONTRACTS[name].types.items()])

    def write_months(self, name: str, df: DataFrame, clear: Iterable[dt.date] = (), gather: bool = True) -> None:
        """Replace the months present in ``df`` and those in ``clear``, all at once.

        ``gather=False`` is for rows whose partitions hold few months each.
        """
        new = self._write_folders(name, df, gather)
        replaced = {*map(month_of_folder, new), *clear}
        self.put_in_force(name, [f for f in self.folders(name) if month_of_folder(f) not in replaced] + new)

    def replace_all(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of the table, in one commit."""
        if CONTRACTS[name].period_column:
            self.put_in_force(name, self._write_folders(name, df))
            return
        self._typed(name, df).write.insertInto(self.table(name), overwrite=True)

    def append(self, name: str, df: DataFrame) -> None:
        if CONTRACTS[name].period_column:
            self.put_in_force(name, self._write_folders(name, df) + self.folders(name))
            return
        self._typed(name, df).write.insertInto(self.table(name), overwrite=False)

    def import_table(self, name: str, df: DataFrame) -> None:
        """Initial fill of an empty table from an existing dataset.

        The rows of a table stored by month are written where they are read, so a month gets a file per task.
        """
        if CONTRACTS[name].period_column:
            self.put_in_force(name, self._write_folders(name, df, gather=False) + self.folders(name))
            return
        self.append(name, df)

    def upsert(
        self, name: str, batch: DataFrame, source: DataFrame | None = None, key: Iterable[str] | None = None
    ) -> None:
        """Insert new keys and replace all columns of matching keys; never delete.

        Only the months that hold batch keys are read and rewritten, and of their rows
        only those that may have a batch key are shuffled. The batch
        must hold each key once; ``key`` is the table's own by default. With ``source`` the current rows come from
        there instead of this warehouse, and only the changed months are stored.
        """
        c = CONTRACTS[name]
        key = list(key or c.key)
        batch = self._typed(name, batch)
        if not c.period_column:
            current = self.read(name) if source is None else source.select(*c.columns)
            merged = current.join(batch.select(*key), key, "left_anti").unionByName(batch)
            self.replace_all(name, merged.checkpoint())  # it reads the table that it replaces
            return
        sizes = {r[0]: r["count"] for r in batch.groupBy(month_of(c.period_column)).count().collect() if r[0]}
        months = list(sizes)
        if not months:
            return
        if source is None:
            current = self.read_folders(name, [f for f in self.folders(name) if month_of_folder(f) in months])
        else:
            current = source.where(month_of(c.period_column).isin(months))
        near, others = split_by_key(current.select(*c.columns), batch, key, sum(sizes.values()))
        merged = replace_by_key(near, batch, key, c.period_column)
        self.write_months(name, merged.unionByName(others.withColumn(PART, month_of(c.period_column))), gather=False)

    def replace_keys(self, name: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows with the given keys, in a table stored by month.

        Keys without a new row are gone afterwards. ``rows`` hold no other keys.
        """
        c = CONTRACTS[name]
        months = [r[0] for r in keys.select(month_of(c.period_column)).distinct().collect()]
        if months:
            current = self.read_folders(name, [f for f in self.folders(name) if month_of_folder(f) in months])
            merged = replace_by_key(current, self._typed(name, rows), list(c.key), c.period_column, gone=keys)
            self.write_months(name, merged, clear=months, gather=False)

    def over(self, name: str, source: DataFrame) -> DataFrame:
        """``source`` with the months that this warehouse holds in their place."""
        c = CONTRACTS[name]
        months = sorted({m for m in map(month_of_folder, self.folders(name)) if m})
        elsewhere = ~F.coalesce(month_of(c.period_column).isin(months), F.lit(False))
        return source.select(*c.columns).where(elsewhere).unionByName(self.read(name))


def split_by_key(rows: DataFrame, batch: DataFrame, key: list[str], size: int) -> tuple[DataFrame, DataFrame]:
    """Divide ``rows`` into those that may have a key of ``batch`` and those that surely don't; no row is shuffled.

    Each of the batch's ``size`` keys sets one of many bits, which every task gets. A
    row whose bit was set by another key is in the first part too.
    """
    mark = F.pmod(F.xxhash64(*key), F.lit(min(max(size, 1) * BITS_PER_KEY, MOST_BITS)))
    group, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    set_bits = batch.select(group.alias("_group"), place.alias("_place")).repartition("_group")
    bits = set_bits.groupBy("_group").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    known = rows.withColumn("_group", group).join(F.broadcast(bits), "_group", "left")
    return known.where(is_set).select(*rows.columns), known.where(~is_set).select(*rows.columns)


def replace_by_key(
    current: DataFrame, batch: DataFrame, key: list[str], period: str, gone: DataFrame | None = None
) -> DataFrame:
    """``batch`` and the rows of ``current`` without a row of the same key in it; a NULL in the key equals nothing.

    Rows of ``current`` with a key of ``gone`` are left out too.
    The rows are shuffled once, in the order of months and keys, so that each
    partition holds few months, which are added as a column.
    """
    filled = reduce(and_, [F.col(k).isNotNull() for k in key])
    rows = current.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    rows = rows.withColumn("_gone", F.lit(False))
    if gone is not None:
        marks = gone.select(*key, F.lit(True).alias("_new"), F.lit(True).alias("_gone"))
        rows = rows.unionByName(marks, allowMissingColumns=True)
    order = [PART, *key]
    rows = rows.withColumn(PART, month_of(period)).repartitionByRange(*order)
    replaced = F.max(F.col("_new") & filled).over(Window.partitionBy(*order))
    return rows.withColumn("_replaced", replaced).where("not _gone and (_new or not _replaced)").select(*current.columns, PART)


def month_of_folder(folder: str) -> dt.date | None:
    """The month of a folder in force, None for rows without a date."""
    value = folder.rsplit("=", 1)[1]
    return None if value.startswith("__") else dt.date.fromisoformat(value)


def check_unique(name: str, batch: DataFrame, key: list[str]) -> None:
    """Raise KeyConflict when keys occur more than once in ``batch``."""
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    repeated = batch.groupBy(*key).count().where("count > 1").select(text.alias("key_text")).checkpoint()
    count = repeated.count()
    if count:
        raise KeyConflict(name, repeated, count)
