"""Loading extracts into the detail layer.

A load reads a raw extract, parses it by the extract text rules, quarantines
rejected lines with their reason, builds the batch by the table's rule (sum
postings per key, drop repeated rates, take balances and accounts as they
are), checks that the batch holds each key once, and upserts it. Any
failure leaves the target as it was: the check runs before the write and the
write itself commits all months at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.contracts import CONTRACTS, EXTRACT_TARGETS
from kopeck.functions.calendar import months_between
from kopeck.operators import extracts as ex
from kopeck.operators.directories import parse_directory
from kopeck.plans.audit import AuditLog
from kopeck.plans.incremental import TablesBefore, refresh_form101, refresh_turnover
from kopeck.plans.marts import rebuild_form101, rebuild_turnover
from kopeck.sources.delimited import read_legacy_delimited
from kopeck.sources.warehouse import KeyConflict, Warehouse, check_unique

SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint, target_rows bigint, status string"
)


@dataclass
class LoadResult:
    table_name: str
    rows_read: int = 0
    rows_rejected: int = 0
    rows_written: int = 0
    target_rows: int = 0
    status: str = "ok"
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.rows_read, self.rows_rejected, self.rows_written, self.target_rows, self.status)


def build_batch(extract: str, parsed: DataFrame) -> DataFrame:
    """The rows an extract load upserts, from its parsed lines."""
    good = ex.accepted(parsed, extract)
    if extract == "posting_extract":
        return ex.collapse_postings(good)
    if extract == "rate_extract":
        return ex.dedupe_rates(good)
    return good


def _set_aside(wh: Warehouse, run_id: str, table: str, rows: DataFrame) -> None:
    """Append lines or keys that can't be loaded to ``load_rejects``."""
    columns = CONTRACTS["load_rejects"].columns
    given = {"run_id": F.lit(run_id), "table_name": F.lit(table)} | {c: F.col(c) for c in rows.columns}
    wh.append("load_rejects", rows.select(*[given.get(c, F.lit(None)).alias(c) for c in columns]))


def _failed(wh: Warehouse, run_id: str, result: LoadResult, error: Exception) -> None:
    """Note why a load failed, and list the repeated keys if that was the cause."""
    result.status, result.error, result.rows_written = "failed", str(error), 0
    if isinstance(error, KeyConflict):
        _set_aside(wh, run_id, result.table_name, error.keys.withColumn("reason", F.lit("repeated_key")))


def load_extract(
    wh: Warehouse, extract: str, raw: DataFrame, run_id: str, audit: AuditLog | None = None, source: DataFrame | None = None
) -> LoadResult:
    """Clean, check and upsert one extract; never raises for a bad batch.

    ``source`` holds the target's rows if the warehouse doesn't; only the months
    that change are then stored.
    """
    target = EXTRACT_TARGETS[extract]
    result = LoadResult(target)
    if audit:
        audit.event(run_id, "table", "start", target)
    try:
        # Parsed once and checkpointed to the shared folder: the counts, the key
        # check, the quarantine and the upsert all read it, and the lineage is cut.
        parsed = ex.PARSERS[extract](raw).checkpoint(eager=True)
        counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")).first()
        result.rows_read, result.rows_rejected = counts["n"], counts["bad"]
        batch = build_batch(extract, parsed)
        if extract != "posting_extract":  # postings are summed by key
            check_unique(target, batch, list(CONTRACTS[target].key))
        else:
            batch = batch.checkpoint(eager=True)
        _set_aside(wh, run_id, target, ex.rejected(parsed).select("IDX", "reason"))
        wh.upsert(target, batch, source)
        result.rows_written = batch.count()
    except Exception as e:  # a failed load is reported, and the other loads go on
        _failed(wh, run_id, result, e)
    result.target_rows = (wh.read(target) if source is None else wh.over(target, source)).count()
    if audit:
        audit.event(run_id, "table", "finish" if result.status == "ok" else "failed", target, result.error)
    return result


def parse_legacy_table(raw: DataFrame, table: str) -> DataFrame:
    """The lines of a decoded legacy file, whose first column holds line numbers under any header."""
    number, *names = [c for c in raw.columns if c != "_encoding"]
    lines = raw.select(F.col(f"`{number}`").alias("IDX"), *[F.col(f"`{c}`") for c in names])
    return parse_directory(lines, table, text_as_sent=True)


def _load_directory(
    wh: Warehouse, table: str, read: Callable[[], DataFrame], store: Callable[[str, DataFrame], None], run_id: str,
    audit: AuditLog | None,
) -> LoadResult:
    """Set aside the lines that don't fit, and store the others unless they repeat a key."""
    result = LoadResult(table)
    if audit:
        audit.event(run_id, "table", "start", table)
    try:
        parsed = read().checkpoint(eager=True)
        counts = parsed.agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")).first()
        result.rows_read, result.rows_rejected = counts["n"], counts["bad"]
        _set_aside(wh, run_id, table, parsed.where("reason is not null").select("IDX", "column_name", "reason"))
        rows = parsed.where("reason is null").select(*CONTRACTS[table].columns)
        check_unique(table, rows, list(CONTRACTS[table].key))
        store(table, rows)
        result.rows_written = result.rows_read - result.rows_rejected
    except Exception as e:  # a failed load is reported, and the other loads go on
        _failed(wh, run_id, result, e)
    result.target_rows = wh.read(table).count()
    if audit:
        detail = result.error or f"{result.rows_rejected} lines rejected"
        audit.event(run_id, "table", "finish" if result.status == "ok" else "failed", table, detail)
    return result


def load_legacy_file(
    wh: Warehouse, path: str, table: str, run_id: str, audit: AuditLog | None = None, sep: str = ";"
) -> LoadResult:
    """Load a whole directory table from a legacy-encoded file, replacing its content."""

    def read() -> DataFrame:
        return parse_legacy_table(read_legacy_delimited(wh.spark, path, sep=sep), table)

    return _load_directory(wh, table, read, wh.replace_all, run_id, audit)


def upsert_directory(wh: Warehouse, table: str, delivery: DataFrame, audit: AuditLog) -> LoadResult:
    """Upsert a directory delivery as its own audited run."""
    run_id = audit.new_run_id()
    audit.event(run_id, "run", "start")
    result = _load_directory(wh, table, lambda: parse_directory(delivery, table), wh.upsert, run_id, audit)
    audit.event(run_id, "run", "finish" if result.status == "ok" else "failed", detail=result.error)
    return result


LEGACY_TABLES = ("md_currency_d", "md_ledger_account_s")
#: Deliveries of the directories, and the tables they update.
DIRECTORY_DELIVERIES = {"currency_extract": "md_currency_d", "ledger_extract": "md_ledger_account_s"}


def load_all(
    wh: Warehouse,
    extracts: dict[str, DataFrame],
    legacy_files: dict[str, str],
    audit: AuditLog,
    run_id: str | None = None,
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Every detail-layer load under one run id; returns one summary row per target."""
    run_id = run_id or audit.new_run_id()
    audit.event(run_id, "run", "start")
    results = []
    try:
        for extract, raw in extracts.items():
            results.append(load_extract(wh, extract, raw, run_id, audit))
            if after_table:
                after_table(EXTRACT_TARGETS[extract])
        for table, path in legacy_files.items():
            results.append(load_legacy_file(wh, path, table, run_id, audit))
            if after_table:
                after_table(table)
    except BaseException as e:
        audit.event(run_id, "run", "failed", detail=str(e))
        raise
    status = "finish" if all(r.status == "ok" for r in results) else "failed"
    audit.event(run_id, "run", status)
    return wh.spark.createDataFrame([r.as_row() for r in results], SUMMARY_SCHEMA)


def load_one(
    wh: Warehouse, extract: str, raw: DataFrame, audit: AuditLog, source: DataFrame | None = None
) -> LoadResult:
    """One extract load as its own audited run."""
    run_id = audit.new_run_id()
    audit.event(run_id, "run", "start")
    result = load_extract(wh, extract, raw, run_id, audit, source)
    audit.event(run_id, "run", "finish" if result.status == "ok" else "failed", detail=result.error)
    return result



def load_deliveries(wh: Warehouse, raw: DataFrame, audit: AuditLog, source: DataFrame | None = None) -> LoadResult:
    """Catch up on numbered posting deliveries with a single upsert, as one audited run.

    A later delivery replaces the amounts of an earlier one, so only the last
    delivery of each key is written. ``source`` is as in ``load_extract``.
    """
    target = EXTRACT_TARGETS["posting_extract"]
    result, run_id = LoadResult(target), audit.new_run_id()
    with audit.step(run_id, "run"):
        parsed = ex.parse_posting_extract(raw, "DELIVERY_NO").checkpoint()
        lines = parsed.groupBy("DELIVERY_NO").agg(F.count("*").alias("n"), F.count("reason").alias("bad")).collect()
        result.rows_read, result.rows_rejected = sum(r["n"] for r in lines), sum(r["bad"] for r in lines)
        names = [f"delivery {n}" for n in sorted(r["DELIVERY_NO"] for r in lines)]
        audit.events(run_id, "table", "start", target, names)
        try:
            rejects = parsed.where("reason is not null")
            _set_aside(wh, run_id, target, rejects.select("IDX", "reason", F.col("DELIVERY_NO").alias("delivery_no")))
            batch = ex.last_delivered(parsed).checkpoint()
            wh.upsert(target, batch, source)
            result.rows_written = batch.count()
        except Exception:
            audit.events(run_id, "table", "failed", target, names)
            raise
        audit.events(run_id, "table", "finish", target, names)
    return result


class UpdatedTables:
    """The tables of ``source`` with the months and directories that a warehouse holds in their place."""

    def __init__(self, wh: Warehouse, source):
        self.wh = wh
        self.source = source

    def read(self, name: str) -> DataFrame:
        return self.wh.over(name, self.source.read(name)) if CONTRACTS[name].period_column else self.wh.read(name)


def _load_extracts(wh: Warehouse, source, run_id: str, audit: AuditLog) -> None:
    """Load all six extracts over the tables of ``source``; the first load that fails ends the run."""
    for extract, target in EXTRACT_TARGETS.items():
        result = load_extract(wh, extract, source.read(extract), run_id, audit, source.read(target))
        if result.status != "ok":
            raise RuntimeError(result.error)
    for delivery, table in DIRECTORY_DELIVERIES.items():
        wh.replace_all(table, source.read(table))
        lines = partial(parse_directory, source.read(delivery), table)
        result = _load_directory(wh, table, lines, wh.upsert, run_id, audit)
        if result.status != "ok":
            raise RuntimeError(result.error)


def load_and_report(wh: Warehouse, source, audit: AuditLog) -> DataFrame:
    """Load all six extracts, then rebuild the turnover mart and Form 101 for every month, as one audited run.

    ``source`` reads the extracts and the current detail tables by name. A
    failed load ends the run before either mart is touched.
    """
    run_id = audit.new_run_id()
    with audit.step(run_id, "run"):
        _load_extracts(wh, source, run_id, audit)
        detail = UpdatedTables(wh, source)
        first, last = detail.read("ft_posting_f").agg(F.min("oper_date"), F.max("oper_date")).first()
        if first is None:
            return wh.read("dm_f101_round_f")
        with audit.step(run_id, "table", "dm_account_turnover_f"):
            rebuild_turnover(wh, first, last, detail)
        with audit.step(run_id, "table", "dm_f101_round_f"):
            return rebuild_form101(wh, months_between(first, last), detail=detail)


def load_and_refresh(wh: Warehouse, source, audit: AuditLog) -> DataFrame:
    """Load all six extracts, then renew only what they affect in both marts, as one audited run.

    The warehouse holds both marts as of the tables in ``source``. Returns the new
    and changed turnover rows with ``change``. A failed load leaves the marts as they were.
    """
    run_id = audit.new_run_id()
    with audit.step(run_id, "run"):
        before = TablesBefore(wh, source)
        _load_extracts(wh, source, run_id, audit)
        detail = UpdatedTables(wh, source)
        with audit.step(run_id, "table", "dm_account_turnover_f"):
            changes = refresh_turnover(before, detail)
        with audit.step(run_id, "table", "dm_f101_round_f"):
            refresh_form101(before, changes, detail)
    return changes
