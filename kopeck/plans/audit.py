"""The audit log: start, finish and failure events of loads, exports and imports.

Every event carries the id of its run, so all events of one run can be
found together and concurrent runs never mix. Events are appended to the
``logs_events`` table; ``run_history`` summarises it per run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kopeck.sources.warehouse import Warehouse

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class AuditLog:
    def __init__(self, wh: Warehouse, clock: Clock = utc_now):
        self.wh = wh
        self.clock = clock

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex

    def event(self, run_id: str, scope: str, action_type: str, table_name: str | None = None, detail: str | None = None) -> None:
        self.events(run_id, scope, action_type, table_name, [detail])

    def events(
        self, run_id: str, scope: str, action_type: str, table_name: str | None, details: Iterable[str | None]
    ) -> None:
        """Log one event per detail, all at once."""
        now = self.clock()
        df = self.wh.spark.createDataFrame(
            [(run_id, scope, table_name, action_type, now, detail) for detail in details],
            "run_id string, scope string, table_name string, action_type string, action_date timestamp, detail string",
        )
        self.wh.append("logs_events", df)

    @contextmanager
    def step(self, run_id: str, scope: str, table_name: str | None = None) -> Iterator[None]:
        """Log the start of what happens inside, and its finish or failure."""
        self.event(run_id, scope, "start", table_name)
        try:
            yield
        except Exception as error:
            self.event(run_id, scope, "failed", table_name, str(error))
            raise
        self.event(run_id, scope, "finish", table_name)

    def read(self) -> DataFrame:
        return self.wh.read("logs_events")


def run_history(events: DataFrame, scope: str = "run") -> DataFrame:
    """One row per run: start and finish times, outcome and table counts."""
    runs = events.where(F.col("scope") == scope)
    tables = events.where(F.col("scope") == "table")
    run_times = runs.groupBy("run_id").agg(
        F.min(F.when(F.col("action_type") == "start", F.col("action_date"))).alias("started_at"),
        F.max(F.when(F.col("action_type").isin("finish", "failed"), F.col("action_date"))).alias("finished_at"),
        F.max(F.when(F.col("action_type") == "failed", 1).otherwise(0)).alias("_run_failed"),
    )
    table_counts = tables.groupBy("run_id").agg(
        F.count(F.when(F.col("action_type") == "finish", 1)).alias("tables_ok"),
        F.count(F.when(F.col("action_type") == "failed", 1)).alias("tables_failed"),
    )
    j = run_times.join(table_counts, "run_id", "left")
    ok = (F.col("_run_failed") == 0) & F.col("finished_at").isNotNull() & (F.coalesce("tables_failed", F.lit(0)) == 0)
    return j.select(
        "run_id",
        "started_at",
        "finished_at",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.coalesce("tables_ok", F.lit(0)).cast("bigint").alias("tables_ok"),
        F.coalesce("tables_failed", F.lit(0)).cast("bigint").alias("tables_failed"),
    )


def job_history(events: DataFrame, jobs: Sequence[str] = ("refresh", "export", "import")) -> DataFrame:
    """One row per run of the given jobs, numbered by start: its times, status and what failed."""
    ends = F.col("action_type").isin("finish", "failed")
    failed = F.col("action_type") == "failed"
    runs = (
        events.where(F.col("scope").isin(*jobs))
        .groupBy("run_id", F.col("scope").alias("job"))
        .agg(
            F.min(F.when(F.col("action_type") == "start", F.col("action_date"))).alias("started_at"),
            F.max(F.when(ends, F.col("action_date"))).alias("finished_at"),
            F.when(F.max(failed), "failed").when(F.max(ends), "ok").otherwise("running").alias("status"),
            F.max(F.when(failed, F.col("detail"))).alias("message"),
        )
    )
    number = F.row_number().over(Window.orderBy("started_at", "run_id")).cast("bigint")
    return runs.select(number.alias("run_no"), "job", "run_id", "started_at", "finished_at", "status", "message")


def table_status(events: DataFrame) -> DataFrame:
    """One row per table: how its latest load ended, which load last succeeded, and how many failed since."""
    ends = events.where((F.col("scope") == "table") & F.col("action_type").isin("finish", "failed"))
    ok = F.col("action_type") == "finish"
    latest = F.struct("action_date", "run_id", ok.alias("ok"))
    loads = ends.groupBy("table_name").agg(
        F.max(latest).alias("last"),
        F.max(F.when(ok, F.struct("action_date", "run_id"))).alias("last_ok"),
        F.collect_list(F.when(~ok, F.col("action_date"))).alias("failures"),
    )
    since = F.filter("failures", lambda at: F.col("last_ok").isNull() | (at > F.col("last_ok.action_date")))
    return loads.select(
        "table_name",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.action_date").alias("last_finished_at"),
        F.when(F.col("last.ok"), "ok").otherwise("failed").alias("last_status"),
        F.col("last_ok.run_id").alias("last_ok_run_id"),
        F.size(since).cast("bigint").alias("failed_since_ok"),
    )
