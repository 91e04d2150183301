"""Correcting the posting table after a load: taking a delivery back, and reloading repaired lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopeck.contracts import CONTRACTS
from kopeck.operators import extracts as ex
from kopeck.operators.upserts import classify_changes
from kopeck.plans.audit import AuditLog
from kopeck.sources.warehouse import Warehouse

POSTINGS = "ft_posting_f"
KEY = list(CONTRACTS[POSTINGS].key)
AMOUNTS = ["credit_amount", "debet_amount"]


def withdraw_delivery(wh: Warehouse, deliveries: DataFrame, number: int, audit: AuditLog, before: DataFrame) -> DataFrame:
    """Take one posting delivery back, as if it had never been sent.

    ``deliveries`` holds the lines of all numbered deliveries loaded so far, and
    ``before`` the posting table as it was before the first of them. Keys that a
    later delivery has set again stay as they are. Of the others each returns to the
    last earlier delivery that has it, else to its row in ``before``, else it goes.
    Returns the keys whose rows change, with ``change`` (restored or removed) and the
    amounts afterwards. Taking a delivery back again changes nothing.
    """
    run_id = audit.new_run_id()
    with audit.step(run_id, "run"):
        accepted = ex.parse_posting_extract(deliveries, "DELIVERY_NO").where("reason is null").checkpoint()
        last = accepted.groupBy(*KEY).agg(F.max("DELIVERY_NO").alias("last"))
        keys = last.where(F.col("last") == number).select(*KEY).checkpoint()
        first_day, last_day = keys.agg(F.min("oper_date"), F.max("oper_date")).first()

        def rows(table: DataFrame, name: str) -> DataFrame:
            """The rows of the withdrawn keys, as one struct column."""
            near = table.where(F.col("oper_date").between(F.lit(first_day), F.lit(last_day)))
            return near.join(keys, KEY, "left_semi").select(*KEY, F.struct(*AMOUNTS).alias(name))

        earlier = rows(ex.last_delivered(accepted.where(F.col("DELIVERY_NO") < number)), "earlier")
        found = keys.join(earlier, KEY, "left").join(rows(before, "original"), KEY, "left")
        found = found.join(rows(wh.read(POSTINGS), "held"), KEY, "left").withColumn("wanted", F.coalesce("earlier", "original"))
        change = F.when(F.col("wanted").isNull(), "removed").otherwise("restored").alias("change")
        changes = found.where("not (wanted <=> held)").select(*KEY, change, "wanted.*").checkpoint()
        wh.replace_keys(POSTINGS, changes, changes.where("change = 'restored'"))
        audit.event(run_id, "withdrawal", "finish", POSTINGS, f"delivery {number}")
    return changes


def reload_repaired(wh: Warehouse, repaired: DataFrame, audit: AuditLog, source: DataFrame) -> DataFrame:
    """Load quarantined posting lines that are accepted now.

    ``repaired`` is the whole extract with repaired lines in place of those set
    aside, and ``source`` has the posting rows that the warehouse doesn't hold. Keys
    of reloaded lines get the sums of all their accepted lines. The reloaded lines
    leave the quarantine; the others stay there as they are. Returns the new and
    changed rows with ``change`` (insert or update). A second run changes nothing.
    """
    run_id = audit.new_run_id()
    with audit.step(run_id, "run"), audit.step(run_id, "table", POSTINGS):
        accepted = ex.parse_posting_extract(repaired).where("reason is null").checkpoint()
        rejects = wh.read("load_rejects").checkpoint()
        # Numbered deliveries count their lines on their own, so only lines of unnumbered extracts can match.
        waiting = (F.col("table_name") == POSTINGS) & F.col("delivery_no").isNull() & F.col("IDX").isNotNull()
        reloaded = accepted.join(rejects.where(waiting), "IDX", "left_semi").select("IDX", *KEY).checkpoint()
        batch = ex.collapse_postings(accepted.join(reloaded, KEY, "left_semi")).checkpoint()
        changes = classify_changes(batch, wh.over(POSTINGS, source), KEY, AMOUNTS).where("change != 'same'")
        changes = changes.join(batch, KEY).checkpoint()
        wh.upsert(POSTINGS, changes, wh.over(POSTINGS, source))
        left = rejects.where(waiting).join(reloaded, "IDX", "left_anti").unionByName(rejects.where(~waiting))
        wh.replace_all("load_rejects", left)
    return changes
