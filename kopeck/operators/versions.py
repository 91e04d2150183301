"""Checks of version histories: gaps and overlaps between validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_gaps_and_overlaps(dim: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Compare each version with the next version of the same key.

    'overlap' when the next start is on or before this end (days = end -
    next start + 1); 'gap' when the next start is after end + 1 (days =
    next start - end - 1). Versions that meet exactly give no row.
    """
    w = Window.partitionBy(key).orderBy(start)
    paired = dim.select(key, start, end).withColumn("next_date", F.lead(start).over(w)).where(F.col("next_date").isNotNull())
    overlap = F.col("next_date") <= F.col(end)
    gap = F.col("next_date") > F.date_add(end, 1)
    return paired.where(overlap | gap).select(
        key,
        start,
        "next_date",
        F.when(overlap, F.lit("overlap")).otherwise(F.lit("gap")).alias("issue"),
        F.when(overlap, F.datediff(end, "next_date") + 1)
        .otherwise(F.datediff("next_date", end) - 1)
        .cast("int")
        .alias("days"),
    )


def days_without_single_version(dim: DataFrame, key: str, start: str, end: str, day: str = "on_day") -> DataFrame:
    """Days on which a key has no valid version or several.

    Each key is checked from its earliest start to its latest non-NULL end.
    A sweep over start and end events gives the number of valid versions
    for each stretch of days, so only the days of gaps and overlaps are
    expanded, never the whole history.
    """
    bounds = (
        dim.groupBy(key)
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
        .where(F.col("last").isNotNull())
    )
    valid = dim.where(F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
    events = (
        valid.select(key, F.col(start).alias("at"), F.lit(1).alias("delta"))
        .unionByName(valid.select(key, F.date_add(end, 1).alias("at"), F.lit(-1).alias("delta")))
        .unionByName(bounds.select(key, F.col("first").alias("at"), F.lit(0).alias("delta")))
        .groupBy(key, "at")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy(key).orderBy("at")
    stretches = events.select(
        key,
        "at",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("versions"),
        F.lead("at").over(w).alias("next_at"),
    ).where(F.col("versions") != 1)
    joined = stretches.join(bounds, key)
    lo = F.greatest(F.col("at"), F.col("first"))
    hi = F.least(F.coalesce(F.date_sub("next_at", 1), F.col("last")), F.col("last"))
    return joined.where(lo <= hi).select(
        key, F.explode(F.sequence(lo, hi)).alias(day), F.col("versions").cast("int").alias("versions")
    )
