"""Quality reports against brute-force answers."""

import datetime as dt
import os

import pandas as pd
from kopeck.operators.versions import days_without_single_version, version_gaps_and_overlaps


def test_version_checks_match_day_by_day_count(spark):
    d = dt.date
    rows = [
        (1, d(2018, 1, 1), d(2018, 1, 3)),
        (1, d(2018, 1, 3), d(2018, 1, 4)),
        (1, d(2018, 1, 7), d(2018, 1, 8)),
        (1, d(2018, 1, 9), None),
        (2, d(2018, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "k bigint, s date, e date")
    got = sorted((r.k, r.on_day, r.versions) for r in days_without_single_version(df, "k", "s", "e").collect())
    want = []
    for day in pd.date_range("2018-01-01", "2018-01-08").date:
        n = sum(1 for k, s, e in rows if k == 1 and e is not None and s <= day <= e)
        if n != 1:
            want.append((1, day, n))
    assert got == want
    pairs = sorted((r.k, r.s, r.issue, r.days) for r in version_gaps_and_overlaps(df, "k", "s", "e").collect())
    assert pairs == [(1, d(2018, 1, 1), "overlap", 1), (1, d(2018, 1, 3), "gap", 2)]
