"""Queries against the DuckDB SQL kept beside them, on the sf0.01 tables."""

import glob
import os
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from kopeck import jobs

LIBRARY = Path(jobs.__file__).resolve().parent
SQL = {p.stem: p.read_text() for p in LIBRARY.glob("*/*.sql")}


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(path).stem} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(rows):
    return sorted((tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_dir, name):
    sf_dir = os.path.join(data_dir, "sf0.01")
    got = _norm(tuple(r) for r in getattr(jobs, name)(spark, sf_dir).collect())
    assert got == _norm(_duck(sf_dir, SQL[name]))
