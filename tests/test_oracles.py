"""Lake jobs against DuckDB statements of what they return, on two lakes."""

import math
import os
from importlib import resources

import duckdb
import pytest

from fieldcensus.plans import lake_jobs
from fieldcensus.plans.sql import load

SQL_NAMES = sorted(
    p.name[:-4] for p in resources.files("fieldcensus.plans.sql").iterdir() if p.name.endswith(".sql")
)


def _norm(records):
    def cell(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        return str(v)

    return sorted((tuple(cell(v) for v in r) for r in records), key=lambda t: tuple("" if x is None else x for x in t))


@pytest.fixture(scope="module")
def duck_lakes(data_root):
    cons = {}
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        con = duckdb.connect()
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
        cons[name] = (folder, con)
    return cons


@pytest.mark.parametrize("lake_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", SQL_NAMES)
def test_job_matches_sql(spark, duck_lakes, lake_name, job):
    folder, con = duck_lakes[lake_name]
    got = getattr(lake_jobs, job)(spark, folder)
    cols = got.columns
    expected = con.sql(load(job)).df()[cols]
    assert _norm(got.collect()) == _norm(expected.itertuples(index=False))
