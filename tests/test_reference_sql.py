"""Every query against its reference SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from marinecarbon.plans import jobs
from marinecarbon.plans import reference_sql
from tests.compare import frames_match
from tests.conftest import data_root

# Query name -> its statement, from the module constants <QUERY NAME>_SQL.
SQL = {name[:-4].lower(): getattr(reference_sql, name) for name in dir(reference_sql) if name.endswith("_SQL")}
# Free-form text whose number format is not fixed by the query's definition.
OPEN_COLUMNS = ("unique_areas",)


# The sample at scale 0.01, and a small copy with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def duck_by_folder():
    cons: dict[str, duckdb.DuckDBPyConnection] = {}
    yield cons
    for con in cons.values():
        con.close()


def _duck(cons: dict, folder: str):
    if folder not in cons:
        con = duckdb.connect()
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
        cons[folder] = con
    return cons[folder]


@pytest.mark.parametrize("sample", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, duck_by_folder, name, sample):
    folder = os.path.join(data_root(), sample)
    want = _duck(duck_by_folder, folder).execute(SQL[name]).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    problem = frames_match(got, want, ignore=OPEN_COLUMNS)
    assert problem is None, problem
