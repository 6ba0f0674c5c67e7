"""The jobs with reference SQL return the same rows as that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from peerval.plans import oracle, queries


def normalised(records):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle.all_sql()))
def test_job_equals_reference_sql(spark, name, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    for t in ("sale_rows", "roll_lines", "roll_layout", "boroughs"):
        path = os.path.join(tables, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(oracle.all_sql()[name])
    cols = [d[0] for d in result.description]
    want = normalised(result.fetchall())
    got = normalised(getattr(queries, name)(spark, tables).select(*cols).collect())
    assert len(got) == len(want)
    assert got == want
