"""Every query with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import close, diff_summary, duckdb_rows, normalized, spark_rows
from keelson.operators import corpus_sql, reports_sql
from keelson.plans import corpus_tables, vessel_log


def _cases():
    for module, plans in ((reports_sql, vessel_log), (corpus_sql, corpus_tables)):
        for const in sorted(dir(module)):
            if const.endswith("_SQL"):
                name = const[: -len("_SQL")].lower()
                yield pytest.param(name, getattr(plans, name), getattr(module, const), id=name)


CASES = list(_cases())


def test_every_statement_has_a_query():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES)
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    cols, rows = spark_rows(query(spark, data_dir))
    dcols, drows = duckdb_rows(data_dir, sql)
    assert cols == dcols
    a, b = normalized(rows), normalized(drows)
    assert close(a, b), diff_summary(a, b)
