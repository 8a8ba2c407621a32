"""Compare each named query's result with its equivalent SQL.

Each query runs on sample, empty and edge-case tables. The edge-case run uses a session with a
different time zone and with broadcast joins disabled, so the plans used for large data are covered too.
Queries without equivalent SQL are only smoke-tested here; other modules check their results.
"""

from __future__ import annotations

import re
from pathlib import Path
from threading import Lock

import pytest

from covermill.named_queries import named_queries
from tests.helpers import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    equivalent_sql,
    physical_plan,
    rows,
    sample_tables,
    started_ahead,
)

QUERIES = named_queries()

# Physical operators that run Python UDFs or compare all pairs of rows.
_SLOW_OPERATORS = [
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
]


def _check_query(spark, name, tables_dir):
    result_df = QUERIES[name](spark, tables_dir)
    sql = equivalent_sql(QUERIES[name])
    plan = physical_plan(result_df)
    assert [operator for operator in _SLOW_OPERATORS if operator in plan] == []
    return (
        assert_matches_sql(result_df, sql, tables_dir) if sql else len(rows(result_df))
    )


@pytest.fixture(scope="module")
def check_query(request, spark, awkward_tables, empty_tables):
    no_broadcast_session = spark.newSession()
    for key, value in {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        no_broadcast_session.conf.set(key, value)
    scenarios = {
        "sample": (spark, sample_tables("sf0.01")),
        "awkward": (no_broadcast_session, awkward_tables),
        "empty": (spark, empty_tables),
    }
    # Concurrent runs of the same query would overwrite the same catalog table.
    query_locks = {name: Lock() for name in QUERIES}

    def check(name, tables):
        session, tables_dir = scenarios[tables]
        with query_locks[name]:
            return _check_query(session, name, tables_dir)

    with started_ahead(request, check) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_equivalent_sql(check_query, name, tables):
    row_count = check_query(name=name, tables=tables)
    assert (
        row_count > 0 or tables == "empty"
    ), "the tables give this query nothing to prove itself on"


def test_documented_queries_match_named_queries():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^### (\w+)$", documentation, re.MULTILINE) == list(QUERIES)
