"""Every query with an SQL statement returns exactly the rows that statement gives."""

import pytest

from stockplan.plans import exports, forecasting, loading, streams
from stockplan.plans.sql import ORACLE_SQL
from tests.helpers import assert_same_rows, duck

QUERIES = {}
for module in (loading, exports, forecasting, streams):
    for name in dir(module):
        if name in ORACLE_SQL and callable(getattr(module, name)):
            QUERIES[name] = getattr(module, name)


def test_every_stated_query_exists():
    assert set(ORACLE_SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_statement(spark, sf001, name):
    actual = QUERIES[name](spark, sf001).toPandas()
    expected = duck(sf001, ORACLE_SQL[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_statement_on_odd_rows(spark, odd, name):
    actual = QUERIES[name](spark, odd).toPandas()
    expected = duck(odd, ORACLE_SQL[name])
    assert_same_rows(actual, expected)
