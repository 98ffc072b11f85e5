"""Compare each query that has a SQL equivalent against DuckDB's result on the edge-case tables."""

import importlib
import pkgutil

import pytest

from shelfmark import queries
from tests.support import assert_agrees_with_sql


def get_query_sql_pairs():
    """Yield each query with its SQL: the uppercase constant of the same name in the sibling ``_sql`` module."""
    modules = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in modules if f"{name}_sql" in modules):
        query_module, sql_module = (
            importlib.import_module(f"shelfmark.queries.{n}")
            for n in (name, f"{name}_sql")
        )
        for constant, sql in vars(sql_module).items():
            if constant.isupper() and callable(
                query := getattr(query_module, constant.lower(), None)
            ):
                yield pytest.param(query, sql, id=constant.lower())


@pytest.mark.parametrize(("query", "sql"), list(get_query_sql_pairs()))
def test_query_matches_reference_sql(spark, odd_dir, query, sql):
    assert_agrees_with_sql(query(spark, odd_dir), odd_dir, sql)
