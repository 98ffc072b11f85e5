"""Helpers for writing columns as SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for ``agg``, ``groupBy`` and other APIs with no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``, which is computed once per row.

    A plain column is not enough: the optimizer may inline it into a lambda and recompute it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
