"""Helpers for formatting SQL identifiers and literals and converting SQL expressions to columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_literal(text: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(number: float) -> str:
    """Format a number as a SQL double, since a bare literal would be parsed as a decimal."""
    return f"double('{float(number)!r}')"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}
