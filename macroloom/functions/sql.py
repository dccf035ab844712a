"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

Constant = str | int | float | bool


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal of the matching type."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select-list items from a mapping of output name to expression."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def apply_to_columns(
    expr_fn: Callable[[str], str], columns: Iterable[str]
) -> dict[str, str]:
    """Apply an expression builder to each column, returning the expressions keyed by column name."""
    return {name: expr_fn(quoted(name)) for name in columns}


def is_in(value: str, allowed: Iterable[Constant]) -> str:
    """Check whether the value equals one of the allowed constants."""
    return f"{value} IN ({', '.join(map(literal, allowed))})"


def constant_at(constants: Iterable[Constant], index: str) -> str:
    """Look up a constant by zero-based index."""
    return f"array({', '.join(map(literal, constants))})[{index}]"


def all_not_null(values: Iterable[str]) -> str:
    """Check whether all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def any_not_null(values: Iterable[str]) -> str:
    """Check whether at least one value is non-null."""
    return "(" + " OR ".join(f"{value} IS NOT NULL" for value in values) + ")"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from a mapping of condition to result. The first true condition applies."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if branches else otherwise


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause. If ``partition_by`` is empty, all rows form a single partition."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER ({partition_clause}{order_clause})"
