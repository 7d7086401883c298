"""Helpers for building columns from named SQL expressions and combining DataFrames with different schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines the expression of an ordinary derived column into the filters and lambda functions that use it, where
    it would be re-evaluated for every array element. Generator outputs are never inlined.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_expressions(expressions))})))"
    )


def summarize(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by column names or ``expression AS name`` strings and aggregate. An empty ``by`` always yields one row."""
    return rows.groupBy(*map(F.expr, by)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_columns(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames with different columns without a join. Each must have one row, or one row per ``by`` key."""
    unioned_df = union_by_name(*dfs)
    return summarize(
        unioned_df,
        by,
        **{
            column: f"max({column})"
            for column in unioned_df.columns
            if column not in by
        },
    )


def reason_codes(conditions: dict[str, str]) -> str:
    """Return SQL listing the codes whose condition is true, in order and semicolon-terminated, or an empty string."""
    code_exprs = (
        f"IF({condition}, '{code};', '')" for code, condition in conditions.items()
    )
    return f"concat({', '.join(code_exprs)})"
