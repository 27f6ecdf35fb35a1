"""Declarative filters: a list of (column, operator, value), or a mapping of column to values."""

import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate

from houselights.operators.joins import absent_from, present_in

Condition = tuple[str, str, object]
Filters = Sequence[Condition] | Mapping[str, object] | None


def _as_list(values: object) -> list:
    return (
        list(values) if isinstance(values, list | tuple | set | frozenset) else [values]
    )


_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(_as_list(values)),
    "not in": lambda column, values: column.isNotNull()
    & ~column.isin(_as_list(values)),
}
_JOIN_OPERATORS = {"in": present_in, "not in": absent_from}


def as_conditions(filters: Filters) -> list[Condition]:
    """Normalise filters to a list of (column, operator, value) tuples."""
    if isinstance(filters, Mapping):
        return [(column, "in", values) for column, values in filters.items()]
    return list(filters or ())


def _apply_condition(
    df: DataFrame, column: str, comparison: str, value: object
) -> DataFrame:
    operators = (
        _JOIN_OPERATORS if isinstance(value, DataFrame) else _COMPARISON_OPERATORS
    )
    if comparison not in operators:
        raise ValueError(
            f"Cannot filter {column} with {comparison!r}; use one of {list(operators)}."
        )
    if isinstance(value, DataFrame):
        return operators[comparison](
            df.dropna(subset=column), value.toDF(column), [column]
        )
    return df.where(operators[comparison](col(column), value))


def select_where(
    df: DataFrame,
    filters: Filters = None,
    columns: Sequence[str] | None = None,
    spaced: bool = False,
) -> DataFrame:
    """Select `columns` from the rows that match every condition. Nulls never match.

    The values for ``in`` and ``not in`` may be a single-column DataFrame, which is joined rather
    than collected. If `spaced` is set, the filtered columns are cast to string and underscores are
    replaced with spaces, which is useful for values stored in partition directory names.
    """
    conditions = as_conditions(filters)
    for condition in conditions:
        df = _apply_condition(df, *condition)
    if spaced:
        filter_cols = {column for column, _, _ in conditions}
        df = df.withColumns(
            {
                column: translate(col(column).cast("string"), "_", " ")
                for column in filter_cols
            }
        )
    return df.select(*columns) if columns else df
