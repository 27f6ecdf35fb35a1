"""Schema enforcement for columns with mixed formats."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, lit
from pyspark.sql.types import DataType

from houselights.functions.text import replace_values

Conversion = str | DataType | Mapping | Callable[[Column], Column]
Rules = Mapping[str, Conversion | Sequence[Conversion]]


class SchemaError(ValueError):
    """Raised when values match none of the formats allowed for their column."""


def _convert(value: Column, rule: Conversion | Sequence[Conversion]) -> Column:
    if isinstance(rule, str | DataType):
        return value.try_cast(rule)
    if isinstance(rule, Mapping):
        return replace_values(value, rule)
    if isinstance(rule, Sequence):
        return coalesce(*[_convert(value, fallback) for fallback in rule])
    return rule(value)


def enforce_schema(df: DataFrame, rules: Rules) -> DataFrame:
    """Convert each column using its rule, and flag failed conversions in ``<column>_failed``.

    A rule is a type, a dictionary of replacements, a function from Column to Column, or a list of
    these, in which case the first non-null result is used. Missing columns are added as null, and
    columns without a rule are left unchanged.
    """
    existing_cols = set(df.columns)
    columns = {}
    for name, rule in rules.items():
        value = df[name] if name in existing_cols else lit(None).cast("string")
        columns[name] = _convert(value, rule)
        columns[f"{name}_failed"] = value.isNotNull() & columns[name].isNull()
    return df.withColumns(columns)


def count_conversion_failures(typed_df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule, with the number of values that :func:`enforce_schema` flagged."""
    counts = typed_df.agg(*[count_if(f"{name}_failed").alias(name) for name in rules])
    return counts.unpivot([], list(rules), "column_name", "failures")


def raise_on_failures(counts: DataFrame) -> None:
    """Raise SchemaError if :func:`count_conversion_failures` reported any failures."""
    failures = dict(counts.where("failures > 0").collect())
    if failures:
        raise SchemaError(f"Values that fit no form, by column: {failures}")
