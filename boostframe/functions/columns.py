"""Column expression and validation helpers."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnan, lit, transform


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def is_missing(number: Column) -> Column:
    """Return true for null and NaN."""
    return number.isNull() | isnan(number)


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(number.cast("double")) < float("inf")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, (condition.cast("int") for condition in conditions), lit(0))


def check_columns(
    df: DataFrame, input_cols: Iterable[str], output_cols: Iterable[str]
) -> None:
    """Raise if an input column is missing, or an output column already exists or is repeated. Names match exactly."""
    existing_cols = df.columns
    if missing_cols := [name for name in input_cols if name not in existing_cols]:
        raise ValueError(f"input columns {missing_cols} are not among {existing_cols}")
    output_cols = list(output_cols)
    if conflicting_cols := [
        name
        for name in output_cols
        if name in existing_cols or output_cols.count(name) > 1
    ]:
        raise ValueError(f"output columns {conflicting_cols} already exist")
