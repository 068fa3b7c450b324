"""Drop rows with missing values and report how many rows each column affects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from boostframe.functions.columns import any_of, count_true, is_missing, named


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of `columns` (all columns by default). Empty strings are not missing."""
    return df.filter(~any_of(_missing_flags(df, columns or df.columns)))


def missing_value_report(df: DataFrame) -> DataFrame:
    """Count, per column and in one pass, the rows where it is missing and where it is the only missing value."""
    flag_cols = [f"gap_{position}" for position in range(len(df.columns))]
    flags_df = (
        df.select(_missing_flags(df, df.columns))
        .toDF(*flag_cols)
        .withColumn("gaps", count_true(map(col, flag_cols)))
    )
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            expr(f"count_if({flag_col}) AS missing_rows"),
            expr(f"count_if({flag_col} AND gaps = 1) AS sole_cause_rows"),
        )
        for name, flag_col in zip(df.columns, flag_cols)
    )
    return flags_df.agg(
        array(*column_stats).alias("columns"),
        expr("count_if(gaps = 0) AS complete_rows"),
        count("*").alias("total_rows"),
    ).select(inline("columns"), "complete_rows", "total_rows")


def _missing_flags(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    dtypes = dict(df.dtypes)
    return [
        (
            is_missing(named(name))
            if dtypes[name] in ("double", "float")
            else named(name).isNull()
        )
        for name in columns
    ]
