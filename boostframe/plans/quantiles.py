"""Per-feature quantiles of a vector column."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    posexplode,
    sequence,
    when,
)

from boostframe.plans.running import add_running_totals


def compute_cut_points(
    df: DataFrame,
    values: Sequence[Column],
    bins: int,
    rank_error: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the `bins - 1` cut points for equal-frequency binning per feature and group, ignoring nulls.

    Returns the keys, feature_no, cut_no (1-based), cut_value and value_count. If `rank_error` is 0, cut k
    is exactly the value at rank ceil(k * n / bins), regardless of partitioning or row order. Otherwise it is
    approximated with a quantile sketch, which needs one pass and shuffles only the sketches.
    """
    features_df = df.select(
        *keys,
        *(value.alias(f"slot_{feature_no}") for feature_no, value in enumerate(values)),
    )
    cut_points = (
        _approx_cut_points(features_df, keys, bins, rank_error)
        if rank_error
        else _exact_cut_points(features_df, keys, bins)
    )
    return cut_points.select(
        *keys, "feature_no", col("cut_no").cast("int"), "cut_value", "value_count"
    )


def _approx_cut_points(
    features_df: DataFrame, keys: Sequence[str], bins: int, rank_error: float
) -> DataFrame:
    percentiles_sql = ", ".join(f"{cut_no / bins!r}D" for cut_no in range(1, bins))
    # Target half the allowed error to leave room for rank rounding in small groups.
    accuracy = math.ceil(2 / rank_error)
    sketches_sql = ", ".join(
        f"struct(percentile_approx({name}, array({percentiles_sql}), {accuracy}) AS cuts, count({name}) AS value_count)"
        for name in features_df.columns[len(keys) :]
    )
    return (
        features_df.groupBy(*keys)
        .agg(expr(f"array({sketches_sql})").alias("sketches"))
        .select(*keys, posexplode("sketches").alias("feature_no", "sketch"))
        .select(
            *keys,
            "feature_no",
            "sketch.value_count",
            posexplode("sketch.cuts").alias("position", "cut_value"),
        )
        .withColumn("cut_no", col("position") + 1)
    )


def _exact_cut_points(
    features_df: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    counts = (
        features_df.select(
            *keys,
            posexplode(array(*features_df.columns[len(keys) :])).alias(
                "feature_no", "cut_value"
            ),
        )
        .filter(col("cut_value").isNotNull())
        .groupBy(*keys, "feature_no", "cut_value")
        .agg(count("*").alias("copies"))
    )
    first_cut = expr(f"(copies_upto - copies) * {bins} DIV copies_total + 1")
    last_cut = expr(f"least(copies_upto * {bins} DIV copies_total, {bins - 1})")
    return (
        add_running_totals(
            counts, [*keys, "feature_no"], [col("cut_value")], ["copies"]
        )
        .withColumn(
            "cut_no",
            explode(when(first_cut <= last_cut, sequence(first_cut, last_cut))),
        )
        .withColumnRenamed("copies_total", "value_count")
    )
