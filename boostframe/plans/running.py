"""Running totals that scale to large or skewed groups."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    first,
    lit,
    spark_partition_id,
    xxhash64,
)

from boostframe.functions.columns import is_missing, named
from boostframe.plans.lineage import materialize
from boostframe.session import get_static_shuffle_partitions

SLICE_COL = "slice_no"
DUPLICATE_COUNT_COL = "copies"
# Groups known to have at most this many rows are not worth range-partitioning.
SMALL_GROUP_ROWS = 250_000

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    group_rows: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum, `<name>_upto`, and a group total, `<name>_total`, for each value column.

    A window over `keys` would sort an entire group in one task. Unless `group_rows` gives a small, measured upper
    bound on group size, the rows are instead range-partitioned into slices of similar size, and each slice is offset
    by the totals of the preceding ones. The slice number is kept in the result for downstream per-slice operations.
    `order_by` must be unique within a group.

    If `keys` includes the slice number from `partition_by_range`, each group fits in one slice and is summed without
    a shuffle. Ties in `order_by` are then allowed, and a row's running sum includes all rows tied with it.
    """
    if SLICE_COL in keys:
        return _running_totals_within_slices(
            df,
            [key for key in keys if key != SLICE_COL],
            order_by,
            value_cols,
            ties=True,
        )
    if group_rows is not None and group_rows <= SMALL_GROUP_ROWS:
        return _running_totals_within_slices(
            df.withColumn(SLICE_COL, lit(0)), keys, order_by, value_cols
        )
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COL, spark_partition_id()
        )
    )
    num_slices = partitioned_df.rdd.getNumPartitions()
    if num_slices <= 1:
        # coalesce(1) tells the planner there is a single partition, which avoids downstream shuffles.
        return _running_totals_within_slices(
            partitioned_df.coalesce(1), keys, order_by, value_cols
        )
    return _running_totals_across_slices(
        partitioned_df, num_slices, keys, order_by, value_cols
    )


def partition_by_range(
    df: DataFrame, column: str, fan_out: int = 1
) -> tuple[DataFrame, int]:
    """Range-partition by a numeric column and return the result with an upper bound on the number of slices.

    The added slice number increases with the value (nulls first, NaN last), and equal values share a slice. Unlike
    with `repartitionByRange`, aggregations and windows keyed on it need no further shuffle. `fan_out` is the number
    of rows the caller will expand each row into; slices are made smaller by that factor.

    Duplicate rows are collapsed into one, with their count in `copies`. Rows with frequent values are pre-aggregated
    before the shuffle to avoid skew, provided that `df` has no column, such as an ID, that makes every row unique.
    """
    materialized_df = materialize(df)
    row_count, aggregated_row_count = _estimate_row_counts(materialized_df)
    # Pre-aggregating all rows costs a second shuffle, which is only worthwhile if it halves the row count.
    preaggregate_all = 2 * aggregated_row_count <= row_count
    target_partitions = math.ceil(fan_out * row_count / SMALL_GROUP_ROWS)
    num_partitions = max(
        2,
        min(
            target_partitions, fan_out * get_static_shuffle_partitions(df.sparkSession)
        ),
    )

    # Adding zero normalizes -0.0 to 0.0, so that a bucket boundary cannot separate the two.
    values_df = materialized_df.withColumn("_value", named(column).cast("double") + 0.0)
    quantiles = values_df.approxQuantile(
        "_value",
        [i / num_partitions for i in range(1, num_partitions + 1)],
        0.1 / num_partitions,
    )
    # Any value frequent enough to exceed the target slice size always appears among the quantiles.
    should_preaggregate = (
        lit(preaggregate_all)
        | is_missing(col("_value"))
        | col("_value").isin(quantiles)
    )
    counts_df = (
        values_df.filter(should_preaggregate)
        .groupBy(*map(named, values_df.columns))
        .agg(count("*").alias(DUPLICATE_COUNT_COL))
    )
    weighted_df = (
        values_df.filter(~should_preaggregate)
        .withColumn(DUPLICATE_COUNT_COL, lit(1))
        .unionByName(counts_df)
    )

    # Bucketizer needs at least one interior split, and any fallback value preserves the ordering.
    bounds = sorted(set(filter(math.isfinite, quantiles[:-1]))) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_value",
        outputCol=SLICE_COL,
        handleInvalid="keep",
    )
    bucketed_df = (
        bucketizer.transform(weighted_df)
        .withColumn(SLICE_COL, expr(f"coalesce(int({SLICE_COL}), -1)"))
        .drop("_value")
    )
    grouped = bucketed_df.repartitionById(num_partitions, SLICE_COL).groupBy(
        *map(named, df.columns), SLICE_COL
    )
    # Null and NaN each get their own slice in addition to the value ranges.
    return (
        grouped.agg(F.sum(DUPLICATE_COUNT_COL).alias(DUPLICATE_COUNT_COL)),
        len(bounds) + 3,
    )


def _estimate_row_counts(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the approximate count after deduplicating within each partition."""
    hashes_df = df.select(
        xxhash64(spark_partition_id(), *map(named, df.columns)).alias("row_hash")
    )
    return tuple(hashes_df.agg(count("*"), approx_count_distinct("row_hash")).first())


def _running_totals_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    ties: bool = False,
) -> DataFrame:
    window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
    cumulative_window = (
        window.rangeBetween(*_CUMULATIVE_FRAME)
        if ties
        else window.rowsBetween(*_CUMULATIVE_FRAME)
    )
    frames = {"upto": cumulative_window, "total": window.rowsBetween(*_UNBOUNDED_FRAME)}
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for suffix, frame in frames.items()
            for name in value_cols
        }
    )


def _running_totals_across_slices(
    df: DataFrame,
    num_slices: int,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals by prepending an offset row, with prior sums and group totals, per group and slice."""
    window = Window.partitionBy(*keys or [lit(0)]).orderBy(SLICE_COL)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    offsets_df = (
        df.groupBy(*keys, SLICE_COL)
        .agg(*(F.sum(name).alias(f"{name}_in_slice") for name in value_cols))
        .select(
            *keys,
            SLICE_COL,
            lit(True).alias("opens_slice"),
            *(
                F.sum(f"{name}_in_slice").over(preceding_window).alias(name)
                for name in value_cols
            ),
            *(
                F.sum(f"{name}_in_slice").over(full_window).alias(f"{name}_carried")
                for name in value_cols
            ),
        )
    )
    offset_row_first = col("opens_slice").asc_nulls_last()
    cumulative_window = (
        Window.partitionBy(*keys, SLICE_COL)
        .orderBy(offset_row_first, *order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_slices, SLICE_COL)
        .select(
            *df.columns,
            "opens_slice",
            *(
                F.sum(name).over(cumulative_window).alias(f"{name}_upto")
                for name in value_cols
            ),
            *(
                first(f"{name}_carried").over(cumulative_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
        .filter(col("opens_slice").isNull())
        .drop("opens_slice")
    )
