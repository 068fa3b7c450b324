"""Ranking metrics for binary classifiers: ROC and precision-recall curves, AUC and threshold selection.

Input rows have `score`, `label` (0 or 1) and the grouping columns in `keys`. Class counts are accumulated over
range partitions of the score, so no metric sorts a whole group in one task. Tied scores get half credit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit

from boostframe.plans.running import DUPLICATE_COUNT_COL, SLICE_COL, add_running_totals

# Placement values: the fraction of negatives ranked below a positive, and of positives ranked above a negative.
_POSITIVE_PLACEMENT = (
    "try_divide(negatives_total - negatives_upto + negatives / 2, negatives_total)"
)
_NEGATIVE_PLACEMENT = "try_divide(positives_upto - positives / 2, positives_total)"
_AUC = f"try_divide(sum(positives * {_POSITIVE_PLACEMENT}), sum(positives))"
# Pairs where the positive ranks higher, without and with ties. Use doubles because the counts can overflow a bigint.
_CONCORDANT_PAIRS = "sum(double(positives) * (negatives_total - negatives_upto))"
_CONCORDANT_OR_TIED_PAIRS = "sum(double(negatives) * positives_upto)"
_CLASS_COUNT_COLUMNS = ("positives", "negatives")


def roc_auc(
    scored: DataFrame, keys: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Return the class counts and the exact ROC AUC, which is null unless both classes are present.

    If `partition_by_range` has partitioned the input by score, pass the partition count as `num_partitions`.
    Pairs within a partition are then ranked locally and cross-partition pairs are derived from the class counts,
    so only one row per group and partition is shuffled.
    """
    if num_partitions is None:
        return _aggregate_with_class_counts(
            _steps(scored, keys), keys, f"{_AUC} AS auc"
        )
    # After ranking within a partition, use the partition ID as the score for all its rows.
    ranked = _steps(scored, [*keys, SLICE_COL]).withColumn(
        "score", col(SLICE_COL).cast("double")
    )
    partition_counts = _aggregate_with_class_counts(
        ranked,
        [*keys, "score"],
        f"({_CONCORDANT_PAIRS} + {_CONCORDANT_OR_TIED_PAIRS}) / 2 AS won_within",
    )
    running_counts = add_running_totals(
        partition_counts,
        keys,
        [desc("score")],
        _CLASS_COUNT_COLUMNS,
        group_rows=num_partitions,
    )
    total_pairs = "double(sum(positives)) * sum(negatives)"
    return _aggregate_with_class_counts(
        running_counts,
        keys,
        f"try_divide({_CONCORDANT_PAIRS} + sum(won_within), {total_pairs}) AS auc",
    )


def roc_auc_estimate(scored: DataFrame, error: float = 0.001) -> DataFrame:
    """Return exact class counts and the ROC AUC within `error`, in one pass that shuffles only two quantile sketches.

    Each class is approximated by evenly spaced quantiles of its scores. The spacing and the sketch each shift a
    class's distribution, and therefore the AUC, by at most error / 4.
    """
    num_quantiles = math.ceil(2 / error)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    sketches = scored.groupBy("label").agg(
        count("*").alias("rows"),
        expr(
            f"percentile_approx(score, array({percentiles_sql}), {2 * num_quantiles}) AS scores"
        ),
    )
    quantiles = sketches.coalesce(1).selectExpr(
        "label", "rows", "explode(scores) AS score"
    )
    counts = quantiles.groupBy("score").agg(
        expr("sum(IF(label = 1, rows, 0)) AS positives"),
        expr("sum(IF(label = 0, rows, 0)) AS negatives"),
    )
    running_counts = add_running_totals(
        counts, [], [desc("score")], _CLASS_COUNT_COLUMNS, group_rows=2 * num_quantiles
    )
    class_sizes = (
        expr(f"coalesce(sum({name}), 0) DIV {num_quantiles} AS {name}")
        for name in _CLASS_COUNT_COLUMNS
    )
    return running_counts.agg(*class_sizes, expr(f"{_AUC} AS auc"))


def roc_auc_interval(
    scored: DataFrame, keys: Sequence[str] = (), z: float = 1.96
) -> DataFrame:
    """Return the ROC AUC, its standard error (DeLong et al., 1988) and a confidence interval.

    Only groups with at least two rows of each class are evaluated.
    """
    running_counts = _steps(scored, keys).filter(
        "positives_total > 1 AND negatives_total > 1"
    )

    def variance_of_mean_sql(count_col: str, placement: str) -> str:
        sum_of_squares = f"sum({count_col} * pow({placement}, 2)) - pow(sum({count_col} * {placement}), 2) / sum({count_col})"
        is_constant = f"count_if({count_col} > 0) = 1 OR var_pop(IF({count_col} > 0, {placement}, NULL)) = 0"
        return f"IF({is_constant}, 0, greatest({sum_of_squares}, 0)) / (sum({count_col}) - 1) / sum({count_col})"

    variance = " + ".join(
        map(
            variance_of_mean_sql,
            _CLASS_COUNT_COLUMNS,
            (_POSITIVE_PLACEMENT, _NEGATIVE_PLACEMENT),
        )
    )
    auc_stats = running_counts.groupBy(*keys).agg(
        expr(f"{_AUC} AS auc"), expr(f"sqrt({variance}) AS std_error")
    )
    half_width = z * col("std_error")
    return auc_stats.withColumns(
        {
            "auc_low": greatest(col("auc") - half_width, lit(0.0)),
            "auc_high": least(col("auc") + half_width, lit(1.0)),
        }
    )


def roc_curve(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, numbered in descending score order."""
    return _steps(scored, keys, ("points", *_CLASS_COUNT_COLUMNS)).selectExpr(
        *keys,
        "points_upto AS point_no",
        "score AS threshold",
        "positives_upto AS true_positives",
        "negatives_upto AS false_positives",
        "try_divide(positives_upto, positives_total) AS tpr",
        "try_divide(negatives_upto, negatives_total) AS fpr",
    )


def precision_recall_area(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return positive_share and the trapezoidal PR AUC, using the first point's precision at zero recall."""
    precision = "positives_upto / (positives_upto + negatives_upto)"
    previous_precision = "try_divide(positives_upto - positives, positives_upto + negatives_upto - positives - negatives)"
    trapezoid_area = (
        f"positives * ({precision} + coalesce({previous_precision}, {precision})) / 2"
    )
    return (
        _steps(scored, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(positives) / sum(positives + negatives) AS positive_share"),
            expr(f"try_divide(sum({trapezoid_area}), sum(positives)) AS area"),
        )
    )


def best_f1_threshold(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the inclusive threshold that maximizes F1 for each group with a positive, choosing the highest on ties."""
    candidates = _steps(scored, keys).filter("positives_total > 0")
    best = expr("""max(struct(
            2 * positives_upto / (positives_upto + negatives_upto + positives_total) AS f1,
            score AS threshold,
            positives_upto + negatives_upto AS flagged,
            positives_upto AS true_positives
        )) AS best""")
    best_per_group = candidates.groupBy(*keys).agg(best)
    return best_per_group.select(
        *keys, "best.threshold", "best.f1", "best.flagged", "best.true_positives"
    )


def _aggregate_with_class_counts(
    running_counts: DataFrame, keys: Sequence[str], metric_sql: str
) -> DataFrame:
    counts = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in _CLASS_COUNT_COLUMNS
    )
    return running_counts.groupBy(*keys).agg(*counts, expr(metric_sql))


def _steps(
    scored: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str] = _CLASS_COUNT_COLUMNS,
) -> DataFrame:
    """Return running class counts by descending score: per distinct score, or per row for range-partitioned input."""
    if SLICE_COL in keys:
        counts = scored.selectExpr(
            *keys,
            "score",
            f"IF(label = 1, {DUPLICATE_COUNT_COL}, 0) AS positives",
            f"IF(label = 0, {DUPLICATE_COUNT_COL}, 0) AS negatives",
        )
    else:
        counts = scored.groupBy(*keys, "score").agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
            lit(1).alias("points"),
        )
    return add_running_totals(
        counts.select(*keys, "score", *count_cols), keys, [desc("score")], count_cols
    )
