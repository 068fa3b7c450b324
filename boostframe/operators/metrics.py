"""Evaluation metrics computed with simple aggregations."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from boostframe.ensemble import MULTICLASS, Ensemble
from boostframe.functions.columns import named
from boostframe.functions.trees import EnsembleChunk, broadcast_kernel, chunk_ensemble
from boostframe.functions.vectors import as_array
from boostframe.kernels.matrices import to_matrix
from boostframe.kernels.objectives import compute_losses
from boostframe.operators.scoring import output_columns
from boostframe.operators.walking import (
    add_arrays,
    checkpoint_between_chunks,
    with_margins,
)
from boostframe.sources.ensembles import NodeTable
from boostframe.sources.tables import create_small_dataframe

# Maximum number of leaf values (rows * trees) a task holds in memory during per-round evaluation.
MAX_TRACED_LEAVES = 1 << 20


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, num_classes: int
) -> DataFrame:
    """Return `row_count` for every class pair, plus its share of the true and predicted class totals."""
    observed = df.select(
        named(label).cast("int"), named(prediction).cast("int"), lit(1)
    )
    class_pairs = product(range(num_classes), range(num_classes), [0])
    zeros = create_small_dataframe(
        df.sparkSession,
        class_pairs,
        "true_class int, predicted_class int, row_count int",
    )
    counts = (
        zeros.union(observed)
        .groupBy("true_class", "predicted_class")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return counts.withColumns(
        {
            f"share_of_{axis}": try_divide(
                "row_count",
                F.sum("row_count").over(Window.partitionBy(f"{axis}_class")),
            )
            for axis in ("true", "predicted")
        }
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return row_count, mean_error, mae, rmse and r2 per group; r2 is null if the label is constant."""
    actual = named(label)
    error = named(prediction) - named(label)
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        when(
            F.min(actual) < F.max(actual),
            1.0 - try_divide(avg(error * error), var_pop(actual)),
        ).alias("r2"),
    )


def calibration_curve(
    scored: DataFrame, keys: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in equal-width bins of `score`, the probability that `label` is 1."""
    return scored.groupBy(
        *keys, expr(f"int(least(floor({bins} * score), {bins - 1})) AS bin_no")
    ).agg(
        count("*").alias("entry_count"),
        avg("score").alias("mean_probability"),
        avg("label").alias("positive_rate"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


def loss_by_round(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    label: str,
    features: str = "features",
) -> DataFrame:
    """Return a classifier's row_count, log_loss and error_count after each boosting round, in one pass per chunk."""
    if ensemble.header.num_classes is None:
        raise ValueError("log loss and errors need a classifier")
    zeros = array_repeat(lit(0.0), ensemble.header.num_margins)
    df = df.select(
        as_array(df, features).alias("features"),
        named(label).alias("label"),
        zeros.alias("start"),
    )
    chunk_metrics = []
    for chunk in chunk_ensemble(ensemble):
        chunk_metrics.append(
            checkpoint_between_chunks(_evaluate_rounds(df, chunk), chunk)
        )
        if not chunk.is_last:
            accumulated = with_margins(df, chunk.ensemble).withColumn(
                "start", add_arrays("start", "margins")
            )
            df = checkpoint_between_chunks(accumulated.drop("margins"), chunk)
    return (
        reduce(DataFrame.union, chunk_metrics)
        .filter("seen > 0")
        .groupBy("round_no")
        .agg(
            expr("bigint(sum(seen)) AS row_count"),
            expr("sum(loss) / sum(seen) AS log_loss"),
            expr("bigint(sum(errors)) AS error_count"),
        )
    )


def _evaluate_rounds(df: DataFrame, chunk: EnsembleChunk) -> DataFrame:
    """Return per-partition metric sums for each round completed in this chunk, using `start` as the base margins."""
    scorer = broadcast_kernel(chunk.pickled)
    header = chunk.ensemble.header
    round_numbers = chunk.ensemble.round_numbers
    completed_rounds = [
        tree.round_no
        for tree in chunk.ensemble.trees
        if tree.class_no == header.num_margins - 1
    ]
    batch_size = max(1, MAX_TRACED_LEAVES // max(len(chunk.ensemble.trees), 1))

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(round_numbers), 3))
        for sub_batch in (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, batch.num_rows, batch_size)
        ):
            matrix, valid_mask = to_matrix(sub_batch["features"], header.num_features)
            labels = sub_batch["label"].to_numpy()[valid_mask]
            base_margins = to_matrix(sub_batch["start"], header.num_margins)[0][
                valid_mask
            ].T
            for round_sums, chunk_margins in zip(sums, scorer().staged_margins(matrix)):
                margins = chunk_margins + base_margins
                predicted = (
                    margins.argmax(axis=0)
                    if header.task == MULTICLASS
                    else margins[0] > 0
                )
                round_sums += (
                    len(labels),
                    compute_losses(header.task, margins, labels).sum(),
                    np.count_nonzero(predicted != labels),
                )
        metrics_batch = pa.record_batch(
            [pa.array(round_numbers, pa.int32()), *sums.T],
            ["round_no", "seen", "loss", "errors"],
        )
        yield metrics_batch.filter(np.isin(round_numbers, completed_rounds))

    return df.mapInArrow(
        evaluate_partition, "round_no int, seen double, loss double, errors double"
    )


def compare_classifiers(
    df: DataFrame,
    first: Ensemble | NodeTable,
    second: Ensemble | NodeTable,
    label: str,
    features: str = "features",
) -> DataFrame:
    """Return row counts, each model's correct count and the mean probability gap per pair of predicted classes."""
    if (
        first.header.num_classes is None
        or first.header.num_classes != second.header.num_classes
    ):
        raise ValueError(
            "both ensembles must be classifiers with the same number of classes"
        )
    examples = df.select(named(label), named(features))
    scored = with_margins(
        with_margins(examples, first, features, "first"), second, features, "second"
    )
    first_outputs = output_columns(first.header, col("first"))
    second_outputs = output_columns(second.header, col("second"))
    paired = scored.select(
        named(label).alias("label"),
        first_outputs["prediction"].alias("first_class"),
        second_outputs["prediction"].alias("second_class"),
        first_outputs["probability"].alias("first"),
        second_outputs["probability"].alias("second"),
    )
    abs_diffs_sql = ", ".join(
        f"abs(first[{class_no}] - second[{class_no}])"
        for class_no in range(first.header.num_classes)
    )
    return paired.groupBy("first_class", "second_class").agg(
        count("*").alias("row_count"),
        count("label").alias("labelled_count"),
        expr("count_if(label = first_class) AS first_right"),
        expr("count_if(label = second_class) AS second_right"),
        expr(f"avg(greatest({abs_diffs_sql})) AS mean_gap"),
    )
