"""DataFrame scoring and post-processing of the results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, struct, when

from boostframe.ensemble import MULTICLASS, REGRESSION, Ensemble, Header
from boostframe.functions.links import (
    argmax,
    softmax,
    thresholded_class,
    binary_probabilities,
)
from boostframe.operators.walking import with_margins
from boostframe.plans.joins import lookup_join
from boostframe.sources.ensembles import NodeTable


def output_columns(
    header: Header, margins: Column, thresholds: Sequence[float] | None = None
) -> dict[str, Column]:
    """Derive `prediction` from an array of margins, plus `raw_prediction` and `probability` for classifiers."""
    margin = margins[0]
    if header.task == REGRESSION:
        return {"prediction": margin}
    if header.task == MULTICLASS:
        raw_prediction = margins
        probability = softmax(margins, header.num_margins)
        prediction = argmax(margins)
    else:
        raw_prediction = when(margin.isNotNull(), array(-margin, margin))
        probability = binary_probabilities(margins)
        prediction = (margin > 0).cast("int")
    if thresholds is not None:
        prediction = thresholded_class(probability, thresholds, header.num_classes)
    return {
        "raw_prediction": raw_prediction,
        "probability": probability,
        "prediction": prediction,
    }


def score(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    features: str = "features",
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Append `margins` and the `output_columns` in one shuffle-free projection. Supports streaming DataFrames."""
    scored = with_margins(df, ensemble, features)
    return scored.withColumns(
        output_columns(ensemble.header, col("margins"), thresholds)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Each task shuffles only its local top rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def join_latest(
    df: DataFrame, records: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Left join each key's latest record and `entry_count`. Records are deduplicated first to avoid join fan-out."""
    value_cols = [name for name in records.columns if name not in (*keys, *order_by)]
    latest = (
        records.na.drop(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.max(struct(*order_by, *value_cols)).alias("entry"),
            count("*").alias("entry_count"),
        )
        .select(*keys, "entry.*", "entry_count")
    )
    return lookup_join(df, latest, keys).withColumn(
        "entry_count", coalesce("entry_count", lit(0))
    )
