"""Training data validation. Checks run on pre-aggregated cells to avoid an extra pass over the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, size, when

from boostframe.ensemble import Header
from boostframe.functions.columns import is_finite, named
from boostframe.functions.vectors import as_array, get_vector_size


class NoUsableRowsError(ValueError):
    """Raised when there are no usable training or validation rows."""


def infer_feature_count(df: DataFrame, features_col: str) -> int:
    """Infer the vector size from the column's metadata, falling back to any one non-null vector."""
    if vector_size := get_vector_size(df, features_col):
        return vector_size
    size_row = (
        df.filter(named(features_col).isNotNull())
        .select(size(as_array(df, features_col)))
        .first()
    )
    if size_row is None or not size_row[0]:
        raise NoUsableRowsError(
            f"there are no training rows with features in {features_col!r}"
        )
    return size_row[0]


def validate_cells(
    cells_df: DataFrame,
    metadata: Header,
    has_vector: Column,
    group_keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    allow_none: bool = False,
) -> list[Row]:
    """Raise on invalid vectors or labels. Return the `rows` count and `extra_aggs`, grouped by `group_keys`."""
    label = col("label")
    if metadata.num_classes is None:
        label_requirement = "a finite number"
        has_valid_label = is_finite(label)
    else:
        label_requirement = f"a class number below {metadata.num_classes}"
        has_valid_label = label.between(0, metadata.num_classes - 1) & (
            label == rint(label)
        )
    counts_df = cells_df.groupBy(*group_keys).agg(
        F.sum("rows").alias("rows"),
        F.sum(when(has_vector, 0).otherwise(col("rows"))).alias("bad_vectors"),
        F.sum(when(has_valid_label, 0).otherwise(col("rows"))).alias("bad_labels"),
        *extra_aggs,
    )
    groups = [group for group in counts_df.collect() if group.rows]
    if not groups and not allow_none:
        raise NoUsableRowsError("there are no training rows")
    if invalid_vector_count := sum(group.bad_vectors for group in groups):
        raise ValueError(
            f"{invalid_vector_count} rows lack a vector of width {metadata.num_features}"
        )
    if invalid_label_count := sum(group.bad_labels for group in groups):
        raise ValueError(
            f"{invalid_label_count} rows have a label that is not {label_requirement}"
        )
    return groups
