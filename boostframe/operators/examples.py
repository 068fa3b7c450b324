"""Build and validate training examples (features and label)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from boostframe.functions.columns import any_of, is_missing, named
from boostframe.functions.vectors import assemble
from boostframe.operators.dictionaries import LabelDictionary, encode


def validate_examples(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, classes: LabelDictionary
) -> DataFrame:
    """Add `status` (ok, bad_label or bad_feature), plus `features` and `class_index`, which are null for invalid rows."""
    status = (
        when(col("class_index").isNull(), "bad_label")
        .when(
            any_of(is_missing(named(column)) for column in feature_cols), "bad_feature"
        )
        .otherwise("ok")
    )
    indexed_df = encode(df, label_col, classes, "class_index", invalid="null")
    is_valid = col("status") == "ok"
    return indexed_df.select(
        "*", status.alias("status"), assemble(feature_cols)
    ).withColumns(
        {
            "features": when(is_valid, col("features")),
            "class_index": when(is_valid, col("class_index").cast("int")),
        }
    )


def filter_valid_examples(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Select `features` and `class_index` from the valid rows. If `strict`, any invalid row fails the job."""
    on_invalid = (
        raise_error(concat(lit("a training row was refused: "), "status"))
        if strict
        else lit(False)
    )
    return validated_df.filter(
        when(col("status") == "ok", True).otherwise(on_invalid)
    ).select("features", "class_index")
