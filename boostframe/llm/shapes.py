"""Query plan helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, first, lit

from boostframe.functions.columns import named


def text_or_empty(column: str) -> Column:
    return coalesce(named(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select doc_id and text, dropping rows with a null id and replacing null text with an empty string."""
    texts_df = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    return texts_df.filter(col("doc_id").isNotNull())


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate `df` by `keys` for a potentially skewed join back to `df`.

    Spark splits a skewed join only if both sides come directly from a shuffle. Emitting the keys as aggregates
    forces another shuffle of the result (one row per key) instead of reusing the aggregation's partitioning.
    """
    grouped = df.groupBy(*(col(key).alias(f"{key}_group") for key in keys))
    return grouped.agg(*(first(key).alias(key) for key in keys), *agg_exprs).drop(
        *(f"{key}_group" for key in keys)
    )


def map_groups(df: DataFrame, key: str, kernel: Callable, schema: str) -> DataFrame:
    """Stream groups of bounded size through `kernel` in key order, with multiple groups per Arrow batch."""
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(kernel, schema)
