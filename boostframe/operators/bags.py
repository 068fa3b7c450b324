"""Operators for bags, where each row holds an array of vectors."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from boostframe.ensemble import Ensemble
from boostframe.functions.columns import named
from boostframe.functions.links import argmax
from boostframe.functions.trees import EnsembleChunk, broadcast_kernel, chunk_ensemble
from boostframe.functions.vectors import (
    sparse_fill_value,
    as_arrow_compatible_bag,
    as_vector_struct,
    cast_to_float32,
)
from boostframe.operators.scoring import output_columns
from boostframe.operators.walking import checkpoint_between_chunks
from boostframe.plans.running import add_running_totals
from boostframe.sources.ensembles import NodeTable


def result_type(as_margins: bool) -> str:
    return f"array<array<{'double' if as_margins else 'float'}>>"


def score_bags(
    rows: DataFrame,
    ensemble: Ensemble | NodeTable,
    bag_col: str = "array_features",
    output: str = "arrayed_output",
    as_margins: bool = False,
    absent: float | None = None,
) -> DataFrame:
    """Add an array column with each vector's model outputs or margins, in bag order, keeping all input columns.

    Bags are scored in place, so there is no shuffle and results stay aligned with their rows. A null bag yields
    null; a null vector or one of the wrong width yields a null entry. Unless `absent` is set, absent sparse entries
    are handled as for a single vector: as 0 in a Spark ML vector and as missing in a struct.
    """
    absent = sparse_fill_value(rows, bag_col) if absent is None else absent
    inputs = [as_arrow_compatible_bag(rows, bag_col)]
    for chunk in chunk_ensemble(ensemble):
        scores = _make_bag_scorer(chunk, as_margins or not chunk.is_last, absent)(
            *inputs
        )
        rows = checkpoint_between_chunks(rows.withColumn(output, scores), chunk)
        inputs = [inputs[0], named(output)]
    return rows


def _make_bag_scorer(
    chunk: EnsembleChunk, as_margins: bool, absent: float
) -> Callable[..., Column]:
    get_scorer = broadcast_kernel(chunk.pickled)

    @arrow_udf(result_type(as_margins))
    def score_bag(bags: pa.Array, *prev_margins: pa.Array) -> pa.Array:
        return get_scorer().bags(bags, as_margins, absent, *prev_margins)

    return score_bag


def flatten_bags(
    rows: DataFrame, owners: Sequence[str], bag_col: str = "array_features"
) -> DataFrame:
    """Explode bags into one row per vector: the `owners` key columns, entry_no, width, indices and float32 values."""
    vector_struct = as_vector_struct(
        col("vector"), rows.schema[bag_col].dataType.elementType
    )
    exploded_df = rows.select(
        *owners, posexplode(named(bag_col)).alias("entry_no", "vector")
    )
    return exploded_df.withColumn("vector", cast_to_float32(vector_struct)).select(
        *owners, "entry_no", "vector.*"
    )


def pool_bags(
    rows: DataFrame, ensemble: Ensemble | NodeTable, bag_col: str = "array_features"
) -> DataFrame:
    """Add each bag's `scored` and `skipped` entry counts, mean class `probability` and argmax `prediction`."""

    def average_probability(class_index: int) -> Column:
        return expr(
            f"aggregate(_each, 0D, (total, entry) -> total + entry[{class_index}]) / scored"
        )

    def to_probability(margins: Column) -> Column:
        return output_columns(ensemble.header, margins)["probability"]

    return (
        score_bags(rows, ensemble, bag_col, "_margins", as_margins=True)
        .withColumn("_each", transform(array_compact("_margins"), to_probability))
        .withColumn("scored", expr("coalesce(array_size(_each), 0)"))
        .withColumn("skipped", expr("coalesce(array_size(_margins), 0) - scored"))
        .withColumn(
            "probability",
            when(
                col("scored") > 0,
                array(*map(average_probability, range(ensemble.header.num_classes))),
            ),
        )
        .withColumn("prediction", argmax(col("probability")))
        .drop("_margins", "_each")
    )


def regroup(
    rows: DataFrame,
    owners: Sequence[str],
    order: Sequence[str],
    arrays: Mapping[str, str],
    section: Column,
) -> DataFrame:
    """Group by `owners` and collect an ordered array for each (output name, input column) pair in `arrays`.

    `section` must be non-decreasing in `order`. A group's sections are collected and sorted in parallel, then
    concatenated. Each group must still fit in one row; `regroup_in_pages` has no such limit.
    """
    sections_df = rows.groupBy(*owners, section.alias("section")).agg(
        _collect_sorted_entries(order, arrays)
    )
    merged_entries = flatten(
        sort_array(collect_list(struct("section", "entries")))["entries"]
    )
    return (
        sections_df.groupBy(*owners)
        .agg(merged_entries.alias("entries"))
        .select(*owners, *_unzip_entries(arrays))
    )


def regroup_in_pages(
    rows: DataFrame,
    owners: Sequence[str],
    order: Sequence[str],
    arrays: Mapping[str, str],
    page_size: int,
) -> DataFrame:
    """Like `regroup`, but for groups of any size: arrays are paginated across rows with a zero-based `page_no`."""
    numbered_df = add_running_totals(
        rows.withColumn("entry", lit(1)),
        owners,
        [named(name) for name in order],
        ["entry"],
    )
    pages = numbered_df.groupBy(
        *owners, expr(f"(entry_upto - 1) DIV {page_size} AS page_no")
    )
    return pages.agg(_collect_sorted_entries(order, arrays)).select(
        *owners, "page_no", *_unzip_entries(arrays)
    )


def _collect_sorted_entries(order: Sequence[str], arrays: Mapping[str, str]) -> Column:
    entry = struct(*map(named, dict.fromkeys([*order, *arrays.values()])))
    return sort_array(collect_list(entry)).alias("entries")


def _unzip_entries(arrays: Mapping[str, str]) -> list[Column]:
    return [
        col("entries")[input_col].alias(output_col)
        for output_col, input_col in arrays.items()
    ]
