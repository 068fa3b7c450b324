"""Exact-match label encoding. Dictionaries are kept as DataFrames because cardinality can be as high as the row count."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    get,
    lit,
    nullifzero,
    posexplode,
    raise_error,
)

from boostframe.functions.columns import named
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import materialize
from boostframe.plans.running import add_running_totals
from boostframe.sources.tables import create_small_dataframe

# How to handle a null or unseen label: fail the job, assign an extra index, drop the row, or return null.
HANDLE_INVALID_OPTIONS = ("error", "keep", "skip", "null")
# Dictionaries within these limits on label count and label length are inlined in the plan to avoid a join.
INLINE_LABELS, INLINE_LABEL_BYTES = 16, 256


@dataclass(frozen=True)
class LabelDictionary:
    """The (label_text, label_index) entries of one column, with their count and total text size in bytes.

    For dictionaries small enough to inline, `labels` also lists the labels in index order.
    """

    entries: DataFrame
    size: int
    text_bytes: int
    labels: Sequence[str] | None = None

    @property
    def table_bytes(self) -> int:
        return self.text_bytes + self.size * ROW_OVERHEAD_BYTES


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (field_name, label_text, row_count) for all `columns` in one pass, counting null as a label."""
    labels = array(*(named(column).cast("string") for column in columns))
    return (
        df.select(posexplode(labels).alias("field_no", "label_text"))
        .groupBy("field_no", "label_text")
        .agg(count("*").alias("row_count"))
        .select(
            lit(list(columns))[col("field_no")].alias("field_name"),
            "label_text",
            "row_count",
        )
    )


def rank_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null labels from 0 by descending frequency, breaking ties by byte order."""
    counts_df = (
        count_labels(df, columns)
        .filter("label_text IS NOT NULL")
        .withColumn("labels", lit(1))
    )
    ranked_df = add_running_totals(
        counts_df, ["field_name"], [desc("row_count"), asc("label_text")], ["labels"]
    )
    return ranked_df.selectExpr(
        "field_name", "label_text", "labels_upto - 1 AS label_index", "row_count"
    )


def most_frequent_labels(df: DataFrame, column: str, limit: int) -> dict[str, int]:
    """Return the top `limit` labels and their row counts, in the same order as `rank_labels`."""
    counts_df = count_labels(df, [column]).filter("label_text IS NOT NULL")
    return dict(
        counts_df.drop("field_name")
        .orderBy(desc("row_count"), "label_text")
        .take(limit)
    )


def load_dictionaries(
    labels_df: DataFrame, fields: Sequence[str]
) -> dict[str, LabelDictionary]:
    """Load a dictionary for each of `fields` from a (field_name, label_text, label_index) table."""
    can_inline = f"label_index < {INLINE_LABELS} AND octet_length(label_text) <= {INLINE_LABEL_BYTES}"
    stats_df = (
        labels_df.filter(col("field_name").isin(list(fields)))
        .groupBy("field_name")
        .agg(
            count("*"),
            expr("sum(octet_length(label_text))"),
            expr(
                f"sort_array(collect_list(struct(label_index, label_text)) FILTER (WHERE {can_inline})).label_text"
            ),
        )
    )
    field_stats = {
        field: (size, text_bytes, inline_labels if len(inline_labels) == size else None)
        for field, size, text_bytes, inline_labels in stats_df.collect()
    }
    return {
        field: LabelDictionary(
            get_field_entries(labels_df, field), *field_stats.get(field, (0, 0, []))
        )
        for field in fields
    }


def get_field_entries(labels_df: DataFrame, field: str) -> DataFrame:
    return labels_df.filter(col("field_name") == field).selectExpr(
        "label_text", "bigint(label_index) AS label_index"
    )


def fit_dictionaries(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, LabelDictionary]:
    columns = list(dict.fromkeys(columns))
    return load_dictionaries(materialize(rank_labels(df, columns)), columns)


def encode(
    df: DataFrame,
    column: str,
    dictionary: LabelDictionary,
    output_col: str,
    invalid: str = "keep",
) -> DataFrame:
    """Add the index of each label in `column`, by exact match. See `HANDLE_INVALID_OPTIONS` for null and unseen labels."""
    if invalid not in HANDLE_INVALID_OPTIONS:
        raise ValueError(
            f"invalid texts must be treated as one of {HANDLE_INVALID_OPTIONS}, not {invalid!r}"
        )
    keyed_df = df.withColumn("_text", named(column).cast("string"))
    if dictionary.labels is None:
        lookup_df = dictionary.entries.selectExpr(
            "label_text AS _text", "bigint(label_index) AS _index"
        )
        indexed_df = lookup_join(keyed_df, lookup_df, ["_text"], dictionary.table_bytes)
    else:
        indexed_df = keyed_df.withColumn(
            "_index",
            nullifzero(array_position(_labels_literal(dictionary), col("_text"))) - 1,
        )
    index = col("_index")
    if invalid == "keep":
        index = coalesce(index, lit(dictionary.size))
    elif invalid == "error":
        message = concat(
            lit(f"unknown label in column {column}: "), coalesce("_text", lit("NULL"))
        )
        index = coalesce(index, raise_error(message))
    elif invalid == "skip":
        indexed_df = indexed_df.filter(index.isNotNull())
    return indexed_df.withColumn(output_col, index).drop("_text", "_index")


def decode(
    df: DataFrame, column: str, dictionary: LabelDictionary, output_col: str
) -> DataFrame:
    """Add the label for each index in `column`, or null if the index is not in the dictionary."""
    if dictionary.labels is not None:
        return df.withColumn(
            output_col, get(_labels_literal(dictionary), named(column).try_cast("int"))
        )
    lookup_df = dictionary.entries.select(
        expr("bigint(label_index) AS _index"), col("label_text").alias(output_col)
    )
    keyed_df = df.withColumn("_index", named(column).cast("bigint"))
    return lookup_join(keyed_df, lookup_df, ["_index"], dictionary.table_bytes).drop(
        "_index"
    )


def label_coverage(
    df: DataFrame, labels_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count, per column, the rows and distinct values not covered by the saved labels, and the unused labels."""
    saved_df = labels_df.filter(col("field_name").isin(list(columns))).withColumn(
        "saved", lit(True)
    )
    all_fields_df = create_small_dataframe(
        df.sparkSession, [(column,) for column in columns], "field_name string"
    )
    usage_df = (
        count_labels(df, columns)
        .join(saved_df, ["field_name", "label_text"], "full")
        .unionByName(all_fields_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            "saved IS NULL AND label_text IS NOT NULL AS unseen",
            "coalesce(row_count, 0) AS uses",
        )
    )
    return usage_df.groupBy("field_name").agg(
        expr("sum(IF(label_text IS NULL, uses, 0)) AS null_rows"),
        expr("sum(IF(unseen, uses, 0)) AS unseen_rows"),
        expr("count_if(unseen) AS unseen_labels"),
        expr("count_if(saved AND uses = 0) AS unused_labels"),
        expr("try_divide(sum(IF(saved, 0, uses)), sum(uses)) AS bucket_share"),
    )


def _labels_literal(dictionary: LabelDictionary) -> Column:
    return lit(list(dictionary.labels)).cast("array<string>")
