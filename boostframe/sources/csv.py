"""Readers for CSV files with one record per line, optional double quotes, and inner quotes escaped by doubling.

Lines are read as text and split by a single parser, so malformed lines are never dropped and never fail the read.
Fields are cast afterwards. This preserves a record's other fields when a number is invalid, and distinguishes a
wrong field count from an invalid value. Only lines that are empty or all spaces are skipped.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from boostframe.functions.columns import any_of, named
from boostframe.functions.text import NUMBER, PLAIN_INTEGER, parse_as
from boostframe.plans.lineage import stage

logger = logging.getLogger(__name__)

# Metadata columns added by `read_fields`: source file name, raw line and field count.
FILE_NAME = "_file_name"
LINE = "_line"
WIDTH = "_width"
# Ordered from narrowest to widest; a column is promoted to the widest type among its values.
TYPE_PROMOTION_ORDER = ("empty", "integer", "double", "string")

# Matches a field and its trailing comma. Quotes that do not enclose a whole field are treated as literals.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(lines_df: DataFrame, line_col: str, names: Sequence[str]) -> DataFrame:
    """For each non-blank line, append `WIDTH` and its fields, named by position. Empty and missing fields are null."""
    text = named(line_col)
    regex_fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN))
    fields = when(text.contains('"'), regex_fields).otherwise(split(text, ","))
    # Using explode stops the optimizer from re-evaluating the split for every field and filter.
    split_df = lines_df.filter(trim(text) != "").withColumn(
        "_fields", explode(array(fields))
    )
    field_cols = (
        _unquote(get("_fields", position)).alias(name)
        for position, name in enumerate(names)
    )
    return split_df.select(
        *map(named, lines_df.columns), size("_fields").alias(WIDTH), *field_cols
    )


def read_fields(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    names: Sequence[str],
    header: bool = False,
) -> DataFrame:
    """Read each line's fields as strings. With `header`, drop the first non-blank line and all its duplicates."""
    lines_df = reader.text(path).select(
        col("_metadata.file_name").alias(FILE_NAME), col("value").alias(LINE)
    )
    if header and (header_row := lines_df.filter(trim(LINE) != "").first()):
        lines_df = lines_df.filter(col(LINE) != header_row[LINE])
    return split_fields(lines_df, LINE, names)


def cast_fields(types: Mapping[str, str]) -> list[Column]:
    """Cast string fields to the given types; unparseable numbers become null."""
    return [
        parse_as(named(name), type_name).alias(name)
        for name, type_name in types.items()
    ]


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], header: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema; `malformed` flags a wrong field count or an unparseable number."""
    fields_df = read_fields(spark.read, path, list(types), header)
    parse_errors = (
        named(name).isNotNull() & parse_as(named(name), type_name).isNull()
        for name, type_name in types.items()
    )
    return fields_df.select(
        *cast_fields(types),
        ((col(WIDTH) != len(types)) | any_of(parse_errors)).alias("malformed"),
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    required: Mapping[str, str] | None = None,
    header: bool = False,
) -> DataFrame:
    """Read CSV files, inferring the schema from all lines and naming the columns by position.

    The files are parsed once into a staging table in the shared directory, reused for inference and all later passes.
    The field count is the most common one across lines, not that of the first line read, and must equal `len(names)`.
    Types in `required` override the inferred types, so that one non-numeric value does not turn a feature into
    a string column and codes such as "007" are not parsed as numbers.
    """
    fields_df = stage(
        read_fields(spark.read, path, names, header).drop(FILE_NAME, LINE), "csv_fields"
    )
    type_ranks = array(
        *(F.max(_infer_lossless_type_rank(named(name))) for name in names)
    )
    profile = (
        fields_df.groupBy(col(WIDTH).alias("width"))
        .agg(count("*").alias("lines"), type_ranks.alias("rungs"))
        .agg(
            max_by("width", struct("lines", col("width") == len(names), "width")).alias(
                "width"
            ),
            array(
                *(F.max(col("rungs")[position]) for position in range(len(names)))
            ).alias("rungs"),
        )
        .first()
    )
    if profile.width not in (None, len(names)):
        raise ValueError(
            f"{len(names)} column names were given, but most lines have {profile.width} fields"
        )

    types = {}
    for name, type_rank in zip(names, profile.rungs):
        inferred_type = TYPE_PROMOTION_ORDER[type_rank or 0]
        types[name] = (required or {}).get(
            name, {"integer": "bigint", "double": "double"}.get(inferred_type, "string")
        )
        if types[name] != "string" and inferred_type not in (
            "empty",
            "integer",
            types[name],
        ):
            logger.warning(
                "column %s looks like %s; its values that are not %s become null",
                name,
                inferred_type,
                types[name],
            )
    return fields_df.select(*cast_fields(types))


def infer_field_types(
    lines_df: DataFrame, line_col: str, group_keys: Sequence[str], width: int
) -> DataFrame:
    """Return inferred_type and value_count for the first `width` fields in each group of CSV lines."""
    names = [f"field_{position}" for position in range(width)]
    profiles = (
        struct(
            F.max(_infer_type_rank(col(name))).alias("rung"),
            count(name).alias("value_count"),
        )
        for name in names
    )
    return (
        split_fields(lines_df, line_col, names)
        .groupBy(*group_keys)
        .agg(array(*profiles).alias("profiles"))
        .select(*group_keys, posexplode("profiles").alias("field_no", "profile"))
        .select(
            *group_keys,
            "field_no",
            lit(list(TYPE_PROMOTION_ORDER))[col("profile.rung")].alias("inferred_type"),
            "profile.value_count",
        )
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)


def _infer_type_rank(text: Column) -> Column:
    return (
        when(text.isNull(), 0)
        .when(text.rlike(PLAIN_INTEGER), 1)
        .when(text.rlike(NUMBER), 2)
        .otherwise(3)
    )


def _infer_lossless_type_rank(text: Column) -> Column:
    """Like `_infer_type_rank`, but rank integers that overflow bigint as strings to avoid losing precision."""
    overflows_bigint = (
        (octet_length(text) > 18)
        & text.rlike(PLAIN_INTEGER)
        & text.try_cast("bigint").isNull()
    )
    return when(overflows_bigint, 3).otherwise(_infer_type_rank(text))
