"""Column expressions for feature vectors.

A vector column is a numeric array, a Spark ML vector, or a struct (width, indices, vals) whose `indices`
are null when it is dense. A bag is an array of vectors.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    get,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from boostframe.functions.columns import named

VECTOR_STRUCT_TYPE = "struct<width:int,indices:array<int>,vals:array<double>>"


def assemble(input_cols: Sequence[str], output_col: str = "features") -> Column:
    """Assemble numeric columns, in order, into an array of doubles. Preserve nulls and store the size as metadata."""
    vector = array(*(named(col_name).cast("double") for col_name in input_cols))
    return vector.alias(
        output_col, metadata={"ml_attr": {"num_attrs": len(input_cols)}}
    )


def get_vector_size(df: DataFrame, col_name: str) -> int | None:
    """Return the vector size that `assemble` or Spark's `VectorAssembler` stored in the column metadata."""
    return df.schema[col_name].metadata.get("ml_attr", {}).get("num_attrs")


def is_ml_vector(df: DataFrame, col_name: str) -> bool:
    return isinstance(df.schema[col_name].dataType, VectorUDT)


def as_array(df: DataFrame, col_name: str) -> Column:
    """Convert a vector column to an array of doubles.

    Entries omitted from a sparse struct are treated as missing. Those omitted from a Spark ML vector are 0, because
    `VectorAssembler` chooses the sparse representation per row, and equal inputs must get equal scores.
    """
    if is_ml_vector(df, col_name):
        return when(named(col_name).isNotNull(), vector_to_array(named(col_name)))
    if isinstance(df.schema[col_name].dataType, StructType):
        return densify(named(col_name), float("nan"))
    return named(col_name).cast("array<double>")


def densify(vector_struct: Column, fill_value: float) -> Column:
    """Convert a vector struct to a dense array, using `fill_value` for omitted sparse entries."""
    values_by_index = map_from_arrays(vector_struct["indices"], vector_struct["vals"])
    dense_values = transform(
        array_repeat(lit(fill_value), vector_struct["width"]),
        lambda default, index: coalesce(
            try_element_at(values_by_index, index), default
        ),
    )
    return when(vector_struct["indices"].isNull(), vector_struct["vals"]).otherwise(
        dense_values
    )


def as_vector_struct(vector: Column, vector_type: DataType) -> Column:
    """Convert any supported vector type to a vector struct, preserving sparse indices."""
    if isinstance(vector_type, VectorUDT):
        fields = unwrap_udt(vector)
        size = coalesce(fields["size"], F.size(fields["values"]))
        indices = fields["indices"]
        values = fields["values"]
    elif isinstance(vector_type, ArrayType):
        size = F.size(vector)
        indices = lit(None)
        values = vector
    else:
        size = vector["width"]
        indices = vector["indices"]
        values = vector["vals"]
    return when(
        vector.isNotNull(), struct(size, indices, values).cast(VECTOR_STRUCT_TYPE)
    )


def cast_to_float32(vector_struct: Column) -> Column:
    """Cast a vector struct's values to 32-bit floats, the precision used for split comparisons."""
    return vector_struct.cast("struct<width:int,indices:array<int>,vals:array<float>>")


def as_arrow_compatible_bag(df: DataFrame, col_name: str) -> Column:
    """Return a bag column with its vectors as arrays or structs, the two representations Arrow supports."""
    vector_type = df.schema[col_name].dataType.elementType
    if (
        isinstance(vector_type, ArrayType)
        or vector_type.simpleString() == VECTOR_STRUCT_TYPE
    ):
        return named(col_name)
    return transform(
        named(col_name), lambda vector: as_vector_struct(vector, vector_type)
    )


def sparse_fill_value(df: DataFrame, bag_col: str) -> float:
    """Return the fill value for a bag's omitted sparse entries: 0 for Spark ML vectors, else NaN, as in `as_array`."""
    return (
        0.0
        if isinstance(df.schema[bag_col].dataType.elementType, VectorUDT)
        else float("nan")
    )


def vector_element(df: DataFrame, col_name: str, index: int) -> Column:
    """Return the vector element at a zero-based index, or null if the vector is null or too short."""
    return get(as_array(df, col_name), index)


def wrap(vector: Column) -> Column:
    """Wrap a vector in a single-element bag."""
    return array(vector)
