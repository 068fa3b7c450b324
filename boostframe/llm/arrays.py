"""Array expressions with near-linear cost in the array length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    element_at,
    flatten,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from boostframe.functions.columns import bind

# Appending to an array copies it, so cumulative sums are computed in chunks of this size.
_CHUNK_SIZE = 128


def positions(count: Column) -> Column:
    """Return the indices from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array."""

    def scan(items: Column, initial: Column) -> Column:
        def append_sum(acc: Column, item: Column) -> Column:
            return array_append(acc, element_at(acc, -1) + item)

        return aggregate(items, array(initial), append_sum)

    def scan_chunks(chunks: Column) -> Column:
        zero = lit(0).cast("long")
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, item: acc + item)
        )
        offsets = F.slice(scan(chunk_totals, zero), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(scan(chunk, offset), 2, _CHUNK_SIZE),
            )
        )

    def split_into_chunks(items: Column) -> Column:
        num_chunks = ceil(size(items) / _CHUNK_SIZE).cast("int")
        return transform(
            positions(num_chunks),
            lambda i: F.slice(items, i * _CHUNK_SIZE + 1, _CHUNK_SIZE),
        )

    return bind(bind(values, split_into_chunks), scan_chunks)


def sorted_contains(sorted_values: Column, value: Column) -> Column:
    """Check whether a non-empty array sorted in ascending order contains `value`, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance_index(index: Column, bit: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), bit)
            return when(get(sorted_values, next_index) <= target, next_index).otherwise(
                index
            )

        bits = sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0), lit(-1))
        return get(sorted_values, aggregate(bits, lit(0), advance_index)) == target

    return bind(value, binary_search)
