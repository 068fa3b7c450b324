"""Decode big-endian fields from a binary column. Offsets are zero-based, and truncated fields return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    make_valid_utf8,
    octet_length,
    shiftleft,
    shiftright,
    substring,
    when,
)


def read_bytes(data: Column, offset: Column, num_bytes: Column | int) -> Column:
    return when(
        offset + num_bytes <= octet_length(data), substring(data, offset + 1, num_bytes)
    )


def read_unsigned(data: Column, offset: Column, num_bytes: int) -> Column:
    """Read an unsigned integer of up to 7 bytes."""
    return conv(F.hex(read_bytes(data, offset, num_bytes)), 16, 10).cast("bigint")


def read_int32(data: Column, offset: Column) -> Column:
    return shiftright(shiftleft(read_unsigned(data, offset, 4), 32), 32).cast("int")


def read_int64(data: Column, offset: Column) -> Column:
    return conv(F.hex(read_bytes(data, offset, 8)), 16, -10).cast("bigint")


def read_text(data: Column, offset: Column, num_bytes: Column) -> Column:
    return make_valid_utf8(read_bytes(data, offset, num_bytes).cast("string"))


def double_from_bits(bits: Column) -> Column:
    """Decode an IEEE 754 double from its bit pattern: a sign bit, 11 exponent bits and 52 fraction bits."""
    exponent = shiftright(bits, 52).bitwiseAND(0x7FF)
    fraction = bits.bitwiseAND((1 << 52) - 1)
    magnitude = (
        when(
            exponent == 0x7FF, when(fraction == 0, float("inf")).otherwise(float("nan"))
        )
        .when(exponent == 0, fraction * 2.0**-1074)
        .otherwise((fraction + (1 << 52)) * F.pow(2.0, exponent - 1075))
    )
    return when(bits < 0, -1.0).otherwise(1.0) * magnitude
