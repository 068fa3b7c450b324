"""64-bit SimHash of sliding word windows, and multi-index keys for Hamming search, as built-in expressions.

A bit of a window's fingerprint is set if it is set in a majority of its word hashes. The 64 counters are bit-sliced,
with one long per binary digit, so adding a word to all of them takes only a few bitwise operations.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    get,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
    xxhash64,
)

from boostframe.functions.columns import all_of

NUM_BLOCKS = 4
BLOCK_BITS = 16


def window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Emit one row per sliding window over `words`, for each of the odd `sizes`, advancing by `stride` words.

    Adds position, size and fingerprint. Filter the result in the same stage, where generated code passes `words`
    through without copying it.
    """
    sizes = sorted(sizes)
    windows_df = df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    windows_df = windows_df.withColumn(
        "position", explode(sequence(lit(0), F.size("hashes"), lit(stride)))
    )
    counter = _BitCounter()
    fingerprints = []
    for prev_size, size in zip([0, *sizes], sizes):
        counter.add(
            [
                f"coalesce(get(hashes, position + {offset}), 0L)"
                for offset in range(prev_size, size)
            ]
        )
        fingerprints.append(counter.at_least(size // 2 + 1))
    for layer in counter.layers():
        windows_df = windows_df.selectExpr("*", *layer)
    explode_expr = (
        f"posexplode(array({', '.join(fingerprints)})) AS (size_no, fingerprint)"
    )
    return (
        windows_df.selectExpr(*df.columns, "position", explode_expr)
        .withColumn("size", get(lit(sizes), "size_no"))
        .filter(col("position") + col("size") <= F.size("words"))
        .drop("size_no")
    )


def block_keys(size: Column, fingerprint: Column) -> Column:
    """Build one join key per fingerprint block from the window size, block index and block bits."""
    bits = _blocks(fingerprint)
    return array(
        *(
            shiftleft(size * NUM_BLOCKS + block, BLOCK_BITS).bitwiseOR(bits[block])
            for block in range(NUM_BLOCKS)
        )
    )


def block_probe_masks(radius: int) -> list[int]:
    """Return the masks to index a block under so that no fingerprint within Hamming distance `radius` is missed.

    By the pigeonhole principle, two such fingerprints differ by at most radius // NUM_BLOCKS bits in some block.
    """
    bit_combinations = (
        bits
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def is_first_block_match(key: Column, xor_bits: Column, radius: int) -> Column:
    """Check that two fingerprints joined on `key` are within `radius` bits and did not match on an earlier block."""
    block = shiftright(key, BLOCK_BITS) % NUM_BLOCKS
    mismatches = (
        bit_count(bits) > radius // NUM_BLOCKS for bits in _blocks(xor_bits)[:-1]
    )
    return (bit_count(xor_bits) <= radius) & all_of(
        (block <= i) | is_mismatch for i, is_mismatch in enumerate(mismatches)
    )


def _blocks(bits: Column) -> list[Column]:
    return [
        shiftright(bits, block * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
        for block in range(NUM_BLOCKS)
    ]


class _BitCounter:
    """Generates SQL that counts, for each of the 64 bit positions, how many input longs have that bit set."""

    def __init__(self):
        self._digits: list[str] = []
        self._depth: dict[str, int] = defaultdict(int)
        self._columns: dict[int, list[str]] = defaultdict(list)

    def add(self, values: list[str]) -> None:
        digits = []
        while values or self._digits:
            pending, values = values + self._digits[:1], []
            del self._digits[:1]
            while len(pending) > 1:
                pending.sort(key=self._depth.__getitem__)
                a, b, c = [*pending, "0L"][:3]
                pending[:3] = [self._column(f"{a} ^ {b} ^ {c}", a, b, c)]
                values.append(
                    self._column(f"({a} & {b}) | (({a} ^ {b}) & {c})", a, b, c)
                )
            digits += pending
        self._digits = digits

    def at_least(self, min_count: int) -> str:
        """Return SQL for a bitmask of the positions counted at least `min_count` times."""
        mask_expr = "-1L"
        for position, digit in enumerate(
            self._digits[: (2 * min_count - 1).bit_length()]
        ):
            mask_expr = (
                f"({digit} {'&' if min_count >> position & 1 else '|'} {mask_expr})"
            )
        return mask_expr

    def layers(self) -> list[list[str]]:
        """Return the aliased intermediate expressions, grouped into layers that depend only on earlier layers."""
        return [self._columns[depth] for depth in sorted(self._columns)]

    def _column(self, sql: str, *inputs: str) -> str:
        depth = 1 + max(self._depth[value] for value in inputs)
        name = f"digit_{depth}_{len(self._columns[depth])}"
        self._depth[name] = depth
        self._columns[depth].append(f"{sql} AS {name}")
        return name
