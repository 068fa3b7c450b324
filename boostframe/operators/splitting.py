"""Random data splits that are stable across task retries."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand, shiftrightunsigned, xxhash64

from boostframe.functions.columns import named
from boostframe.plans.lineage import materialize

DEFAULT_SEED = 42


def uniform_from_key(keys: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so duplicate keys and reruns get the same value."""
    return shiftrightunsigned(xxhash64(lit(seed), *map(named, keys)), 11) / float(
        1 << 53
    )


def is_held_out(
    keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Flag the rows in the second split of `split_by_key` with weights (1 - fraction, fraction)."""
    return uniform_from_key(keys, seed) >= 1.0 - fraction


def assign_fold(
    keys: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    return floor(uniform_from_key(keys, seed) * num_folds).cast("int")


def split_by_key(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Assign each row to exactly one split by key hash, keeping all columns. Needs no shuffle, sort or cache."""
    if not weights or min(weights) < 0 or not sum(weights) > 0:
        raise ValueError(
            f"weights must not be negative and must have a positive sum; got {weights}"
        )
    bounds = [
        0.0,
        *(
            cumulative_weight / sum(weights)
            for cumulative_weight in accumulate(weights[:-1])
        ),
        1.0,
    ]
    uniform_value = uniform_from_key(keys, seed)
    return [
        df.filter((uniform_value >= low) & (uniform_value < high))
        for low, high in zip(bounds, bounds[1:])
    ]


def hold_out_rows(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append `held_out` to rows without a key. The flag is sampled per row and checkpointed to keep it stable."""
    return materialize(df.withColumn("held_out", rand(seed) < fraction))
