from collections import Counter

import pytest

from boostframe.llm.sieve import BITMAP_WORDS, find_hot_keys, split_by_bloom_filter
from boostframe.sources.tables import create_small_dataframe

KEYS = [*range(-500, 500), None] * 2


def keys_of(rows):
    return Counter(row["a.key"] for row in rows.collect())


@pytest.mark.parametrize(
    "words, most_caught", [(BITMAP_WORDS, 102), (8, 400), (1, 1001)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, words, most_caught
):
    filter_keys = [*range(-50, 50), None]
    df = (
        create_small_dataframe(spark, [(key,) for key in KEYS], "key long")
        .toDF("a.key")
        .repartition(3)
    )
    filter_keys_df = create_small_dataframe(
        spark, [(key,) for key in filter_keys], "key int"
    ).toDF("a.key")
    matched, unmatched = map(
        keys_of, split_by_bloom_filter(df, "a.key", filter_keys_df, words)
    )
    assert (
        matched + unmatched == Counter(KEYS) and not matched.keys() & unmatched.keys()
    )
    assert set(filter_keys) <= matched.keys() and len(matched) <= most_caught


def test_bloom_filter_split_avoids_shuffle_and_empty_filter_matches_nothing(spark):
    df = spark.range(100)
    for split_df in split_by_bloom_filter(df, "id", spark.range(5)):
        assert (
            "hashpartitioning"
            not in split_df._jdf.queryExecution().executedPlan().toString()
        )
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, "id", spark.range(0))
    ] == [0, 100]


@pytest.mark.parametrize(
    "more_than, expected", [(1, {2, None}), (2, {None}), (3, set())]
)
def test_hot_keys_include_null(spark, more_than, expected):
    df = create_small_dataframe(
        spark, [(key,) for key in (1, 2, 2, None, None, None)], "count long"
    )
    assert {
        key for (key,) in find_hot_keys(df, "count", more_than).collect()
    } == expected
