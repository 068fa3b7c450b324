"""Tests for dictionary encoding, data cleaning and train/test splitting."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import lit

from boostframe.operators.cleaning import drop_incomplete
from boostframe.operators.dictionaries import (
    decode,
    encode,
    fit_dictionaries,
    most_frequent_labels,
)
from boostframe.operators.examples import filter_valid_examples, validate_examples
from boostframe.operators.splitting import hold_out_rows, is_held_out, split_by_key
from boostframe.plans import joins
from boostframe.queries import features, features_sql
from boostframe.queries.ingest import passenger_split
from boostframe.sources.tables import create_small_dataframe
from boostframe.stages.encoders import CategoryIndexer
from tests.builders import NAN
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql


def texts(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "text string")


@pytest.fixture(scope="module")
def dictionary(spark):
    return fit_dictionaries(texts(spark, "b", "a", "c", "c", None), ["text"])["text"]


@pytest.mark.parametrize(
    "invalid, others",
    [
        ("keep", [("z", 3), (None, 3)]),
        ("null", [("z", None), (None, None)]),
        ("skip", []),
    ],
)
def test_encode_handles_unseen_and_null_labels(spark, dictionary, invalid, others):
    encoded_df = encode(
        texts(spark, "a", "b", "c", "z", None), "text", dictionary, "index", invalid
    )
    assert_same_rows(encoded_df, [("c", 0), ("a", 1), ("b", 2), *others])


@pytest.mark.parametrize("text", ["A", None])
def test_encode_raises_on_unknown_label_in_error_mode(spark, dictionary, text):
    with pytest.raises(PySparkException, match="unknown label in column text"):
        encode(texts(spark, "a", text), "text", dictionary, "index", "error").collect()


def test_decode_maps_indices_to_labels(spark, dictionary):
    assert_same_rows(
        decode(spark.range(4), "id", dictionary, "text"),
        [(0, "c"), (1, "a"), (2, "b"), (3, None)],
    )


def test_most_frequent_labels_follow_dictionary_index_order(spark):
    label_counts = most_frequent_labels(
        texts(spark, "b", "a", "c", "c", None, None, None), "text", 2
    )
    assert list(label_counts.items()) == [("c", 2), ("a", 1)]


def test_category_indexer_matches_spark_string_indexer(spark):
    df = spark.range(300).selectExpr(
        "id", "nullif(string(id * id % 17), '1') AS text", "id % 4 AS code"
    )
    params = {
        "inputCols": ["text", "code"],
        "outputCols": ["i", "j"],
        "handleInvalid": "keep",
    }
    assert_same_rows(
        CategoryIndexer(**params).fit(df).transform(df),
        StringIndexer(**params).fit(df).transform(df),
    )


def test_feature_vectors_match_sql_without_dictionary_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = features.passenger_training_table(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, features_sql.PASSENGER_TRAINING_TABLE_SQL)


def test_invalid_examples_are_dropped_or_raise_in_strict_mode(spark, dictionary):
    df = create_small_dataframe(
        spark, [(0.0, "a"), (NAN, "a"), (1.0, "z")], "x double, text string"
    )
    validated_df = validate_examples(df, ["x"], "text", dictionary)
    assert filter_valid_examples(validated_df).columns == ["features", "class_index"]
    assert_same_rows(filter_valid_examples(validated_df), [([0.0], 1)])
    with pytest.raises(PySparkException, match="refused"):
        filter_valid_examples(validated_df, strict=True).count()


def test_drop_incomplete_checks_only_selected_columns(spark):
    df = create_small_dataframe(
        spark, [(1.0, ""), (NAN, "NaN"), (2.0, None)], "x double, text string"
    )
    assert_same_rows(drop_incomplete(df), [(1.0, "")])
    assert_same_rows(drop_incomplete(df, ["text"]), [(1.0, ""), (NAN, "NaN")])


def test_splits_are_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("nullif(id DIV 2, 7) AS key", "id")
    split_ids = [
        {row.id for row in split_df.collect()}
        for split_df in split_by_key(df, ["key"], (6, 2, 2))
    ]
    assert sorted(row_id for ids in split_ids for row_id in ids) == list(range(3000))
    assert all(row_id ^ 1 in ids for ids in split_ids for row_id in ids)
    assert split_ids[2] == {
        row.id for row in df.repartition(7).where(is_held_out(["key"], 0.2)).collect()
    }
    with pytest.raises(ValueError, match="weights"):
        split_by_key(df, ["key"], (1, -1))


def test_passenger_split_holds_out_about_20_percent_of_each_group(run, data_dir):
    splits, passengers = (
        run(passenger_split),
        run_sql(data_dir, "FROM passengers").to_pandas(),
    )
    assert sorted(splits.passenger_id) == sorted(passengers.passenger_id)
    pdf = splits.drop_duplicates().merge(
        passengers.drop_duplicates("passenger_id"), validate="one_to_one"
    )
    lower_half = pdf.passenger_id <= pdf.passenger_id.median()
    for _, group in [
        (None, pdf),
        *pdf.groupby("pclass"),
        *pdf.groupby("survived"),
        *pdf.groupby(lower_half),
    ]:
        assert (
            abs((group.side == "test").sum() - 0.2 * len(group))
            <= 2 * len(group) ** 0.5 + 1
        )


def test_keyless_holdout_samples_per_row_and_is_stable_across_actions(spark):
    flagged_df = hold_out_rows(spark.range(2500).select(lit("copy")), 0.2)
    holdout_count = flagged_df.where("held_out").count()
    assert (
        abs(holdout_count - 500) <= 100
        and flagged_df.where("NOT held_out").count() == 2500 - holdout_count
    )
