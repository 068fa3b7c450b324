from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from boostframe.datasets import MEASUREMENT_COLUMNS
from boostframe.plans.joins import BROADCAST_BYTES, lookup_join
from boostframe.plans.lineage import scratch_path, get_shared_dir, stage
from boostframe.plans.paging import iter_pages
from boostframe.plans.quantiles import compute_cut_points
from boostframe.plans.running import (
    DUPLICATE_COUNT_COL,
    SLICE_COL,
    add_running_totals,
    partition_by_range,
)
from boostframe.queries.features import feature_cut_points
from boostframe.sources.tables import create_small_dataframe
from tests import brute_force
from tests.builders import get_executed_plan
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_running_totals_split_skewed_group_and_remain_exact(spark):
    groups = {"hot": [i % 7 for i in range(900)], "small": [5, 6], None: [1, 2, 3]}
    rows = [
        (key, -i, amount)
        for key, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    result_df = add_running_totals(
        create_small_dataframe(spark, rows, "key string, no int, n int"),
        ["key"],
        [desc("no")],
        ["n"],
    )
    expected = [
        (key, -i, cumsum, sum(xs))
        for key, xs in groups.items()
        for i, cumsum in enumerate(accumulate(xs))
    ]
    assert_same_rows(result_df.select("key", "no", "n_upto", "n_total"), expected)
    assert (
        max(row["count"] for row in result_df.groupBy(SLICE_COL).count().collect())
        < 400
    )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_running_totals_on_small_input_without_group_keys(spark, count):
    result_df = add_running_totals(
        create_small_dataframe(spark, [(i,) for i in range(count)], "n int"),
        [],
        [col("n")],
        ["n"],
    )
    assert_same_rows(
        result_df.select("n_upto"), [(cumsum,) for cumsum in accumulate(range(count))]
    )


@pytest.mark.parametrize(
    "hot", ["2500.5D", "-1D", "double('inf')", "double('nan')", "NULL"]
)
def test_range_partitions_are_ordered_and_balanced_under_skew(spark, monkeypatch, hot):
    monkeypatch.setattr("boostframe.plans.running.SMALL_GROUP_ROWS", 2400)
    df = spark.range(0, 6000, 1, 4).selectExpr(
        f"IF(id % 5 = 0, {hot}, double(id)) AS value"
    )
    partitioned_df, num_slices = partition_by_range(df, "value", fan_out=4)
    rows = (
        partitioned_df.withColumn("task", spark_partition_id())
        .orderBy("value")
        .collect()
    )
    assert_same_rows(
        [(row.value,) for row in rows for _ in range(row[DUPLICATE_COUNT_COL])], df
    )
    slice_ids = [row[SLICE_COL] for row in rows]
    assert slice_ids == sorted(slice_ids) and len(set(slice_ids)) <= num_slices
    assert np.bincount([row.task for row in rows]).max() < 750


@pytest.mark.parametrize("values, all_counted_first", [(100, True), (1500, False)])
def test_range_partitioning_preaggregates_duplicates_when_row_count_halves(
    spark, values, all_counted_first
):
    partitioned_df, _ = partition_by_range(
        spark.range(0, 6000, 1, 4).selectExpr(f"id % {values} AS value"), "value"
    )
    assert ("Union" not in get_executed_plan(partitioned_df)) == all_counted_first
    assert_same_rows(
        partitioned_df.select("value", DUPLICATE_COUNT_COL),
        [(value, 6000 // values) for value in range(values)],
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("table_bytes", [100, BROADCAST_BYTES + 1, None])
def test_lookup_join_is_correct_and_balances_skewed_keys(spark, table_bytes):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS `the.key`"
    )
    lookup_df = spark.range(3000).selectExpr("id AS `the.key`", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["the.key"], table_bytes)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (table_bytes == 100)
    assert_same_rows(
        joined_df,
        [(key, -key if key and key < 3000 else None) for (key,) in df.collect()],
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 1800


@pytest.mark.parametrize("bins", [2, 7, 16])
def test_exact_cut_points_match_brute_force_quantiles(spark, bins):
    groups = {
        0: np.random.default_rng(0).geometric(0.1, 501) / 2,
        1: np.array([3.0, 1.0, 2.0]),
        2: np.array([4.0]),
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, xs in groups.items() for x in [*xs.tolist(), None]],
        "key int, x double",
    )
    expected = [
        (key, 0, cut_no, cut, len(values))
        for key, values in groups.items()
        for cut_no, cut in enumerate(brute_force.quantile_cuts(values, bins), 1)
    ]
    assert_same_rows(
        compute_cut_points(df, [col("x"), lit(None).cast("double")], bins, 0, ["key"]),
        expected,
    )


def test_approximate_cut_points_are_within_rank_tolerance(spark, odd_dir):
    cuts, flowers = (
        feature_cut_points(spark, odd_dir).toPandas(),
        run_sql(odd_dir, "FROM flowers").to_pandas(),
    )
    assert len(cuts) == 15 * len(MEASUREMENT_COLUMNS)
    for cut in cuts.itertuples():
        values = flowers[cut.feature_name][np.isfinite(flowers[cut.feature_name])]
        assert cut.value_count == len(values) and cut.cut_value in set(values)
        assert (
            (values < cut.cut_value).mean() - 0.01
            <= cut.cut_no / 16
            <= (values <= cut.cut_value).mean() + 0.01
        )


@pytest.mark.parametrize("count", [0, 5, 6])
def test_pagination_returns_each_row_once(spark, count):
    pages = [page["id"].to_pylist() for page in iter_pages(spark.range(count), "id", 3)]
    assert pages == [
        list(range(start, min(start + 3, count))) for start in range(0, count, 3)
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("count", [0, 9])
def test_partitioned_staging_preserves_rows_and_types(spark, count):
    df = spark.range(count).withColumn("part", col("id") % 3)
    staged_df = stage(df, "numbers", partition_by="part")
    assert staged_df.dtypes == df.dtypes and all(
        "/part=" in path for path in staged_df.inputFiles()
    )
    assert (
        sorted(staged_df.where("part = 1").collect()) == df.where("part = 1").collect()
    )


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_spark)
