import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, LongType, StructType

from boostframe.functions.vectors import wrap
from boostframe.operators import routing
from boostframe.operators.bags import (
    flatten_bags,
    regroup,
    regroup_in_pages,
    score_bags,
)
from boostframe.operators.routing import EnsembleRouter
from boostframe.operators.scoring import score
from boostframe.plans.joins import lookup_join
from boostframe.queries.bags import bag_margins_routed
from boostframe.queries.bags_sql import BAG_MARGINS_ROUTED_SQL
from boostframe.sources.ensembles import EnsembleStore, load_ensemble
from boostframe.sources.tables import read_table, create_small_dataframe
from tests.builders import NAN, TWO_STUMPS, get_executed_plan
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def bags(spark):
    dense = Vectors.dense
    sparse = Vectors.sparse(2, {0: 2.0})
    bag_vectors = [
        [dense(0, 0), dense(2, 1), dense(2, 0)],
        [],
        None,
        [dense(1, 0.5), None],
        [dense(NAN, NAN), dense([1])],
        [sparse],
    ]
    schema = (
        StructType().add("id", LongType()).add("array_features", ArrayType(VectorUDT()))
    )
    return spark.createDataFrame(list(enumerate(bag_vectors)), schema)


def test_score_bags_preserves_vector_positions(bags):
    scored_df = score_bags(bags, TWO_STUMPS)
    expected = [
        [[0.377541], [0.622459], [0.574443]],
        [],
        None,
        [[0.377541], None],
        [[0.425557], None],
        [[0.574443]],
    ]
    assert scored_df.columns == [
        *bags.columns,
        "arrayed_output",
    ] and "Exchange" not in get_executed_plan(scored_df)
    assert_same_rows(scored_df.drop("array_features"), list(enumerate(expected)), 1e-5)


def test_sparse_ml_vector_margins_match_across_row_bag_and_routed_scoring(spark, bags):
    sparse_df = bags.filter("id = 5").selectExpr(
        "*", "array_features[0] AS features", "1L AS ensemble_id"
    )
    scored_df = score_bags(score(sparse_df, TWO_STUMPS), TWO_STUMPS, as_margins=True)
    scored_df = EnsembleRouter(EnsembleStore.of(spark, {"stumps": TWO_STUMPS})).score(
        scored_df, output="routed", as_margins=True
    )
    scored_df = score_bags(
        scored_df, TWO_STUMPS, output="as_missing", as_margins=True, absent=NAN
    )
    actual_df = scored_df.select("margins", "arrayed_output", "routed", "as_missing")
    assert_same_rows(actual_df, [([0.3], [[0.3]], [[0.3]], [[0.5]])])


def test_flattening_ml_vectors_keeps_sparse_indices(bags):
    expected = [
        (3, 0, 2, None, [1.0, 0.5]),
        (3, 1, None, None, None),
        (5, 0, 2, [0], [2.0]),
    ]
    assert_same_rows(flatten_bags(bags.filter("id IN (1, 2, 3, 5)"), ["id"]), expected)


def test_score_bags_accepts_wrapped_arrays(spark):
    df = create_small_dataframe(
        spark, [([2.0, None],), (None,)], "features array<float>"
    )
    scored_df = score_bags(
        df.select(wrap(col("features")).alias("bag")),
        TWO_STUMPS,
        "bag",
        as_margins=True,
    )
    assert_same_rows(scored_df.drop("bag"), [([[0.5]],), ([None],)])


def test_score_bags_matches_flatten_score_regroup_and_join(spark, odd_dir):
    ensemble = load_ensemble(spark, odd_dir, "flower_main")
    bags_df = read_table(spark, odd_dir, "feature_bags").filter(
        "size(array_features) > 0"
    )
    entries_df = flatten_bags(bags_df.dropDuplicates(["bag_id"]), ["bag_id"])
    vectors_df = entries_df.withColumn(
        "features", expr("struct(width, indices, CAST(vals AS array<double>) AS vals)")
    )
    regrouped_df = regroup(
        score(vectors_df, ensemble),
        ["bag_id"],
        ["entry_no"],
        {"found": "margins"},
        expr("entry_no DIV 3"),
    )
    scored_df = score_bags(bags_df, ensemble, output="found", as_margins=True)
    assert_same_rows(
        lookup_join(bags_df, regrouped_df, ["bag_id"]).select("bag_id", "found"),
        scored_df.select("bag_id", "found"),
    )


def test_regroup_in_pages_preserves_order_across_pages(spark):
    df = create_small_dataframe(
        spark,
        [("hot", i) for i in range(9, -1, -1)] + [(None, 5)],
        "owner string, no int",
    )
    expected = [
        ("hot", 0, [0, 1, 2, 3]),
        ("hot", 1, [4, 5, 6, 7]),
        ("hot", 2, [8, 9]),
        (None, 0, [5]),
    ]
    assert_same_rows(
        regroup_in_pages(df, ["owner"], ["no"], {"numbers": "no"}, page_size=4),
        expected,
    )


@pytest.mark.parametrize("limit", ["PART_NODES", "PART_BYTES", "MAX_SHIPPED_ENSEMBLES"])
def test_store_too_large_to_broadcast_uses_sharded_cogroup(
    spark, odd_dir, monkeypatch, limit
):
    monkeypatch.setattr(routing, limit, 3)
    monkeypatch.setattr(routing, "VECTORS_PER_SHARD", 50)
    result_df = bag_margins_routed(spark, odd_dir)
    assert "FlatMapCoGroupsInArrow" in get_executed_plan(result_df)
    assert_matches_sql(result_df, odd_dir, BAG_MARGINS_ROUTED_SQL)
