import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from boostframe.llm.kernels import voronoi
from boostframe.llm.neighbours import quantize, top_k_join
from boostframe.llm.queries import nearest_embeddings
from boostframe.llm.queries_sql import NEAREST_EMBEDDINGS_SQL
from boostframe.sources.tables import create_small_dataframe
from tests.comparing import assert_matches_sql
from tests.llm.corpus import add_conflicting_columns


def table(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, vector array<long>"
        ).repartition(3)
    )


def brute_force_neighbours(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize("spread", [3, 300])
def test_matches_brute_force_with_skewed_vectors_and_small_tiles(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-200, 200, (8, 6))[rng.integers(8, size=600)] + rng.integers(
        -spread, spread, (600, 6)
    )
    vectors[::3], vectors[7] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    actual = top_k_join(
        table(spark, rows[::7]),
        table(spark, rows),
        group_queries=8,
        tile_candidates=100,
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_neighbours(
        rows[::7], rows, 5
    )


def test_routes_candidates_only_to_relevant_query_groups():
    pivots = np.array([[100.0, 0], [0, 100]])
    cells = voronoi.VoronoiCells(
        pivots, np.full(2, 3.0), np.full(2, 98.0), np.full(2, 102.0)
    )
    lower_bounds = voronoi.top_k_lower_bounds(
        cells, pa.table({"vector": [[99, 1], [98, 0], [1, 99], [0, 98]]}), 2
    )
    batch = pa.record_batch(
        {"id": range(4), "vector": [[97, 5], [5, 97], [-50, -50], [200, 200]]}
    )
    (routed,) = voronoi.route(
        [batch], cells, lower_bounds, np.array([0, 1]), np.array([1, 2])
    )
    assert routed["groups"].to_pylist() == [[0], [1, 2], [], [0, 1, 2]]


def test_handles_nulls_duplicates_ragged_vectors_overflow_and_too_few_candidates(spark):
    valid_rows = [(0, [2**31 + 1, 1]), (1, [2**31 - 1]), (2, []), (3, [-1, 2, 3])]
    edge_case_df = table(
        spark, [*valid_rows, valid_rows[1], (None, [9, 9]), (4, None), (5, [1, None])]
    )
    assert sorted(
        map(tuple, top_k_join(edge_case_df, edge_case_df).collect())
    ) == brute_force_neighbours(valid_rows, valid_rows, 5)
    single_row_df = table(spark, [(0, [2**40])])
    empty_df = table(spark, [])
    assert (
        top_k_join(single_row_df, single_row_df).collect()
        == top_k_join(single_row_df, empty_df).collect()
        == top_k_join(empty_df, single_row_df).collect()
        == []
    )
    assert tuple(
        top_k_join(single_row_df, single_row_df, skip_own_id=False).first()
    ) == (0, 1, 0, 2**63 - 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        (None,),
        ([None],),
        ([float("nan")],),
        ([1.0, float("-inf")],),
    ]
    actual = (
        create_small_dataframe(spark, rows, "embedding array<float>")
        .select(quantize(col("embedding")))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        nearest_embeddings(spark, data_dir), data_dir, NEAREST_EMBEDDINGS_SQL
    )
