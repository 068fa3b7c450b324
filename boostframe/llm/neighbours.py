"""Exact top-k search by inner product, implemented as a Voronoi kNN join (Lu et al., VLDB 2012).

Queries and candidates are assigned to Voronoi cells using the same pivots. Cell summaries give each query cell a
lower bound on the k-th best score of its queries. A candidate is then routed only to the groups of query cells where
it could reach that bound, and each group is scored in tiles of bounded size. Pivot selection affects the amount of
replication, never the result; if the data has no clusters, vectors are replicated to every group.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from boostframe.functions.columns import is_finite, named
from boostframe.llm.kernels import voronoi
from boostframe.llm.kernels.voronoi import top_k_in_tile, place, route
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import stage
from boostframe.sources.tables import create_small_dataframe


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    is_valid = forall(vector, is_finite)
    return when(
        is_valid,
        transform(vector, lambda component: floor(component.cast("double") * scale)),
    )


def top_k_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    max_pivots: int = 1024,
    group_queries: int = 1024,
    tile_candidates: int = 4096,
) -> DataFrame:
    """Return query_id, rank (one-based), vec_id and score for up to `k` highest inner products per query.

    Vectors are integer arrays, such as the output of `quantize`; shorter ones are zero-padded. Ties are broken by the
    smaller id, and scores that overflow 64 bits are clamped. Rows with a null id, vector or component are ignored, and
    duplicate rows count once. At most `max_pivots` sampled vectors, plus k + 1 per pivot, are collected to the driver.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    queries, candidates = (
        stage(_vectors(df, id_col, vector_col), "vectors")
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    (query_count, query_dim), (candidate_count, candidate_dim) = shapes
    if not query_count or not candidate_count:
        return create_small_dataframe(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(query_dim, candidate_dim, 1)
    sample = (
        candidates.orderBy(xxhash64("id"), "id")
        .limit(min(max_pivots, math.isqrt(candidate_count)))
        .toArrow()
    )
    pivots = spark.sparkContext.broadcast(
        voronoi.as_matrix(sample["vector"], dim).astype(float)
    )

    queries = stage(_assign_cells(queries, pivots), "placed-queries")
    cell_stats = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("distance"), F.min("norm"), F.max("norm"))
        .toArrow()
    )
    cell_stats = cell_stats.sort_by("cell")
    cell_stats = cell_stats.take(
        _order_pivots_by_proximity(pivots.value[cell_stats["cell"].to_numpy()])
    )
    cell_ids, queries_per_cell, *cell_bounds = (
        column.to_numpy() for column in cell_stats.columns
    )
    cells = voronoi.VoronoiCells(pivots.value[cell_ids], *cell_bounds)
    score_lower_bounds = voronoi.top_k_lower_bounds(
        cells, _nearest_to_pivots(_assign_cells(candidates, pivots), k + 1), k + 1
    )
    first_group, group_count = _group_cells(queries_per_cell, group_queries)

    routing = spark.sparkContext.broadcast(
        (tuple(cells), score_lower_bounds, first_group, group_count)
    )
    routed = stage(
        candidates.mapInArrow(
            lambda batches: route(batches, *routing.value), voronoi.ROUTED_SCHEMA
        ),
        "routed-vectors",
    )
    cell_groups = create_small_dataframe(
        spark,
        zip(cell_ids, first_group, group_count),
        "cell long, first_group long, group_count long",
    )
    scores = _solve(
        queries.join(broadcast(cell_groups), "cell").selectExpr(
            "*", "first_group + pmod(hash(id), group_count) AS group"
        ),
        routed.select("id", "vector", explode("groups").alias("group")),
        tile_candidates,
        lambda query_table, candidate_table: top_k_in_tile(
            query_table, candidate_table, k, dim, skip_own_id
        ),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(
            named(id_col).cast("long").alias("id"),
            named(vector_col).cast("array<long>").alias("vector"),
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .filter(
            col("id").isNotNull()
            & forall("vector", lambda component: component.isNotNull())
        )
    )


def _assign_cells(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    return vectors.mapInArrow(
        lambda batches: place(batches, pivots.value), voronoi.ASSIGNMENT_SCHEMA
    )


def _nearest_to_pivots(assignments: DataFrame, count: int) -> pa.Table:
    """Summarize the candidates by collecting the `count` vectors nearest to the pivot in each cell."""
    distance_rank = row_number().over(
        Window.partitionBy("cell").orderBy("distance", "id")
    )
    return (
        assignments.withColumn("nearness", distance_rank)
        .filter(col("nearness") <= count)
        .select("vector")
        .toArrow()
    )


def _order_pivots_by_proximity(pivots: np.ndarray) -> list[int]:
    """Return pivot indices in greedy nearest-neighbour order, since nearby cells need the same candidates."""
    order = [0]
    remaining = list(range(1, len(pivots)))
    while remaining:
        order.append(
            remaining.pop(
                np.square(pivots[remaining] - pivots[order[-1]]).sum(axis=1).argmin()
            )
        )
    return order


def _group_cells(
    queries_per_cell: np.ndarray, group_capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first group id and group count. Small cells share a group; large ones span several."""
    first_group = []
    group_count = -(-queries_per_cell // group_capacity)
    total_groups = remaining_capacity = 0
    for cell_size, num_groups in zip(queries_per_cell, group_count):
        if cell_size > remaining_capacity:
            total_groups = total_groups + num_groups
            remaining_capacity = group_capacity
        first_group.append(total_groups - num_groups)
        remaining_capacity -= cell_size
    return np.array(first_group), group_count


def _solve(
    queries: DataFrame, candidates: DataFrame, tile_candidates: int, score_tile
) -> DataFrame:
    """Hash-partition each group's candidates into tiles, replicate its queries to every tile, and score the tiles."""
    tile_counts = stage(
        candidates.groupBy("group").agg(
            ceil(F.count("*") / tile_candidates).alias("tiles")
        ),
        "tile-counts",
    )
    lookup_bytes = tile_counts.count() * ROW_OVERHEAD_BYTES

    def group_by_tile(df: DataFrame, tile_expr: str):
        tiled = lookup_join(df, tile_counts, ["group"], lookup_bytes).selectExpr(
            "id", "vector", "group", f"{tile_expr} AS tile"
        )
        return tiled.groupBy("group", "tile")

    query_tiles = group_by_tile(queries, "explode(sequence(0L, tiles - 1))")
    candidate_tiles = group_by_tile(candidates, "pmod(xxhash64(id), tiles)")
    return query_tiles.cogroup(candidate_tiles).applyInArrow(
        score_tile, voronoi.SCORE_SCHEMA
    )
