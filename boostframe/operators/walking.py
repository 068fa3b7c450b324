"""Tree traversal over a vector column, chunked to support ensembles of any size.

Small chunks use code generation, and larger ones are evaluated on Arrow batches. Most ensembles fit in one chunk.
A vector that is null or has the wrong length produces null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, zip_with

from boostframe.ensemble import Ensemble
from boostframe.functions import tree_sql
from boostframe.functions.trees import EnsembleChunk, chunk_ensemble
from boostframe.functions.vectors import as_array
from boostframe.kernels.scorer import Scorer
from boostframe.plans.lineage import materialize
from boostframe.sources.ensembles import NodeTable


def with_margins(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    features: str = "features",
    output: str = "margins",
) -> DataFrame:
    """Append the margins in class order."""
    return _traverse_trees(
        df,
        ensemble,
        features,
        output,
        tree_sql.margins_sql,
        Scorer.margins,
        "double",
        add_arrays,
    )


def with_leaf_numbers(
    df: DataFrame, ensemble: Ensemble | NodeTable, features: str, output: str
) -> DataFrame:
    """Append the node number of the leaf reached in each tree, in tree order."""
    build_sql = _per_tree_sql(tree_sql.leaf_number_sql)
    return _traverse_trees(
        df, ensemble, features, output, build_sql, Scorer.leaf_numbers, "int", concat
    )


def with_leaf_values(
    df: DataFrame, ensemble: Ensemble | NodeTable, features: str, output: str
) -> DataFrame:
    """Append the value of the leaf reached in each tree, in tree order."""
    build_sql = _per_tree_sql(tree_sql.leaf_value_sql)
    return _traverse_trees(
        df, ensemble, features, output, build_sql, Scorer.leaf_values, "double", concat
    )


def add_arrays(one: Column | str, other: Column | str) -> Column:
    return zip_with(one, other, lambda x, y: x + y)


def checkpoint_between_chunks(df: DataFrame, chunk: EnsembleChunk) -> DataFrame:
    """Checkpoint `df` between chunks to release the previous chunk. Streaming DataFrames must retain all chunks."""
    return df if chunk.is_last or df.isStreaming else materialize(df)


def _traverse_trees(
    df: DataFrame,
    ensemble: Ensemble | NodeTable,
    features: str,
    output: str,
    build_sql: Callable[[Ensemble], str],
    scorer_method: Callable,
    element_type: str,
    combine: Callable[[str, str], Column],
) -> DataFrame:
    for chunk_no, chunk in enumerate(chunk_ensemble(ensemble)):
        chunk_col = "_part" if chunk_no else output
        if tree_sql.fits_codegen_limit(chunk.ensemble):
            df = _with_sql_output(
                df, chunk.ensemble, features, chunk_col, build_sql(chunk.ensemble)
            )
        else:
            df = df.withColumn(
                chunk_col,
                chunk.per_vector(scorer_method, element_type, as_array(df, features)),
            )
        df = checkpoint_between_chunks(
            (
                df.withColumn(output, combine(output, chunk_col)).drop(chunk_col)
                if chunk_no
                else df
            ),
            chunk,
        )
    return df


def _per_tree_sql(build_tree_sql: Callable) -> Callable[[Ensemble], str]:
    return (
        lambda ensemble: f"array({', '.join(build_tree_sql(ensemble.header, tree.nodes) for tree in ensemble.trees)})"
    )


def _with_sql_output(
    df: DataFrame, ensemble: Ensemble, features: str, output: str, sql: str
) -> DataFrame:
    header = ensemble.header
    used_features = sorted(
        {split.feature_no for tree in ensemble.trees for split in tree.splits.values()}
    )
    feature_exprs = (
        f"{tree_sql.feature_value_sql(header, feature_no, '_vector')} AS {tree_sql.slot_name(feature_no)}"
        for feature_no in used_features
    )
    return (
        df.withColumn("_vector", as_array(df, features))
        .selectExpr(
            "*", f"size(_vector) = {header.num_features} AS _fits", *feature_exprs
        )
        .withColumn(output, expr(f"IF(_fits, {sql}, NULL)"))
        .drop("_vector", "_fits", *map(tree_sql.slot_name, used_features))
    )
