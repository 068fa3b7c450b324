"""Cross-validation, grid search and per-group training. Models in the same call share passes over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from boostframe.functions.columns import named
from boostframe.plans.joins import lookup_join
from boostframe.plans.lineage import materialize, scratch_path
from boostframe.plans.paging import iter_pages
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import create_small_dataframe
from boostframe.training.booster import Candidate
from boostframe.training.boosting import TrainingResult, train_candidates
from boostframe.training.settings import Settings
from boostframe.training.validation import NoUsableRowsError

# Maximum groups per training batch. A batch's models are held in memory together and share passes over the data.
GROUPS_PER_WAVE = 512


def cross_validate(
    rows: DataFrame,
    settings: Settings,
    fold: Column,
    num_folds: int,
    features: str = "features",
    label: str = "label",
) -> list[TrainingResult]:
    """Run k-fold cross-validation. Model k is validated on fold k; its bin edges and trees use only the other folds."""
    folds_df = rows.select(named(features), named(label), fold.alias("_fold")).filter(
        col("_fold").between(0, num_folds - 1)
    )
    # Replicate the rows per model, because each model has its own bin edges.
    replicated_df = folds_df.withColumn(
        "_model", explode(sequence(lit(0), lit(num_folds - 1)))
    )
    candidates = [
        Candidate(settings, 2 * model_no, 2 * model_no + 1)
        for model_no in range(num_folds)
    ]
    return train_candidates(
        replicated_df,
        candidates,
        expr("2 * _model + int(_fold = _model)"),
        features,
        label,
    )


def search_param_grid(
    rows: DataFrame,
    grid: Sequence[Settings],
    validation: Column,
    features: str = "features",
    label: str = "label",
) -> tuple[list[TrainingResult], int]:
    """Train one model per entry in `grid`.

    Return the results and the index of the one with the lowest validation loss, choosing the first on ties.
    """
    candidates = [Candidate(settings, 0, 1) for settings in grid]
    results = train_candidates(
        rows, candidates, when(validation, 1).otherwise(0), features, label
    )
    if not results[0].valid_rows:
        raise NoUsableRowsError("there are no validation rows")
    losses = [result.history[result.kept_rounds - 1].valid_loss for result in results]
    return results, losses.index(min(losses))


def train_per_group(
    rows: DataFrame,
    group_col: str,
    settings: Settings,
    output_path: str,
    min_rows: int = 1,
    features: str = "features",
    label: str = "label",
) -> EnsembleStore:
    """Train and publish one ensemble per group with at least `min_rows` rows, named after its `group_col` value.

    Each model is the same as if it were trained on its group alone. No group is collected or moved to a single
    task: rows are distributed across all tasks regardless of group size.
    """
    spark = rows.sparkSession
    rows = rows.select(
        named(group_col).cast("string").alias("group_name"),
        named(features),
        named(label),
    )
    group_counts_df = (
        rows.filter("group_name IS NOT NULL").groupBy("group_name").count()
    )
    groups_df = materialize(
        group_counts_df.filter(col("count") >= min_rows).select("group_name")
    )
    if groups_df.count() > GROUPS_PER_WAVE:
        rows = _materialize_sorted_by_group(rows)

    def train_and_write(folder: str) -> None:
        next_id = 1
        for page in iter_pages(groups_df, "group_name", GROUPS_PER_WAVE):
            names = page["group_name"].to_pylist()
            group_lookup_df = create_small_dataframe(
                spark, enumerate(names), "group_no int, group_name string"
            )
            in_range_df = rows.filter(col("group_name").between(names[0], names[-1]))
            batch_df = lookup_join(
                in_range_df, group_lookup_df, ["group_name"], page.nbytes
            )
            candidates = [
                Candidate(settings, group_no) for group_no in range(len(names))
            ]
            results = train_candidates(
                batch_df, candidates, col("group_no"), features, label
            )
            ensembles = {name: result.ensemble for name, result in zip(names, results)}
            EnsembleStore.of(spark, ensembles, next_id).append_to(folder)
            next_id += len(names)
        if next_id == 1:
            EnsembleStore.of(spark, {}).append_to(folder)

    versions = VersionStore(spark, output_path)
    versions.publish(train_and_write)
    return EnsembleStore.read(spark, versions.latest())


def _materialize_sorted_by_group(rows: DataFrame) -> DataFrame:
    """Materialize the rows sorted by group, so each batch can use Parquet statistics to skip other groups."""
    path = scratch_path(rows.sparkSession, "grouped_rows")
    partitioned_df = rows.withColumn("origin", spark_partition_id()).repartitionByRange(
        "group_name", "origin"
    )
    partitioned_df.drop("origin").sortWithinPartitions("group_name").write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
