"""Migrate legacy pipelines to the current format without retraining, individually or as a whole store."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from boostframe.legacy.folders import decode_stage_folders, read_folder_store
from boostframe.legacy.format import CLASS_SUFFIX_PATTERNS, STAGE_ERRORS, decode_stages
from boostframe.operators.dictionaries import (
    INLINE_LABEL_BYTES,
    INLINE_LABELS,
    LabelDictionary,
)
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import materialize
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import read_table, table_path
from boostframe.stages.columns import (
    ThresholdBucketizer,
    SurrogateImputer,
    IndexToLabel,
)
from boostframe.stages.encoders import CategoryIndexerModel, FeatureAssembler
from boostframe.stages.models import BoostedClassificationModel, BoostedRegressionModel

logger = logging.getLogger(__name__)

ENCODER_KINDS = ("indexer", "imputer", "bucketizer", "assembler")
MODEL_KINDS = ("classifier", "regressor")
# Pipeline rejection reasons in priority order; the first that applies is reported.
REJECTION_REASONS = (
    "no_stages",
    STAGE_ERRORS[0],
    "bad_positions",
    *STAGE_ERRORS[1:],
    "no_trees",
)


class InvalidPipelineError(ValueError):
    """Raised when a saved pipeline cannot be rebuilt."""


@dataclass(frozen=True)
class StoredChain:
    """Validated, ordered stage metadata for one pipeline. Label lists and trees remain in their tables."""

    name: str
    descriptions: list[Row]
    stages: DataFrame
    ensembles: EnsembleStore

    @classmethod
    def from_old_store(
        cls, spark: SparkSession, folder: str, name: str
    ) -> "StoredChain":
        pipeline = _get_single_pipeline(
            read_table(spark, folder, "saved_chains").select("chain_id", "chain_name"),
            name,
        )
        stages = read_table(spark, folder, "saved_stages").filter(
            col("chain_id") == pipeline.chain_id
        )
        return cls._checked(
            name, decode_stages(stages), EnsembleStore.read(spark, folder)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, ensembles: EnsembleStore
    ) -> "StoredChain":
        """Load a pipeline saved as a directory tree. Its boosted stages reference trees in `ensembles`."""
        root, _, name = str(folder).rstrip("/").rpartition("/")
        _, stages = read_folder_store(spark, root or ".", only=name)
        return cls._checked(name, decode_stage_folders(stages, ensembles), ensembles)

    @classmethod
    def from_migrated_store(
        cls, spark: SparkSession, path: str, name: str
    ) -> "StoredChain":
        store = MigratedStore.read(spark, path)
        pipeline = _get_single_pipeline(
            store.report.select("chain_id", "chain_name", "status"), name
        )
        if pipeline.status != "migrated":
            raise InvalidPipelineError(f"chain {name}: {pipeline.status}")
        stages = store.stages.filter(col("chain_id") == pipeline.chain_id)
        return cls._checked(
            name, stages.withColumn("fault", lit(None)), store.ensembles
        )

    @classmethod
    def _checked(
        cls, name: str, stages: DataFrame, ensembles: EnsembleStore
    ) -> "StoredChain":
        stages = materialize(stages.hint("rebalance")).coalesce(1)
        stage_metadata = stages.selectExpr(
            "* EXCEPT (label_list)",
            "array_size(label_list) AS label_count",
            "octet_length(concat_ws('', label_list)) AS label_bytes",
            f"IF(label_count <= {INLINE_LABELS} AND label_bytes <= {INLINE_LABEL_BYTES}, label_list, NULL) AS labels",
        )
        descriptions = stage_metadata.orderBy("position").collect()
        errors = {
            stage.fault or (None if stage.kind else "unknown_kind")
            for stage in descriptions
        } - {None}
        if not descriptions:
            errors.add("no_stages")
        if [stage.position for stage in descriptions] != list(range(len(descriptions))):
            errors.add("bad_positions")
        if errors:
            raise InvalidPipelineError(
                f"chain {name}: {min(errors, key=REJECTION_REASONS.index)}"
            )
        return cls(name, descriptions, stages, ensembles)

    def training_params(self) -> dict[str, str]:
        """Return the training parameters of the pipeline's last boosted stage."""
        param_maps = [
            stage.training_params
            for stage in self.descriptions
            if stage.kind in MODEL_KINDS
        ]
        if not param_maps or param_maps[-1] is None:
            raise InvalidPipelineError(
                f"chain {self.name} has no readable training settings"
            )
        return param_maps[-1]

    def rebuild(
        self,
        kinds: Collection[str] = (*CLASS_SUFFIX_PATTERNS, *MODEL_KINDS),
        allow_lost_labels: bool = False,
    ) -> PipelineModel:
        """Build a fitted pipeline from the stages of the given kinds, preserving their saved UIDs.

        An indexer with no label list raises unless `allow_lost_labels` is set; it then treats every value as unseen.
        """
        selected_stages = [stage for stage in self.descriptions if stage.kind in kinds]
        if unlabeled_uids := [
            stage.uid
            for stage in selected_stages
            if stage.kind == "indexer" and stage.label_count is None
        ]:
            if not allow_lost_labels:
                raise InvalidPipelineError(
                    f"chain {self.name}: the labels of {unlabeled_uids} are lost"
                )
            logger.warning(
                "chain %s: the labels of %s are lost", self.name, unlabeled_uids
            )
        return PipelineModel(
            [self._build(stage).with_uid(stage.uid) for stage in selected_stages]
        )

    def _build(self, stage: Row) -> Transformer:
        if stage.kind in MODEL_KINDS:
            return self._build_model(stage)
        if not stage.input_cols or None in stage.input_cols or stage.output_col is None:
            raise InvalidPipelineError(
                f"chain {self.name}: {stage.uid} does not name its columns"
            )
        if stage.kind == "assembler":
            return FeatureAssembler(
                inputCols=stage.input_cols, outputCol=stage.output_col
            )
        column_params = {"inputCol": stage.input_cols[0], "outputCol": stage.output_col}
        if stage.kind == "indexer":
            labels = self._dictionary(stage)
            deduplicated_entries = labels.entries.groupBy("label_text").agg(
                F.min("label_index").alias("label_index")
            )
            dictionaries = {
                stage.input_cols[0]: replace(labels, entries=deduplicated_entries)
            }
            return CategoryIndexerModel(
                dictionaries, **column_params, handleInvalid=stage.handle_invalid
            )
        if stage.kind == "imputer" and stage.surrogate is not None:
            return SurrogateImputer(**column_params, surrogate=stage.surrogate)
        if stage.kind == "bucketizer" and stage.limits is not None:
            return ThresholdBucketizer(**column_params, limits=stage.limits)
        if stage.kind == "labeller" and stage.label_count is not None:
            return IndexToLabel(self._dictionary(stage), **column_params)
        raise InvalidPipelineError(
            f"chain {self.name}: the fitted values of {stage.uid} are lost"
        )

    def _dictionary(self, stage: Row) -> LabelDictionary:
        stage_df = self.stages.filter(col("position") == stage.position)
        entries = stage_df.select(
            posexplode("label_list").alias("label_index", "label_text")
        )
        return LabelDictionary(
            entries, stage.label_count or 0, stage.label_bytes, stage.labels
        )

    def _build_model(self, stage: Row) -> Transformer:
        try:
            ensemble = self.ensembles.with_id(stage.ensemble_id)
        except LookupError as error:
            raise InvalidPipelineError(f"chain {self.name}: no_trees") from error
        if ensemble.header.num_classes != stage.num_classes:
            raise InvalidPipelineError(
                f"chain {self.name}: the {ensemble.header.task} ensemble does not fit {stage.uid}"
            )
        params = {
            "training_params": stage.training_params,
            "featuresCol": stage.features_col,
            "labelCol": stage.label_col,
            "predictionCol": stage.prediction_col,
        }
        if stage.kind == "regressor":
            return BoostedRegressionModel(ensemble, **params)
        return BoostedClassificationModel(
            ensemble,
            **params,
            rawPredictionCol=stage.raw_prediction_col,
            thresholds=stage.thresholds,
        )


def validate_pipelines(
    pipelines: DataFrame, decoded_stages: DataFrame, ensembles: EnsembleStore
) -> DataFrame:
    """Return each pipeline's `stage_count` and `status`, which is 'migrated' or one of `REJECTION_REASONS`."""
    ensemble_ids = ensembles.headers.selectExpr("ensemble_id", "true AS has_trees")
    stages = lookup_join(
        decoded_stages,
        ensemble_ids,
        ["ensemble_id"],
        table_bytes=ensemble_ids.count() * ROW_OVERHEAD_BYTES,
    )
    validation_results = stages.groupBy("chain_id").agg(
        count("*").alias("stage_count"),
        expr(
            "count(DISTINCT position) != count(*) OR max(position) != count(*) - 1 AS bad_positions"
        ),
        bool_or(col("kind").isin(*MODEL_KINDS) & col("has_trees").isNull()).alias(
            "no_trees"
        ),
        *(expr(f"bool_or(fault = '{error}') AS {error}") for error in STAGE_ERRORS),
    )
    when_clauses = " ".join(
        f"WHEN {reason} THEN '{reason}'" for reason in REJECTION_REASONS
    )
    return (
        pipelines.join(validation_results, "chain_id", "left")
        .withColumn("no_stages", col("stage_count").isNull())
        .selectExpr(
            "chain_id",
            "chain_name",
            f"CASE {when_clauses} ELSE 'migrated' END AS status",
            "int(coalesce(stage_count, 0)) AS stage_count",
        )
    )


@dataclass(frozen=True)
class MigratedStore:
    """A store of migrated pipelines in the current format. Only `report` also includes rejected pipelines."""

    report: DataFrame
    stages: DataFrame
    ensembles: EnsembleStore

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "MigratedStore":
        version_dir = VersionStore(spark, path).latest()
        report, stages = (
            spark.read.parquet(table_path(version_dir, name))
            for name in ("report", "stages")
        )
        return cls(report, stages, EnsembleStore.read(spark, version_dir))

    def listing(self) -> DataFrame:
        """Return one row per migrated stage (columns, fitted values, `node_count`) and one per rejected pipeline."""
        node_counts = self.ensembles.nodes.groupBy("ensemble_id").agg(
            count("*").alias("nodes")
        )
        stages = lookup_join(
            self.stages,
            node_counts,
            ["ensemble_id"],
            self.ensembles.headers.count() * ROW_OVERHEAD_BYTES,
        )
        is_model = col("kind").isin(*MODEL_KINDS)
        return self.report.join(stages, "chain_id", "left").select(
            "chain_name",
            "status",
            col("position").cast("int").alias("stage_no"),
            "uid",
            when(is_model, array("features_col"))
            .otherwise(col("input_cols"))
            .alias("input_cols"),
            when(is_model, col("prediction_col"))
            .otherwise(col("output_col"))
            .alias("output_col"),
            *("label_list", "surrogate", "thresholds", "num_classes"),
            when(is_model, zeroifnull("nodes")).alias("node_count"),
        )


def migrate_store(
    spark: SparkSession, legacy_path: str, output_path: str
) -> MigratedStore:
    """Migrate every valid pipeline in a legacy table-based store, along with the trees it references.

    The new store is published atomically, so an interruption or rerun cannot drop or duplicate a pipeline.
    """
    pipelines, stages = (
        read_table(spark, legacy_path, name)
        for name in ("saved_chains", "saved_stages")
    )
    return _publish_store(
        pipelines,
        decode_stages(stages),
        EnsembleStore.read(spark, legacy_path),
        output_path,
    )


def migrate_folder_store(
    spark: SparkSession, root: str, ensembles: EnsembleStore, output_path: str
) -> MigratedStore:
    """Migrate the pipeline directories under `root` like `migrate_store`, looking up their trees in `ensembles`."""
    pipelines, stages = read_folder_store(spark, root)
    named_pipelines = pipelines.selectExpr("chain_id", "chain_id AS chain_name")
    return _publish_store(
        named_pipelines, decode_stage_folders(stages, ensembles), ensembles, output_path
    )


def _publish_store(
    pipelines: DataFrame, decoded_stages: DataFrame, ensembles: EnsembleStore, path: str
) -> MigratedStore:
    spark, decoded_stages = pipelines.sparkSession, materialize(decoded_stages)
    statuses = materialize(validate_pipelines(pipelines, decoded_stages, ensembles))

    def write_version(version_dir: str) -> None:
        valid_stages = decoded_stages.filter("fault IS NULL").join(
            statuses.filter("status = 'migrated'"), "chain_id", "semi"
        )
        valid_stages.drop("fault").write.parquet(table_path(version_dir, "stages"))
        stages = spark.read.schema(valid_stages.schema).parquet(
            table_path(version_dir, "stages")
        )

        referenced_ids = stages.select("ensemble_id").distinct()
        filtered_tables = (
            table.join(referenced_ids, "ensemble_id", "semi")
            for table in (ensembles.headers, ensembles.nodes)
        )
        EnsembleStore(*filtered_tables).append_to(version_dir)

        ordered_uids = expr(
            "sort_array(collect_list(struct(position, uid))).uid AS stage_uids"
        )
        report = statuses.join(
            stages.groupBy("chain_id").agg(ordered_uids), "chain_id", "left"
        )
        report.write.parquet(table_path(version_dir, "report"))

    VersionStore(spark, path).publish(write_version)
    return MigratedStore.read(spark, path)


def _get_single_pipeline(pipelines: DataFrame, name: str) -> Row:
    matches = pipelines.filter(col("chain_name") == name).take(2)
    if len(matches) != 1:
        raise LookupError(
            f"the store has {'more than one' if matches else 'no'} chain {name!r}"
        )
    return matches[0]
