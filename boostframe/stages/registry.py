"""Publishing, loading and describing saved models and pipelines."""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.ml import PipelineModel, Transformer, feature
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boostframe.sources.folders import MetadataFolder, VersionStore
from boostframe.stages.columns import (
    ThresholdBucketizer,
    SurrogateImputer,
    IndexToLabel,
)
from boostframe.stages.encoders import CategoryIndexerModel, FeatureAssembler
from boostframe.stages.models import (
    BoostedClassificationModel,
    BoostedModel,
    BoostedRegressionModel,
)
from boostframe.stages.saving import class_name, read_metadata, write_metadata

# Allowlist of loadable classes, which callers can extend. Prevents saved metadata from running arbitrary code.
STAGE_KINDS = {
    CategoryIndexerModel: "indexer",
    SurrogateImputer: "imputer",
    ThresholdBucketizer: "bucketizer",
    FeatureAssembler: "assembler",
    BoostedClassificationModel: "classifier",
    BoostedRegressionModel: "regressor",
    IndexToLabel: "labeller",
    feature.StringIndexerModel: "indexer",
    feature.ImputerModel: "imputer",
    feature.Bucketizer: "bucketizer",
    feature.OneHotEncoderModel: "one_hot_encoder",
    feature.StandardScalerModel: "scaler",
    feature.VectorAssembler: "assembler",
    feature.IndexToString: "labeller",
}
PIPELINE_CLASSES = (class_name(PipelineModel), "org.apache.spark.ml.PipelineModel")


def publish(
    spark: SparkSession, model: Transformer, path: str, also: Collection[type] = ()
) -> None:
    """Save a stage or pipeline, atomically replacing the version that `load` returns for `path`.

    Fails before writing anything if `load` would reject a stage given the same `also`, or if `path` contains a
    model saved directly by Spark ML, which Spark's own readers would continue to load.
    """
    if unsupported := {type(stage) for stage in _leaves(model)} - {*STAGE_KINDS, *also}:
        raise ValueError(
            f"stages of unknown kind could not be loaded again: {sorted(map(class_name, unsupported))}"
        )
    if MetadataFolder(spark, path).has("metadata"):
        raise FileExistsError(
            f"{path} holds a plain Spark ML save; publish to a new folder"
        )
    VersionStore(spark, path).publish(
        lambda output_path: _save(spark, model, output_path)
    )


def load(spark: SparkSession, path: str, also: Collection[type] = ()) -> Transformer:
    """Load the stage or pipeline last published at `path`, or saved there by Spark ML. `also` extends the allowlist."""
    model_path = (
        str(path)
        if MetadataFolder(spark, path).has("metadata")
        else VersionStore(spark, path).latest()
    )
    return _load(
        spark,
        model_path,
        {
            _get_saved_class_name(stage_class): stage_class
            for stage_class in (*STAGE_KINDS, *also)
        },
    )


def describe_pipeline(
    spark: SparkSession, pipeline: PipelineModel, with_labels: bool = False
) -> DataFrame:
    """Return one row per stage and output column, with its kind, uid, columns, labels and tree count.

    `with_labels` collects each `CategoryIndexerModel` dictionary into one row, so use it only for small dictionaries.
    """
    stage_dfs = (
        summary_df.select(
            lit(stage_no).alias("stage_no"),
            lit(STAGE_KINDS.get(type(stage), type(stage).__name__)).alias("kind"),
            lit(stage.uid).alias("uid"),
            lit(list(input_cols)).cast("array<string>").alias("input_cols"),
            lit(output_col).cast("string").alias("output_col"),
            (col("label_list") if with_labels else lit(None))
            .cast("array<string>")
            .alias("label_list"),
            col("tree_count").cast("int"),
        )
        for stage_no, stage in enumerate(pipeline.stages)
        for input_cols, output_col, summary_df in _describe_stage(spark, stage)
    )
    return reduce(DataFrame.union, stage_dfs)


def _describe_stage(
    spark: SparkSession, stage: Transformer
) -> list[tuple[Sequence[str], str | None, DataFrame]]:
    if isinstance(stage, CategoryIndexerModel):
        labels_expr = "sort_array(collect_list(struct(label_index, label_text))).label_text AS label_list"
        return [
            (
                [input_col],
                output_col,
                stage.dictionaries[input_col].entries.selectExpr(
                    labels_expr, "NULL AS tree_count"
                ),
            )
            for input_col, output_col in zip(
                stage.getInputCols(), stage.getOutputCols()
            )
        ]
    if isinstance(stage, BoostedModel):
        summary_df = stage.node_table(spark).nodes.selectExpr(
            "NULL AS label_list", "count_if(node_no = 0) AS tree_count"
        )
        return [([stage.getFeaturesCol()], stage.getPredictionCol(), summary_df)]
    input_cols = _get_column_names(stage, "inputCol")
    output_cols = _get_column_names(stage, "outputCol") or [None]
    inputs_per_output = (
        [[name] for name in input_cols] if len(output_cols) > 1 else [input_cols]
    )
    summary_df = spark.sql("SELECT NULL AS label_list, NULL AS tree_count")
    return [
        (names, output_col, summary_df)
        for names, output_col in zip(inputs_per_output, output_cols)
    ]


def _get_column_names(stage: Transformer, param: str) -> list[str]:
    if stage.hasParam(f"{param}s") and stage.isSet(f"{param}s"):
        return stage.getOrDefault(f"{param}s")
    return (
        [stage.getOrDefault(param)]
        if stage.hasParam(param) and stage.isDefined(param)
        else []
    )


def _leaves(model: Transformer) -> Iterator[Transformer]:
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            yield from _leaves(stage)
    else:
        yield model


def _get_saved_class_name(stage_class: type) -> str:
    name = class_name(stage_class)
    return (
        name.replace("pyspark", "org.apache.spark", 1)
        if issubclass(stage_class, JavaParams)
        else name
    )


def _get_stage_paths(path: str, uids: Sequence[str]) -> list[str]:
    num_digits = len(str(len(uids)))
    return [
        f"{path}/stages/{stage_no:0{num_digits}d}_{uid}"
        for stage_no, uid in enumerate(uids)
    ]


def _save(spark: SparkSession, model: Transformer, path: str) -> None:
    if not isinstance(model, PipelineModel):
        model.write().session(spark).save(path)
        return
    uids = [stage.uid for stage in model.stages]
    for stage, stage_path in zip(model.stages, _get_stage_paths(path, uids)):
        _save(spark, stage, stage_path)
    write_metadata(spark, path, model, {"stageUids": uids, "language": "Python"})


def _load(
    spark: SparkSession, path: str, allowed_classes: dict[str, type]
) -> Transformer:
    metadata = read_metadata(spark, path)
    if metadata["class"] in PIPELINE_CLASSES:
        stage_paths = _get_stage_paths(path, metadata["paramMap"]["stageUids"])
        return PipelineModel(
            [_load(spark, stage_path, allowed_classes) for stage_path in stage_paths]
        )._resetUid(metadata["uid"])
    if metadata["class"] not in allowed_classes:
        raise ValueError(f"{path} holds a stage of unknown kind {metadata['class']!r}")
    return allowed_classes[metadata["class"]].read().session(spark).load(path)
