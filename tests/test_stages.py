import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Binarizer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from boostframe import (
    BoostedClassificationModel,
    BoostedClassifier,
    BoostedRegressionModel,
    BoostedRegressor,
    CategoryIndexer,
    FeatureAssembler,
    load,
    model_from,
    publish,
    unfitted,
)
from boostframe.ensemble import MULTICLASS, REGRESSION, Header
from boostframe.legacy.audit import reconcile_stages
from boostframe.sources.folders import VersionStore
from boostframe.sources.saved_chains import scan_saved_chains
from boostframe.sources.tables import create_small_dataframe
from boostframe.stages.registry import describe_pipeline
from boostframe.stages.retraining import trees_match
from tests.builders import TWO_STUMPS, examples, make_training_data, random_ensemble
from tests.comparing import assert_same_rows

INPUT_COLUMNS = ["sepal length", "sepal width"]


@pytest.fixture(scope="module")
def plants(spark):
    x, y = make_training_data(2)
    rows = [
        (*vector[:2], "tall" if label else "short")
        for vector, label in zip(x.tolist(), y)
    ]
    return create_small_dataframe(
        spark, rows, "`sepal length` double, `sepal width` double, class string"
    )


def outputs(pipeline, df):
    return [
        (*row.probability, row.prediction, float(row.label))
        for row in pipeline.transform(df).collect()
    ]


@pytest.mark.parametrize(
    "header, params",
    [
        (
            Header(MULTICLASS, 3, 3, 0.5, -1.0),
            {"thresholds": [0.2, 0.3, 0.5], "rawPredictionCol": "margins"},
        ),
        (
            Header(REGRESSION, 3, double_precision=True),
            {"predictionCol": "prévu", "labelCol": "fare"},
        ),
    ],
)
def test_model_publish_and_load_round_trip(spark, tmp_path, header, params):
    model = model_from(random_ensemble(0, header, 3, 3), **params)
    publish(spark, model_from(TWO_STUMPS), str(tmp_path))
    publish(spark, model, str(tmp_path))
    loaded = load(spark, str(tmp_path))
    assert (type(loaded), loaded.uid, loaded.chosen_params()) == (
        type(model),
        model.uid,
        model.chosen_params(),
    )
    assert (
        repr(loaded.header) == repr(header)
        and loaded.ensemble.trees == model.ensemble.trees
    )


def test_pipelines_interoperate_with_spark_ml_stages_and_persistence(
    spark, plants, tmp_path
):
    classifier = BoostedClassifier({"num_round": 3, "lambda": 2, "sketch_eps": 0})
    custom_stages = [
        CategoryIndexer(inputCols=["class"], outputCols=["label"]),
        FeatureAssembler(inputCols=INPUT_COLUMNS),
    ]
    spark_stages = [
        StringIndexer(inputCol="class", outputCol="label"),
        VectorAssembler(
            inputCols=INPUT_COLUMNS, outputCol="features", handleInvalid="keep"
        ),
    ]
    custom, mixed = (
        Pipeline(stages=[*encoders, classifier]).fit(plants)
        for encoders in (custom_stages, spark_stages)
    )
    publish(spark, custom, str(tmp_path / "own"))
    mixed.write().overwrite().save(str(tmp_path / "mixed"))
    reloaded = [
        PipelineModel.load(VersionStore(spark, tmp_path / "own").latest()),
        load(spark, tmp_path / "mixed"),
    ]
    for pipeline, original in zip(reloaded, (custom, mixed)):
        assert [stage.uid for stage in pipeline.stages] == [
            stage.uid for stage in original.stages
        ]
        assert_same_rows(
            outputs(pipeline, plants), outputs(custom, plants), tolerance=0
        )

    catalog_df = reconcile_stages(*scan_saved_chains(spark, str(tmp_path))).select(
        "uid", "folder_position", "status"
    )
    assert_same_rows(
        catalog_df,
        [
            (stage.uid, i, "ok")
            for pipeline in (custom, mixed)
            for i, stage in enumerate(pipeline.stages)
        ],
    )


def test_classifier_supports_spark_ml_tuning_and_evaluation(plants):
    assembler = VectorAssembler(
        inputCols=INPUT_COLUMNS, outputCol="features", handleInvalid="keep"
    )
    df = assembler.transform(plants.selectExpr("*", "double(class = 'tall') AS label"))
    classifier = BoostedClassifier().setNumRound(2)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    grid = ParamGridBuilder().addGrid(classifier.gamma, [1e9, 0]).build()
    tuned = TrainValidationSplit(
        estimator=classifier, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(df)
    assert tuned.validationMetrics[0] == 0.5 and tuned.validationMetrics[1] > 0.8


def test_unfitted_estimator_save_and_load_round_trip(spark, tmp_path):
    estimator = BoostedRegressor(
        {"alpha": 0.5, "labelCol": "fare"}, eta=0.2
    ).setFeaturesCol("x")
    estimator.save(str(tmp_path / "estimator"))
    assert (
        BoostedRegressor.load(str(tmp_path / "estimator")).chosen_params()
        == estimator.chosen_params()
    )


def test_num_classes_is_inferred_from_labels(spark):
    df = examples(spark, *make_training_data(4)).selectExpr("*", "id >= 300 AS watched")
    model = BoostedClassifier(
        num_round=30, eta=1, early_stopping_rounds=1, validationIndicatorCol="watched"
    ).fit(df)
    assert model.numClasses == 4 and model.ensemble.last_round < 30


def test_invalid_configuration_fails_fast(spark):
    df = examples(spark, *make_training_data(2))
    invalid_calls = {
        "unknown setting": lambda: BoostedClassifier(depth=3),
        "cannot train": lambda: BoostedRegressor()
        .setObjective("binary:logistic")
        .fit(df),
        "not among": lambda: model_from(TWO_STUMPS, featuresCol="Features").transform(
            df
        ),
        "already exist": lambda: model_from(
            TWO_STUMPS, predictionCol="label"
        ).transform(df),
        "3 thresholds": lambda: BoostedClassificationModel(
            TWO_STUMPS, thresholds=[1, 1, 1]
        ),
        "cannot be a": lambda: BoostedRegressionModel(TWO_STUMPS),
    }
    for message, invalid_call in invalid_calls.items():
        with pytest.raises(ValueError, match=message):
            invalid_call()


def test_load_rejects_unknown_class_in_metadata(spark, tmp_path):
    # Write fake metadata that references a class outside the allowlist.
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text(
        json.dumps({"class": "example.Other"})
    )
    with pytest.raises(ValueError, match="unknown kind"):
        load(spark, str(tmp_path))


def test_publish_rejects_unsupported_stage_unless_allowlisted(spark, tmp_path):
    path = str(tmp_path)
    label_decoder = IndexToString(inputCol="a", outputCol="b", labels=["no", "yes"])
    publish(spark, PipelineModel([label_decoder]), path)
    pipeline = PipelineModel([Binarizer(inputCol="x", outputCol="a"), label_decoder])
    with pytest.raises(ValueError, match="Binarizer"):
        publish(spark, pipeline, path)
    assert [stage.uid for stage in load(spark, path).stages] == [label_decoder.uid]
    publish(spark, pipeline, path, also=[Binarizer])
    stages_df = describe_pipeline(spark, load(spark, path, also=[Binarizer])).select(
        "kind", "input_cols", "output_col"
    )
    assert_same_rows(stages_df, [("Binarizer", ["x"], "a"), ("labeller", ["a"], "b")])


def test_publish_rejects_path_containing_unversioned_model(spark, tmp_path):
    path = str(tmp_path / "chain")
    PipelineModel([model_from(TWO_STUMPS)]).save(path)
    with pytest.raises(FileExistsError):
        publish(spark, model_from(TWO_STUMPS), path)


def test_loaded_pipeline_retrains_with_saved_settings(spark, plants, tmp_path):
    indexer = (
        CategoryIndexer()
        .setInputCol("class")
        .setOutputCol("target")
        .setHandleInvalid("keep")
    )
    assembler = FeatureAssembler().setInputCols(INPUT_COLUMNS).setOutputCol("vector")
    params = {
        "num_round": 2,
        "subsample": 0.7,
        "seed": 2**60 + 1,
        "sketch_eps": 0,
        "missing": -1,
    }
    pipeline = Pipeline(
        stages=[
            indexer,
            assembler,
            BoostedClassifier(params, featuresCol="vector", labelCol="target"),
        ]
    )
    publish(spark, pipeline.fit(plants), str(tmp_path))
    loaded = load(spark, str(tmp_path))
    assert {
        name: getattr(loaded.stages[-1].settings, name) for name in params
    } == params
    saved_nodes, retrained_nodes, subset_nodes = (
        model.stages[-1].node_table(spark)
        for model in (loaded, *map(unfitted(loaded).fit, (plants, plants.limit(300))))
    )
    assert trees_match(saved_nodes, retrained_nodes) and not trees_match(
        saved_nodes, subset_nodes
    )
