"""Streaming recovery tests. Failures are injected after a batch is written but before its checkpoint commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boostframe import EnsembleStore, FeatureAssembler, Settings, score, train
from boostframe.queries import streams_sql
from boostframe.queries.streams import stream_model_refresh
from boostframe.sources.csv import read_fields
from boostframe.sources.ensembles import load_ensemble
from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import SCHEMAS, read_table, table_path
from boostframe.streaming import monitoring
from boostframe.streaming.learning import load_learned_trees, score_and_learn
from boostframe.streaming.serving import serve_requests, score_or_quarantine
from tests.builders import TWO_STUMPS, examples, make_training_data
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.result_columns import assert_result_schema


def bag_answers(stream, data_dir, path):
    return serve_requests(
        stream, EnsembleStore.read(stream.sparkSession, data_dir), path
    )


def hourly_classes(stream, data_dir, path):
    return monitoring.hourly_classes(
        stream, load_ensemble(stream.sparkSession, data_dir, "flower_main"), path
    )


def daily_quality(stream, _, path):
    return monitoring.daily_quality(stream, path)


def latest_scores(stream, _, path):
    return monitoring.latest_scores(stream, path).drop("scored_at")


def inject_failure_after_publish(patch, folder_name, failing_version):
    original_publish = VersionStore.publish

    def publish_then_fail(self, write, version=None):
        published = original_publish(self, write, version)
        if self.path.endswith(folder_name) and version == failing_version:
            raise OSError("a stop made up for the test")
        return published

    patch.setattr(VersionStore, "publish", publish_then_fail)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        pytest.param(
            bag_answers, "feature_bags", streams_sql.STREAM_BAG_SCORES_SQL, id="bags"
        ),
        pytest.param(
            hourly_classes,
            "flowers",
            streams_sql.STREAM_HOURLY_CLASSES_SQL,
            id="hourly",
        ),
        pytest.param(
            daily_quality, "score_log", streams_sql.STREAM_DAILY_QUALITY_SQL, id="daily"
        ),
        pytest.param(
            latest_scores,
            "score_log",
            streams_sql.STREAM_LATEST_SCORES_SQL,
            id="latest",
        ),
    ],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    source = pq.read_table(table_path(odd_dir, table))
    input_dir = tmp_path / "inbox"
    path = str(tmp_path / "job")
    input_dir.mkdir()

    def write_batch(batch_id):
        # Assign rows round-robin so duplicates and late records land in different micro-batches.
        pq.write_table(
            source.take(list(range(batch_id, source.num_rows, 3))),
            input_dir / f"{batch_id}.parquet",
        )

    stream = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    write_batch(0)
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_publish(patch, "table", 1)
        job(stream, odd_dir, path)
    write_batch(2)
    assert_matches_sql(job(stream, odd_dir, path), odd_dir, sql)


def test_streamed_csv_lines_are_scored_or_quarantined_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job():
        return score_or_quarantine(
            read_fields(spark.readStream, str(input_dir), ["id", "a", "b"]),
            {"id": "bigint", "a": "double", "b": "double"},
            lambda df: score(
                FeatureAssembler(inputCols=["a", "b"]).transform(df), TWO_STUMPS
            ),
            {"margin": "margins[0]"},
            str(tmp_path / "job"),
        )

    assert all(output_df.isEmpty() for output_df in run_job())
    (input_dir / "first.csv").write_text('1,0,0\n1,0,0\n\n2,2\n"x,y", 1,\n')
    run_job()
    (input_dir / "second.csv").write_text("3,2,?\n4,1,1,1\n")
    run_job()
    scored_df, quarantined_df = run_job()
    assert_same_rows(scored_df, [(1, -0.5), (1, -0.5), (3, 0.5)])
    assert_same_rows(
        quarantined_df,
        [("first.csv", "2,2"), ("first.csv", '"x,y", 1,'), ("second.csv", "4,1,1,1")],
    )


def test_incremental_training_applies_each_batch_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    x, y = make_training_data(2)
    df = examples(spark, x[:, :2], y)
    input_dir = str(tmp_path / "inbox")
    path = str(tmp_path / "job")
    batches = [df.where("id < 200"), df.where("id BETWEEN 200 AND 389")]
    batches.append(
        df.where("id >= 390").selectExpr("id", "features", "double(NULL) AS label")
    )
    settings = Settings(num_round=2, sketch_eps=0)
    models = [TWO_STUMPS]
    for batch_df in batches[:2]:
        models.append(train(batch_df, settings, start_from=models[-1]).ensemble)

    def write_batch_and_run(batch_df):
        batch_df.write.mode("append").parquet(input_dir)
        return score_and_learn(
            spark.readStream.schema(df.schema).parquet(input_dir),
            TWO_STUMPS,
            settings,
            path,
        )

    write_batch_and_run(batches[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_publish(patch, "model", 2)
        write_batch_and_run(batches[1])
    result_df = write_batch_and_run(batches[2])

    expected = [
        (row.id, version, row.probability)
        for version, (batch_df, model) in enumerate(zip(batches, models))
        for row in score(batch_df, model).collect()
    ]
    assert_same_rows(result_df.select("id", "model_version", "probability"), expected)
    assert_same_rows(load_learned_trees(spark, path).nodes, models[-1].to_arrow())
    assert set(
        pq.read_table(VersionStore(spark, f"{path}/model").folder(2))[
            "round_no"
        ].to_pylist()
    ) == {5, 6}


def test_model_refresh_is_complete_accurate_and_independent_of_file_layout(
    spark, odd_dir, tmp_path
):
    for name in ("saved_labels", "ensembles", "tree_nodes"):
        (tmp_path / f"{name}.parquet").symlink_to(table_path(odd_dir, name))
    read_table(spark, odd_dir, "flowers").repartition(7).write.parquet(
        table_path(tmp_path, "flowers")
    )
    scored_df = assert_result_schema(
        "stream_model_refresh", stream_model_refresh(spark, odd_dir)
    )
    assert_same_rows(stream_model_refresh(spark, str(tmp_path)), scored_df)
    pdf = scored_df.toPandas()
    assert sorted(pdf.flower_id) == sorted(
        run_sql(odd_dir, "FROM flowers")[0].to_pylist()
    )
    assert (
        pdf.model_version.nunique() >= 3
        and (pdf.model_rounds == 100 + 3 * pdf.model_version).all()
    )
    assert (pdf.prediction == pdf.class_index)[pdf.class_index.notna()].mean() >= 0.85
