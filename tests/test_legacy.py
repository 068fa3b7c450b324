"""Test legacy model store parsing and migration against a row-by-row reference implementation."""

import io
import json
import re
import struct
from collections import defaultdict

import pytest

from boostframe import load
from boostframe.legacy.format import get_param, with_metadata
from boostframe.legacy.migration import InvalidPipelineError, StoredChain, migrate_store
from boostframe.queries import store
from boostframe.queries.ingest_sql import FLOWER_CSV_LOAD_SQL
from boostframe.queries.shared_sql import pipeline_stages_sql
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.folders import VersionStore
from boostframe.sources.tables import (
    SCHEMAS,
    read_table,
    create_small_dataframe,
    table_path,
)
from boostframe.workflows.chains import migrate_chain
from tests import brute_force
from tests.builders import metadata
from tests.comparing import assert_same_rows, to_row_tuples, run_sql
from tests.result_columns import assert_result_schema


def infer_model_kind(folder):
    if "Boosted" not in folder:
        return "encoder"
    return (
        "classifier"
        if "Classification" in folder
        else "regressor" if "Regression" in folder else None
    )


def read_payload(stage):
    """Decode a stage's binary payload, or return None if it is truncated or has an invalid threshold count.

    Returns the features, label, prediction and raw prediction column names, the thresholds and the class count.
    """
    stream = io.BytesIO(stage["payload"] or b"")

    def read_value(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))[0]

    def read_string():
        return read_value(f"{read_value('>H')}s").decode()

    try:
        _, *columns = read_string(), read_string(), read_string(), read_string()
        if infer_model_kind(stage["folder"]) == "regressor":
            return *columns, None, None, None
        raw_col, count = read_string(), read_value(">i")
        return (
            None
            if count < -1
            else (
                *columns,
                raw_col,
                None if count < 0 else [read_value(">d") for _ in range(count)],
                2,
            )
        )
    except struct.error:
        return None


def is_json(text):
    try:
        json.loads(text or "")
    except ValueError:
        return False
    return True


def expected_migration_status(stages, ensemble_ids):
    if not stages:
        return "no_stages"
    if not all(re.fullmatch("[0-9]+_[^_]+_[^_]+", stage["folder"]) for stage in stages):
        return "bad_folder"
    if sorted(int(stage["folder"].split("_")[0]) for stage in stages) != list(
        range(len(stages))
    ):
        return "bad_positions"
    if not all(infer_model_kind(stage["folder"]) for stage in stages):
        return "unknown_kind"
    model_stages = [
        stage for stage in stages if infer_model_kind(stage["folder"]) != "encoder"
    ]
    if not all(
        is_json(stage["meta_json"])
        for stage in stages
        if infer_model_kind(stage["folder"]) == "encoder"
    ):
        return "bad_metadata"
    if not all(map(read_payload, model_stages)):
        return "bad_payload"
    return (
        "migrated"
        if all(stage["ensemble_id"] in ensemble_ids for stage in model_stages)
        else "no_trees"
    )


def expected_settings(data_dir):
    return [
        (
            stage["stage_id"],
            kind,
            bool(read_payload(stage)),
            *(read_payload(stage) or [None] * 6),
        )
        for stage in run_sql(data_dir, "FROM saved_stages").to_pylist()
        if (kind := infer_model_kind(stage["folder"])) in ("classifier", "regressor")
    ]


def expected_report(data_dir):
    stages_by_pipeline = defaultdict(list)
    ensemble_ids = set(run_sql(data_dir, "FROM ensembles")[0].to_pylist())
    for stage in run_sql(
        data_dir,
        "FROM saved_stages ORDER BY try_cast(split_part(folder, '_', 1) AS int)",
    ).to_pylist():
        stages_by_pipeline[stage["chain_id"]].append(stage)
    report = []
    for pipeline_id in run_sql(data_dir, "FROM saved_chains")[0].to_pylist():
        status = expected_migration_status(
            stages_by_pipeline[pipeline_id], ensemble_ids
        )
        uids = [
            stage["folder"].partition("_")[2]
            for stage in stages_by_pipeline[pipeline_id]
        ]
        report.append(
            (pipeline_id, status, len(uids), uids if status == "migrated" else None)
        )
    return report


def test_decoded_payloads_match_reference_exactly(spark, odd_dir):
    decoded_df = assert_result_schema(
        "legacy_model_settings", store.legacy_model_settings(spark, odd_dir)
    )
    assert_same_rows(decoded_df, expected_settings(odd_dir), tolerance=0)


def test_migration_reports_first_error_per_pipeline(spark, odd_dir):
    report_df = assert_result_schema(
        "model_store_migrate", store.model_store_migrate(spark, odd_dir)
    )
    assert_same_rows(report_df, expected_report(odd_dir))


def test_rerun_after_failure_stores_each_valid_pipeline_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("a stop made up for the test")

    path = str(tmp_path)
    migrate_store(spark, odd_dir, path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(EnsembleStore, "append_to", fail_write)
        migrate_store(spark, odd_dir, path)
    migrate_store(spark, odd_dir, path)

    stages_df = spark.read.parquet(
        f"{VersionStore(spark, path).latest()}/stages.parquet"
    )
    expected = [
        (pipeline_id, *stage)
        for pipeline_id, *_, uids in expected_report(odd_dir)
        for stage in enumerate(uids or [])
    ]
    assert_same_rows(stages_df.select("chain_id", "position", "uid"), expected)
    assert_same_rows(
        stages_df.filter("kind = 'classifier'").select("num_classes").distinct(), [(2,)]
    )

    passengers_df = read_table(spark, odd_dir, "passengers")
    legacy_pipeline = StoredChain.from_old_store(
        spark, odd_dir, "passenger_legacy"
    ).rebuild()
    migrated_pipeline = StoredChain.from_migrated_store(
        spark, path, "passenger_legacy"
    ).rebuild()
    assert_same_rows(
        migrated_pipeline.transform(passengers_df),
        legacy_pipeline.transform(passengers_df),
        tolerance=0,
    )
    with pytest.raises(InvalidPipelineError, match="bad_metadata"):
        StoredChain.from_migrated_store(spark, path, "odd_2")


def test_migrated_flower_pipeline_matches_reference_scores(spark, odd_dir):
    indexer, _, model = run_sql(
        odd_dir, f"FROM {pipeline_stages_sql('flower_legacy')} ORDER BY folder"
    ).to_pylist()
    labels, (neg_threshold, pos_threshold) = (
        indexer["label_list"],
        read_payload(model)[4],
    )
    ensemble = EnsembleStore.read(spark, odd_dir).with_id(model["ensemble_id"]).load()
    expected = []
    valid_rows_sql = f"FROM ({FLOWER_CSV_LOAD_SQL}) WHERE NOT malformed AND isfinite(COLUMNS('_length|_width'))"
    for *vector, species, _ in to_row_tuples(run_sql(odd_dir, valid_rows_sql)):
        (margin,), index = brute_force.margins(ensemble, vector), [
            *labels,
            species,
        ].index(species)
        prob = brute_force.sigmoid(margin)
        expected.append(
            (
                *vector,
                species,
                index,
                margin,
                prob,
                int(prob / pos_threshold > (1 - prob) / neg_threshold),
            )
        )
    scored_df = assert_result_schema(
        "legacy_chain_migrate", store.legacy_chain_migrate(spark, odd_dir)
    )
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize(
    "name, fault",
    [
        ("odd_1", "does not name its columns"),
        ("odd_2", "bad_metadata"),
        ("odd_3", "bad_payload"),
        ("odd_5", "does not fit"),
        ("odd_6", "no_trees"),
        ("odd_8", "bad_positions"),
        ("odd_9", "bad_folder"),
        ("odd_11", "unknown_kind"),
        ("odd_12", "no_stages"),
        ("odd_13", "are lost"),
    ],
)
def test_rebuild_rejects_invalid_pipeline(spark, odd_dir, name, fault):
    with pytest.raises(InvalidPipelineError, match=fault):
        StoredChain.from_old_store(spark, odd_dir, name).rebuild()


def test_rebuild_can_allow_missing_labels(spark, odd_dir):
    pipeline = StoredChain.from_old_store(spark, odd_dir, "odd_13").rebuild(
        allow_lost_labels=True
    )
    assert_same_rows(
        pipeline.transform(read_table(spark, odd_dir, "passengers"))
        .select("index")
        .distinct(),
        [(0,)],
    )


def test_pipeline_is_not_saved_on_input_schema_mismatch(spark, odd_dir, tmp_path):
    legacy_pipeline = StoredChain.from_old_store(spark, odd_dir, "flower_legacy")
    with pytest.raises(ValueError, match="petal_width"):
        migrate_chain(
            read_table(spark, odd_dir, "flowers").drop("petal_width"),
            legacy_pipeline,
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path))


def test_metadata_validation_and_parsing_match_python_json(spark):
    # Synthetic metadata covering malformed JSON and duplicate keys.
    valid_json = '{"class":"a","class":"b\\"","paramMap":{"eta":"x"},"paramMap":{"eta":"1","n":[{}],"eta":"2"}}'
    suffixes = [',"z":1', "}] junk", "]", ',"x"]', ",", " {}", " \n", "//", '"']
    texts = [valid_json[:end] for end in range(len(valid_json))] + [
        valid_json + suffix for suffix in suffixes
    ]
    texts += [
        None,
        "null",
        "7",
        '"text"',
        "[1,]",
        "{'a':1}",
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"\t"}',
        '{"class":null}',
    ]
    actual_df = with_metadata(
        create_small_dataframe(spark, zip(texts), "meta_json string")
    ).withColumn("eta", get_param("eta"))
    for row in actual_df.collect():
        parsed = (
            json.loads(row.meta_json)
            if is_json(row.meta_json) and row.meta_json.startswith("{")
            else {}
        )
        expected = (
            is_json(row.meta_json),
            parsed.get("class"),
            parsed.get("paramMap", {}).get("eta"),
        )
        assert (row.has_metadata, row.stage_class, row.eta) == expected, row.meta_json


def test_column_check_uses_actual_file_schema(spark, tmp_path):
    input_cols = enumerate(["hue", "sex"])
    stages = [
        (i, i, "0_indexer_a", metadata(inputCol=name), None, None, None)
        for i, name in input_cols
    ]
    create_small_dataframe(spark, stages, SCHEMAS["saved_stages"]).write.parquet(
        table_path(tmp_path, "saved_stages")
    )
    for name in ("flowers", "passengers"):
        spark.range(1).toDF("hue").write.parquet(table_path(tmp_path, name))
    assert_same_rows(
        store.chain_column_check(spark, str(tmp_path)), [(1, "sex", "missing_input", 1)]
    )


def test_rebuild_supports_large_stage_count(spark, tmp_path):
    meta_json = metadata("example.ml.Assembler", inputCols=["age"], outputCol="vector")
    stages = [
        (i, 1, f"{i}_assembler_{i}", meta_json, None, None, None) for i in range(1001)
    ]
    tables = {
        "saved_chains": [(1, "long", None)],
        "saved_stages": stages,
        "ensembles": [],
        "tree_nodes": [],
    }
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(tmp_path, name)
        )
    pipeline = StoredChain.from_old_store(spark, str(tmp_path), "long").rebuild()
    assert [stage.uid for stage in pipeline.stages] == [
        f"assembler_{i}" for i in range(1001)
    ]
