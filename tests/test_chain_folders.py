"""Test the legacy pipeline folder store against a reference implementation that reads it file by file."""

import json
import math
import re
from collections import defaultdict

import pytest

from boostframe import load
from boostframe.cli import main
from boostframe.datasets import PASSENGER_FIELDS, export_csv, export_files
from boostframe.legacy.folders import STAGE_NAMES
from boostframe.legacy.migration import InvalidPipelineError, MigratedStore, StoredChain
from boostframe.queries import store
from boostframe.queries.shared_sql import csv_fields, number
from boostframe.sources.ensembles import load_ensemble
from tests import brute_force
from tests.builders import payload
from tests.comparing import assert_same_rows, to_row_tuples, run_sql
from tests.result_columns import assert_result_schema
from tests.test_legacy import read_payload


def parse_json_object(content):
    try:
        parsed = json.loads((content or b"").decode())
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def read_store(data_dir):
    """Group the saved files by pipeline and stage folder, with pipeline-level files under the key None."""
    pipelines = defaultdict(lambda: defaultdict(dict, {None: {}}))
    for path, content in to_row_tuples(
        run_sql(data_dir, "SELECT file_path, content FROM saved_files")
    ):
        pipeline_name, folder, relative_path = re.fullmatch(
            "([^/]+)/(?:stages/([^/]+)/)?(.*)", path
        ).groups()
        pipelines[pipeline_name][folder][relative_path] = content
    return pipelines


def read_boosted_payload(folder, files):
    """Return the payload fields and ensemble name, or None if the file is truncated."""
    content = files.get("data.json")
    if not (fields := read_payload({"folder": folder, "payload": content})):
        return None
    text_size = len(payload(*(text for text in fields[:4] if text is not None)))
    tail = content[
        2
        + int.from_bytes(content[:2])
        + text_size
        + (4 + 8 * len(fields[4] or []) if fields[5] else 0) :
    ]
    name_end = 2 + int.from_bytes(tail[:2])
    return (*fields, tail[2:name_end].decode()) if len(tail) >= name_end else None


def describe_stage(folder, files, node_counts):
    """Return a stage's columns, labels, surrogate, thresholds, class count and node count, or None if unreadable."""
    stage_name = folder.split("_")[1]
    if stage_name.startswith("Boosted"):
        fields = read_boosted_payload(folder, files)
        return fields and (
            [fields[0]],
            fields[2],
            None,
            None,
            *fields[4:6],
            node_counts.get(fields[6], "unknown"),
        )
    metadata = parse_json_object(files.get("metadata/part-00000"))
    data = (
        parse_json_object(files.get("data/part-00000"))
        if stage_name in ("indexer", "imputer")
        else {}
    )
    if metadata is None or data is None:
        return None
    params = metadata["paramMap"] | data
    input_cols = params.get("inputCols") or [params["inputCol"]]
    return (
        input_cols,
        params["outputCol"],
        params.get("labels"),
        params.get("surrogate"),
        None,
        None,
        None,
    )


def expected_migration(stages, node_counts):
    """Return a pipeline's expected stage rows, or the rejection reason if it is invalid."""
    if not stages:
        return "no_stages"
    if not all(re.fullmatch("[0-9]+_[^_]+_[^_]+", folder) for folder in stages):
        return "bad_folder"
    sorted_folders = sorted((int(folder.split("_")[0]), folder) for folder in stages)
    if [position for position, _ in sorted_folders] != list(range(len(stages))):
        return "bad_positions"
    if not all(folder.split("_")[1] in STAGE_NAMES for folder in stages):
        return "unknown_kind"
    stage_details = {
        folder: describe_stage(folder, files, node_counts)
        for folder, files in stages.items()
    }
    if not all(stage_details.values()):
        return "bad_files"
    if any(stage[-1] == "unknown" for stage in stage_details.values()):
        return "no_trees"
    return [
        (position, folder.partition("_")[2], *stage_details[folder])
        for position, folder in sorted_folders
    ]


def expected_listing(data_dir):
    node_counts_sql = "SELECT ensemble_name, count(*) FROM ensembles JOIN tree_nodes USING (ensemble_id) GROUP BY 1"
    node_counts = dict(to_row_tuples(run_sql(data_dir, node_counts_sql)))
    rows = []
    for pipeline_name, folders in read_store(data_dir).items():
        result = expected_migration(
            {folder: files for folder, files in folders.items() if folder}, node_counts
        )
        if isinstance(result, str):
            rows.append((pipeline_name, result, *[None] * 9))
        else:
            rows += [(pipeline_name, "migrated", *stage) for stage in result]
    return rows


def test_catalog_matches_reference(spark, odd_dir):
    expected = []
    for pipeline_name, folders in read_store(odd_dir).items():
        pipeline_metadata = (
            parse_json_object(folders.pop(None).get("metadata/part-00000")) or {}
        )
        stage_uids = pipeline_metadata.get("paramMap", {}).get("stageUids", [])
        rows = []
        for folder, files in folders.items():
            stage_class = (
                parse_json_object(files.get("metadata/part-00000")) or {}
            ).get("class")
            if not (folder_match := re.fullmatch("([0-9]+)_(.*)", folder)):
                rows.append((folder, None, None, None, stage_class, "stray"))
                continue
            position, uid = int(folder_match[1]), folder_match[2]
            matches = [
                (i, "ok" if i == position else "moved")
                for i, entry in enumerate(stage_uids)
                if entry == uid
            ]
            rows += [
                (folder, uid, i, position, stage_class, status)
                for i, status in matches or [(None, "unlisted")]
            ]
        folder_uids = {row[1] for row in rows}
        rows += [
            (None, uid, i, None, None, "no_folder")
            for i, uid in enumerate(stage_uids)
            if uid not in folder_uids
        ]
        expected += [(pipeline_name, *row) for row in rows or [(*[None] * 5, "empty")]]
    catalog_df = assert_result_schema(
        "saved_folder_catalog", store.saved_folder_catalog(spark, odd_dir)
    )
    assert_same_rows(catalog_df, expected)


def test_migrated_store_matches_reference(spark, odd_dir):
    listing_df = store.saved_folder_migrate(spark, odd_dir)
    expected = expected_listing(odd_dir)
    assert len({row[1] for row in expected}) == 7
    assert_same_rows(
        assert_result_schema("saved_folder_migrate", listing_df), expected, tolerance=0
    )


def test_mixed_pipeline_scores_match_reference(spark, odd_dir):
    stages = sorted(
        (folder, files)
        for folder, files in read_store(odd_dir)["passenger_mixed"].items()
        if folder
    )
    field_types = enumerate(PASSENGER_FIELDS.values(), 1)
    fields = (
        f"f[{i}]" if dtype == "string" else number(f"f[{i}]")
        for i, dtype in field_types
    )
    query = f"""SELECT try_cast(f[1] AS bigint) AS id, {", ".join(fields)} FROM ({csv_fields("passenger_lines")})
        WHERE len(f) = 12 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND id IS NOT NULL"""
    rows = [
        dict(zip(["id", *PASSENGER_FIELDS], row))
        for row in to_row_tuples(run_sql(odd_dir, query))
    ]
    for folder, files in stages:
        input_cols, output_col, labels, surrogate, thresholds, *_ = describe_stage(
            folder, files, {}
        )
        splits = parse_json_object(files["metadata/part-00000"])["paramMap"].get(
            "splits"
        )
        ensemble = thresholds and load_ensemble(
            spark, odd_dir, read_boosted_payload(folder, files)[6]
        )
        for row in rows:
            value, *_ = values = [
                None if row[name] != row[name] else row[name] for name in input_cols
            ]
            match folder.split("_")[1]:
                case "indexer":
                    row[output_col] = [*labels, value].index(value)
                case "imputer":
                    row[output_col] = surrogate if value is None else value
                case "bucketizer":
                    row[output_col] = row["band"] = sum(
                        boundary <= value for boundary in splits[1:-1]
                    )
                case "assembler":
                    row[output_col] = row["vector"] = values
                case "labeller":
                    row[output_col] = row["text"] = labels[value]
                case _:
                    (margin,) = brute_force.margins(
                        ensemble, [math.nan if x is None else x for x in value]
                    )
                    row["chance"] = prob = brute_force.sigmoid(margin)
                    row[output_col] = row["class"] = int(
                        prob / thresholds[1] > (1 - prob) / thresholds[0]
                    )
    expected = [
        tuple(row[name] for name in ("id", "band", "vector", "chance", "class", "text"))
        for row in rows
    ]
    scored_df = assert_result_schema(
        "mixed_chain_migrate", store.mixed_chain_migrate(spark, odd_dir)
    )
    assert_same_rows(scored_df, expected)


def test_cli_migrates_folders_and_writes_no_output_on_failure(spark, odd_dir, tmp_path):
    root = export_files(spark, odd_dir)
    csv_path = export_csv(spark, odd_dir, "passenger_lines")
    pipeline_path = tmp_path / "one"
    store_path = str(tmp_path / "all")
    cli_args = [
        str(pipeline_path),
        csv_path,
        "--trees",
        odd_dir,
        "--data",
        "passengers",
    ]
    for name, error in {
        "other kind": "unknown_kind",
        "trailing": "bad_files",
        "padded": "not among",
    }.items():
        with pytest.raises((InvalidPipelineError, ValueError), match=error):
            main(["migrate-chain", f"{root}/{name}", *cli_args])
    assert not pipeline_path.exists()
    main(["migrate-chain", f"{root}/passenger_mixed", *cli_args])
    for _ in range(2):
        main(["migrate-store", root, store_path, "--trees", odd_dir])
    assert_same_rows(
        MigratedStore.read(spark, store_path).listing(), expected_listing(odd_dir)
    )
    loaded = load(spark, pipeline_path)
    rebuilt = StoredChain.from_migrated_store(
        spark, store_path, "passenger_mixed"
    ).rebuild()
    assert [stage.chosen_params() for stage in loaded.stages] == [
        stage.chosen_params() for stage in rebuilt.stages
    ]
    assert loaded.stages[-2].settings.max_depth == 3
