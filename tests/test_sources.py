import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from boostframe.sources import ensembles, keyed_table
from boostframe.sources.csv import infer_field_types, read_csv, read_csv_inferred
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.folders import MetadataFolder, VersionStore
from boostframe.sources.tables import create_small_dataframe
from tests.builders import TWO_STUMPS, get_executed_plan
from tests.comparing import assert_same_rows


def write_csv_file(tmp_path, *lines):
    (tmp_path / "lines.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "lines.csv")


def test_malformed_lines_are_flagged_regardless_of_column_pruning(spark, tmp_path):
    path = write_csv_file(
        tmp_path, "petal length,kind", "1.5,a", "1.5", "1.5,a,", "x,b", ""
    )
    df = read_csv(
        spark, path, {"petal length": "double", "kind": "string"}, header=True
    )
    assert_same_rows(
        df, [(1.5, "a", False), (1.5, None, True), (1.5, "a", True), (None, "b", True)]
    )
    assert df.filter("malformed").count() == 3
    assert (
        read_csv(spark, path, {"a": "string", "b": "string"})
        .filter("malformed")
        .count()
        == 2
    )


def test_read_csv_handles_quoted_fields_and_varying_field_counts(spark, tmp_path):
    # Fuzz the parser with random fields containing CSV special characters.
    rng = random.Random(0)
    lines = ["," * 50_000]
    expected = [(None, None, None, True)]
    for _ in range(3000):
        fields = [
            "".join(rng.choices('a1é ",\\#', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        quoted = [
            '"' + field.replace('"', '""') + '"' if set(field) & set('",1') else field
            for field in fields
        ]
        lines.append(",".join(quoted))
        expected.append(
            (*(field or None for field in [*fields, ""][:3]), len(fields) != 3)
        )
    assert_same_rows(
        read_csv(
            spark, write_csv_file(tmp_path, *lines), dict.fromkeys("abc", "string")
        ),
        expected,
    )


def test_schema_inference_uses_all_lines(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "1",
        "2,3,007,,1",
        "4,5.5,008,,12345678901234567890",
        "6,7,009,,2,extra",
    )
    inferred_df = read_csv_inferred(spark, path, list("abcde"))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "string",
        "string",
    ]
    overridden_df = read_csv_inferred(
        spark, path, list("abcde"), required={"b": "bigint", "c": "string"}
    )
    assert_same_rows(
        overridden_df.select("b", "c"),
        [(None, None), (3, "007"), (None, "008"), (7, "009")],
    )


@pytest.mark.parametrize("names", ["ab", "abcd"])
def test_rejects_column_count_mismatch(spark, tmp_path, names):
    with pytest.raises(ValueError, match="most lines have 3 fields"):
        read_csv_inferred(
            spark,
            write_csv_file(tmp_path, "1,2", '1,"a,b",3', '1,"c"",d",3', "1,2,3,4"),
            list(names),
        )


def test_failed_publish_does_not_expose_partial_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))

    def write_then_fail(folder):
        MetadataFolder(spark, folder).write_text("part", "half")
        raise OSError("made up for the test")

    with pytest.raises(FileNotFoundError):
        store.latest()
    assert store.publish(
        lambda folder: MetadataFolder(spark, folder).write_text("part", "first")
    )
    with pytest.raises(OSError):
        store.publish(write_then_fail)
    assert not store.publish(write_then_fail, 0)
    assert MetadataFolder(spark, store.latest()).read_text("part") == "first"
    assert store.publish(
        lambda folder: MetadataFolder(spark, folder).write_text("part", "zweite Größe")
    )
    assert MetadataFolder(spark, store.latest()).read_text(
        "part"
    ) == "zweite Größe" and store.numbers() == [0, 1]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    schema = "key string, time int, value int"
    table = keyed_table.KeyedTable(
        spark, str(tmp_path), schema, ["key"], newest_by=["time"]
    )
    assert table.read().isEmpty()
    batches = [
        [("a", 5, 1), ("a", 4, 2), ("b", 1, 3)],
        [("a", 3, 4)],
        [("c", 1, 5)],
        [("b", 2, 6)],
    ]
    for batch_id, rows in enumerate(batches):
        assert table.upsert(create_small_dataframe(spark, rows, schema), batch_id)
    assert not table.upsert(create_small_dataframe(spark, [("a", 9, 9)], schema), 2)
    assert_same_rows(table.read(), [("a", 5, 1), ("b", 2, 6), ("c", 1, 5)])


def test_ensemble_store_round_trip(spark, tmp_path, monkeypatch):
    EnsembleStore.of(
        spark, {"short": TWO_STUMPS.through_round(1), "whole": TWO_STUMPS}
    ).append_to(str(tmp_path))
    store = EnsembleStore.read(spark, str(tmp_path))
    assert (
        store.named("whole").load().trees == TWO_STUMPS.trees
        and len(store.with_id(1).load().trees) == 1
    )
    with pytest.raises(LookupError):
        store.named("other")
    monkeypatch.setattr(ensembles, "PART_NODES", 2)
    assert store.named("whole").load().trees == TWO_STUMPS.trees


def test_csv_parsing_handles_control_characters_and_very_long_lines(spark, tmp_path):
    lines = [
        "\t",
        " \t ",
        "\x01\x1f",
        "1" + "," * 1_100_000,
        '2,"' + 'a""' * 100_000 + '"' + ",x" * 1_000_000,
        "  ",
    ]
    expected = [(line, None, True) for line in lines[:3]] + [
        ("1", None, True),
        ("2", 'a"' * 100_000, True),
    ]
    assert_same_rows(
        read_csv(
            spark, write_csv_file(tmp_path, *lines), dict.fromkeys("ab", "string")
        ),
        expected,
    )
    profile_df = infer_field_types(
        create_small_dataframe(spark, zip(lines), "line string"), "line", [], 1
    )
    assert_same_rows(profile_df, [(0, "string", len(expected))])


def test_csv_is_not_rescanned_after_schema_inference(spark, tmp_path):
    assert "lines.csv" not in get_executed_plan(
        read_csv_inferred(spark, write_csv_file(tmp_path, "1,2"), ["a", "b"])
    )


def test_concurrent_publishes_do_not_lose_writes(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    write_barrier = Barrier(6)

    def publish(text, version=None):
        def write(folder):
            MetadataFolder(spark, folder).write_text("part", text)
            write_barrier.wait(60)

        return store.publish(write, version)

    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(publish, "abcdef"))
        committed = dict(zip("uvwxyz", pool.map(publish, "uvwxyz", [9] * 6)))
    contents = [
        MetadataFolder(spark, store.folder(version)).read_text("part")
        for version in store.numbers()
    ]
    assert (
        sorted(contents) == [*"abcdef", *filter(committed.get, committed)]
        and len(list(tmp_path.glob("version=*/**/part"))) == 7
    )
