"""Write and list directory trees of small files on the executors using PyArrow file systems.

Spark's built-in readers cannot list these trees because they skip empty files and names starting with an underscore.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from boostframe.plans.lineage import materialize
from boostframe.session import get_static_shuffle_partitions
from boostframe.sources.folders import MetadataFolder
from boostframe.sources.tables import create_small_dataframe

# Maps each file content column to the file's path relative to its stage or pipeline directory.
STAGE_FILES = {
    "metadata_file": "metadata/part-00000",
    "data_file": "data/part-00000",
    "payload": "data.json",
}


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its relative `file_path` in a new directory `root`. Task retries are idempotent."""
    folder = MetadataFolder(files_df.sparkSession, root)
    if folder.has("."):
        raise FileExistsError(f"{root} exists already")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"the path {path!r} leads out of its folder")
                filesystem.create_dir(f"{base_path}/{path}".rpartition("/")[0])
                with filesystem.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_path"])

    filesystem, base_path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(base_path)
    repartitioned_df = files_df.select("file_path", "content").repartition(
        get_static_shuffle_partitions(files_df.sparkSession), "file_path"
    )
    repartitioned_df.mapInArrow(write_partition, "file_path string").write.format(
        "noop"
    ).mode("append").save()


def scan_pipeline_folders(
    spark: SparkSession, root: str, pipeline_name: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of the pipelines directly under `root` (or just `pipeline_name`) and their stage directories.

    Both have chain_id (the pipeline directory name) and the `STAGE_FILES` columns, null for missing files. The stages
    DataFrame also has `folder`. A directory is included if it contains a file at any depth.
    """
    uri = MetadataFolder(spark, root).uri
    schema = pa.schema(
        {
            "chain_id": pa.string(),
            "folder": pa.string(),
            **dict.fromkeys(STAGE_FILES, pa.binary()),
        }
    )

    def list_pipelines(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(base_path))
            if not entry.is_file
        ]
        yield pa.record_batch([pa.array(names, pa.string())], ["chain_id"])

    def read_pipelines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with filesystem.open_input_file(path) as stream:
                return stream.read()

        for name in (
            name for batch in batches for name in batch["chain_id"].to_pylist()
        ):
            pipeline_dir = f"{base_path.rstrip('/')}/{name}"
            entries = filesystem.get_file_info(
                fs.FileSelector(pipeline_dir, allow_not_found=True, recursive=True)
            )
            paths = {entry.path for entry in entries if entry.is_file}
            split_paths = (
                path.removeprefix(f"{pipeline_dir}/").split("/") for path in paths
            )
            stage_dirs = {
                parts[1]: f"{pipeline_dir}/stages/{parts[1]}"
                for parts in split_paths
                if parts[0] == "stages" and parts[2:]
            }
            rows = [
                {"chain_id": name, "folder": folder}
                | {
                    column: read_bytes(f"{dir_path}/{file}")
                    for column, file in STAGE_FILES.items()
                    if f"{dir_path}/{file}" in paths
                }
                for folder, dir_path in {None: pipeline_dir, **stage_dirs}.items()
            ]
            yield pa.RecordBatch.from_pylist(rows if paths else [], schema)

    if pipeline_name is None:
        names_df = spark.range(1, numPartitions=1).mapInArrow(
            list_pipelines, "chain_id string"
        )
        names_df = names_df.repartition(
            get_static_shuffle_partitions(spark), "chain_id"
        )
    else:
        names_df = create_small_dataframe(spark, [(pipeline_name,)], "chain_id string")
    schema_ddl = ", ".join(f"{field.name} {field.type}" for field in schema)
    scanned_df = materialize(names_df.mapInArrow(read_pipelines, schema_ddl))
    return scanned_df.filter("folder IS NULL").drop("folder"), scanned_df.filter(
        "folder IS NOT NULL"
    )
