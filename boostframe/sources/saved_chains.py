"""Read saved pipeline directories into the pipeline and stage tables used by the store audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, regexp_replace

from boostframe.sources.folders import VERSION_PREFIX

# Captures the pipeline directory and, for a stage, the stage directory name from a metadata file path.
_METADATA_FILE_PATTERN = r"\A(.*?)(?:/stages/([^/]+))?/metadata/part-[^/]*\z"
_VERSION_PATTERN = rf"/{VERSION_PREFIX}([0-9]+)\z"


def scan_saved_chains(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Recursively scan `path` for pipelines and stages in Spark ML's layout, using directory paths as their IDs.

    Executors read only the metadata, so the stage classes need not be installed. For published pipelines, only
    the latest version is returned.
    """
    files_df = spark.read.text(
        path,
        wholetext=True,
        pathGlobFilter="part-{?????,*.txt}",
        recursiveFileLookup=True,
    )
    file_path = col("_metadata.file_path")
    all_versions_df = files_df.filter(file_path.rlike(_METADATA_FILE_PATTERN)).select(
        regexp_extract(file_path, _METADATA_FILE_PATTERN, 1).alias("chain_id"),
        regexp_extract(file_path, _METADATA_FILE_PATTERN, 2).alias("folder"),
        col("value").alias("meta_json"),
    )
    version = regexp_extract("chain_id", _VERSION_PATTERN, 1).try_cast("bigint")
    latest_version = F.max(version).over(
        Window.partitionBy(regexp_replace("chain_id", _VERSION_PATTERN, ""))
    )
    latest_df = (
        all_versions_df.withColumn("live", version.eqNullSafe(latest_version))
        .filter("live")
        .drop("live")
    )
    stages_df = latest_df.filter("folder != ''").selectExpr(
        "concat(chain_id, '/stages/', folder) AS stage_id", "*"
    )
    return latest_df.filter("folder = ''").drop("folder"), stages_df
