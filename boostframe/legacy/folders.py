"""Decodes a directory-based legacy store.

A non-boosted stage has a metadata file and, if fitted, a data file, each containing one JSON object. A boosted stage
is a single binary file containing its payload followed by its ensemble name as a length-prefixed string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    split_part,
    try_validate_utf8,
    when,
)

from boostframe.functions.binary import read_text, read_unsigned
from boostframe.functions.text import (
    is_valid_json,
    parse_json_object,
    parse_json_string_array,
    parse_as,
)
from boostframe.legacy.format import (
    CLASS_SUFFIX_PATTERNS,
    VALID_FOLDER_PATTERN,
    to_current_format,
    get_list_param,
    with_stage_identity,
    with_payload,
)
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.sources.ensembles import EnsembleStore
from boostframe.sources.file_trees import scan_pipeline_folders

STAGE_NAMES = (
    *CLASS_SUFFIX_PATTERNS,
    "BoostedClassificationModel",
    "BoostedRegressionModel",
)
FITTED_STAGE_NAMES = ("indexer", "imputer")


def read_folder_store(
    spark: SparkSession, root: str, only: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the chains and stages, adding `meta_json` and `data_json` (null if the file is missing or malformed)."""
    json_columns = {
        "meta_json": _json_object_or_null(col("metadata_file")),
        "data_json": _json_object_or_null(col("data_file")),
    }
    chains, stages = scan_pipeline_folders(spark, root, only)
    return chains.withColumns(json_columns), stages.withColumns(json_columns)


def decode_stage_folders(stages: DataFrame, ensembles: EnsembleStore) -> DataFrame:
    """Convert stages to the current format, with the first error in `fault`. Unknown ensembles get a null id."""
    name = split_part("folder", lit("_"), lit(2))
    payload_end = col("payload_end")
    ensemble_name = read_text(
        col("payload"), payload_end + 2, read_unsigned(col("payload"), payload_end, 2)
    )
    # explode() is an optimizer barrier: it stops Catalyst from tracing the join key through all the payload offsets.
    decoded_stages = with_payload(with_stage_identity(stages)).withColumn(
        "ensemble_name", explode(array(ensemble_name))
    )
    parsed_stages = decoded_stages.withColumn(
        "data", parse_json_object(col("data_json"))
    )
    id_lookup = ensembles.headers.groupBy("ensemble_name").agg(
        F.min("ensemble_id").alias("ensemble_id")
    )
    lookup_bytes = (
        ensembles.headers.agg(
            F.sum(octet_length("ensemble_name") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    has_files = col("has_metadata") & (
        col("data").isNotNull() | ~name.isin(*FITTED_STAGE_NAMES)
    )
    error_code = (
        when(~col("folder").rlike(VALID_FOLDER_PATTERN), "bad_folder")
        .when(~name.isin(*STAGE_NAMES), "unknown_kind")
        .when(
            when(col("boosted"), col("ensemble_name").isNull()).otherwise(~has_files),
            "bad_files",
        )
    )
    fitted_labels = parse_json_string_array(col("data")["labels"])
    labels = when(name == "indexer", fitted_labels).when(
        name == "labeller", get_list_param("labels")
    )
    surrogate = when(name == "imputer", parse_as(col("data")["surrogate"], "double"))
    enriched_stages = parsed_stages.withColumns(
        {"label_list": labels, "surrogate": surrogate, "fault": error_code}
    )
    return to_current_format(
        lookup_join(enriched_stages, id_lookup, ["ensemble_name"], lookup_bytes)
    )


def _json_object_or_null(content: Column) -> Column:
    text = try_validate_utf8(content.cast("string"))
    return when(text.rlike(r"\A\s*\{") & is_valid_json(text), text)
