"""Decodes all stage folders of a legacy store into DataFrame columns in bulk.

A folder is named `<position>_<name>_<hash>` and holds JSON metadata. A boosted stage also has a binary payload:
the model type and its features, label and prediction column names as length-prefixed strings and, for a classifier,
the raw prediction column name, a threshold count (-1 for none) and the thresholds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    greatest,
    instr,
    lit,
    lower,
    octet_length,
    substr,
    substring_index,
    transform,
    when,
)

from boostframe.functions.binary import (
    double_from_bits,
    read_int32,
    read_int64,
    read_text,
    read_unsigned,
)
from boostframe.functions.columns import bind
from boostframe.functions.text import (
    is_valid_json,
    parse_json_object,
    parse_json_string_array,
    parse_as,
)

# The legacy format stores no class count, and all classifiers saved in it were binary.
LEGACY_CLASS_COUNT = 2
PAYLOAD_STRING_FIELDS = (
    "model_type",
    "features_col",
    "label_col",
    "prediction_col",
    "raw_prediction_col",
)
PAYLOAD_COLUMNS = (*PAYLOAD_STRING_FIELDS[1:], "thresholds", "num_classes")
# Stage-level error codes in order of precedence, most fundamental first.
STAGE_ERRORS = (
    "bad_folder",
    "unknown_kind",
    "bad_files",
    "bad_metadata",
    "bad_payload",
)
VALID_FOLDER_PATTERN = r"\A[0-9]+_[^_]+_[^_]+\z"
# Maps each non-boosted stage kind to a regex for the suffix of its lowercased class name.
CLASS_SUFFIX_PATTERNS = {
    "indexer": "indexer(model)?",
    "imputer": "imputer(model)?",
    "bucketizer": "bucketizer",
    "assembler": "assembler",
    "labeller": "(labeller|indextostring)",
}


def get_param(name: str) -> Column:
    """Return an entry of the `params` column as a string, or null if it is missing or a JSON null."""
    return col("params")[name]


def get_list_param(name: str) -> Column:
    return parse_json_string_array(get_param(name))


def with_metadata(df: DataFrame) -> DataFrame:
    """Add `has_metadata` (whether `meta_json` is valid JSON) and the `stage_class` and `params` parsed from it."""
    validated_df = df.withColumn("has_metadata", is_valid_json(col("meta_json")))
    parsed_df = validated_df.withColumn(
        "_fields", parse_json_object(when(col("has_metadata"), col("meta_json")))
    )
    fields = col("_fields")
    enriched_df = parsed_df.withColumns(
        {
            "stage_class": fields["class"],
            "params": parse_json_object(fields["paramMap"]),
        }
    )
    return enriched_df.drop("_fields")


def with_stage_identity(stages: DataFrame) -> DataFrame:
    """Add `position` and `uid` (null for unnumbered folders), `boosted`, `kind` and the `with_metadata` columns."""
    folder = col("folder")
    has_position = folder.rlike(r"\A[0-9]+_")
    is_boosted = folder.contains("Boosted")
    parsed_stages = with_metadata(stages).withColumns(
        {
            "position": when(
                has_position, substring_index(folder, "_", 1).try_cast("bigint")
            ),
            "uid": when(has_position, substr(folder, instr(folder, "_") + 1)),
            "boosted": is_boosted,
        }
    )

    def infer_stage_kind(class_name: Column) -> Column:
        return coalesce(
            *(
                when(class_name.rlike(rf"{suffix}\z"), kind)
                for kind, suffix in CLASS_SUFFIX_PATTERNS.items()
            )
        )

    kind = (
        when(
            ~is_boosted,
            bind(
                lower(coalesce("stage_class", substring_index("uid", "_", 1))),
                infer_stage_kind,
            ),
        )
        .when(folder.contains("Classification"), "classifier")
        .when(folder.contains("Regression"), "regressor")
    )
    return parsed_stages.withColumn("kind", kind)


def with_payload(stages: DataFrame) -> DataFrame:
    """Add a `readable` flag and, for readable payloads, the `PAYLOAD_COLUMNS` and their end offset, `payload_end`."""
    payload = col("payload")
    count = col("threshold_count")
    is_classifier = col("kind") == "classifier"
    # String field k spans offset_k to offset_k+1, including its 2-byte length prefix.
    offsets = [col(f"offset_{i}") for i in range(len(PAYLOAD_STRING_FIELDS) + 1)]
    stages_with_offsets = stages.withColumn("offset_0", lit(0))
    for i in range(len(PAYLOAD_STRING_FIELDS)):
        stages_with_offsets = stages_with_offsets.withColumn(
            f"offset_{i + 1}", offsets[i] + 2 + read_unsigned(payload, offsets[i], 2)
        )
    end = when(
        is_classifier & (count >= -1),
        offsets[5] + 4 + 8 * greatest(count, lit(0)).cast("bigint"),
    ).when(col("kind") == "regressor", offsets[4])
    validated_stages = stages_with_offsets.withColumn(
        "threshold_count", read_int32(payload, offsets[5])
    ).withColumn("readable", coalesce(end <= octet_length(payload), lit(False)))

    def read_string_field(name: str) -> Column:
        start, stop = offsets[PAYLOAD_STRING_FIELDS.index(name) :][:2]
        return read_text(payload, start + 2, stop - start - 2)

    thresholds = transform(
        transform(
            array_repeat(offsets[5] + 4, count),
            lambda start, i: read_int64(payload, start + 8 * i),
        ),
        double_from_bits,
    )
    is_readable = col("readable")
    return validated_stages.select(
        *stages.columns,
        is_readable,
        when(is_readable, end.try_cast("int")).alias("payload_end"),
        *(
            when(is_readable, read_string_field(name)).alias(name)
            for name in ("features_col", "label_col", "prediction_col")
        ),
        when(
            is_readable & is_classifier, read_string_field("raw_prediction_col")
        ).alias("raw_prediction_col"),
        when(is_readable & is_classifier & (count >= 0), thresholds).alias(
            "thresholds"
        ),
        when(is_readable & is_classifier, LEGACY_CLASS_COUNT).alias("num_classes"),
    )


def decode_stages(stages: DataFrame) -> DataFrame:
    """Convert a legacy stage table to the current format, with the first matching `STAGE_ERRORS` code in `fault`."""
    is_boosted = col("boosted")
    error_code = (
        when(~col("folder").rlike(VALID_FOLDER_PATTERN), "bad_folder")
        .when(is_boosted & col("kind").isNull(), "unknown_kind")
        .when(~is_boosted & ~col("has_metadata"), "bad_metadata")
        .when(is_boosted & ~col("readable"), "bad_payload")
    )
    return to_current_format(
        with_payload(with_stage_identity(stages)).withColumns(
            {"surrogate": lit(None), "fault": error_code}
        )
    )


def to_current_format(stages: DataFrame) -> DataFrame:
    """Project stages of any kind, from a table- or directory-based legacy store, onto the current schema."""
    is_boosted, kind = col("boosted"), col("kind")
    inputs = when(
        kind.isNull() | is_boosted | (kind == "assembler"), get_list_param("inputCols")
    )
    bucket_splits = array_compact(
        transform(get_list_param("splits"), lambda split: parse_as(split, "double"))
    )
    return stages.select(
        "chain_id",
        "position",
        "uid",
        "kind",
        inputs.otherwise(array(get_param("inputCol"))).alias("input_cols"),
        get_param("outputCol").alias("output_col"),
        get_param("handleInvalid").alias("handle_invalid"),
        "label_list",
        col("surrogate").cast("double"),
        bucket_splits.alias("limits"),
        *PAYLOAD_COLUMNS,
        when(is_boosted, col("ensemble_id")).alias("ensemble_id"),
        when(is_boosted, col("params")).alias("training_params"),
        "fault",
    )
