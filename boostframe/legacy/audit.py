"""Audit checks for an entire legacy store. Each runs as a single job, regardless of the number of chains."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    expr,
    lit,
    nanvl,
    posexplode,
    when,
)

from boostframe.functions.text import parse_as
from boostframe.legacy.format import (
    get_list_param,
    get_param,
    with_stage_identity,
    with_metadata,
)
from boostframe.plans.joins import lookup_join
from boostframe.plans.lineage import materialize
from boostframe.training.settings import FIXED_PARAMS

AUDITED_STRING_PARAMS = ("booster", "tree_method", "grow_policy")
NUMERIC_PARAM_CHECKS = {
    "eta": lambda value: (value > 0) & (value <= 1),
    "subsample": lambda value: (value > 0) & (value <= 1),
    "max_depth": lambda value: value >= 1,
    "lambda": lambda value: value >= 0,
    "rate_drop": lambda value: value == FIXED_PARAMS["rate_drop"],
}


def reconcile_stages(chains: DataFrame, stages: DataFrame) -> DataFrame:
    """Join each chain's listed stages to its folders on uid and assign a status: ok, moved, unlisted or no_folder.

    A folder whose name has no position prefix gets the status 'stray'.
    """
    uids = posexplode(get_list_param("stageUids")).alias("listed_position", "uid")
    listed_stages = with_metadata(chains).select("chain_id", uids)
    position = col("position").try_cast("int").alias("folder_position")
    folders = with_stage_identity(stages).select(
        "chain_id", "uid", position, "stage_class", "folder"
    )
    status = (
        when(col("folder").isNull(), "no_folder")
        .when(col("uid").isNull(), "stray")
        .when(col("listed_position").isNull(), "unlisted")
        .when(col("listed_position") == col("folder_position"), "ok")
        .otherwise("moved")
    )
    return listed_stages.join(folders, ["chain_id", "uid"], "full").select(
        "chain_id",
        "folder",
        "uid",
        "listed_position",
        "folder_position",
        "stage_class",
        status.alias("status"),
    )


def catalog(chains: DataFrame, stages: DataFrame) -> DataFrame:
    """Return the `reconcile_stages` rows, plus a row with status 'empty' per chain with no folders or listed stages."""
    all_chains = chains.select("chain_id").join(
        reconcile_stages(chains, stages), "chain_id", "full"
    )
    return all_chains.fillna({"status": "empty"})


def unsupported_settings(stages: DataFrame) -> DataFrame:
    """Return one row per boosted stage and setting that prevents retraining; report invalid metadata as 'meta_json'."""
    failures = [when(~col("has_metadata"), "meta_json")]
    failures += [
        when(get_param(name) != FIXED_PARAMS[name], name)
        for name in AUDITED_STRING_PARAMS
    ]
    for name, is_allowed in NUMERIC_PARAM_CHECKS.items():
        value = nanvl(parse_as(get_param(name), "double"), lit(None))
        failures.append(
            when(
                get_param(name).isNotNull() & ~coalesce(is_allowed(value), lit(False)),
                name,
            )
        )
    boosted_stages = with_stage_identity(stages).filter("boosted")
    check_results = boosted_stages.select(
        "stage_id", explode(array(*failures)).alias("setting"), "chain_id"
    )
    return check_results.filter("setting IS NOT NULL")


def validate_stage_columns(
    stages: DataFrame, data_columns: Collection[str]
) -> DataFrame:
    """Report missing input columns and already existing output columns, given the data and earlier stages' outputs."""
    inputs = concat(
        array(get_param("inputCol"), get_param("featuresCol")),
        coalesce(get_list_param("inputCols"), array()),
    )
    outputs = array(
        get_param("outputCol"),
        get_param("predictionCol"),
        get_param("rawPredictionCol"),
    )
    columns_by_role = create_map(
        lit(False), array_distinct(inputs), lit(True), array_distinct(outputs)
    )
    column_refs = materialize(
        with_stage_identity(stages)
        .filter("position IS NOT NULL")
        .select(
            "stage_id",
            "chain_id",
            "position",
            explode(columns_by_role).alias("is_output", "names"),
        )
        .select(
            "stage_id",
            "chain_id",
            "position",
            "is_output",
            explode_outer("names").alias("column_name"),
        )
        .filter("column_name IS NOT NULL")
    )
    first_producers = (
        column_refs.filter("is_output")
        .groupBy("chain_id", "column_name")
        .agg(F.min("position").alias("made_at"))
    )
    is_available = col("column_name").isin(list(data_columns)) | expr(
        "coalesce(made_at < position, false)"
    )
    return (
        lookup_join(column_refs, first_producers, ["chain_id", "column_name"])
        .filter(col("is_output") == is_available)
        .selectExpr(
            "stage_id",
            "column_name",
            "IF(is_output, 'output_exists', 'missing_input') AS problem",
            "chain_id",
        )
    )
