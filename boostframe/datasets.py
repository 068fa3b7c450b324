"""Schemas, feature vector loaders and row filters for the flower, passenger and score tables used by the jobs."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boostframe.functions.vectors import assemble, vector_element
from boostframe.operators.dictionaries import LabelDictionary, load_dictionaries, encode
from boostframe.plans.lineage import materialize, scratch_path
from boostframe.sources.file_trees import write_files
from boostframe.sources.tables import read_table
from boostframe.stages.encoders import CategoryIndexerModel, FeatureAssembler

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
FLOWER_FIELDS = {**dict.fromkeys(MEASUREMENT_COLUMNS, "double"), "species": "string"}
NUM_FLOWER_CLASSES = 3
CLASS_PROBABILITY_EXPRS = tuple(
    f"probability[{class_no}] AS p{class_no}" for class_no in range(NUM_FLOWER_CLASSES)
)

PASSENGER_FIELDS = {
    "passenger_id": "bigint",
    "survived": "double",
    "pclass": "bigint",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "sib_sp": "bigint",
    "par_ch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}
PASSENGER_FEATURES = (
    "pclass",
    "sex",
    "age",
    "sib_sp",
    "par_ch",
    "ticket",
    "fare",
    "cabin",
    "embarked",
)
PASSENGER_STRING_COLUMNS = tuple(
    name for name in PASSENGER_FEATURES if PASSENGER_FIELDS[name] == "string"
)
PASSENGER_INDEX_COLUMNS = tuple(f"{name}_index" for name in PASSENGER_STRING_COLUMNS)
PASSENGER_ASSEMBLER_INPUTS = tuple(
    f"{name}_index" if name in PASSENGER_STRING_COLUMNS else name
    for name in PASSENGER_FEATURES
)

IS_LABELLED = "survived IN (0, 1)"
HOLDOUT_FRACTION = 0.2


def export_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Write a table of archived CSV lines, unchanged, to the shared scratch directory and return the output path."""
    path = scratch_path(spark, table)
    read_table(spark, data_dir, table).select("line_text").write.text(path)
    return path


def export_files(spark: SparkSession, data_dir: str) -> str:
    """Write the folder store's archived files, unchanged, to the shared scratch directory and return their root."""
    root = scratch_path(spark, "saved_files")
    write_files(read_table(spark, data_dir, "saved_files"), root)
    return root


def flower_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flowers and add a `features` column assembled from their measurements."""
    return read_table(spark, data_dir, "flowers").select(
        "*", assemble(MEASUREMENT_COLUMNS)
    )


def load_species_dictionary(spark: SparkSession, data_dir: str) -> LabelDictionary:
    return load_dictionaries(read_table(spark, data_dir, "saved_labels"), ["species"])[
        "species"
    ]


def load_indexed_flowers(
    spark: SparkSession, data_dir: str, unknown: str = "skip"
) -> DataFrame:
    """Load flower vectors with the species encoded as `class_index`. Unknown species are skipped or encoded as null."""
    return encode(
        flower_vectors(spark, data_dir),
        "species",
        load_species_dictionary(spark, data_dir),
        "class_index",
        unknown,
    )


def load_distinct_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_bags").dropDuplicates(["bag_id"])


def load_passenger_encoder(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Build a pipeline that adds the index columns and `features` the stored passenger ensembles were trained on."""
    dictionaries = load_dictionaries(
        read_table(spark, data_dir, "saved_labels"), PASSENGER_STRING_COLUMNS
    )
    indexer = CategoryIndexerModel(
        dictionaries,
        inputCols=PASSENGER_STRING_COLUMNS,
        outputCols=PASSENGER_INDEX_COLUMNS,
        handleInvalid="keep",
    )
    return PipelineModel(
        [indexer, FeatureAssembler(inputCols=PASSENGER_ASSEMBLER_INPUTS)]
    )


def load_passenger_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all passenger rows, including duplicates, with their index columns and `features`."""
    return load_passenger_encoder(spark, data_dir).transform(
        read_table(spark, data_dir, "passengers")
    )


def deduplicate_passengers(df: DataFrame, *expressions: str) -> DataFrame:
    """Select `passenger_id` and the given SQL expressions, then deduplicate. Projecting first reduces shuffle size."""
    return df.selectExpr("passenger_id", *expressions).distinct()


def deduplicate_vectors(vectors_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of `passenger_id`, the assembler inputs, `features` and the given columns."""
    return deduplicate_passengers(
        vectors_df, *PASSENGER_ASSEMBLER_INPUTS, *columns
    ).select("*", assemble(PASSENGER_ASSEMBLER_INPUTS))


def load_labelled_passengers(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated, labelled passenger vectors, materialized because training and scoring read them repeatedly."""
    labelled_df = deduplicate_vectors(
        load_passenger_vectors(spark, data_dir).filter(IS_LABELLED),
        "survived",
        *columns,
    )
    return materialize(labelled_df.drop(*PASSENGER_ASSEMBLER_INPUTS))


def load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the label and feature vector of every labelled passenger row, including duplicates."""
    return (
        load_passenger_vectors(spark, data_dir)
        .filter(IS_LABELLED)
        .select("survived", "features")
    )


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep log entries with a valid class 1 probability, and add that probability as `score`."""
    return log_df.withColumn("score", vector_element(log_df, "probability", 1)).filter(
        col("score").between(0.0, 1.0)
    )


def filter_labelled_scores(log_df: DataFrame) -> DataFrame:
    return (
        filter_valid_scores(log_df)
        .filter(IS_LABELLED)
        .withColumnRenamed("survived", "label")
    )
