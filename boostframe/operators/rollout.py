"""A persistent prediction table that is upserted as new models are rolled out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from boostframe.ensemble import Ensemble
from boostframe.operators.scoring import score
from boostframe.sources.ensembles import NodeTable
from boostframe.sources.keyed_table import KeyedTable


class PredictionTable:
    """Stores the latest classifier name, prediction and probability per unique key, plus the previous prediction."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, key_type: str = "bigint"
    ):
        schema = f"{key} {key_type}, ensemble_name string, prediction int, probability double, previous_prediction int"
        self._key = key
        self._table = KeyedTable(spark, path, schema, [key])

    def roll_out(
        self,
        df: DataFrame,
        ensemble_name: str,
        ensemble: Ensemble | NodeTable,
        features: str = "features",
        run_no: int | None = None,
    ) -> None:
        """Score `df` and atomically upsert the predictions.

        Rerunning with the same model is idempotent, and a `run_no` that was already merged is skipped.
        """
        confidence = expr("probability[prediction] AS probability")
        scored = score(df, ensemble, features)
        updates = scored.select(
            self._key,
            lit(ensemble_name).alias("ensemble_name"),
            "prediction",
            confidence,
        )
        previous_prediction = when(
            col("ensemble_name") == ensemble_name, col("previous_prediction")
        ).otherwise(col("prediction"))
        existing = self._table.read().select(
            self._key, previous_prediction.alias("previous_prediction")
        )
        self._table.upsert(updates.join(existing, self._key, "left"), run_no)

    def read(self) -> DataFrame:
        return self._table.read()
