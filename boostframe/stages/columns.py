"""Single-column transformers that apply pre-fitted values."""

from collections.abc import Mapping
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from boostframe.functions.columns import check_columns, count_true, is_missing, named
from boostframe.operators.dictionaries import LabelDictionary, decode
from boostframe.stages.saving import SavedStage


class _ColumnStage(HasInputCol, HasOutputCol, SavedStage, Transformer):
    def __init__(self, **params: object):
        super().__init__()
        self._configure(params)

    def _columns_in(self, dataset: DataFrame) -> tuple[str, str]:
        check_columns(dataset, [self.getInputCol()], [self.getOutputCol()])
        return self.getInputCol(), self.getOutputCol()


class SurrogateImputer(_ColumnStage):
    """Appends a copy of the numeric input column with null and NaN replaced by the surrogate value."""

    surrogate = Param(
        Params._dummy(),
        "surrogate",
        "what stands in for a missing number",
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col, output_col = self._columns_in(dataset)
        value = named(input_col).cast("double")
        return dataset.withColumn(
            output_col,
            when(is_missing(value), self.getOrDefault("surrogate")).otherwise(value),
        )


class ThresholdBucketizer(_ColumnStage):
    """Appends the bucket index: the number of `limits` at or below the input value, or null for null and NaN."""

    limits = Param(
        Params._dummy(),
        "limits",
        "the numbers at which a new band begins",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col, output_col = self._columns_in(dataset)
        value = named(input_col).cast("double")
        bucket_index = count_true(
            value >= threshold for threshold in self.getOrDefault("limits")
        )
        return dataset.withColumn(output_col, when(~is_missing(value), bucket_index))


class IndexToLabel(_ColumnStage):
    """Appends the label for each input index, or null if the index is not in the dictionary."""

    def __init__(self, dictionary: LabelDictionary, **params: object):
        super().__init__(**params)
        self.dictionary = dictionary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col, output_col = self._columns_in(dataset)
        return decode(dataset, input_col, self.dictionary, output_col)

    def save_data(self, spark: SparkSession, path: str) -> dict:
        self.dictionary.entries.selectExpr(
            "label_text", "bigint(label_index) AS label_index"
        ).write.parquet(path)
        return {
            name: getattr(self.dictionary, name)
            for name in ("size", "text_bytes", "labels")
        }

    @classmethod
    def restore(
        cls, spark: SparkSession, path: str, params: Mapping, details: Mapping
    ) -> Self:
        entries = spark.read.schema("label_text string, label_index bigint").parquet(
            path
        )
        return cls(LabelDictionary(entries, **details), **params)
