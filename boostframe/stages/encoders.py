"""Stages that encode raw columns and assemble them into a feature vector."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Self

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import (
    HasHandleInvalid,
    HasInputCols,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boostframe.functions.columns import check_columns
from boostframe.functions.vectors import assemble
from boostframe.operators.dictionaries import (
    LabelDictionary,
    encode,
    get_field_entries,
    fit_dictionaries,
)
from boostframe.stages.saving import SavedStage


class _IndexerParams(HasInputCols, HasOutputCols, HasHandleInvalid, SavedStage):
    def __init__(
        self,
        inputCol: str | None = None,
        outputCol: str | None = None,
        **params: object
    ):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._configure(
            {
                "inputCols": inputCol and [inputCol],
                "outputCols": outputCol and [outputCol],
                **params,
            }
        )

    def setInputCol(self, value: str) -> Self:
        return self.setInputCols([value])

    def setInputCols(self, value: Sequence[str]) -> Self:
        return self._set(inputCols=value)

    def setOutputCol(self, value: str) -> Self:
        return self.setOutputCols([value])

    def setOutputCols(self, value: Sequence[str]) -> Self:
        return self._set(outputCols=value)

    def setHandleInvalid(self, value: str) -> Self:
        return self._set(handleInvalid=value)


class CategoryIndexer(_IndexerParams, Estimator):
    """Fits frequency-ordered label dictionaries for multiple string columns in a single pass.

    The indices match those of Spark's `StringIndexer`, but the labels are never collected on a single node.
    """

    def _fit(self, dataset: DataFrame) -> "CategoryIndexerModel":
        check_columns(dataset, self.getInputCols(), self.getOutputCols())
        return CategoryIndexerModel(
            fit_dictionaries(dataset, self.getInputCols()), **self.chosen_params()
        )


class CategoryIndexerModel(_IndexerParams, Model):
    """Appends a label index per input column by exact string match. `handleInvalid` is error, keep, skip or null."""

    def __init__(self, dictionaries: Mapping[str, LabelDictionary], **params: object):
        super().__init__(**params)
        self.dictionaries = dictionaries

    def _transform(self, dataset: DataFrame) -> DataFrame:
        check_columns(dataset, self.getInputCols(), self.getOutputCols())
        for input_col, output_col in zip(
            self.getInputCols(), self.getOutputCols(), strict=True
        ):
            dataset = encode(
                dataset,
                input_col,
                self.dictionaries[input_col],
                output_col,
                self.getHandleInvalid(),
            )
        return dataset

    def save_data(self, spark: SparkSession, path: str) -> dict:
        entry_dfs, stats = [], {}
        for field, dictionary in self.dictionaries.items():
            index = col("label_index").cast("bigint")
            entry_dfs.append(
                dictionary.entries.select(
                    lit(field).alias("field_name"), "label_text", index
                )
            )
            stats[field] = [dictionary.size, dictionary.text_bytes, dictionary.labels]
        reduce(DataFrame.union, entry_dfs).write.parquet(path)
        return stats

    @classmethod
    def restore(
        cls, spark: SparkSession, path: str, params: Mapping, details: Mapping
    ) -> Self:
        labels_df = spark.read.schema(
            "field_name string, label_text string, label_index bigint"
        ).parquet(path)
        dictionaries = {
            field: LabelDictionary(get_field_entries(labels_df, field), *stats)
            for field, stats in details.items()
        }
        return cls(dictionaries, **params)


class FeatureAssembler(HasInputCols, HasOutputCol, SavedStage, Transformer):
    """Assembles numeric columns into an array of doubles. Null and NaN are preserved; trees treat them as missing."""

    def __init__(self, **params: object):
        super().__init__()
        self._setDefault(outputCol="features")
        self._configure(params)

    def setInputCols(self, value: Sequence[str]) -> Self:
        return self._set(inputCols=value)

    def setOutputCol(self, value: str) -> Self:
        return self._set(outputCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        check_columns(dataset, self.getInputCols(), [self.getOutputCol()])
        return dataset.select("*", assemble(self.getInputCols(), self.getOutputCol()))
