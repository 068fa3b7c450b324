"""Saving and loading individual stages in Spark ML's directory layout."""

import json
import time
from collections.abc import Mapping
from typing import Self

from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from boostframe.sources.folders import MetadataFolder


def class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"


def write_metadata(
    spark: SparkSession, path: str, stage: Params, params: Mapping, **details: object
) -> None:
    metadata = {
        "class": class_name(type(stage)),
        "timestamp": round(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": stage.uid,
        "paramMap": params,
        "defaultParamMap": {},
        **details,
    }
    MetadataFolder(spark, f"{path}/metadata").write_text(
        "part-00000", json.dumps(metadata) + "\n"
    )


def read_metadata(spark: SparkSession, path: str) -> dict:
    folder = MetadataFolder(spark, f"{path}/metadata")
    part_files = folder.names("part-*")
    if not part_files:
        raise FileNotFoundError(f"no stage has been saved at {path}")
    return json.loads(folder.read_text(part_files[0]))


class SavedStage(Params, MLWritable, MLReadable):
    """A stage that saves its params as JSON and any fitted data as Parquet."""

    def _configure(self, params: Mapping[str, object]) -> None:
        if unknown_params := [name for name in params if not self.hasParam(name)]:
            raise ValueError(f"{type(self).__name__} has no params {unknown_params}")
        self._set(
            **{name: value for name, value in params.items() if value is not None}
        )

    def with_uid(self, uid: str) -> Self:
        """Reset this stage's uid to that of a previously saved stage."""
        return self._resetUid(uid)

    def chosen_params(self) -> dict[str, object]:
        return {param.name: value for param, value in self.extractParamMap().items()}

    def save_data(self, spark: SparkSession, path: str) -> dict:
        """Write the fitted data to `path` and return any extra metadata that `restore` needs."""
        return {}

    @classmethod
    def restore(
        cls, spark: SparkSession, path: str, params: Mapping, details: Mapping
    ) -> Self:
        return cls(**params)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        # Write the metadata last as a commit marker, so that an incomplete save cannot be loaded.
        details = self._stage.save_data(self.sparkSession, f"{path}/data")
        write_metadata(
            self.sparkSession,
            path,
            self._stage,
            self._stage.chosen_params(),
            details=details,
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[SavedStage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> SavedStage:
        metadata = read_metadata(self.sparkSession, path)
        if metadata["class"] != class_name(self._stage_class):
            raise ValueError(
                f"{path} holds a {metadata['class']}, not a {class_name(self._stage_class)}"
            )
        stage = self._stage_class.restore(
            self.sparkSession, f"{path}/data", metadata["paramMap"], metadata["details"]
        )
        return stage.with_uid(metadata["uid"])
