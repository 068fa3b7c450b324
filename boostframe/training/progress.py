"""Training progress tracking and checkpointing."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from boostframe.ensemble import Header, Node, Tree
from boostframe.kernels.pairs import Cuts
from boostframe.sources.folders import MetadataFolder
from boostframe.training.settings import Settings

logger = logging.getLogger(__name__)

# Settings that may differ between a checkpoint and the run that resumes it, because they do not affect any tree.
RESUME_MUTABLE_SETTINGS = (
    "num_round",
    "num_workers",
    "use_external_memory",
    "checkpoint_path",
    "checkpoint_interval",
)


class RoundReport(NamedTuple):
    """Metrics for one boosting round. Losses are means after the round: log loss, or squared error for regression."""

    round_no: int
    run_no: int
    sampled_rows: int
    offered_features: list[int]
    train_loss: float | None = None
    valid_loss: float | None = None


@dataclass
class TrainingProgress:
    cuts: Cuts
    data_hash: int
    trees: list[Tree] = field(default_factory=list)
    history: list[RoundReport] = field(default_factory=list)


class Checkpoints:
    """Stores one self-contained JSON file per saved round. Truncated files fail to parse and are skipped."""

    def __init__(self, spark: SparkSession, settings: Settings, header: Header):
        self._folder = MetadataFolder(spark, settings.checkpoint_path)
        run_config = {**asdict(settings), "num_features": header.num_features}
        self._settings = {
            name: repr(value)
            for name, value in run_config.items()
            if name not in RESUME_MUTABLE_SETTINGS
        }

    def save(self, progress: TrainingProgress) -> None:
        filename = f"round-{len(progress.history):06d}-{uuid.uuid4().hex[:8]}.json"
        self._folder.write_text(
            filename, json.dumps({"settings": self._settings, **vars(progress)})
        )

    def newest(self, max_round: int) -> TrainingProgress | None:
        """Load the latest complete checkpoint, if any, up to `max_round`. Raise ValueError if its settings differ."""
        for filename in reversed(self._folder.names("round-*.json")):
            try:
                checkpoint = json.loads(self._folder.read_text(filename))
            except (ValueError, Py4JJavaError):
                logger.warning(
                    "passing over the unreadable checkpoint %s/%s",
                    self._folder.path,
                    filename,
                )
                continue
            if mismatched_keys := [
                key
                for key, value in self._settings.items()
                if checkpoint["settings"].get(key) != value
            ]:
                raise ValueError(
                    f"the checkpoint {self._folder.path}/{filename} was made with other settings: {mismatched_keys}"
                )
            trees = [
                Tree(
                    round_no,
                    class_no,
                    {int(node_no): Node(*node) for node_no, node in nodes.items()},
                )
                for round_no, class_no, nodes in checkpoint["trees"]
                if round_no <= max_round
            ]
            history = [
                RoundReport(*report) for report in checkpoint["history"][:max_round]
            ]
            return TrainingProgress(
                checkpoint["cuts"], checkpoint["data_hash"], trees, history
            )
        return None
