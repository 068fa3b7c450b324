"""Per-model training state: builds the request for each pass and updates the model from the results."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from boostframe.kernels import histograms
from boostframe.kernels.pairs import bin_count
from boostframe.training.backlog import TreeBacklog
from boostframe.training.growth import TreeGrower
from boostframe.training.progress import Checkpoints, TrainingProgress, RoundReport
from boostframe.training.settings import Settings


@dataclass(frozen=True)
class Candidate:
    """A model to train: its settings, training segment and optional validation segment."""

    settings: Settings
    train_segment: int = 0
    valid_segment: int | None = None

    @property
    def segments(self) -> list[int]:
        return [
            segment
            for segment in (self.train_segment, self.valid_segment)
            if segment is not None
        ]


class Booster:
    """Trains one model. Each round's first pass also computes the prior round's loss; a final pass does only that."""

    def __init__(
        self,
        candidate: Candidate,
        progress: TrainingProgress,
        first_margin: Mapping[int, int],
        stop_after: int | None,
        checkpoints: Checkpoints | None,
    ):
        self.settings = candidate.settings
        self.progress = progress
        self.finished = False
        self.backlog = TreeBacklog(progress.cuts)
        for tree in progress.trees:
            self.backlog.add(tree)
        self._last_round = min(
            self.settings.num_round, math.inf if stop_after is None else stop_after
        )
        self._checkpoints = checkpoints
        self._run_no = progress.history[-1].run_no + 1 if progress.history else 1
        self._growing: list[TreeGrower] = []
        self._probed: list[TreeGrower] = []
        self._starts_round = True
        self._description = {
            "task": self.settings.task,
            "num_margins": self.settings.num_margins,
            "positive_weight": self.settings.scale_pos_weight,
            "subsample": self.settings.subsample,
            "train_segment": candidate.train_segment,
            "first_margin": first_margin,
            "bin_counts": [bin_count(cuts) for cuts in progress.cuts],
        }

    def take_backlog(self) -> dict:
        """Return a request that applies the backlog to the stored margins, and reset the backlog."""
        request, self.backlog = self._margin_request(), TreeBacklog(self.progress.cuts)
        return request

    def request(self, sums_budget: int) -> dict:
        """Build this model's request for the next pass, limited to roughly `sums_budget` sums.

        `first_margin` is the offset of the model's margins in each segment that it uses, and `new_tables` and
        `new_trees` are its backlog. Each entry in `probes` holds a class, a partial tree that routes cells to its
        open nodes, the number of those nodes, and the features or feature pairs to aggregate by. Classes that do
        not fit in the budget are deferred to a later pass.
        """
        settings = self.settings
        round_no = len(self.progress.history) + 1
        self._starts_round = not self._growing
        if self._starts_round and round_no <= self._last_round:
            self._growing = [
                TreeGrower(round_no, class_no, self.progress.cuts, settings)
                for class_no in range(settings.num_margins)
            ]
        active_growers = self._unfinished()
        self._probed, probes, size = [], [], 0
        for grower in active_growers:
            probes.append(grower.probe(sums_budget // len(active_growers)))
            self._probed.append(grower)
            if (size := size + grower.probe_size) >= sums_budget:
                break
        return {
            **self._margin_request(),
            "probes": probes,
            "size": histograms.FIRST_HISTOGRAM + size,
            "measure_loss": self._starts_round,
            "draw_seed": (settings.seed << 32) + round_no,
        }

    def absorb(self, sums: np.ndarray) -> None:
        if self._starts_round:
            self._record_losses(sums)
            patience = self.settings.early_stopping_rounds or math.inf
            if (
                not self._growing
                or len(self.progress.history) - self.kept_rounds() >= patience
            ):
                self.finished = True
                return
        offset = histograms.FIRST_HISTOGRAM
        for grower in self._probed:
            grower.grow(sums[offset : offset + grower.probe_size])
            offset += grower.probe_size
        if not self._unfinished():
            self._close_round(int(sums[histograms.SAMPLED_ROWS]))

    def kept_rounds(self) -> int:
        """Return the number of rounds to keep: all of them or, with early stopping, up to the last improvement."""
        best_round, best_loss = 0, math.inf
        for report in self.progress.history:
            if not self.settings.early_stopping_rounds or report.valid_loss is None:
                return len(self.progress.history)
            if best_loss - report.valid_loss > self.settings.min_improvement:
                best_round = report.round_no
                best_loss = report.valid_loss
        return best_round

    def _margin_request(self) -> dict:
        return {
            **self._description,
            "new_tables": self.backlog.tables,
            "new_trees": self.backlog.trees,
        }

    def _unfinished(self) -> list[TreeGrower]:
        return [grower for grower in self._growing if grower.open_nodes]

    def _record_losses(self, sums: np.ndarray) -> None:
        def compute_mean_loss(loss_idx: int, weight_idx: int) -> float | None:
            return (
                float(sums[loss_idx] / sums[weight_idx]) if sums[weight_idx] else None
            )

        if history := self.progress.history:
            history[-1] = history[-1]._replace(
                train_loss=compute_mean_loss(
                    histograms.TRAIN_LOSS, histograms.TRAIN_WEIGHT
                ),
                valid_loss=compute_mean_loss(
                    histograms.VALID_LOSS, histograms.VALID_WEIGHT
                ),
            )

    def _close_round(self, sampled_rows: int) -> None:
        progress = self.progress
        round_no = len(self.progress.history) + 1
        sampled_features = sorted(
            {feature_no for grower in self._growing for feature_no in grower.offered}
        )
        progress.history.append(
            RoundReport(round_no, self._run_no, sampled_rows, sampled_features)
        )
        for grower in self._growing:
            progress.trees.append(grower.tree.storable())
            self.backlog.add(grower.tree)
        self._growing = []
        interval = self.settings.checkpoint_interval
        if interval and round_no % interval == 0:
            self._checkpoints.save(progress)
