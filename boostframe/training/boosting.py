"""Histogram-based gradient boosting, for a single model or several that share passes over the data."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from boostframe.ensemble import Ensemble, Header
from boostframe.functions.columns import named
from boostframe.functions.vectors import as_array
from boostframe.kernels.pairs import Cuts
from boostframe.operators.walking import with_margins
from boostframe.sources.ensembles import NodeTable
from boostframe.training.binning import compute_bin_edges, bin_and_count_rows
from boostframe.training.blocks import CachedBlocks
from boostframe.training.booster import Booster, Candidate
from boostframe.training.progress import Checkpoints, TrainingProgress, RoundReport
from boostframe.training.settings import Settings
from boostframe.training.validation import infer_feature_count

# Budget for the sums that one task returns per pass. Tree levels that need more are split across several passes.
SUMS_PER_PASS = 1 << 21
# Margins are persisted once cells per task x backlog entries exceeds BACKLOG_WORK, clamped to these backlog lengths.
BACKLOG_WORK = 2_000_000
SHORTEST_BACKLOG = 48
LONGEST_BACKLOG = 200

# Models that are trained together are binned together, so they must agree on these settings.
SHARED_SETTINGS = (
    "objective",
    "num_class",
    "max_bin",
    "sketch_eps",
    "missing",
    "double_precision",
)


@dataclass(frozen=True)
class TrainingResult:
    """A trained ensemble and its training history, which includes rounds discarded by early stopping.

    `added` holds only this run's trees. If training continued from a `NodeTable`, `ensemble` is also a `NodeTable`.
    """

    ensemble: Ensemble | NodeTable
    added: Ensemble
    settings: Settings
    history: list[RoundReport]
    kept_rounds: int
    train_rows: int
    valid_rows: int


def train(
    rows: DataFrame,
    settings: Settings | Mapping[str, object],
    features: str = "features",
    label: str = "label",
    *,
    validation: Column | None = None,
    start_from: Ensemble | NodeTable | None = None,
    stop_after: int | None = None,
) -> TrainingResult:
    """Train one ensemble from settings or a parameter map.

    Rows where `validation` is true are only used to evaluate the loss. `start_from` warm-starts from an existing
    ensemble, and the result holds both its trees and the new ones. `stop_after` ends this run after that round;
    with a `checkpoint_path`, the next run resumes from the latest checkpoint.
    """
    settings = (
        settings if isinstance(settings, Settings) else Settings.from_params(settings)
    )
    candidate = Candidate(settings, valid_segment=None if validation is None else 1)
    segment = lit(0) if validation is None else when(validation, 1).otherwise(0)
    (result,) = train_candidates(
        rows,
        [candidate],
        segment,
        features,
        label,
        start_from=start_from,
        stop_after=stop_after,
    )
    return result


def train_candidates(
    rows: DataFrame,
    candidates: Sequence[Candidate],
    segment: Column,
    features: str = "features",
    label: str = "label",
    *,
    start_from: Ensemble | NodeTable | None = None,
    stop_after: int | None = None,
) -> list[TrainingResult]:
    """Train several models in as many Spark jobs as a single model needs. `segment` is each row's segment number."""
    settings = _get_shared_settings(candidates)
    header = settings.header(
        start_from.header.num_features
        if start_from
        else infer_feature_count(rows, features)
    )
    if start_from and repr(
        replace(start_from.header, base_margin=header.base_margin)
    ) != repr(header):
        raise ValueError(
            f"settings that give {header} cannot continue an ensemble with {start_from.header}"
        )
    base_margins, first_margins = _build_margin_layout(
        candidates, continued=start_from is not None
    )
    examples_df = rows.select(
        segment.cast("int").alias("segment"),
        as_array(rows, features).alias("features"),
        named(label).cast("double").alias("label"),
    ).filter(col("segment").isin(*base_margins))

    checkpoints = (
        Checkpoints(rows.sparkSession, settings, header)
        if settings.checkpoint_path
        else None
    )
    saved_progress = checkpoints.newest(settings.num_round) if checkpoints else None
    segment_cuts = (
        dict.fromkeys(base_margins, saved_progress.cuts)
        if saved_progress
        else _compute_segment_bin_edges(examples_df, header, candidates)
    )
    if start_from:
        examples_df = with_margins(examples_df, start_from, output="start")

    with closing(
        CachedBlocks(
            bin_and_count_rows(examples_df, header, segment_cuts),
            header,
            base_margins,
            settings,
        )
    ) as blocks:
        if saved_progress and saved_progress.data_hash != blocks.data_hash:
            raise ValueError(
                f"the checkpoints in {settings.checkpoint_path} were made from other data"
            )
        boosters = []
        for candidate, first_margin in zip(candidates, first_margins):
            progress = saved_progress or TrainingProgress(
                segment_cuts[candidate.segments[0]], blocks.data_hash
            )
            boosters.append(
                Booster(candidate, progress, first_margin, stop_after, checkpoints)
            )
        _boost(blocks, boosters)
    return [
        _build_training_result(
            candidate,
            booster,
            start_from or Ensemble(candidate.settings.header(header.num_features)),
            blocks,
        )
        for candidate, booster in zip(candidates, boosters)
    ]


def _boost(blocks: CachedBlocks, boosters: Sequence[Booster]) -> None:
    backlog_limit = min(
        max(BACKLOG_WORK / blocks.cells_per_task, SHORTEST_BACKLOG), LONGEST_BACKLOG
    )
    while active_boosters := [booster for booster in boosters if not booster.finished]:
        if max(len(booster.backlog) for booster in active_boosters) > backlog_limit:
            blocks.store_margins(
                [booster.take_backlog() for booster in active_boosters]
            )
        requests = [
            booster.request(SUMS_PER_PASS // len(active_boosters))
            for booster in active_boosters
        ]
        for booster, sums in zip(active_boosters, blocks.sums(requests)):
            booster.absorb(sums)


def _get_shared_settings(candidates: Sequence[Candidate]) -> Settings:
    for name in SHARED_SETTINGS:
        if (
            len({repr(getattr(candidate.settings, name)) for candidate in candidates})
            != 1
        ):
            raise ValueError(
                f"models that are trained together must have the same {name}"
            )
    for candidate in candidates:
        if candidate.settings.checkpoint_path and len(candidates) > 1:
            raise ValueError("checkpoints are for one model at a time")
        if candidate.settings.early_stopping_rounds and candidate.valid_segment is None:
            raise ValueError("early stopping needs validation rows")
    return candidates[0].settings


def _compute_segment_bin_edges(
    examples_df: DataFrame, header: Header, candidates: Sequence[Candidate]
) -> dict[int, Cuts]:
    """Compute bin edges from each model's training rows only. Its validation rows reuse the same edges."""
    train_segments = {
        segment: candidate.train_segment
        for candidate in candidates
        for segment in candidate.segments
    }
    if any(
        train_segments[segment] != candidate.train_segment
        for candidate in candidates
        for segment in candidate.segments
    ):
        raise ValueError("models that share rows must train on the same ones")
    cuts = compute_bin_edges(
        examples_df, header, candidates[0].settings, set(train_segments.values())
    )
    return {
        segment: cuts[train_segment]
        for segment, train_segment in train_segments.items()
    }


def _build_margin_layout(
    candidates: Sequence[Candidate], continued: bool
) -> tuple[dict[int, list[float]], list[dict[int, int]]]:
    """Return each segment's initial margins for all models that use it, and each model's offsets into them."""
    base_margins = defaultdict(list)
    first_margins = []
    for candidate in candidates:
        first_margins.append(
            {segment: len(base_margins[segment]) for segment in candidate.segments}
        )
        for segment in candidate.segments:
            base_margins[segment] += [
                0.0 if continued else candidate.settings.base_margin
            ] * candidate.settings.num_margins
    return dict(base_margins), first_margins


def _build_training_result(
    candidate: Candidate,
    booster: Booster,
    start: Ensemble | NodeTable,
    blocks: CachedBlocks,
) -> TrainingResult:
    kept_rounds = booster.kept_rounds()
    trees = tuple(
        tree for tree in booster.progress.trees if tree.round_no <= kept_rounds
    )
    return TrainingResult(
        ensemble=start.extended(trees),
        added=Ensemble(replace(start.header, base_margin=0.0), trees),
        settings=candidate.settings,
        history=booster.progress.history,
        kept_rounds=kept_rounds,
        train_rows=blocks.row_count(candidate.train_segment),
        valid_rows=blocks.row_count(candidate.valid_segment),
    )
