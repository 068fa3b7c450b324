"""Training hyperparameters, their validation, and the split gain and leaf value formulas that depend on them."""

import math
from collections.abc import Mapping
from dataclasses import Field, dataclass, field, fields

import numpy as np

from boostframe.ensemble import BINARY, MULTICLASS, REGRESSION, Header

OBJECTIVES = {
    "binary:logistic": BINARY,
    "multi:softprob": MULTICLASS,
    "reg:squarederror": REGRESSION,
    "reg:linear": REGRESSION,
}

# Saved parameters that select alternative algorithms, mapped to the only supported value for each.
FIXED_PARAMS = {
    "booster": "gbtree",
    "tree_method": "auto",
    "grow_policy": "depthwise",
    "sample_type": "uniform",
    "normalize_type": "tree",
    "rate_drop": 0.0,
    "skip_drop": 0.0,
    "lambda_bias": 0.0,
}
# Saved parameters that describe the model's columns and have no effect on training.
COLUMN_PARAMS = (
    "featuresCol",
    "labelCol",
    "predictionCol",
    "rawPredictionCol",
    "probabilityCol",
    "outputMargin",
)
PARAM_ALIASES = {"lambda": "reg_lambda", "alpha": "reg_alpha"}

# Relative tolerance for tied gains, so that floating-point summation order cannot affect split selection.
TIE_TOLERANCE = 1e-9

_RANGE_VALIDATORS = {
    "any": lambda value: True,
    "finite": math.isfinite,
    "at least 0": lambda value: 0 <= value < math.inf,
    "above 0": lambda value: 0 < value < math.inf,
    "above 0 and at most 1": lambda value: 0 < value <= 1,
    "at least 0 and below 1": lambda value: 0 <= value < 1,
    "from 2 to 4096": lambda value: 2 <= value <= 4096,
    "a known objective": lambda value: value in OBJECTIVES,
}


def _setting_field(default: object, constraint: str, doc: str) -> Field:
    return field(default=default, metadata={"valid": constraint, "doc": doc})


@dataclass(frozen=True)
class Settings:
    """Configuration for one training run. Values are validated on construction, before any data is read."""

    objective: str = _setting_field(
        "binary:logistic",
        "a known objective",
        f"the loss to minimise: {', '.join(OBJECTIVES)}",
    )
    num_class: int = _setting_field(
        0, "at least 0", "number of classes, for multi:softprob"
    )
    num_round: int = _setting_field(100, "above 0", "number of boosting rounds")
    eta: float = _setting_field(0.1, "above 0 and at most 1", "learning rate")
    max_depth: int = _setting_field(2, "above 0", "depth of each tree")
    reg_lambda: float = _setting_field(1.0, "at least 0", "L2 penalty on leaf values")
    reg_alpha: float = _setting_field(0.0, "at least 0", "L1 penalty on leaf values")
    gamma: float = _setting_field(0.0, "at least 0", "gain that a split must exceed")
    min_child_weight: float = _setting_field(
        1.0, "at least 0", "least sum of second derivatives in a child"
    )
    max_delta_step: float = _setting_field(
        0.0, "at least 0", "largest leaf value before the rate; 0 for no limit"
    )
    scale_pos_weight: float = _setting_field(
        1.0, "above 0", "weight of rows with label 1, for binary:logistic"
    )
    subsample: float = _setting_field(
        1.0, "above 0 and at most 1", "chance of a row to take part in a round"
    )
    colsample_bytree: float = _setting_field(
        1.0, "above 0 and at most 1", "share of the features offered to a tree"
    )
    colsample_bylevel: float = _setting_field(
        1.0, "above 0 and at most 1", "share of a tree's features offered to a level"
    )
    seed: int = _setting_field(0, "at least 0", "seed of row and feature sampling")
    max_bin: int = _setting_field(
        32, "from 2 to 4096", "number of quantile bins per feature"
    )
    sketch_eps: float = _setting_field(
        0.005, "at least 0 and below 1", "rank error of the bin edges; 0 for exact ones"
    )
    missing: float = _setting_field(
        math.nan, "any", "a number that means missing, besides null and NaN"
    )
    base_margin: float = _setting_field(0.0, "finite", "margin before the first round")
    double_precision: bool = _setting_field(
        False, "any", "compare values as doubles instead of 32-bit floats"
    )
    early_stopping_rounds: int = _setting_field(
        0, "at least 0", "rounds without improvement before stopping; 0 for never"
    )
    min_improvement: float = _setting_field(
        0.0, "at least 0", "fall in validation loss that a round must exceed to improve"
    )
    num_workers: int = _setting_field(
        0, "at least 0", "tasks per training pass; 0 to choose from the data"
    )
    use_external_memory: bool = _setting_field(
        False, "any", "cache the binned rows on disk only"
    )
    checkpoint_path: str = _setting_field(
        "", "any", "folder to write checkpoints to and to resume from"
    )
    checkpoint_interval: int = _setting_field(
        0, "at least 0", "rounds between checkpoints; 0 for none"
    )

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = _coerce_setting(
                setting.name, getattr(self, setting.name), setting.type
            )
            if not _RANGE_VALIDATORS[setting.metadata["valid"]](value):
                raise ValueError(
                    f"{setting.name} must be {setting.metadata['valid']}, not {value!r}"
                )
            object.__setattr__(self, setting.name, value)
        if self.task == MULTICLASS and self.num_class < 2:
            raise ValueError("multi:softprob needs a num_class of at least 2")
        if self.task != MULTICLASS and self.num_class > 2:
            raise ValueError(f"{self.objective} cannot train {self.num_class} classes")
        if self.checkpoint_interval and not self.checkpoint_path:
            raise ValueError("checkpoint_interval needs a checkpoint_path")

    @classmethod
    def from_params(
        cls, params: Mapping[str, object], **overrides: object
    ) -> "Settings":
        """Parse a saved parameter map. Numbers may be strings, and null values fall back to the defaults."""
        return cls(**{**training_params(params), **overrides})

    def as_params(self) -> dict[str, str]:
        """Serialize all settings to strings that round-trip exactly through `from_params`."""
        return {
            setting.name: str(getattr(self, setting.name)) for setting in fields(self)
        }

    @property
    def task(self) -> str:
        return OBJECTIVES[self.objective]

    @property
    def num_margins(self) -> int:
        return self.num_class if self.task == MULTICLASS else 1

    def header(self, num_features: int) -> Header:
        return Header(
            self.task,
            num_features,
            self.num_margins,
            self.base_margin,
            self.missing,
            self.double_precision,
        )

    def node_score(self, gradient, hessian):
        """Return twice a leaf's loss reduction. Split gain is (left score + right score - parent score) / 2."""
        return self._shrunk(gradient) ** 2 / self._curvature(hessian)

    def leaf_value(self, gradient: float, hessian: float) -> float:
        step = -self._shrunk(gradient) / self._curvature(hessian)
        if self.max_delta_step:
            step = min(max(step, -self.max_delta_step), self.max_delta_step)
        return float(self.eta * step) + 0.0

    def _shrunk(self, gradient):
        return (
            np.sign(gradient) * np.maximum(np.abs(gradient) - self.reg_alpha, 0.0)
            if self.reg_alpha
            else gradient
        )

    def _curvature(self, hessian):
        return (
            hessian + self.reg_lambda
            if self.reg_lambda
            else np.where(hessian > 0, hessian, np.inf)
        )


def training_params(params: Mapping[str, object]) -> dict[str, object]:
    """Extract the training parameters, keyed by setting name. Raise ValueError for unknown or unsupported ones."""
    setting_names = {setting.name for setting in fields(Settings)}
    selected_params = {}
    for key, value in params.items():
        if value is None or key in COLUMN_PARAMS:
            continue
        if key in FIXED_PARAMS:
            if (
                _coerce_setting(key, value, type(FIXED_PARAMS[key]))
                != FIXED_PARAMS[key]
            ):
                raise ValueError(f"{key} must be {FIXED_PARAMS[key]!r}, not {value!r}")
        elif PARAM_ALIASES.get(key, key) in setting_names:
            selected_params[PARAM_ALIASES.get(key, key)] = value
        else:
            raise ValueError(f"unknown setting {key!r}")
    return selected_params


def _coerce_setting(name: str, value: object, target_type: type) -> object:
    try:
        if target_type is str:
            return str(value)
        if target_type is bool:
            return {"true": True, "false": False}[str(value).lower()]
        if target_type is float:
            return float(value)
        if float(value).is_integer():
            return int(value if str(value).isdigit() else float(value))
    except (KeyError, TypeError, ValueError):
        pass
    raise ValueError(f"{name} must be of type {target_type.__name__}, not {value!r}")
