"""Outputs, losses and gradients of the three objectives. Margins have one row per class and one column per vector."""

import numpy as np

from boostframe.ensemble import BINARY, MULTICLASS


def outputs(task: str, margins: np.ndarray) -> np.ndarray:
    """Convert margins to class probabilities (softmax), the probability of class 1 (sigmoid) or regression values."""
    if task == MULTICLASS:
        exp_margins = np.exp(margins - margins.max(axis=0))
        return exp_margins / sum(exp_margins)
    if task == BINARY:
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margins))
    return margins


def compute_losses(task: str, margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the loss per vector: log loss for classifiers and squared error for regressors."""
    if task == MULTICLASS:
        shifted = margins - margins.max(axis=0)
        return (
            np.log(sum(np.exp(shifted)))
            - shifted[labels.astype(np.intp), np.arange(len(labels))]
        )
    if task == BINARY:
        return (
            np.log1p(np.exp(-np.abs(margins[0])))
            + np.maximum(margins[0], 0.0)
            - labels * margins[0]
        )
    return (margins[0] - labels) ** 2


def compute_gradients(
    task: str, margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients and diagonal Hessians of the loss with respect to the margins."""
    predictions = outputs(task, margins)
    if task == MULTICLASS:
        return predictions - (
            labels == np.arange(len(margins))[:, None]
        ), predictions * (1.0 - predictions)
    if task == BINARY:
        return predictions - labels, predictions * (1.0 - predictions)
    return predictions - labels, np.ones_like(margins)
