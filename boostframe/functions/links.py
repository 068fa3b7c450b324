"""Convert margins to probabilities and predicted classes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    exp,
    lit,
    transform,
    when,
)

from boostframe.functions.columns import bind

# Softmax is unrolled for up to this many classes so that it stays eligible for codegen.
MAX_UNROLLED_CLASSES = 8


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def softmax(margins: Column, num_classes: int) -> Column:
    max_margin = array_max(margins)
    if num_classes > MAX_UNROLLED_CLASSES:
        return bind(
            bind(
                max_margin, lambda shift: transform(margins, lambda x: exp(x - shift))
            ),
            _normalize,
        )
    weights = [exp(margins[class_no] - max_margin) for class_no in range(num_classes)]
    total = sum(weights[1:], weights[0])
    return _array_or_null([weight / total for weight in weights], array_size(margins))


def binary_probabilities(margins: Column) -> Column:
    """Compute the probabilities of class 0 and class 1 from a single-element margin array."""
    positive_prob = sigmoid(margins[0])
    return _array_or_null([1.0 - positive_prob, positive_prob], 2 * array_size(margins))


def argmax(scores: Column) -> Column:
    """Return the index of the largest element, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def check_thresholds(thresholds: Sequence[float], num_classes: int) -> None:
    if len(thresholds) != num_classes:
        raise ValueError(
            f"{len(thresholds)} thresholds were given for {num_classes} classes"
        )
    if (
        not all(threshold >= 0 for threshold in thresholds)
        or list(thresholds).count(0) > 1
    ):
        raise ValueError(
            f"thresholds must be positive, except that one may be 0; got {list(thresholds)}"
        )


def thresholded_class(
    probabilities: Column, thresholds: Sequence[float], num_classes: int
) -> Column:
    """Predict the class with the highest probability-to-threshold ratio. A class with threshold 0 is always chosen."""
    check_thresholds(thresholds, num_classes)
    if 0 in thresholds:
        return when(probabilities.isNotNull(), list(thresholds).index(0))
    return argmax(
        array(
            *(
                probabilities[class_no] / threshold
                for class_no, threshold in enumerate(thresholds)
            )
        )
    )


def _normalize(weights: Column) -> Column:
    return aggregate(
        weights,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(weights, lambda weight: weight / total),
    )


def _array_or_null(elements: Sequence[Column], size: Column) -> Column:
    """Build an array, or null if `size` is null. A conditional would make Spark recompute shared exponentials."""
    return F.slice(array(*elements), 1, size)
