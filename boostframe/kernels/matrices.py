"""Conversions between Arrow vector columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array, width: int, fill_value: float = np.nan
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix of the non-null vectors of the given width, and a mask that selects those vectors.

    A vector is a list of numbers or a (width, indices, vals) struct. Null elements become NaN, and entries
    omitted from a sparse vector become `fill_value`.
    """
    is_struct = pa.types.is_struct(vectors.type)
    widths = vectors.flatten()[0] if is_struct else vectors.value_lengths()
    valid_mask = widths.to_numpy(zero_copy_only=False) == width
    if not valid_mask.all():
        vectors = vectors.filter(pa.array(valid_mask))
    if not is_struct:
        return _flatten_to_numpy(vectors).reshape(len(vectors), width), valid_mask

    _, indices, values = vectors.flatten()
    is_sparse_row = indices.is_valid().to_numpy(zero_copy_only=False)
    row_indices = np.repeat(np.arange(len(vectors)), values.value_lengths().to_numpy())
    elements = _flatten_to_numpy(values)
    is_sparse_element = is_sparse_row[row_indices]
    matrix = np.full((len(vectors), width), fill_value)
    matrix[~is_sparse_row] = elements[~is_sparse_element].reshape(-1, width)
    matrix[row_indices[is_sparse_element], indices.flatten().to_numpy()] = elements[
        is_sparse_element
    ]
    return matrix, valid_mask


def to_feature_major(
    matrix: np.ndarray, missing_value: float, double_precision: bool
) -> np.ndarray:
    """Transpose to one contiguous row per feature, cast to the model's precision and set missing values to NaN."""
    with np.errstate(over="ignore"):
        features = np.array(
            matrix.T, dtype=np.float64 if double_precision else np.float32, order="C"
        )
    features[matrix.T == missing_value] = np.nan
    return features


def to_lists(results: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Convert result rows to an Arrow list array, with nulls for the vectors that `to_matrix` filtered out."""
    offsets = np.concatenate([[0], np.cumsum(valid_mask * results.shape[1])])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(results.ravel()),
        mask=pa.array(~valid_mask),
    )


def to_bags(entries: pa.Array, bags: pa.Array) -> pa.Array:
    """Invert `bags.flatten()` by regrouping the entries into their original bags, preserving null bags."""
    offsets = np.concatenate(
        [[0], np.cumsum(bags.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), entries, mask=bags.is_null()
    )


def _flatten_to_numpy(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
