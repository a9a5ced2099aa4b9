"""Feature vector validation, and conversion between Arrow and numpy inside tasks."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. False for null, NaN and infinite values."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def all_between(values: Column, lower_bound: float, upper_bound: float) -> Column:
    """Check that an array is non-empty, has no null or NaN, and lies within the inclusive bounds.

    Unlike ``forall``, these built-ins support code generation. ``array_contains`` returns null, not
    false, if the array contains a null.
    """
    in_range = (F.array_min(values) >= lower_bound) & (
        F.array_max(values) <= upper_bound
    )
    return (in_range & ~F.array_contains(values, math.inf)).eqNullSafe(True)


def get_vector_error(vector: Column, width: int) -> Column:
    """Return null if the vector has exactly ``width`` finite numbers, else ``no_features`` or ``bad_features``."""
    is_valid = (F.size(vector) == width) & all_between(
        vector, -sys.float_info.max, sys.float_info.max
    )
    return F.when(vector.isNull(), "no_features").when(~is_valid, "bad_features")


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, width)
    )


def to_vectors(matrix: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Build an Arrow list array with the matrix rows where ``valid_mask`` is true and nulls elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), matrix.ravel(), mask=pa.array(~valid_mask)
    )
