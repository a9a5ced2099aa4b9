"""Ratios of counts with explicit handling of division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Count = Column | str


def divide_or_zero(numerator: Count, denominator: Count) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined, as is conventional for precision, recall and F1."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def divide_or_nan(numerator: Count, denominator: Count) -> Column:
    """Return ``numerator / denominator``, or NaN if undefined. Unlike null, NaN propagates through a mean."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(math.nan))


def precision_recall_f1(
    true_positives: Column, predicted_count: Column, support: Column
) -> list[Column]:
    """Return the ``precision``, ``recall`` and ``f1`` columns computed from per-class counts."""
    return [
        divide_or_zero(true_positives, predicted_count).alias("precision"),
        divide_or_zero(true_positives, support).alias("recall"),
        divide_or_zero(2 * true_positives, predicted_count + support).alias("f1"),
    ]
