"""Confusion matrix counts and the binary classification metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregates against `binary_label`, ignoring null predictions."""
    is_positive = F.col("binary_label") == 1
    return [
        F.count_if(is_positive & predicted).alias("tp"),
        F.count_if(~is_positive & predicted).alias("fp"),
        F.count_if(is_positive & ~predicted).alias("fn"),
        F.count_if(~is_positive & ~predicted).alias("tn"),
    ]


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision_and_recall() -> list[Column]:
    """Compute ransomware `precision` and `recall` from the confusion counts; null on a zero denominator."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    return [
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
    ]


def accuracy_and_weighted_f1() -> list[Column]:
    """Compute `accuracy` and `weighted_f1` from the confusion counts; null when all counts are zero.

    Each class's F1 is weighted by its support, so the safe class dominates: always predicting safe
    scores 0.985 on data that is 99% safe.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    errors = fp + fn
    total = tp + tn + errors
    flagged_term = (tp + fn) * divide_or_zero(2 * tp, 2 * tp + errors)
    safe_term = (tn + fp) * divide_or_zero(2 * tn, 2 * tn + errors)
    return [
        F.try_divide(tp + tn, total).alias("accuracy"),
        F.try_divide(flagged_term + safe_term, total).alias("weighted_f1"),
    ]
