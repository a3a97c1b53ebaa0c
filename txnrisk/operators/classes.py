"""Validation, binary labelling and class counts for safe and ransomware records."""

import logging
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import EmptyClassError, InvalidRecordsError, SettingError
from txnrisk.functions.features import has_finite_features
from txnrisk.functions.labels import SAFE_LABEL, binary_label, is_ransomware_label

log = logging.getLogger(__name__)

OnInvalid = Literal["skip", "error"]


@dataclass(frozen=True)
class ClassCounts:
    """Record counts for each binary class."""

    safe: int
    flagged: int

    def __add__(self, other: Self) -> Self:
        return type(self)(self.safe + other.safe, self.flagged + other.flagged)

    def __sub__(self, other: Self) -> Self:
        return type(self)(self.safe - other.safe, self.flagged - other.flagged)

    def __str__(self) -> str:
        return f"{self.safe} safe and {self.flagged} ransomware records"

    @property
    def total(self) -> int:
        """Total record count across both classes."""
        return self.safe + self.flagged

    @property
    def has_both(self) -> bool:
        """Whether both classes have at least one record."""
        return self.safe > 0 and self.flagged > 0

    def balancing_weight(self) -> Column:
        """Return a sample weight column with equal totals per class and an overall mean of 1."""
        self.require_both()
        return self.total / (
            2
            * F.when(F.col("binary_label") == 0, self.safe)
            .otherwise(self.flagged)
            .cast("double")
        )

    def require_both(self) -> None:
        """Raise `EmptyClassError` if either class is empty."""
        if not self.has_both:
            raise EmptyClassError(f"both classes are needed, but there are {self}")


class ValidationResult(NamedTuple):
    """Valid records with `binary_label`, their class counts, and the number of invalid records skipped."""

    records: DataFrame
    counts: ClassCounts
    skipped: int


def filter_flagged(records: DataFrame) -> DataFrame:
    """Return the records labelled with a ransomware family."""
    return records.filter(is_ransomware_label())


def binarize_label(records: DataFrame) -> DataFrame:
    """Add the `binary_label` column."""
    return records.withColumn("binary_label", binary_label())


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records whose features are all finite and add `binary_label`."""
    return binarize_label(records.filter(has_finite_features()))


def class_count_columns(condition: Column | bool = True) -> list[Column]:
    """Return aggregate expressions that count the `safe` and `flagged` rows matching `condition`."""
    is_safe = F.col("label").eqNullSafe(SAFE_LABEL)
    return [
        F.count_if(is_safe & condition).alias("safe"),
        F.count_if(~is_safe & condition).alias("flagged"),
    ]


def count_classes(records: DataFrame) -> ClassCounts:
    """Count both classes in one pass over the labels."""
    return ClassCounts(*records.agg(*class_count_columns()).first())


def validate_features(
    records: DataFrame, on_invalid: OnInvalid = "skip"
) -> ValidationResult:
    """Count both classes and the invalid records in one pass, then skip or raise according to `on_invalid`."""
    is_valid = has_finite_features()
    safe_count, flagged_count, invalid_count = records.agg(
        *class_count_columns(is_valid), F.count_if(~is_valid)
    ).first()
    report_invalid_records(invalid_count, on_invalid)
    return ValidationResult(
        binarize_label(records.filter(is_valid)),
        ClassCounts(safe_count, flagged_count),
        invalid_count,
    )


def report_invalid_records(count: int, on_invalid: OnInvalid) -> None:
    """Log the number of records with a null or non-finite feature. In strict mode, raise if there are any."""
    if is_strict(on_invalid) and count:
        raise InvalidRecordsError(
            f"{count} records have a null, NaN or infinite feature"
        )
    log.info("Skipped %d records with a null, NaN or infinite feature", count)


def is_strict(on_invalid: OnInvalid) -> bool:
    """Validate `on_invalid` and return whether invalid records should raise an error."""
    if on_invalid not in get_args(OnInvalid):
        raise SettingError(
            f"on_invalid must be one of {get_args(OnInvalid)}, not {on_invalid!r}"
        )
    return on_invalid == "error"
