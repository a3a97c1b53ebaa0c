"""Validity checks and transformations for the eight numeric features."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import FEATURES, FIELD_TYPES


def is_finite(feature: str) -> Column:
    """Return true if the feature is not null, NaN or infinite. The result is never null."""
    is_not_null = F.isnotnull(feature)
    if FIELD_TYPES[feature] == "int":
        return is_not_null
    # Spark orders NaN above infinity, so one comparison rules out both.
    return is_not_null & (F.abs(feature) < math.inf)


def finite_or_null(feature: str) -> Column:
    """Cast the feature to double, replacing non-finite values with null."""
    return F.when(is_finite(feature), F.col(feature).cast("double"))


def has_finite_features(features: Sequence[str] = FEATURES) -> Column:
    """Return true if all the given features are finite, as required for model input."""
    return reduce(operator.and_, map(is_finite, features))


def non_finite_feature_names() -> Column:
    """Return the names of the non-finite features as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(~is_finite(name), F.lit(name)) for name in FEATURES)
    )


def total_income() -> Column:
    """Return an aggregate that sums the finite incomes, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null("income")), F.lit(0.0)).alias("total_income")


def signed_log(feature: str) -> Column:
    """Compute sign(x) * ln(1 + |x|), which compresses long tails and is defined for zero and negative values."""
    return F.signum(feature) * F.log1p(F.abs(F.col(feature).cast("double")))
