"""Column expressions that convert a ransomware probability to the verdict shown to analysts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The live alert threshold and the two verdict status strings.
ALERT_THRESHOLD = 0.3
ALERT_STATUS = "⚠️ RANSOMWARE"
SAFE_STATUS = "✅ SAFE"


def certainty(probability_col: str = "probability") -> Column:
    """Cast the probability to a 32-bit float, the precision at which it is published."""
    return F.col(probability_col).cast("float")


def exceeds_alert_threshold(
    probability_col: str = "probability", threshold: float | Column = ALERT_THRESHOLD
) -> Column:
    """Return true if the published certainty exceeds the threshold.

    As a 32-bit float 0.3 rounds up slightly, so a probability of exactly 0.3 exceeds the default threshold.
    """
    return certainty(probability_col).cast("double") > threshold


def verdict_columns(threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Return `address`, `label`, `status` and `certainty` (the ransomware probability, even for safe rows)."""
    status = F.when(
        exceeds_alert_threshold(threshold=threshold), ALERT_STATUS
    ).otherwise(SAFE_STATUS)
    return [
        F.col("address"),
        F.col("label"),
        status.alias("status"),
        certainty().alias("certainty"),
    ]
