"""Label expressions for alerting and training. They differ only in how they treat null labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only label that marks a safe record. Matching is case- and whitespace-sensitive.
SAFE_LABEL = "white"


def is_ransomware_label() -> Column:
    """Return true if the label is a ransomware family. Null labels do not raise alerts."""
    return F.col("label").isNotNull() & (F.col("label") != SAFE_LABEL)


def binary_label() -> Column:
    """Return the training target: 0 for a safe record, else 1. Null labels map to 1, as they may not be safe."""
    return F.when(F.col("label") == SAFE_LABEL, 0).otherwise(1).alias("binary_label")
