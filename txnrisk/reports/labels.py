"""Class balance and label consistency reports for a transaction table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import has_finite_features
from txnrisk.functions.labels import binary_label, is_ransomware_label
from txnrisk.operators.classes import class_count_columns


def compute_class_balance(records: DataFrame) -> DataFrame:
    """Return one row with class counts for all and for valid records, and the downsampling rate that balances them."""
    counts = records.agg(
        *class_count_columns(), *class_count_columns(has_finite_features())
    ).toDF("safe_rows", "flagged_rows", "usable_safe_rows", "usable_flagged_rows")
    minority_count = F.least("usable_flagged_rows", "usable_safe_rows")
    return counts.select(
        "safe_rows",
        "flagged_rows",
        F.try_divide("flagged_rows", "safe_rows").alias("ratio"),
        "usable_safe_rows",
        "usable_flagged_rows",
        F.try_divide(minority_count, "usable_safe_rows").alias("keep_rate"),
    )


def audit_label_spellings(records: DataFrame) -> DataFrame:
    """List each raw label with its training class, alert flag and most frequent spelling variant.

    This exposes labels such as 'White' or ' white', which are treated as ransomware.
    """
    normalised_label = F.translate(F.trim("label"), ascii_uppercase, ascii_lowercase)
    frequency_window = Window.partitionBy(normalised_label).orderBy(
        F.desc("records"), "label"
    )
    return (
        records.groupBy("label")
        .agg(F.count("*").alias("records"))
        .select(
            "label",
            "records",
            binary_label(),
            is_ransomware_label().alias("raises_alert"),
            F.first("label").over(frequency_window).alias("usual_label"),
        )
    )
