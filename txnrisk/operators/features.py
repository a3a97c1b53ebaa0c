"""Feature assembly, feature scaling and label indexing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import InvalidRecordsError
from txnrisk.functions.features import finite_or_null, is_finite, has_finite_features
from txnrisk.operators.classes import OnInvalid, is_strict, report_invalid_records
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.ordering import add_running_totals, add_position
from txnrisk.schema import FEATURES


def assemble_features(records: DataFrame) -> DataFrame:
    """Add `raw_features`: the eight features as an array of doubles."""
    return records.withColumn("raw_features", F.array(*FEATURES).cast("array<double>"))


def scale_to_unit_deviation(
    records: DataFrame, on_invalid: OnInvalid = "skip"
) -> DataFrame:
    """Return valid records with `raw_features` and with `features` scaled to unit standard deviation.

    Features are not mean-centred, so zeros and signs are preserved. A constant feature becomes 0.
    """
    is_valid = F.col("usable")
    masked_df = records.withColumn("usable", has_finite_features()).withColumns(
        {name: F.when(is_valid, F.col(name)) for name in FEATURES}
    )
    stats = masked_df.agg(
        F.count_if(~is_valid).alias("unusable"), *map(_mean_and_stddev, FEATURES)
    ).first()
    report_invalid_records(stats["unusable"], on_invalid)
    scaled_cols = [
        _scale_by_stddev(F.col(name), stats[name]["deviation"]) for name in FEATURES
    ]
    return assemble_features(records.filter(has_finite_features())).withColumn(
        "features", F.array(*scaled_cols)
    )


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise finite columns to mean 0 and sample standard deviation 1. A constant column becomes 0."""
    stats = df.agg(*map(_mean_and_stddev, columns)).first()
    return df.withColumns(
        {
            name: _scale_by_stddev(
                F.col(name) - stats[name]["mean"], stats[name]["deviation"]
            )
            for name in columns
        }
    )


def attach_label_index(records: DataFrame, on_invalid: OnInvalid = "skip") -> DataFrame:
    """Return labelled records with `label_index`: 0 for the most frequent label, ties in code point order."""
    if is_strict(on_invalid) and (
        unlabelled_count := records.filter(F.isnull("label")).count()
    ):
        raise InvalidRecordsError(f"{unlabelled_count} records have no label")
    labelled_df = records.filter(F.isnotnull("label"))
    ranked_df = add_position(
        labelled_df.groupBy("label").count(), [F.desc("count"), "label"]
    )
    label_index_df = ranked_df.select(
        "label", F.col("position").cast("double").alias("label_index")
    )
    return LookupTable.of(label_index_df, ["label"]).join(labelled_df)


def _mean_and_stddev(name: str) -> Column:
    # Merging partial aggregates can give a constant column a tiny non-zero stddev, so check its range.
    stddev = F.when(F.min(name) < F.max(name), F.stddev_samp(name))
    return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(name)


def _scale_by_stddev(value: Column, stddev: float | None) -> Column:
    return value / stddev if stddev else F.lit(0.0)


def compute_feature_medians(records: DataFrame) -> dict[str, float]:
    """Return the exact median of each feature that has finite values, using the lower median for even counts.

    Approximate percentiles bound the median. Clamping all values to those bounds preserves the median
    and leaves few distinct values to shuffle and rank.
    """
    bound_exprs = (
        F.percentile_approx(finite_or_null(name), [0.497, 0.503], accuracy=1000)
        for name in FEATURES
    )
    median_bounds = records.agg(*bound_exprs).first()
    clamped_cols = {
        name: F.when(
            is_finite(name),
            F.greatest(
                F.lit(bounds[0]), F.least(F.lit(bounds[1]), finite_or_null(name))
            ),
        )
        for name, bounds in zip(FEATURES, median_bounds)
        if bounds
    }
    if not clamped_cols:
        return {}
    values_df = (
        records.withColumns(clamped_cols)
        .unpivot([], list(clamped_cols), "feature", "value")
        .dropna()
    )
    cumulative_df = add_running_totals(
        values_df.groupBy("feature", "value").count(), ["feature"], ["value"], ["count"]
    )
    upper_half_df = cumulative_df.filter("2 * (count_before + count) >= count_total")
    return dict(upper_half_df.groupBy("feature").agg(F.min("value")).collect())
