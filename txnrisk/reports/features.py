"""Reports on the eight features: per-class distributions, correlations, and drift on the live topic."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import finite_or_null
from txnrisk.operators.classes import binarize_label, filter_valid_records
from txnrisk.operators.lookup import LookupTable, estimate_size_in_bytes
from txnrisk.operators.ordering import add_running_totals
from txnrisk.operators.sketches import GRID_POINTS, sketch_feature_quantiles
from txnrisk.schema import FEATURES
from txnrisk.sources.scratch import write_scratch_table

PERCENTILES = (1, 25, 50, 75, 95, 99)


def profile_features(records: DataFrame) -> DataFrame:
    """Return null and non-finite counts, and summary statistics of the finite values, per class and feature."""

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("feature"),
            (F.count("*") - F.count(name)).alias("null_values"),
            (F.count(name) - F.count(value)).alias("non_finite_values"),
            F.count(value).alias("finite_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
        )

    per_class = binarize_label(records).groupBy("binary_label")
    return per_class.agg(
        F.array(*map(build_stats_struct, FEATURES)).alias("profiles")
    ).select("binary_label", F.inline("profiles"))


def compute_feature_percentiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite values per class and feature, with a rank error of at most 0.06%."""
    feature_window = Window.partitionBy("binary_label", "feature")
    quantiles = sketch_feature_quantiles(
        binarize_label(records), "binary_label"
    ).withColumns(
        {
            "mass_so_far": F.sum("mass").over(feature_window.orderBy("value")),
            "all_mass": F.sum("mass").over(feature_window),
        }
    )
    return (
        quantiles.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("mass_so_far") / F.col("all_mass") >= F.col("pct") / 100)
        .groupBy("binary_label", "feature", "pct")
        .agg(
            F.expr(f"max(all_mass) DIV {GRID_POINTS}").alias("finite_values"),
            F.min("value").alias("estimate"),
        )
    )


def compute_feature_drift(
    table_records: DataFrame, topic_records: DataFrame
) -> DataFrame:
    """Compare each feature between the table and the topic by count, mean and Kolmogorov-Smirnov `distance`.

    The distance is estimated from two quantile sketches and is within 0.0012 of the exact value.
    """
    sides = {"table": table_records, "topic": topic_records}
    tagged = [
        records.select(F.lit(side).alias("side"), *FEATURES)
        for side, records in sides.items()
    ]
    mass = {
        side: F.when(F.col("side") == side, F.col("mass")).otherwise(0)
        for side in sides
    }
    feature_window = Window.partitionBy("feature")
    cdf = {
        side: F.try_divide(
            F.sum(mass[side]).over(feature_window.orderBy("value")),
            F.sum(mass[side]).over(feature_window),
        )
        for side in sides
    }
    quantiles = sketch_feature_quantiles(tagged[0].union(tagged[1]), "side")
    cdf_diffs = quantiles.withColumn("gap", F.abs(cdf["table"] - cdf["topic"]))
    # Emit a row for every feature, even if it has no values in either input.
    all_features = table_records.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FEATURES))).alias("feature")
    )
    return (
        cdf_diffs.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                F.round(F.sum(mass[side]) / GRID_POINTS)
                .cast("bigint")
                .alias(f"{side}_values")
                for side in sides
            ),
            *(
                F.try_divide(
                    F.sum(mass[side] * F.col("mean")), F.sum(mass[side])
                ).alias(f"{side}_mean")
                for side in sides
            ),
            F.max("gap").alias("distance"),
        )
    )


def compute_spearman_correlations(records: DataFrame) -> DataFrame:
    """Compute exact pairwise Spearman correlations among the features and `binary_label`.

    Ranks are computed once per distinct value and joined back. Most features have low cardinality, so
    their ranks are broadcast; only continuous features require shuffling the records.
    """
    variables = [*FEATURES, "binary_label"]
    valid_records = filter_valid_records(records).select(
        *(F.col(name).cast("double") for name in variables)
    )
    counts = (
        valid_records.unpivot([], variables, "variable", "value")
        .groupBy("variable", "value")
        .count()
    )
    # The count of smaller values minus the count of larger ones is the tie-averaged rank, zero-centred and doubled.
    centred_rank = 2 * F.col("count_before") + F.col("count") - F.col("count_total")
    ranks = write_scratch_table(
        add_running_totals(counts, ["variable"], ["value"], ["count"]).select(
            "variable", "value", centred_rank.cast("double").alias("rank")
        ),
        partition_by=["variable"],
    )
    lookup_sizes = dict(
        ranks.groupBy("variable")
        .agg(estimate_size_in_bytes(ranks.drop("variable")))
        .collect()
    )

    ranked = valid_records
    for name in variables:
        rank_lookup = ranks.filter(F.col("variable") == name).selectExpr(
            f"value AS {name}", f"rank AS {name}_rank"
        )
        ranked = (
            LookupTable(rank_lookup, [name], lookup_sizes.get(name, 0))
            .join(ranked, key_source=valid_records)
            .drop(name)
        )

    product_exprs = [
        f"sum({a}_rank * {b}_rank) AS {a}_{b}"
        for a, b in combinations_with_replacement(variables, 2)
    ]
    correlation_exprs = [
        f"('{a}', '{b}', try_divide({a}_{b}, sqrt({a}_{a} * {b}_{b})))"
        for a, b in combinations(variables, 2)
    ]
    return ranked.selectExpr(*product_exprs).selectExpr(
        f"inline(array({', '.join(correlation_exprs)})) AS (first_name, second_name, correlation)"
    )
