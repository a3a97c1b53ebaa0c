"""Fixed-size, single-pass sketches with error bounds that hold for any input."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import finite_or_null
from txnrisk.schema import FEATURES
from txnrisk.session import get_shuffle_partitions

# The rank error of a feature's sketch is at most 0.5 / GRID_POINTS + 1 / SKETCH_ACCURACY = 0.06%.
GRID_POINTS = 1000
SKETCH_ACCURACY = 10_000

MERGE_GROUPS = 256


def merge_salt_column() -> Column:
    """Return a salt to add to the grouping key, so that no single task merges every partition's sketch."""
    return F.spark_partition_id() % MERGE_GROUPS


def find_hot_key_hashes(
    df: DataFrame, keys: Sequence[str], min_fraction: float
) -> list[int]:
    """Return up to 1 / `min_fraction` key hashes, covering every key with at least that fraction of the rows."""
    spark = df.sparkSession
    # One task merges all sketches, so bound the partition count by cluster size rather than data size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        df.select(F.xxhash64(*keys).alias("hash"))
        .coalesce(num_partitions)
        .freqItems(["hash"], min_fraction)
        .first()[0]
    )


def is_hot_key(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate matching rows whose key hash is in `hashes`, as returned by `find_hot_key_hashes`."""
    if not hashes:
        return F.lit(False)
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def sketch_feature_quantiles(records: DataFrame, group_col: str) -> DataFrame:
    """Approximate the distribution of each feature's finite values per group with weighted quantile points.

    Returns `group_col`, `feature`, `value`, `mass` and `mean`. Each point represents `mass` / GRID_POINTS rows,
    and the `mass`-weighted average of `mean` is the exact mean. Each group and feature has at most
    MERGE_GROUPS * GRID_POINTS points, so quantiles and distances can be computed with a standard window.
    """
    midpoints = [(point + 0.5) / GRID_POINTS for point in range(GRID_POINTS)]
    # Pass a single JSON literal, since `lit` would call into the JVM for each element of a list.
    percentiles = F.from_json(F.lit(json.dumps(midpoints)), "array<double>")

    def summarise_feature(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.percentile_approx(name, percentiles, SKETCH_ACCURACY).alias("grid"),
            F.count(name).alias("mass"),
            F.avg(name).alias("mean"),
        )

    return (
        records.select(
            group_col,
            merge_salt_column().alias("merge_group"),
            *(finite_or_null(name).alias(name) for name in FEATURES),
        )
        .groupBy(group_col, "merge_group")
        .agg(F.array(*map(summarise_feature, FEATURES)).alias("summaries"))
        .select(group_col, F.inline("summaries"))
        .select(group_col, "feature", F.explode("grid").alias("value"), "mass", "mean")
    )
