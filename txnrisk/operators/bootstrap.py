"""Bootstrap confidence intervals for rates over clustered rows, such as scores that share an address."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.operators.ordering import add_running_totals
from txnrisk.session import get_shuffle_partitions

BOOTSTRAP_RESAMPLES = 10_000
CLUSTER_TYPES_PER_TASK = 2_000


def bootstrap_rate_interval(
    df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    hit_col: str,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
    kinds_per_task: int = CLUSTER_TYPES_PER_TASK,
) -> DataFrame:
    """Return each group's rate of true `hit_col` values (`estimate`) and its bootstrap interval (`low`, `high`).

    Whole clusters are resampled with replacement. Clusters with the same row and hit counts are
    interchangeable, so a resample only needs the number drawn of each cluster type: the data is read once
    and never replicated. Each group's cluster types are split into shards, each resampled by its own task.
    """
    clusters_df = df.groupBy(*group_cols, cluster_col).agg(
        F.count("*").alias("rows"), F.count_if(hit_col).alias("hits")
    )
    cluster_types_df = clusters_df.groupBy(*group_cols, "rows", "hits").agg(
        F.count("*").alias("clusters"), F.lit(1).alias("kinds")
    )
    shards_df = (
        add_running_totals(cluster_types_df, group_cols, ["rows", "hits"], ["kinds"])
        .groupBy(
            *group_cols, F.floor(F.col("kinds_before") / kinds_per_task).alias("shard")
        )
        .agg(
            F.sort_array(F.collect_list(F.array("rows", "hits", "clusters"))).alias(
                "kinds"
            ),
            F.sum("clusters").alias("clusters"),
            F.sum(F.col("clusters") * F.col("rows")).alias("rows"),
            F.sum(F.col("clusters") * F.col("hits")).alias("hits"),
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("shard")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tasks_df = shards_df.select(
        *group_cols,
        "shard",
        "kinds",
        F.collect_list("clusters").over(group_window).alias("shard_sizes"),
        (F.sum("hits").over(group_window) / F.sum("rows").over(group_window)).alias(
            "estimate"
        ),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *group_cols), 1).alias("seed"),
    )
    resample_schema = tasks_df.selectExpr(
        *group_cols, "estimate", "0L AS redraw", "0L AS rows", "0L AS hits"
    ).schema
    rates_df = (
        tasks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_cols, "shard"
        )
        .groupBy(*group_cols, "shard")
        .applyInPandas(redraw_shard, resample_schema)
        .groupBy(*group_cols, "estimate", "redraw")
        .agg((F.sum("hits") / F.sum("rows")).alias("rate"))
    )
    tail_prob = (1 - confidence_level) / 2
    bounds = F.percentile("rate", [tail_prob, 1 - tail_prob])
    return rates_df.groupBy(*group_cols, "estimate").agg(
        bounds[0].alias("low"), bounds[1].alias("high")
    )


def redraw_shard(task: pd.DataFrame) -> pd.DataFrame:
    """Return the `rows` and `hits` that one shard contributes to each bootstrap resample (`redraw`) of its group."""
    (group,) = task.to_dict("records")
    shard, cluster_types, shard_sizes, seed = map(
        group.pop, ("shard", "kinds", "shard_sizes", "seed")
    )
    # All shards in a group make the same multinomial draw, so their draw counts sum to the group's cluster count.
    group_rng = np.random.default_rng([seed, 0])
    remaining_draws = group_rng.multinomial(
        shard_sizes.sum(), shard_sizes / shard_sizes.sum(), BOOTSTRAP_RESAMPLES
    )[:, shard]

    shard_rng = np.random.default_rng([seed, shard + 1])
    remaining_clusters = shard_sizes[shard]
    rows, hits = np.zeros((2, BOOTSTRAP_RESAMPLES), np.int64)
    for rows_per_cluster, hits_per_cluster, num_clusters in cluster_types:
        num_drawn = shard_rng.binomial(
            remaining_draws, num_clusters / remaining_clusters
        )
        remaining_draws = remaining_draws - num_drawn
        remaining_clusters = remaining_clusters - num_clusters
        rows += num_drawn * rows_per_cluster
        hits += num_drawn * hits_per_cluster
    return pd.DataFrame(
        group | {"redraw": np.arange(BOOTSTRAP_RESAMPLES), "rows": rows, "hits": hits}
    )
