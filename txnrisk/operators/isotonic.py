"""Exact isotonic calibration of scores for multiple models at once.

The pool-adjacent-violators algorithm (PAVA) produces the same fit regardless of merge order. Each task
runs it on one score range, and the few remaining steps are merged over progressively wider ranges.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.metrics import count_by_score
from txnrisk.operators.ordering import BLOCKS_PER_RANGE, assign_ordered_blocks
from txnrisk.session import get_shuffle_partitions

# Number of adjacent ranges that one task merges in each pass.
FAN_IN = 256

# Number of grid cells used to bin scores so they can be matched to steps with an equi-join.
GRID_CELLS = 1024


def fit_calibration(scores: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Fit an isotonic regression of `binary_label` on `probability` for each model.

    Returns one row per step: `model_name`, `from_probability` and the `calibrated` value that applies
    until the next step. Step rates are distinct fractions, so n scores give at most about n^(2/3) steps.
    """
    counts_df = assign_ordered_blocks(
        count_by_score(scores, ["model_name"]), ["model_name", "probability"]
    )

    def merge_blocks(steps: DataFrame, blocks_per_group: int) -> DataFrame:
        merged_df = steps.withColumn(
            "_block", F.floor(F.col("_block") / blocks_per_group)
        )
        return merged_df.groupBy("model_name", "_block").applyInPandas(
            pool_violators, merged_df.schema
        )

    steps = merge_blocks(merge_blocks(counts_df, 1), BLOCKS_PER_RANGE * fan_in)
    ranges_merged = fan_in
    while ranges_merged < get_shuffle_partitions(scores.sparkSession):
        steps = merge_blocks(steps, fan_in)
        ranges_merged *= fan_in
    positive_rate = F.col("flagged") / (F.col("flagged") + F.col("safe"))
    return steps.select(
        "model_name",
        F.col("probability").alias("from_probability"),
        positive_rate.alias("calibrated"),
    )


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `calibrated` to training or unseen scores in [0, 1]. It is null for models with no fitted steps."""
    step_window = Window.partitionBy("model_name").orderBy("from_probability")
    intervals_df = steps.select(
        "model_name",
        F.when(F.row_number().over(step_window) == 1, 0.0)
        .otherwise(F.col("from_probability"))
        .alias("_low"),
        F.lead("from_probability").over(step_window).alias("_high"),
        "calibrated",
    )
    first_cell, last_cell = (
        F.floor(F.coalesce(bound, F.lit(1.0)) * GRID_CELLS)
        for bound in ("_low", "_high")
    )
    cells_df = intervals_df.withColumn(
        "_cell", F.explode(F.sequence(first_cell, last_cell))
    )

    probability = F.col("probability")
    binned_df = scores.withColumn("_cell", F.floor(probability * GRID_CELLS))
    is_out_of_range = (probability < F.col("_low")) | (probability >= F.col("_high"))
    joined_df = LookupTable.of(cells_df, ["model_name", "_cell"]).join(
        binned_df, "left"
    )
    return joined_df.where(~is_out_of_range.eqNullSafe(True)).select(
        *scores.columns, "calibrated"
    )


def pool_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent steps until ransomware rates strictly increase. Each pool keeps its lowest `probability`."""
    steps = steps.sort_values("probability")
    # Most scores occur in only one class, so collapse same-class runs before the comparison loop.
    class_sign = (steps["safe"] == 0).astype(int) - (steps["flagged"] == 0).astype(int)
    run_ids = (
        ((class_sign != class_sign.shift()) | (class_sign == 0)).cumsum().to_numpy()
    )
    steps = steps.groupby(run_ids).agg(
        dict.fromkeys(steps, "first") | {"flagged": "sum", "safe": "sum"}
    )
    pools: list[tuple[int, int, int]] = []
    for start, (flagged, safe) in enumerate(
        zip(steps["flagged"].tolist(), steps["safe"].tolist())
    ):
        while pools and pools[-1][1] * safe >= flagged * pools[-1][2]:
            start, prev_flagged, prev_safe = pools.pop()
            flagged = flagged + prev_flagged
            safe = safe + prev_safe
        pools.append((start, flagged, safe))
    starts, flagged, safe = map(list, zip(*pools))
    return steps.iloc[starts].assign(flagged=flagged, safe=safe)
