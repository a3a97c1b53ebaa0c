"""Running totals and ranks over groups that are too large for one task.

A standard window sorts a whole group in one task, and this data is heavily skewed towards one class or model.
Each group is therefore split into blocks of consecutive rows. One window runs within each block, and a
second window over the block totals, one row per block, supplies the offset from preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import row_index_in_partition
from txnrisk.sources.scratch import checkpoint

# Number of block IDs reserved for each range partition.
BLOCKS_PER_RANGE = 1 << 16


def assign_ordered_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `_block`, an ID that increases in sort order and splits rows into small blocks regardless of their values.

    Rows are range-partitioned, with at most one range per shuffle partition. Blocks are later hash-partitioned,
    which only balances if each task gets several, so a range of n rows is split into sqrt(n) / 16 blocks.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    block = F.spark_partition_id().cast("bigint") * BLOCKS_PER_RANGE + F.floor(
        F.sqrt(row_index_in_partition()) / 16
    )
    # Sampled range boundaries are non-deterministic, so checkpoint to give all readers the same result.
    return checkpoint(sorted_df.withColumn("_block", block))


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add `<col>_before`, the sum over the group's preceding rows, and `<col>_total` for each value column.

    `group_cols` must be non-null, and ties in `order_by` must not affect the result. Blocks come from range
    partitioning, unless the caller passes a `block` ID that increases in sort order and distributes rows evenly.
    """
    blocks_df = (
        assign_ordered_blocks(df, [*group_cols, *order_by])
        if block is None
        else df.withColumn("_block", block)
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols)
    preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
        *preceding_frame
    )
    within_block_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    block_totals_df = blocks_df.groupBy(*group_cols, "_block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = block_totals_df.select(
        *group_cols,
        "_block",
        *(
            F.sum(name).over(preceding_blocks_window).alias(f"_carried_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    within_block_df = blocks_df.withColumns(
        {f"{name}_before": F.sum(name).over(within_block_window) for name in value_cols}
    )
    running_totals = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(f"_carried_{name}")
        for name in value_cols
    }
    joined_df = within_block_df.join(offsets_df, [*group_cols, "_block"]).withColumns(
        running_totals
    )
    return joined_df.select(
        *df.columns, *running_totals, *(f"{name}_total" for name in value_cols)
    )


def add_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add `position`, a consecutive zero-based row number within each group."""
    numbered_df = add_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_by, ["_row"], block
    )
    return numbered_df.select(*df.columns, F.col("_row_before").alias("position"))


def add_successor(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add `successor`, a struct of the next row's `value_cols`. `order_by` must be ascending and have no ties.

    The final row wraps around to the first. The last row of every other block takes its values from the
    next block's first row, so the result does not depend on block boundaries.
    """
    blocks_df = (
        assign_ordered_blocks(df, order_by)
        if block is None
        else df.withColumn("_block", block)
    )
    value_struct = F.struct(*value_cols)
    block_heads_df = blocks_df.groupBy("_block").agg(
        F.min_by(value_struct, F.struct(*order_by)).alias("_head")
    )
    block_window = Window.orderBy("_block")
    next_head = F.coalesce(
        F.lead("_head").over(block_window), F.first("_head").over(block_window)
    )
    within_block_df = blocks_df.withColumn(
        "_next",
        F.lead(value_struct).over(Window.partitionBy("_block").orderBy(*order_by)),
    )
    joined_df = within_block_df.join(
        block_heads_df.select("_block", next_head.alias("_next_head")), "_block"
    )
    return joined_df.select(
        *df.columns, F.coalesce("_next", "_next_head").alias("successor")
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based `rank`.

    For `n` up to 1000, Spark applies the limit in every task before the shuffle, so the task that
    ranks a group does not have to process all of its rows.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def is_in_top_n(df: DataFrame, score_col: str, key: str, n: int) -> Column:
    """Return a predicate matching exactly the `n` highest-scoring rows, breaking ties by lowest key.

    Unlike a sort and limit, which ends in a single task, this scales when `n` grows with the data. An
    approximate quantile prefilters the rows, the candidates are ranked in blocks, and only the cutoff
    row is collected to the driver.
    """
    row_count = df.count()
    if n <= 0 or n >= row_count:
        return F.lit(n > 0)
    relative_error = 0.001
    lower_quantile = max(0.0, 1 - (n + 1) / row_count - 2 * relative_error)
    (min_score,) = df.approxQuantile(score_col, [lower_quantile], relative_error)
    ranked_df = add_position(
        df.filter(F.col(score_col) >= min_score).select(score_col, key),
        [F.desc(score_col), key],
    )
    (cutoff_row,) = ranked_df.filter(F.col("position") == n - 1).collect()
    return (F.col(score_col) > cutoff_row[score_col]) | (
        (F.col(score_col) == cutoff_row[score_col]) & (F.col(key) <= cutoff_row[key])
    )
