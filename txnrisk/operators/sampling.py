"""Deterministic class balancing, sampling, train/test splitting and shuffling.

Random values are derived by hashing a key column, so the same seed gives the same result regardless of
input order, partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.errors import SettingError
from txnrisk.functions.draws import DEFAULT_SEED, random_bucket, uniform_draw
from txnrisk.functions.labels import binary_label
from txnrisk.operators.classes import ClassCounts, binarize_label
from txnrisk.operators.ordering import add_position, add_successor
from txnrisk.session import get_shuffle_partitions
from txnrisk.sources.scratch import checkpoint

TRAIN_FRACTION = 0.8

# Blocks are hash-partitioned, so each task needs several for the load to balance.
BLOCKS_PER_TASK = 16

BANDS_PER_DOUBLING = 128


def in_balanced_sample(
    counts: ClassCounts, seed: int = DEFAULT_SEED, key: str = "txn_id"
) -> Column:
    """Return a predicate that keeps all ransomware records and downsamples safe records to balance `counts`."""
    counts.require_both()
    return (binary_label() == 1) | (
        uniform_draw(key, "balance", seed) < counts.flagged / counts.safe
    )


def assign_split(
    records: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "txn_id",
) -> DataFrame:
    """Add `split`, either 'train' or 'test'. Rows with the same key are assigned to the same split."""
    if not 0 <= train_share <= 1:
        raise SettingError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = uniform_draw(key, "split", seed) < train_share
    return records.withColumn("split", F.when(is_train, "train").otherwise("test"))


def draw_per_class(
    records: DataFrame, cap: int, seed: int = DEFAULT_SEED, key: str = "txn_id"
) -> DataFrame:
    """Sample exactly `cap` records per binary class, or the whole class if smaller, and add `binary_label`.

    Records with the lowest random values are selected. A first pass counts the values in narrow bands to find
    the cutoff band where each class reaches the cap. Only that band, about `cap` / 200 rows, is sorted.
    """
    if cap < 0:
        raise SettingError(f"cap must not be negative, but is {cap}")
    random_value = uniform_draw(key, "sample", seed)
    band = F.floor(
        BANDS_PER_DOUBLING * F.log2(F.greatest(random_value, F.lit(2.0**-53)))
    )
    labelled_df = binarize_label(records)

    cutoff_bands = [0, 0]
    counts_below_cutoff = [0, 0]
    cumulative_counts = [0, 0]
    for label, band_id, count in sorted(
        labelled_df.groupBy("binary_label", band).count().collect()
    ):
        if cumulative_counts[label] <= cap:
            cutoff_bands[label], counts_below_cutoff[label] = (
                band_id,
                cumulative_counts[label],
            )
            cumulative_counts[label] += count

    cutoff = F.lit(cutoff_bands)[F.col("binary_label")]
    candidates_df = checkpoint(labelled_df.filter(band <= cutoff).repartition(key))
    sample_df = candidates_df.filter(band < cutoff)
    for label, selected_count in enumerate(counts_below_cutoff):
        cutoff_band_df = candidates_df.filter(
            (band == cutoff) & (F.col("binary_label") == label)
        )
        sample_df = sample_df.union(
            cutoff_band_df.orderBy(random_value, key).limit(
                min(cap, cumulative_counts[label]) - selected_count
            )
        )
    return sample_df


def take_random_sample(
    rows: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `size` rows in random order. A prefilter sends only about twice that many to the final task."""
    random_value = uniform_draw(key, "small sample", seed)
    return (
        rows.filter(random_value * rows.count() < 2 * size + 100)
        .orderBy(random_value)
        .limit(size)
    )


def shuffle_rows(
    rows: DataFrame, seed: int = DEFAULT_SEED, key: str = "txn_id"
) -> DataFrame:
    """Add `position`, each row's zero-based index in a random order. The rows are shuffled once."""
    block = random_bucket(key, "shuffle", seed, _block_count(rows))
    return add_position(rows, [uniform_draw(key, "shuffle", seed), key], block=block)


def permute_columns(
    rows: DataFrame,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
    key: str = "txn_id",
) -> DataFrame:
    """Add `dealt`, a struct of `columns` from another random row. Each row's values are used exactly once.

    Rows are ordered randomly and each takes the next row's values, forming a cyclic permutation. This needs
    one shuffle, whereas numbering the rows in two orders and joining them needs four.
    """
    block = random_bucket(key, "deal", seed, _block_count(rows))
    permuted_df = add_successor(
        rows, [uniform_draw(key, "deal", seed), key], columns, block
    )
    return permuted_df.withColumnRenamed("successor", "dealt")


def _block_count(rows: DataFrame) -> int:
    return BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
