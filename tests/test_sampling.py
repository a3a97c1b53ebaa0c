"""Tests for random sampling: sample sizes, uniformity, and independence from input partitioning and order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.classes import ClassCounts
from txnrisk.operators.sampling import (
    assign_split,
    permute_columns,
    draw_per_class,
    in_balanced_sample,
    shuffle_rows,
)
from txnrisk.session import session_settings

NUM_RECORDS = 10_000
CLASS_COUNTS = ClassCounts(safe=9_800, flagged=200)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(NUM_RECORDS).selectExpr(
        "id AS txn_id", "CASE WHEN id % 50 > 0 THEN 'white' END AS label"
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: df.where(in_balanced_sample(CLASS_COUNTS, seed)),
        lambda df, seed: assign_split(df, seed=seed),
        lambda df, seed: draw_per_class(df, 150, seed),
        shuffle_rows,
        lambda df, seed: permute_columns(df, ["txn_id"], seed),
    ],
    ids=["balance", "split", "sample", "shuffle", "deal"],
)
def test_seed_determines_result_regardless_of_partitioning_and_order(spark, rows, draw):
    baseline = set(draw(rows, 1).collect())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            set(
                draw(
                    rows.repartition(5).sortWithinPartitions(F.desc("txn_id")), 1
                ).collect()
            )
            == baseline
        )
    assert set(draw(rows, 2).collect()) != baseline


@pytest.mark.parametrize("cap", [0, 1, 200, 1000, 20_000])
def test_sample_applies_exact_cap_per_class(rows, cap):
    sampled_rows = draw_per_class(rows, cap).collect()
    assert len({row["txn_id"] for row in sampled_rows}) == len(sampled_rows)
    class_sizes = Counter(row["binary_label"] for row in sampled_rows)
    assert (class_sizes[0], class_sizes[1]) == (
        min(cap, CLASS_COUNTS.safe),
        min(cap, CLASS_COUNTS.flagged),
    )


def test_sample_is_uniformly_distributed(rows):
    decile_counts = Counter(
        row["txn_id"] // 1000
        for row in draw_per_class(rows, 1000).where("binary_label = 0").collect()
    )
    assert all(
        abs(decile_counts[decile] - 100) < 5 * math.sqrt(90) for decile in range(10)
    )


def test_shuffle_is_permutation_uncorrelated_with_input_order(rows, many_tasks):
    shuffled_pdf = shuffle_rows(rows).toPandas().sort_values("position")
    assert (
        shuffled_pdf["position"].tolist()
        == sorted(shuffled_pdf["txn_id"])
        == list(range(NUM_RECORDS))
    )
    assert abs(shuffled_pdf["position"].corr(shuffled_pdf["txn_id"])) < 5 / math.sqrt(
        NUM_RECORDS
    )
    assert abs((np.diff(shuffled_pdf["txn_id"]) > 0).mean() - 0.5) < 2 / math.sqrt(
        NUM_RECORDS
    )


def test_split_ratio_holds_after_undersampling_with_same_seed(rows):
    for df in (
        rows,
        rows.where(in_balanced_sample(CLASS_COUNTS) & F.isnotnull("label")),
    ):
        split_counts = Counter(row["split"] for row in assign_split(df).collect())
        assert set(split_counts) == {"train", "test"}
        assert abs(split_counts["test"] - 0.2 * split_counts.total()) < 5 * math.sqrt(
            0.16 * split_counts.total()
        )


def test_permute_columns_produces_random_permutation(rows, many_tasks):
    permuted_pdf = (
        permute_columns(rows, ["txn_id"])
        .selectExpr("txn_id", "dealt.txn_id AS other")
        .toPandas()
    )
    assert sorted(permuted_pdf["other"]) == list(range(NUM_RECORDS))
    assert abs(permuted_pdf["txn_id"].corr(permuted_pdf["other"])) < 5 / math.sqrt(
        NUM_RECORDS
    )


def test_rejects_invalid_train_share_and_cap(rows):
    with pytest.raises(ValueError, match="train_share"):
        assign_split(rows, 80)
    with pytest.raises(ValueError, match="cap"):
        draw_per_class(rows, -1)
