"""Tests for skew-resistant operators and the query plans that rely on them."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_operators, get_physical_plan
from txnrisk.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    COLUMN_BYTES,
    ROW_BYTES,
    LookupTable,
)
from txnrisk.operators.ordering import is_in_top_n, add_running_totals, add_successor
from txnrisk.plans import exploration, intake, past_scores, preparation, saved_models
from txnrisk.reports.models import compute_permutation_importance
from txnrisk.schema import FEATURES
from txnrisk.session import session_settings
from txnrisk.sources.data_folder import read_records_with_ids


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key and the same score."""
    return spark.range(8000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 1 THEN concat('key', id % 3001) END AS key",
        "int(id % 10 = 0) AS side",
        "CASE WHEN id % 2 = 0 THEN 0.5D ELSE (id * 7919 % 1000) / 1000 END AS score",
    )


@pytest.fixture(scope="module")
def entries(skewed):
    return skewed.filter("key IS NULL OR key LIKE '%1'").groupBy("key").count()


def test_running_totals_match_window_function(skewed, no_broadcasts):
    order_cols = [F.desc("score"), "id"]
    window = Window.partitionBy("side")
    expected_df = skewed.select(
        "*",
        F.sum("id").over(window.orderBy(*order_cols)) - F.col("id"),
        F.sum("id").over(window),
    )
    assert_same_rows(
        add_running_totals(skewed, ["side"], order_cols, ["id"]).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 100, 3000, 7999, 9000])
def test_top_n_is_exact_with_many_ties(skewed, many_tasks, size):
    top_n_df = skewed.filter(is_in_top_n(skewed, "score", "id", size))
    assert_same_rows(
        top_n_df.collect(), skewed.orderBy(F.desc("score"), "id").take(size)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, skewed, entries, how):
    lookup = LookupTable.of(entries, ["key"])
    counts = dict(entries.collect())
    expected = {
        "inner": [
            (*row, counts[row["key"]])
            for row in skewed.collect()
            if row["key"] in counts
        ],
        "left": [(*row, counts.get(row["key"])) for row in skewed.collect()],
        "left_semi": [row for row in skewed.collect() if row["key"] in counts],
        "left_anti": [row for row in skewed.collect() if row["key"] not in counts],
    }[how]
    for limit, strategy in (
        (lookup.size_bytes, "BroadcastHashJoin"),
        (lookup.size_bytes - 1, "SortMergeJoin"),
    ):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            joined_df = lookup.join(skewed, how)
        assert strategy in get_physical_operators(joined_df)
        assert_same_rows(joined_df.collect(), expected)


def test_salted_join_spreads_hot_key_across_partitions(skewed, entries, no_broadcasts):
    joined_df = (
        LookupTable.of(entries, ["key"])
        .join(skewed, "left")
        .withColumn("task", F.spark_partition_id())
    )
    assert joined_df.filter("key IS NULL").select("task").distinct().count() >= 4


def test_lookup_size_estimate_includes_string_lengths(spark):
    wide_df = spark.range(10).selectExpr("id", "repeat('x', 8000) AS address")
    assert LookupTable.of(wide_df, ["id"]).size_bytes == 10 * (
        8000 + ROW_BYTES + 2 * COLUMN_BYTES
    )
    nested_df = wide_df.selectExpr(
        "id", "array_repeat(struct(address), 3) AS addresses"
    )
    assert 240_000 < LookupTable.of(nested_df, ["id"]).size_bytes < 242_000


def test_large_lookup_is_filtered_to_batch_keys_without_being_shuffled(
    spark, skewed, entries, no_broadcasts
):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        lookup = LookupTable.of(entries.dropna(), ["key"]).for_many_batches()
        for batch_id in range(3):
            batch_df = skewed.filter(f"id DIV 30 = {batch_id}")
            batch_lookup = lookup.narrowed_to(batch_df)
            assert batch_lookup.is_small and not lookup.is_small
            assert_same_rows(
                batch_lookup.join(batch_df).collect(), lookup.join(batch_df).collect()
            )
            assert (
                get_physical_operators(lookup.entries_for(batch_df)).count("Exchange")
                == 1
            )
            assert "Bucketed: true" in get_physical_plan(lookup.entries_for(batch_df))
    assert not spark.catalog.listTables(pattern="txnrisk_*")


def test_add_successor_assigns_next_row_with_wraparound(skewed, no_broadcasts):
    sorted_ids = [row["id"] for row in skewed.orderBy("score", "id").collect()]
    successor_df = add_successor(skewed, ["score", "id"], ["id"]).select(
        "id", "successor.id"
    )
    assert_same_rows(
        successor_df.collect(), zip(sorted_ids, sorted_ids[1:] + sorted_ids[:1])
    )


@pytest.mark.parametrize(
    ("query", "scoring_passes"),
    [
        (intake.decode_messages, 0),
        (preparation.undersample_safe, 0),
        (preparation.train_test_split, 0),
        (preparation.scale_features, 0),
        (preparation.index_labels, 0),
        (saved_models.attribute_alerts, 2),
        (saved_models.explain_alerts, 2),
    ],
)
def test_row_level_queries_do_not_shuffle(spark, awkward_tables, query, scoring_passes):
    operators = get_physical_operators(query(spark, awkward_tables))
    assert "Exchange" not in operators
    assert operators.count("ArrowEvalPython") == scoring_passes


@pytest.mark.parametrize(
    "query", [saved_models.score_records, saved_models.evaluate_saved_model]
)
def test_scoring_reads_each_record_once(spark, awkward_tables, monkeypatch, query):
    read_count = spark.sparkContext.accumulator(0)
    records_df = read_records_with_ids(spark, awkward_tables)

    @F.udf("int")
    def count_reads(day):
        read_count.add(1)
        return day

    instrumented_df = records_df.withColumn(
        "day", count_reads.asNondeterministic()("day")
    )
    for reader in ("read_table", "read_transactions"):
        monkeypatch.setattr(
            f"txnrisk.jobs.scoring.{reader}", lambda *_: instrumented_df
        )
    assert (
        query(spark, awkward_tables).collect()
        and read_count.value == records_df.count()
    )


def test_permutation_importance_scales_partitions_without_changing_auc(
    spark, monkeypatch
):
    max_partition_sizes = []

    class StubIncomeModel:
        def with_risk(self, df):
            partition_sizes_df = (
                df.filter("income >= 0").groupBy(F.spark_partition_id()).count()
            )
            max_partition_sizes.append(
                partition_sizes_df.agg(F.max("count")).first()[0]
            )
            return df.withColumn("probability", F.col("income") / 1000)

    label_expr = "if(id % 1000 < 900, 'white', 'Ash') AS label"
    records_df = spark.range(8000).selectExpr(
        "id AS txn_id", label_expr, *(f"id % 1000 AS {name}" for name in FEATURES)
    )
    expected = compute_permutation_importance(records_df, StubIncomeModel()).collect()
    monkeypatch.setattr("txnrisk.reports.models.SCRAMBLED_RECORDS_PER_TASK", 250)
    assert (
        compute_permutation_importance(records_df, StubIncomeModel()).collect()
        == expected
    )
    assert max_partition_sizes[1] < 2 * 9 * 250


def test_filters_and_projections_are_pushed_down(spark, awkward_tables):
    plan = get_physical_plan(exploration.family_summary(spark, awkward_tables))
    assert "Not(EqualTo(label,white))" in re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "ReadSchema: struct<address:string,year:int,income:double,label:string>" in plan
    )
    assert "Not(EqualTo(label,white))" in get_physical_plan(
        saved_models.recall_by_family(spark, awkward_tables)
    )


@pytest.mark.parametrize(
    "query", [exploration.family_top_addresses, past_scores.daily_review_queue]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, awkward_tables, query):
    assert (
        get_physical_operators(query(spark, awkward_tables)).count("WindowGroupLimit")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.sample_per_class,
        preparation.index_labels,
        past_scores.threshold_for_recall,
    ],
)
def test_result_is_unchanged_after_losing_shuffle_and_cached_data(
    spark, no_broadcasts, awkward_tables, query
):
    result_df = query(spark, awkward_tables)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result_df.collect(), expected)
