"""Tests for the training jobs: training data selection, saved models and holdout performance."""

import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tests.brute_force import roc_area
from tests.builders import (
    csv_line,
    is_usable,
    with_txn_ids,
    make_record,
    make_transactions_df,
    write_csv_file,
    write_records,
)
from tests.compare import assert_same_rows, get_physical_operators, get_test_data_dir
from txnrisk.errors import EmptyClassError, InvalidRecordsError, JobError
from txnrisk.jobs import training, validation
from txnrisk.jobs.scoring import evaluate_model, score_table
from txnrisk.models.baselines import (
    BEHAVIOUR_FEATURES,
    cluster_by_behaviour,
    fit_logistic_coefficients,
)
from txnrisk.plans import learning, live
from txnrisk.schema import FEATURES, FIELD_TYPES

MODEL_SAVING_JOBS = [
    training.train_binary,
    training.train_weighted,
    training.retrain_on_false_alerts,
    validation.tune_forest,
]


@pytest.fixture(scope="module")
def usable(learnable_records):
    usable_pdf = pd.DataFrame(
        filter(is_usable, with_txn_ids(learnable_records))
    ).set_index("txn_id")
    return usable_pdf.assign(binary_label=(usable_pdf["label"] != "white").astype(int))


def collect_by_txn_id(df):
    return df.toPandas().set_index("txn_id", verify_integrity=True).sort_index()


def compute_auc(rows, score_col="probability"):
    return roc_area(rows["binary_label"], rows[score_col])


def write_with_flipped_labels(output_dir, records, txn_ids):
    """Write the records to Parquet, flipping the binary class of the given transactions."""
    flipped = {
        txn_id: {"label": "Ash" if records[txn_id]["label"] == "white" else "white"}
        for txn_id in txn_ids
    }
    return write_records(
        output_dir / "relabelled.parquet",
        [row | flipped.get(i, {}) for i, row in enumerate(records)],
    )


def test_train_binary_balances_classes_scales_features_and_saves_model(
    spark, learnable_table, usable, tmp_path, reports
):
    scores = collect_by_txn_id(
        training.train_binary(spark, learnable_table, f"{tmp_path}/model")
    )
    assert scores["binary_label"].to_dict() == usable["binary_label"].to_dict()
    train = scores[scores["in_training"]]
    safe_count, flagged_count = train["binary_label"].value_counts().sort_index()
    assert flagged_count == usable["binary_label"].sum() and abs(
        safe_count - flagged_count
    ) < 5 * math.sqrt(flagged_count)
    assert (
        f"{safe_count} safe and {flagged_count} ransomware" in reports.text
        and "Skipped 3 records" in reports.text
    )
    assert compute_auc(scores) > 0.9
    assert train["probability"].mean() == pytest.approx(
        train["binary_label"].mean(), abs=0.05
    )

    _, scaler, forest = PipelineModel.load(f"{tmp_path}/model").stages
    assert np.allclose(
        scaler.std.toArray(), usable.loc[train.index, list(FEATURES)].std()
    )
    assert not scaler.getWithMean()
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getImpurity()) == (
        100,
        5,
        "gini",
    )


def test_seeded_training_is_independent_of_partitioning(
    spark, learnable_table, tmp_path
):
    spark.read.parquet(learnable_table).repartition(5).write.parquet(
        f"{tmp_path}/scattered"
    )
    first, second = (
        training.train_binary(spark, table, f"{tmp_path}/model", num_trees=10).collect()
        for table in (learnable_table, f"{tmp_path}/scattered")
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("job", MODEL_SAVING_JOBS)
def test_invalid_input_fails_before_saving_model(spark, learnable_table, tmp_path, job):
    all_safe_table = write_records(
        tmp_path / "safe.parquet",
        [make_record()] * 5 + [make_record(label="Ash", day=None)],
    )
    with pytest.raises(EmptyClassError, match="0 ransomware"):
        job(spark, all_safe_table, f"{tmp_path}/model")
    with pytest.raises(InvalidRecordsError):
        job(spark, learnable_table, f"{tmp_path}/model", on_invalid="error")
    with pytest.raises(JobError, match="would destroy"):
        job(spark, learnable_table, learnable_table)
    assert not (tmp_path / "model").exists()


def test_family_model_fits_on_train_split_only(
    spark, learnable_records, tmp_path, reports
):
    rare_label_records = [make_record(label=f"Rare{i}") for i in range(20)]
    table = write_records(
        tmp_path / "table.parquet", learnable_records + rare_label_records
    )
    with pytest.raises(InvalidRecordsError, match="Rare.* test records only"):
        training.train_families(spark, table, f"{tmp_path}/model", fail_on_unseen=True)

    rows = collect_by_txn_id(training.train_families(spark, table, f"{tmp_path}/model"))
    train = rows[rows["split"] == "train"]
    test = rows[rows["split"] == "test"]
    assert len(rows) == sum(
        is_usable(row) and row["label"] is not None
        for row in learnable_records + rare_label_records
    )
    accuracy = (test["label"] == test["predicted_label"]).mean()
    assert (
        set(rows["test_accuracy"]) == {accuracy}
        and f"accuracy {accuracy:.2%}" in reports.text
    )
    assert accuracy > (test["label"] == "white").mean() + 0.03
    assert roc_area(test["label"] == "white", test["safe_probability"]) > 0.85

    _, indexer, forest = PipelineModel.load(f"{tmp_path}/model").stages
    assert indexer.labels[:2] == ["white", "Ash"] and set(indexer.labels) == set(
        train["label"]
    )
    assert forest.getNumTrees == 20


def test_family_model_rejects_too_many_classes_and_empty_input(
    spark, learnable_table, tmp_path
):
    with pytest.raises(InvalidRecordsError, match="max_classes is 3"):
        training.train_families(
            spark, learnable_table, f"{tmp_path}/model", max_classes=3
        )
    with pytest.raises(EmptyClassError):
        training.train_families(
            spark, write_records(tmp_path / "empty.parquet", []), f"{tmp_path}/model"
        )


@pytest.mark.parametrize("job", [training.train_families, training.train_weighted])
def test_unsampled_records_are_fitted_without_a_shuffle(
    spark, learnable_table, tmp_path, monkeypatch, job
):
    plans, original_fit = [], Pipeline.fit
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda pipeline, df: plans.append(get_physical_operators(df))
        or original_fit(pipeline, df),
    )
    job(spark, learnable_table, f"{tmp_path}/model", num_trees=1)
    assert len(plans) == 1 and not {"Exchange", "Sort", "InMemoryTableScan"} & set(
        plans[0]
    )


def test_class_weights_balance_train_split(
    spark, learnable_table, learnable_records, tmp_path
):
    rows = collect_by_txn_id(
        training.train_weighted(
            spark, learnable_table, f"{tmp_path}/model", num_trees=20
        )
    )
    train = rows[rows["split"] == "train"]
    test = rows[rows["split"] == "test"]
    assert np.allclose(
        train.groupby("binary_label")["row_weight"].sum(), len(train) / 2
    )
    assert test["row_weight"].isna().all() and compute_auc(test) > 0.85

    table = write_with_flipped_labels(tmp_path, learnable_records, test.index)
    relabelled_rows = collect_by_txn_id(
        training.train_weighted(spark, table, f"{tmp_path}/model", num_trees=20)
    )
    assert np.allclose(relabelled_rows["probability"], rows["probability"])


def test_retraining_adds_hard_negatives(spark, learnable_table, tmp_path):
    rows = collect_by_txn_id(
        training.retrain_on_false_alerts(
            spark, learnable_table, f"{tmp_path}/model", num_trees=20
        )
    )
    train = rows[rows["split"] == "train"]
    test = rows[rows["split"] == "test"]
    added_per_round = train["binary_label"].sum() // 4
    assert (
        test["added_round"].isna().all()
        and (train.query("binary_label == 1")["added_round"] == 0).all()
    )
    candidates = train[train["added_round"] != 0].sort_values(
        ["first_probability", "txn_id"], ascending=[False, True]
    )
    assert set(candidates.index[:added_per_round]) == set(
        train.query("added_round == 1").index
    )
    assert (train["added_round"] == 2).sum() == added_per_round

    false_positives = (
        test.query("binary_label == 0")[["first_probability", "final_probability"]]
        > 0.5
    ).sum()
    assert false_positives["final_probability"] < false_positives["first_probability"]
    assert compute_auc(test, "final_probability") > 0.85
    saved_model_scores = collect_by_txn_id(
        score_table(spark, learnable_table, f"{tmp_path}/model")
    )
    assert np.allclose(
        saved_model_scores["probability"].str[1], rows["final_probability"]
    )


def test_load_train_evaluate_report_matches_stage_outputs(
    spark, learnable_records, usable, tmp_path
):
    csv = write_csv_file(tmp_path / "in" / "a.csv", map(csv_line, learnable_records))
    report = training.load_train_evaluate(
        spark, csv, f"{tmp_path}/table", f"{tmp_path}/model", num_trees=20
    ).first()
    flagged_count = usable["binary_label"].sum()
    assert report[:3] == (
        len(learnable_records),
        len(usable) - flagged_count,
        flagged_count,
    )
    assert abs(report["train_safe_rows"] - flagged_count) < 5 * math.sqrt(flagged_count)
    assert (
        report["tp"] / flagged_count > 0.8 and report["tn"] / report["safe_rows"] > 0.8
    )
    assert (
        evaluate_model(spark, f"{tmp_path}/table", f"{tmp_path}/model").first()[2:]
        == report[4:]
    )


def test_holdout_addresses_do_not_leak_into_training(
    spark, learnable_table, learnable_records, tmp_path, reports
):
    rows = collect_by_txn_id(
        validation.holdout_by_address(spark, learnable_table, num_trees=20)
    )
    test = rows[rows["split"] == "test"]
    assert rows.groupby("address")["split"].nunique().max() == 1
    assert (
        rows["probability"].isna() == (rows["split"] == "train")
    ).all() and compute_auc(test) > 0.85
    recall = (test.query("binary_label == 1")["probability"] > 0.5).mean()
    assert f"ransomware recall {recall:.4f}" in reports.text

    table = write_with_flipped_labels(tmp_path, learnable_records, test.index)
    relabelled_rows = collect_by_txn_id(
        validation.holdout_by_address(spark, table, num_trees=20)
    )
    assert np.allclose(
        relabelled_rows["probability"], rows["probability"], equal_nan=True
    )


def test_backtest_has_no_lookahead_bias(
    spark, learnable_table, learnable_records, usable, tmp_path
):
    rows = collect_by_txn_id(
        validation.backtest_by_year(spark, learnable_table, num_trees=10)
    )
    assert (
        list(rows.index) == list(usable.query("year >= 2021").index)
        and compute_auc(rows) > 0.85
    )
    assert (
        rows["history_rows"]
        == rows["year"].map(lambda year: (usable["year"] < year).sum())
    ).all()

    table = write_with_flipped_labels(
        tmp_path, learnable_records, usable.query("year >= 2022").index
    )
    relabelled_rows = collect_by_txn_id(
        validation.backtest_by_year(spark, table, num_trees=10)
    )
    unchanged = np.isclose(relabelled_rows["probability"], rows["probability"])
    assert (
        unchanged[rows["year"] <= 2022].all()
        and not unchanged[rows["year"] == 2023].all()
    )


def test_backtest_skips_years_whose_history_lacks_a_class(spark, tmp_path):
    records = [
        make_record(year=1970),
        make_record(year=2020, label="Ash"),
        make_record(year=2021),
    ]
    rows = validation.backtest_by_year(
        spark, write_records(tmp_path / "t.parquet", records)
    ).collect()
    assert [row[:4] for row in rows] == [(2, 2021, 0, 2)]


def test_tuning_cross_validates_full_param_grid_and_saves_best_model(
    spark, learnable_table, usable, tmp_path, monkeypatch
):
    fit_spy = Mock(wraps=validation.fit_binary_forest)
    monkeypatch.setattr(validation, "fit_binary_forest", fit_spy)
    tuning_df = validation.tune_forest(
        spark, learnable_table, f"{tmp_path}/model", tree_counts=(12, 1), depths=(4, 1)
    )
    fit_counts = Counter(
        (call.args[1].num_trees, call.args[1].max_depth)
        for call in fit_spy.call_args_list
    )
    assert fit_counts == dict.fromkeys([(1, 1), (1, 4), (12, 1), (12, 4)], 3)
    report = tuning_df.toPandas()
    by_params = report.groupby(["num_trees", "max_depth"])
    assert len(report) == 12 and np.allclose(
        by_params["roc_area"].transform("mean"), report["mean_area"]
    )
    assert set(by_params["test_rows"].sum()) == {len(usable)}
    assert set(by_params["test_flagged"].sum()) == {usable["binary_label"].sum()}

    chosen = report[report["chosen"]]
    assert len(chosen) == 3 and set(chosen["mean_area"]) == {report["mean_area"].max()}
    assert report["mean_area"].max() > max(0.9, report["mean_area"].min() + 0.05)
    forest = PipelineModel.load(f"{tmp_path}/model").stages[-1]
    assert [forest.getNumTrees, forest.getMaxDepth()] == chosen.iloc[0][
        ["num_trees", "max_depth"]
    ].tolist()


@pytest.mark.parametrize(
    ("job", "fit"),
    [
        (training.train_weighted, "fit_binary_forest"),
        (training.train_families, "fit_family_forest"),
    ],
)
def test_large_single_file_table_is_fitted_in_small_partitions_without_sampling(
    spark, tmp_path, monkeypatch, job, fit
):
    features = (F.lit(1).cast(FIELD_TYPES[name]).alias(name) for name in FEATURES)
    records_df = spark.range(700_000, numPartitions=1).toDF("txn_id")
    records_df = records_df.selectExpr(
        "*", "'a' AS address", "if(txn_id % 50 = 0, 'Ash', 'white') AS label"
    )
    records_df.select("*", *features).write.parquet(f"{tmp_path}/table")
    fit_mock = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(training, fit, fit_mock)
    with pytest.raises(InterruptedError):
        job(spark, f"{tmp_path}/table", f"{tmp_path}/model")
    partition_sizes = [
        row["count"]
        for row in fit_mock.call_args.args[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == pytest.approx(560_000, rel=0.005)
        and max(partition_sizes) < 25_000
    )


def standardise(pdf):
    return ((pdf - pdf.mean()) / pdf.std()).fillna(0).to_numpy()


def test_logistic_baseline_matches_newtons_method(spark, learnable_records, usable):
    x = np.column_stack([standardise(usable[list(FEATURES)]), np.ones(len(usable))])
    y = usable["binary_label"].to_numpy()
    weight = 0.5 / np.bincount(y)[y]
    penalty = np.diag([0.01] * 8 + [0.0])
    expected = np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ expected))
        gradient = x.T @ (weight * (p - y)) + penalty @ expected
        expected -= np.linalg.solve(
            x.T * (weight * p * (1 - p)) @ x + penalty, gradient
        )
    coefficients = dict(
        fit_logistic_coefficients(
            make_transactions_df(spark, learnable_records)
        ).collect()
    )
    assert [coefficients[term] for term in (*FEATURES, "intercept")] == pytest.approx(
        expected, abs=1e-3
    )


def test_clusters_have_low_inertia_and_report_distance_to_centroid(
    spark, learnable_records, usable
):
    rows = collect_by_txn_id(
        cluster_by_behaviour(make_transactions_df(spark, learnable_records))
    )
    flagged = usable[usable["label"].notna() & (usable["label"] != "white")][
        list(BEHAVIOUR_FEATURES)
    ]
    assert list(rows.index) == list(flagged.index) and set(rows["cluster"]) == set(
        range(8)
    )
    points = standardise(np.log1p(flagged))
    centroids = (
        pd.DataFrame(points).groupby(rows["cluster"].to_numpy()).mean().to_numpy()
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        rows["distance"], distances[np.arange(len(rows)), rows["cluster"]]
    )
    assert (distances.argmin(axis=1) == rows["cluster"]).mean() >= 0.95
    assert (rows["distance"] ** 2).sum() < 0.55 * (points**2).sum()


@pytest.mark.parametrize("incomes", [[-1.0], [-1.0, 1.0]])
def test_identical_records_share_a_cluster_regardless_of_date(spark, incomes):
    records = [
        make_record(label="Ash", income=income, year=year)
        for income in incomes
        for year in (2020, None, 1970)
    ]
    rows = collect_by_txn_id(cluster_by_behaviour(make_transactions_df(spark, records)))
    assert rows["cluster"].value_counts().tolist() == [3] * len(
        incomes
    ) and np.allclose(rows["distance"], 0)


def test_default_models_meet_min_auc_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert (
        compute_auc(collect_by_txn_id(learning.train_binary_model(spark, data_dir)))
        > 0.8
    )
    assert (
        compute_auc(
            collect_by_txn_id(learning.holdout_by_address(spark, data_dir)).query(
                "split == 'test'"
            )
        )
        > 0.75
    )
    test = collect_by_txn_id(learning.train_family_model(spark, data_dir)).query(
        "split == 'test'"
    )
    assert roc_area(test["label"] == "white", test["safe_probability"]) > 0.7


def test_weighted_forest_meets_min_auc_and_recall_on_sample_data(spark):
    test = collect_by_txn_id(
        learning.train_weighted_forest(spark, get_test_data_dir("sf0.01"))
    ).query("split == 'test'")
    assert (
        compute_auc(test) >= 0.7
        and (test.query("binary_label == 1")["probability"] > 0.5).mean() >= 1 / 3
    )


def test_retraining_reduces_false_positives_on_sample_data(spark):
    test = collect_by_txn_id(
        learning.retrain_on_false_alerts(spark, get_test_data_dir("sf0.01"))
    ).query("split == 'test'")
    first_fp, final_fp = (
        test.query("binary_label == 0")[["first_probability", "final_probability"]]
        > 0.5
    ).sum()
    assert compute_auc(test, "final_probability") >= 0.68 and final_fp < first_fp


def test_backtest_and_param_grid_meet_expected_auc_on_sample_data(spark):
    assert (
        compute_auc(
            collect_by_txn_id(
                learning.backtest_by_year(spark, get_test_data_dir("sf0.01"))
            )
        )
        >= 0.7
    )
    assert (
        learning.tune_forest(spark, get_test_data_dir("sf0.01"))
        .toPandas()["mean_area"]
        .between(0.75, 0.95)
        .all()
    )


def test_clusters_have_low_inertia_on_sample_data(spark):
    distances = collect_by_txn_id(
        learning.cluster_flagged_records(spark, get_test_data_dir("sf0.01"))
    )["distance"]
    assert (distances**2).sum() <= 0.55 * len(BEHAVIOUR_FEATURES) * (len(distances) - 1)


def test_newly_trained_model_meets_min_auc_on_sample_stream(spark):
    verdicts = live.train_then_score_stream(
        spark, get_test_data_dir("sf0.01")
    ).toPandas()
    assert roc_area(verdicts["label"] != "white", verdicts["certainty"]) >= 0.75
