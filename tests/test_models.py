"""Tests for loading and scoring with table-stored forests and MLlib pipelines."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler

from tests import brute_force
from tests.builders import (
    csv_line,
    fields,
    is_usable,
    make_random_forest,
    make_record,
    make_transactions_df,
    write_csv_file,
    write_data_folder,
)
from tests.compare import assert_same_rows, get_physical_operators
from txnrisk.errors import InvalidRecordsError, MissingInputError, ModelError
from txnrisk.jobs.scoring import evaluate_model, score_delivery, score_table
from txnrisk.models import store
from txnrisk.models.fitting import ForestSettings, fit_binary_forest, fit_family_forest
from txnrisk.models.forest import Forest
from txnrisk.models.pipelines import PipelineScorer
from txnrisk.operators.classes import filter_valid_records
from txnrisk.reports.models import alert_explanations, compute_permutation_importance
from txnrisk.schema import FEATURES
from txnrisk.session import session_settings
from txnrisk.sources.data_folder import RECORDS


@pytest.fixture(scope="module")
def usable(spark, learnable_records):
    return filter_valid_records(make_transactions_df(spark, learnable_records))


def save_and_load_model(spark, folder, metadata, nodes):
    return store.load_model(
        spark,
        write_data_folder(folder, forests=[(metadata, nodes)]),
        metadata["model_name"],
    )


@pytest.mark.parametrize("depth", [0, 5, 9])
def test_scores_and_contributions_match_brute_force_tree_traversal(
    spark, tmp_path, usable, depth
):
    metadata, nodes = make_random_forest(
        "m", ["white", "Ash", "Birch"], 7, depth, random.Random(depth)
    )
    forest = save_and_load_model(spark, tmp_path, metadata, nodes)
    for row in forest.with_contributions(
        forest.with_risk(forest.transform(usable.coalesce(1)), "risk")
    ).collect():
        expected = brute_force.predict_probabilities(metadata, nodes, row)
        assert np.allclose(row["probability"], expected) and np.allclose(
            row["raw_prediction"], 7 * expected
        )
        assert (
            row["prediction"] == expected.argmax()
            and row["risk"] == row["probability"][1]
        )

        contribution_sums = np.zeros(len(FEATURES))
        for path in brute_force.paths(metadata, nodes, row):
            for parent, child in zip(path, path[1:]):
                contribution_sums[parent["feature_index"]] += (
                    brute_force.class_proportions(child)
                    - brute_force.class_proportions(parent)
                )[1]
        assert np.allclose(row["contributions"], contribution_sums / 7)
        assert np.isclose(forest.baseline + sum(row["contributions"]), row["risk"])


def test_prediction_tie_resolves_to_lowest_class_index(spark, tmp_path):
    metadata, (leaf,) = make_random_forest(
        "m", ["white", "Ash", "Birch"], 1, 0, random.Random(1)
    )
    forest = save_and_load_model(
        spark, tmp_path, metadata, [leaf | {"class_weights": [1.0, 2.0, 2.0]}]
    )
    assert (
        forest.transform(make_transactions_df(spark, [make_record()])).first()[
            "prediction"
        ]
        == 1
    )


@pytest.mark.parametrize("fit", [fit_binary_forest, fit_family_forest])
def test_reloaded_pipeline_matches_fitted_scores_without_python_udfs(
    spark, tmp_path, usable, fit
):
    pipeline = fit(usable.dropna(subset="label"), ForestSettings(20, 7))
    scored_df = store.save_and_reload(spark, pipeline, f"{tmp_path}/model").transform(
        usable
    )
    assert not any("Python" in name for name in get_physical_operators(scored_df))
    assert_same_rows(
        scored_df.collect(),
        PipelineScorer(pipeline).transform(usable).collect(),
        tolerance=1e-12,
    )


def test_pipeline_with_thresholds_matches_mllib_predictions(spark, tmp_path, usable):
    pipeline = fit_binary_forest(usable, ForestSettings(10))
    pipeline.stages[-1].setThresholds([0.9, 0.1])
    scored_df = store.save_and_reload(spark, pipeline, f"{tmp_path}/model").transform(
        usable
    )
    assert_same_rows(
        *(
            df.select("txn_id", "prediction").collect()
            for df in (scored_df, pipeline.transform(usable))
        )
    )
    assert not scored_df.where("prediction = 1 AND probability[1] < 0.5").isEmpty()
    with pytest.raises(ModelError, match="can be explained"):
        alert_explanations(usable, PipelineScorer(pipeline))


def test_non_forest_pipelines_are_scored_by_mllib_without_python_udfs(
    spark, tmp_path, usable
):
    stages = [
        VectorAssembler(inputCols=["income"], outputCol="features"),
        LogisticRegression(labelCol="binary_label"),
    ]
    model = store.save_and_reload(
        spark, Pipeline(stages=stages).fit(usable), f"{tmp_path}/model"
    )
    scored_df = model.with_risk(usable, "risk")
    assert scored_df.columns == [*usable.columns, "risk"]
    assert not any("Python" in name for name in get_physical_operators(scored_df))
    assert (
        brute_force.roc_area(*zip(*scored_df.select("binary_label", "risk").collect()))
        > 0.7
    )


def test_loads_pipeline_with_extra_class_for_unseen_labels(spark, tmp_path, usable):
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        StringIndexer(inputCol="label", outputCol="index", handleInvalid="keep"),
        ForestSettings(2).classifier("index"),
    ]
    model = store.save_and_reload(
        spark, Pipeline(stages=stages).fit(usable), f"{tmp_path}/model"
    )
    assert model.class_labels == ["white", "Ash", "Birch", "White", "class 4"]
    assert len(model.transform(usable).first()["probability"]) == 5


def test_load_model_enforces_configurable_node_limit(spark, awkward_tables):
    with session_settings(spark, {store.MAX_NODES_SETTING: "10"}), pytest.raises(
        ModelError, match="more than 10 nodes"
    ):
        store.load_model(spark, awkward_tables, "family")
    assert isinstance(store.load_model(spark, awkward_tables, "family"), Forest)


def test_missing_or_invalid_model_raises_descriptive_error(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(MissingInputError):
        store.load_model(spark, f"{tmp_path}/absent")
    with pytest.raises(ModelError, match="no model named"):
        store.load_model(spark, awkward_tables, "absent")
    with pytest.raises(ModelError, match="name the model"):
        store.load_model(spark, awkward_tables)
    with pytest.raises(ModelError, match="binary model is needed"):
        store.load_binary_model(spark, awkward_tables, "family")
    metadata, (leaf,) = make_random_forest(
        "m", ["white", "ransomware"], 1, 0, random.Random(1)
    )
    with pytest.raises(ModelError, match="do not form trees"):
        save_and_load_model(spark, tmp_path, metadata, [leaf | {"feature_index": 0}])


@pytest.mark.parametrize("job", [score_table, evaluate_model])
def test_invalid_records_are_skipped_and_counted_or_fail_the_job(
    spark, learnable_table, awkward_tables, reports, job
):
    job(spark, learnable_table, awkward_tables, model_name="binary_current")
    assert "Skipped 3 records" in reports.text
    with pytest.raises(InvalidRecordsError, match="3 records"):
        job(
            spark,
            learnable_table,
            awkward_tables,
            model_name="binary_current",
            on_invalid="error",
        )


def test_evaluation_logs_metrics(spark, awkward_tables, reports):
    metrics = evaluate_model(
        spark, RECORDS.path(awkward_tables), awkward_tables, model_name="binary_current"
    ).first()
    assert (
        f"Accuracy {metrics['accuracy']:.2%}, weighted F1 {metrics['weighted_f1']:.4f}"
        in reports.text
    )


def test_custom_threshold_flags_record_with_risk_below_half(spark, tmp_path):
    metadata, (leaf,) = make_random_forest(
        "m", ["white", "ransomware"], 1, 0, random.Random(1)
    )
    forest = (metadata, [leaf | {"class_weights": [6.0, 4.0]}])
    folder = write_data_folder(tmp_path, [make_record(label="Ash")], forests=[forest])
    for threshold, expected_accuracy in ((None, 0.0), (0.3, 1.0)):
        metrics_df = evaluate_model(
            spark, RECORDS.path(folder), folder, model_name="m", threshold=threshold
        )
        assert metrics_df.first()["accuracy"] == expected_accuracy


def test_permutation_importance_matches_brute_force(spark, usable, learnable_records):
    forest = PipelineScorer(fit_binary_forest(usable, ForestSettings(10)))

    def compute_auc(records):
        scored_pdf = forest.with_risk(
            filter_valid_records(make_transactions_df(spark, records))
        ).toPandas()
        return brute_force.roc_area(
            scored_pdf["binary_label"], scored_pdf["probability"]
        )

    records = list(filter(is_usable, learnable_records))
    rng = random.Random(4)
    report = {
        row["feature"]: row
        for row in compute_permutation_importance(usable, forest).collect()
    }
    for feature in FEATURES:
        permutations = (
            zip(records, rng.sample(records, len(records))) for _ in range(3)
        )
        expected_auc = np.mean(
            [
                compute_auc([row | {feature: other[feature]} for row, other in pairs])
                for pairs in permutations
            ]
        )
        assert report[feature]["shuffled_area"] == pytest.approx(expected_auc, abs=0.05)
        assert (
            report[feature]["importance"]
            == report[feature]["base_area"] - report[feature]["shuffled_area"]
        )
    assert report["income"]["base_area"] == pytest.approx(compute_auc(records))
    assert report["income"]["importance"] > 0.15 and report["looped"]["importance"] == 0

    single_class_rows = compute_permutation_importance(
        usable.where("binary_label = 0"), forest
    ).collect()
    assert {row[1:] for row in single_class_rows} == {(None, None, None)}


def test_permutation_importance_is_independent_of_partitioning(
    spark, usable, awkward_tables
):
    forest = store.load_model(spark, awkward_tables, "binary_current")
    expected = compute_permutation_importance(usable, forest).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_same_rows(
            compute_permutation_importance(usable.repartition(5), forest).collect(),
            expected,
        )


def test_scored_output_can_include_input_fields(
    spark, tmp_path, awkward_tables, reports
):
    records = [
        make_record(address=" ü "),
        make_record(address=None, label=None),
        make_record(),
        make_record(),
    ]
    csv_dir = write_csv_file(
        tmp_path / "in" / "a.csv", map(csv_line, [*records, make_record(day=None)])
    )
    table_path = f"{tmp_path}/table"
    output_path = f"{tmp_path}/scored"
    model_kwargs = {"model_name": "binary_current"}
    delivery_scores = score_delivery(
        spark, csv_dir, awkward_tables, output_path, table=table_path, **model_kwargs
    ).collect()
    assert_same_rows((row[:10] for row in delivery_scores), map(fields, records))
    assert "Skipped 1 records" in reports.text

    table_scores = score_table(
        spark, table_path, awkward_tables, keep_fields=True, **model_kwargs
    ).collect()
    assert_same_rows(
        ((*fields(row), row["probability"][1]) for row in table_scores),
        ((*row[:10], row[11]) for row in delivery_scores),
    )
    with pytest.raises(InvalidRecordsError):
        score_delivery(
            spark,
            csv_dir,
            awkward_tables,
            output_path,
            on_invalid="error",
            **model_kwargs,
        )
    assert spark.read.parquet(output_path).count() == len(records)
