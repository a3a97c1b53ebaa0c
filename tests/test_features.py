"""Tests for feature scaling, label indexing, and the approximate feature and address reports."""

import random
import statistics

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from tests.builders import NAN, make_record, make_transactions_df
from tests.compare import assert_same_rows
from txnrisk.errors import InvalidRecordsError
from txnrisk.operators.classes import filter_valid_records
from txnrisk.operators.features import (
    attach_label_index,
    compute_feature_medians,
    scale_to_unit_deviation,
)
from txnrisk.reports.addresses import (
    find_frequent_addresses,
    estimate_distinct_addresses_by_year,
)
from txnrisk.reports.features import compute_feature_drift, compute_feature_percentiles
from txnrisk.schema import FEATURES


@pytest.fixture(scope="module")
def many_records(spark):
    """Return enough rows to trigger sketch compression, with sorted, tied, long-tailed and partly missing features."""
    return spark.range(120_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 400 = 1 THEN '' WHEN id % 900 = 2 THEN 'quiet'"
        "     WHEN id % 50 > 2 THEN string(id % 45001) END AS address",
        "int(2016 + id DIV 30000) AS year",
        "int(id) AS day",
        "int(id % 3 = 0) AS length",
        "CASE id % 11 WHEN 0 THEN double('NaN') WHEN 1 THEN NULL ELSE exp(id * 7919 % 5003 / -80) END AS weight",
        "CASE WHEN id < 5 THEN int(id) END AS count",
        "int(NULL) AS looped",
        "2 AS neighbors",
        "CASE WHEN id % 997 = 0 THEN double('inf') ELSE pow(id * 104729 % 9973, 3) END AS income",
        "CASE WHEN id % 40 = 7 THEN 'Ash' ELSE 'white' END AS label",
    )


def sorted_finite_values(values):
    values = np.asarray(values, float)
    return np.sort(values[np.isfinite(values)])


def test_scaling_matches_mllib(spark, learnable_records, reports):
    records_df = make_transactions_df(spark, learnable_records)
    assembled_df = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        filter_valid_records(records_df)
    )
    expected_df = (
        StandardScaler(inputCol="raw", outputCol="scaled")
        .fit(assembled_df)
        .transform(assembled_df)
    )
    assert_same_rows(
        scale_to_unit_deviation(records_df)
        .select("txn_id", "raw_features", "features")
        .collect(),
        expected_df.select(
            "txn_id", vector_to_array("raw"), vector_to_array("scaled")
        ).collect(),
    )
    assert "Skipped 3 records" in reports.text


@pytest.mark.parametrize("copies", [1, 23])
def test_constant_features_scale_to_zero(spark, copies):
    scaled_df = scale_to_unit_deviation(
        make_transactions_df(spark, [make_record(weight=0.1)] * copies).repartition(7)
    )
    assert [row["features"] for row in scaled_df.collect()] == [[0.0] * 8] * copies


def test_label_indexes_match_mllib(spark):
    records_df = make_transactions_df(
        spark, [make_record(label=label) for label in [*"bbaacDDDe", "", None]]
    )
    labelled_df = records_df.dropna(subset="label")
    expected_df = (
        StringIndexer(inputCol="label", outputCol="label_index")
        .fit(labelled_df)
        .transform(labelled_df)
    )
    assert_same_rows(attach_label_index(records_df).collect(), expected_df.collect())


def test_on_invalid_raises_in_error_mode_and_rejects_unknown_modes(spark):
    records_df = make_transactions_df(
        spark, [make_record(), make_record(weight=NAN, label=None)]
    )
    for transform in (scale_to_unit_deviation, attach_label_index):
        with pytest.raises(InvalidRecordsError, match="1 records"):
            transform(records_df, "error")
        with pytest.raises(ValueError, match="on_invalid"):
            transform(records_df, "ignore")


def test_percentiles_are_within_rank_error(many_records):
    records_pdf = many_records.toPandas()
    estimates = compute_feature_percentiles(many_records).collect()
    assert len(estimates) == 6 * (7 + 6)
    for binary_label, feature, pct, finite_count, estimate in estimates:
        values = sorted_finite_values(
            records_pdf[feature][(records_pdf["label"] != "white") == binary_label]
        )
        assert finite_count == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.0006) * len(values) + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.0006) * len(values) - 1


def test_drift_approximates_exact_ks_distance(many_records):
    live_df = many_records.where("day % 4 = 1 AND day > 20000").withColumn(
        "income", many_records["income"] * 1.5
    )
    baseline_pdf = many_records.toPandas()
    live_pdf = live_df.toPandas()
    report = {
        row["feature"]: row
        for row in compute_feature_drift(many_records, live_df).collect()
    }
    assert set(report) == set(FEATURES)
    for feature, row in report.items():
        samples = sorted_finite_values(baseline_pdf[feature]), sorted_finite_values(
            live_pdf[feature]
        )
        assert (row["table_values"], row["topic_values"]) == tuple(map(len, samples))
        assert [row["table_mean"], row["topic_mean"]] == pytest.approx(
            [x.mean() if len(x) else None for x in samples]
        )
        if all(map(len, samples)):
            baseline_cdf, live_cdf = (
                np.searchsorted(x, np.concatenate(samples), "right") / len(x)
                for x in samples
            )
            assert row["distance"] == pytest.approx(
                np.abs(baseline_cdf - live_cdf).max(), abs=0.0012
            )
        else:
            assert row["distance"] is None


def test_distinct_address_estimates_approximate_exact_counts(spark, many_records):
    records_df = many_records.unionByName(
        make_transactions_df(spark, [make_record(address="", label="Birch")]).drop(
            "txn_id"
        )
    )
    records_pdf = records_df.toPandas().dropna(subset="address")
    estimates = estimate_distinct_addresses_by_year(records_df).collect()
    assert len(estimates) == 9
    for label, year, record_count, yearly_estimate, cumulative_estimate in estimates:
        cumulative_pdf = records_pdf[
            (records_pdf["label"] == label) & (records_pdf["year"] <= year)
        ]
        yearly_pdf = cumulative_pdf[cumulative_pdf["year"] == year]
        assert record_count == len(yearly_pdf)
        assert yearly_estimate == pytest.approx(
            yearly_pdf["address"].nunique(), rel=0.04
        )
        assert cumulative_estimate == pytest.approx(
            cumulative_pdf["address"].nunique(), rel=0.04
        )


def test_duplicates_do_not_change_distinct_address_estimates(spark):
    year_expr = "CASE WHEN id < 10000 THEN 2020 WHEN id < 250000 THEN 2021 ELSE 2022 END AS year"
    records_df = spark.range(600_000).selectExpr(
        "string(id) AS address", "'white' AS label", year_expr
    )
    estimates = (
        estimate_distinct_addresses_by_year(records_df)
        .drop("label", "records")
        .orderBy("year")
        .collect()
    )
    duplicated_df = (
        records_df.where("address LIKE '%7'").repartition(3).union(records_df)
    )
    assert (
        estimate_distinct_addresses_by_year(duplicated_df)
        .drop("label", "records")
        .orderBy("year")
        .collect()
        == estimates
    )
    exact_counts = [
        (2020, 10_000, 10_000),
        (2021, 240_000, 250_000),
        (2022, 350_000, 600_000),
    ]
    assert list(map(tuple, estimates)) == [
        pytest.approx(row, rel=0.025) for row in exact_counts
    ]


def test_medians_are_exact(spark):
    rng = random.Random(1)
    records = [
        make_record(income=rng.lognormvariate(0, 3), day=rng.randrange(3), year=None)
        for _ in range(5000)
    ]
    medians = compute_feature_medians(
        make_transactions_df(
            spark, [*records, make_record(income=NAN, day=None, year=None)]
        )
    )
    assert "year" not in medians
    for feature in ("income", "day", "weight"):
        assert medians[feature] == statistics.median_low(
            row[feature] for row in records
        )


def test_finds_frequent_addresses_in_long_tailed_data(many_records):
    counts = many_records.toPandas()["address"].value_counts()
    frequent_counts = counts[counts >= 0.0015 * counts.sum()].to_dict()
    assert set(frequent_counts) == {"busy", ""}
    assert (
        dict(find_frequent_addresses(many_records, 0.0015).collect()) == frequent_counts
    )
