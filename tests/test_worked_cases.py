"""Edge-case tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    make_df,
    make_record,
    make_transactions_df,
    make_score,
)
from tests.compare import assert_same_rows
from txnrisk.models.forest import Forest
from txnrisk.models.store import NODE_SCHEMA
from txnrisk.reports import addresses, families, models, scores
from txnrisk.schema import FEATURES, SCORE_SCHEMA

LOW, HIGH = {"length": 2}, {"length": 8}


@pytest.fixture(scope="module")
def model():
    """Build a single-tree forest that predicts probability 0.25 for short chains and 0.75 for long ones."""
    root = {
        "node_id": 0,
        "depth": 0,
        "feature_index": FEATURES.index("length"),
        "class_weights": [1.0, 1.0],
    }
    leaves = [
        {"node_id": 1, "class_weights": [3.0, 1.0]},
        {"node_id": 2, "class_weights": [1.0, 3.0]},
    ]
    defaults = {
        "tree_id": 0,
        "depth": 1,
        "feature_index": -1,
        "threshold": 5.0,
        "left_id": 1,
        "right_id": 2,
    }
    return Forest(
        make_arrow_table([defaults | node for node in (root, *leaves)], NODE_SCHEMA),
        ["white", "other"],
        [1.0] * 8,
    )


def make_ash_record(address, year, day, income, **overrides):
    return (
        make_record(label="Ash", address=address, year=year, day=day, income=income)
        | overrides
    )


@pytest.fixture(scope="module")
def history(spark):
    """Build transactions for 31 December of a leap year, 14 days later, 15 days after that, and an invalid date."""
    rows = [
        make_ash_record("a", 2020, 366, 10.0),
        make_ash_record("a", 2021, 14, -4.0),
        make_ash_record("b", 2021, 14, 6.0),
        make_ash_record(None, 2021, 29, NAN),
    ]
    rows += [
        make_ash_record("A", 2021, 366, 100.0),
        make_ash_record("a", None, 1, INF, label=""),
        make_ash_record("a", 2021, 14, 1.0, label="white"),
    ]
    return make_transactions_df(
        spark, [*rows, make_ash_record("b", 2021, 15, 2.0, label=None)]
    )


def test_family_summary_aggregates_by_label(history):
    expected = [("Ash", 5, 3, 112.0, 2020, 2021), ("", 1, 1, 0.0, None, None)]
    assert_same_rows(families.summarise_families(history).collect(), expected)


def test_address_is_new_only_in_its_first_month(history):
    expected = [
        ("Ash", date(2020, 12, 1), 1, 1, 10.0, 10.0),
        ("Ash", date(2021, 1, 1), 3, 1, 2.0, 12.0),
    ]
    assert_same_rows(families.compute_monthly_trend(history).collect(), expected)


def test_income_ranking_breaks_ties_by_address(history):
    assert_same_rows(
        families.rank_addresses_by_income(history, 2).collect(),
        [("Ash", 1, "A", 1, 100.0), ("Ash", 2, "a", 2, 6.0)],
    )


def test_campaign_spans_14_day_gap_and_splits_on_15_day_gap(history):
    first_span = (date(2020, 12, 31), date(2021, 1, 14))
    second_span = (date(2021, 1, 29),) * 2
    assert_same_rows(
        families.detect_campaigns(history).collect(),
        [("Ash", *first_span, 2, 3, 2, 12.0), ("Ash", *second_span, 1, 1, 0, 0.0)],
    )


def test_address_profile_does_not_treat_null_label_as_conflict(history):
    expected = [
        ("a", 4, 1, 3, 2, True, 2, 7.0),
        ("b", 2, 0, 1, 1, False, 2, 8.0),
        ("A", 1, 0, 1, 1, False, 1, 100.0),
    ]
    assert_same_rows(addresses.profile_addresses(history).collect(), expected)


def test_score_equal_to_threshold_alerts_only_if_rounded_up(spark):
    scores_df = make_df(
        spark,
        [
            make_score(0, 0.3, "Ash"),
            make_score(1, 0.5, None),
            make_score(2, 0.5),
            make_score(2, 0.5),
            make_score(3, 0.0),
        ],
        SCORE_SCHEMA,
    )
    metrics = {
        row["threshold_pct"]: row[2:]
        for row in scores.sweep_thresholds(scores_df).collect()
    }
    assert metrics[0] == metrics[30] == (2, 1, 0, 1, 2 / 3, 1.0)
    assert metrics[31] == metrics[49] == (1, 1, 1, 1, 0.5, 0.5)
    assert metrics[50] == metrics[100] == (0, 0, 2, 2, None, 0.0)


def test_threshold_meets_target_recall_exactly_and_includes_ties(spark):
    flagged = [
        make_score(i, probability, "Ash")
        for i, probability in enumerate([0.9, 0.8, 0.6, 0.4, 0.1])
    ]
    scores_df = make_df(
        spark, [*flagged, make_score(8, 0.4), make_score(9, 0.2)], SCORE_SCHEMA
    )
    expected = [
        ("m", 50, 0.6, 3, 3, 1.0, 0.6),
        ("m", 80, 0.4, 5, 4, 0.8, 0.8),
        ("m", 81, 0.1, 7, 5, 5 / 7, 1.0),
    ]
    assert_same_rows(
        scores.find_thresholds_for_recall(scores_df, [50, 80, 81]).collect(), expected
    )


def test_income_before_first_alert_date_counts_as_undetected(spark, model):
    detected_late = [
        make_ash_record("a", 2020, 360, 1.0, **LOW),
        make_ash_record("a", 2021, 4, 10.0, **LOW),
        make_ash_record("a", 2021, 4, 20.0, **HIGH),
    ]
    other_records = [
        make_ash_record("b", 2021, 1, 40.0, **HIGH),
        make_ash_record("never", 2021, 1, 100.0, **LOW),
        make_ash_record(None, 2021, 1, 7.0, **LOW),
    ]
    assert models.compute_time_to_detection(
        make_transactions_df(spark, detected_late + other_records), model
    ).collect() == [("Ash", 3, 2, 5.0, 10, 101.0)]


def test_family_missing_from_table_has_zero_coverage(spark, model):
    table_df = make_transactions_df(
        spark,
        [
            make_record(label="Ash"),
            make_record(label="Ash", day=None),
            make_record(label="Birch"),
        ],
    )
    live_df = make_transactions_df(
        spark,
        [
            make_ash_record("a", 2024, 1, 5.0, **HIGH),
            make_ash_record("a", 2024, 1, 3.0, **LOW),
            make_record(label="New", **LOW),
        ],
    )
    expected = [("Ash", 2, 1, 0.5, 3.0, 1), ("New", 1, 0, 0.0, 1e8, 0)]
    assert_same_rows(
        models.compute_live_family_coverage(table_df, live_df, model).collect(),
        expected,
    )


def test_min_cost_ties_resolve_to_highest_threshold(spark, model):
    records_df = make_transactions_df(
        spark,
        [
            make_ash_record("a", 2020, 1, 100.0, **HIGH),
            make_ash_record("a", 2020, 1, 20.0, **LOW),
            make_record(**LOW),
        ],
    )
    expected = [
        (9, 0.0, 3, 2, 0.0, 27.0, 29.0),
        (10, 0.25, 1, 1, 20.0, 30.0, 30.0),
        (100, 0.75, 0, 0, 120.0, 120.0, 120.0),
    ]
    assert_same_rows(
        models.find_min_cost_thresholds(records_df, model, [9, 10, 100]).collect(),
        expected,
    )
