"""Tests that each named query matches its reference SQL statement, where one exists."""

import pytest

from tests.compare import assert_matches_sql, get_test_data_dir
from txnrisk.cli import QUERY_MODULES
from txnrisk.plans import exploration, learning, past_scores, preparation, saved_models

QUERIES_WITH_SQL = [
    pytest.param(getattr(module, query), statement, id=query)
    for module in QUERY_MODULES
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and (query := name.removesuffix("_SQL").lower())
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, query, statement):
    data_dir = get_test_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_broadcasts_disabled(
    spark, no_broadcasts, awkward_tables, query, statement
):
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, statement)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, query, statement):
    assert_matches_sql(query(spark, empty_tables), empty_tables, statement)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (preparation.sample_per_class, 0),
        (preparation.shuffle_records, 0),
        (preparation.train_test_split, 0),
        (exploration.approx_distinct_addresses, 0),
        (exploration.approx_feature_quantiles, 0),
        (exploration.feature_drift, 8),
        (saved_models.permutation_importance, 8),
        (past_scores.calibrate_scores, 0),
        (past_scores.metric_intervals, 0),
        (learning.backtest_by_year, 0),
        (learning.cluster_flagged_records, 0),
    ],
)
def test_queries_without_sql_handle_empty_tables(spark, empty_tables, query, rows):
    assert len(query(spark, empty_tables).collect()) == rows
