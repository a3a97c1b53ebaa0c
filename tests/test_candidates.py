"""Test single-pass scoring of multiple fitted random forests against MLlib's scores."""

from tests.compare import get_physical_operators
from txnrisk.models import candidates
from txnrisk.models.fitting import ForestSettings, fit_binary_forest
from txnrisk.operators.classes import filter_valid_records
from txnrisk.sources.tables import read_transactions


def test_single_pass_scores_match_mllib_pipelines_exactly(
    spark, learnable_table, monkeypatch
):
    records_df = filter_valid_records(read_transactions(spark, learnable_table))
    train_df = records_df.filter("txn_id % 3 = 0")
    pipelines = [
        fit_binary_forest(train_df, ForestSettings(*params))
        for params in ((1, 0), (7, 2), (12, 8))
    ]
    single_pass_df = candidates.add_risk_scores(records_df, pipelines)
    monkeypatch.setattr(candidates, "DEFAULT_MAX_NODES", 0)
    mllib_df = candidates.add_risk_scores(records_df, pipelines)

    assert single_pass_df.columns == mllib_df.columns == [*records_df.columns, "risks"]
    assert [
        get_physical_operators(scored_df).count("ArrowEvalPython")
        for scored_df in (single_pass_df, mllib_df)
    ] == [1, 0]
    actual, expected = (
        dict(scored_df.select("txn_id", "risks").collect())
        for scored_df in (single_pass_df, mllib_df)
    )
    assert actual == expected and len(actual) == records_df.count()
