"""Tests for the quality classifier's held-out accuracy and site priors. Hosts and spam texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_test_data_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    add_dirty_data,
    table,
)
from txnrisk.llm.corpus import DOCUMENTS, LABELS
from txnrisk.llm.quality import drop_low_quality, score_quality, parse_site

AMBIGUOUS_TEXT = "a text that good and bad sites both have"
SITE_QUALITY_RATES = {
    "good.test/a": 0.95,
    "good.test/b": 0.9,
    "good.test/ads": 0.3,
    "spam.test/a": 0.05,
    "spam.test/b": 0.1,
}
SITE_QUALITY_RATES |= {"mixed.test/a": 0.5, "mixed.test/b": 0.6}
PROBE_SITES = [
    "good.test/a",
    "good.test/ads",
    "good.test/new",
    "spam.test/a",
    "spam.test/new",
    "tiny.test/a",
    "new.test/a",
]


def make_labels_df(spark, labels):
    ids, values = zip(*labels) if labels else ((), ())
    return table(
        spark, doc_id=pa.array(ids, pa.int64()), quality=pa.array(values, pa.int32())
    )


@pytest.fixture(scope="module")
def crawl(spark):
    """Return documents, training labels for even ids, and ground truth. Unlabelled `PROBE_SITES` pages come first."""
    rng = random.Random(3)
    pages = [(site, AMBIGUOUS_TEXT, None) for site in PROBE_SITES] + [
        ("tiny.test/a", "BUY!! " * 30, 0)
    ]
    for site, rate in SITE_QUALITY_RATES.items():
        for _ in range(150):
            is_good, text = (
                rng.random() < rate,
                make_random_text(rng, rng.randint(30, 90)) + ".",
            )
            spam_text = rng.choice(
                [
                    text.replace(" ", " | "),
                    text.upper().replace(" ", "!! "),
                    text[:20] * 30,
                ]
            )
            pages.append(
                (
                    site,
                    (
                        AMBIGUOUS_TEXT
                        if rng.random() < 0.2
                        else text if is_good else spam_text
                    ),
                    int(is_good),
                )
            )
    sites, texts, ground_truth = zip(
        *pages,
        *(
            (None, text, None)
            for text in [*EDGE_CASE_TEXTS, make_random_text(rng, 50_000)]
        ),
    )
    docs = table(
        spark,
        doc_id=range(len(texts)),
        text=texts,
        url=[site and f"https://www.{site}/page" for site in sites],
    )
    return docs, make_labels_df(spark, list(enumerate(ground_truth))[::2]), ground_truth


@pytest.fixture(scope="module")
def scores(crawl):
    docs, labels, _ = crawl
    return collect_by_id(score_quality(docs, labels, *parse_site("url")))


def test_site_priors_improve_held_out_accuracy(crawl, scores):
    held_out = [
        (scores[doc_id], label)
        for doc_id, label in enumerate(crawl[2])
        if doc_id % 2 and label is not None
    ]
    combined_accuracy = sum(row["keep"] == label for row, label in held_out) / len(
        held_out
    )
    text_only_accuracy = sum(
        (row["text_chance"] >= 0.5) == label for row, label in held_out
    ) / len(held_out)
    assert combined_accuracy > max(0.93, text_only_accuracy + 0.03)
    assert len(scores) == len(crawl[2]) and all(
        0 <= row["quality"] <= 1 for row in scores.values()
    )


def test_sparse_site_priors_shrink_toward_parent_level(scores):
    prior = {
        site: scores[doc_id]["site_chance"] for doc_id, site in enumerate(PROBE_SITES)
    }
    for site in ("good.test/a", "good.test/ads", "spam.test/a"):
        assert prior[site] == pytest.approx(SITE_QUALITY_RATES[site], abs=0.1)
    assert (
        prior["spam.test/new"]
        < 0.2
        < prior["tiny.test/a"]
        < prior["new.test/a"]
        < 0.6
        < prior["good.test/new"]
    )
    assert prior["new.test/a"] == pytest.approx(
        sum(SITE_QUALITY_RATES.values()) / len(SITE_QUALITY_RATES), abs=0.05
    )
    assert (
        scores[0]["host"],
        scores[0]["path"],
        scores[0]["keep"],
        scores[3]["keep"],
    ) == ("good.test", "a", True, False)


def test_scores_are_unaffected_by_dirty_data_and_shuffle_joins(
    crawl, scores, no_broadcasts
):
    docs = add_dirty_data(crawl[0], "host", "quality", "keep", "label")
    labels = add_dirty_data(crawl[1], "label")
    assert_same_rows(
        score_quality(docs, labels, *parse_site("url")).collect(),
        scores.values(),
        tolerance=1e-5,
    )
    filtered_df = drop_low_quality(docs, labels, *parse_site("url"))
    assert filtered_df.columns == docs.columns
    assert set(collect_by_id(filtered_df)) == {
        doc_id for doc_id, row in scores.items() if row["keep"]
    }


def test_held_out_accuracy_on_supplied_labels_with_capped_training_size(spark):
    docs, labels = (
        dataset.read(spark, get_test_data_dir("sf0.1"))
        for dataset in (DOCUMENTS, LABELS)
    )
    scored_df = score_quality(
        docs,
        labels.filter("doc_id % 2 = 0"),
        F.col("source"),
        F.col("lang"),
        training_size=1000,
    )
    held_out_df = scored_df.drop("quality").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05


@pytest.mark.parametrize(
    ("labels", "keep"),
    [([], True), ([(0, 1), (1, None)], True), ([(0, 0), (99, 1)], False)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, keep):
    scored_df = score_quality(
        make_documents_df(spark, EDGE_CASE_TEXTS),
        make_labels_df(spark, labels),
        F.lit("host"),
        F.lit(None),
    )
    assert [row["keep"] for row in scored_df.collect()] == [keep] * len(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents_df(spark, []),
            make_labels_df(spark, [(0, 1)]),
            F.lit("host"),
            F.lit(None),
        ).collect()
        == []
    )
