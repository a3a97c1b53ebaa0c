"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A classifier maps each text to a log likelihood ratio (`evidence`), which updates a prior derived from the
document's site: the corpus-wide rate of good documents is updated with the rest of its host, and then with
the other documents under its path. Each level is shrunk toward its parent with a strength estimated from
the variance between hosts and between paths, so a site with three pages stays near the global rate.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.corpus import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    limit_arrow_batch_size,
    select_document_texts,
)
from txnrisk.llm.text_shape import with_shape
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.sampling import take_random_sample
from txnrisk.sources.scratch import checkpoint, write_scratch_table

# Lower and upper bounds on prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e9

SITE_SCHEMA = "doc_id bigint, host string, path string"


class TextClassifier(NamedTuple):
    """Ridge logistic regression on a piecewise linear expansion of the text features."""

    knots: np.ndarray
    weights: np.ndarray
    prior_odds: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> Self:
        """Fit with Newton's method. Unless both classes are present, the classifier returns zero evidence."""
        prior_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if labels.all() or not labels.any():
            return cls(np.empty(0), np.empty(0), prior_log_odds)
        knots = np.quantile(
            features, [0, 0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.99, 1], axis=0
        )
        basis = _piecewise_linear_basis(features, knots)
        weights = np.zeros(basis.shape[1])
        for _ in range(50):
            probs = _sigmoid(basis @ weights)
            hessian = (basis.T * (probs * (1 - probs))) @ basis + l2_penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, basis.T @ (labels - probs) - l2_penalty * weights
            )
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(knots, weights, prior_log_odds)

    def with_evidence(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace `shape` with `evidence`: the predicted log odds minus the log odds of the training labels."""
        for batch in batches:
            evidence = np.zeros(batch.num_rows)
            if len(self.weights):
                evidence = (
                    _piecewise_linear_basis(
                        _to_feature_matrix(batch["shape"]), self.knots
                    )
                    @ self.weights
                    - self.prior_odds
                )
            yield batch.drop_columns("shape").append_column("evidence", evidence)


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host and the first directory of its path. Both are null if the URL cannot be parsed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    training_size: int = 30_000,
) -> DataFrame:
    """Estimate the probability that each document is good from its text, from its site, and from both.

    Returns `doc_id`, `host`, `path`, `text_chance`, `site_chance`, `quality` and `keep`, which is true when
    `quality >= threshold`. `labels` has `doc_id` and `quality` (0 or 1) for any subset of the documents. The
    classifier is trained on at most `training_size` of them. Site rates cover all documents, using the label
    where available and the text probability otherwise. Each document is excluded from its own prior.

    Null text is treated as empty, and a null host or path forms its own group. Null labels are ignored and
    conflicting labels are averaged; with no labels, every probability is 0.5. Rows with a null id are
    dropped, rows are deduplicated by id, other columns are ignored, and empty input returns no rows.
    """
    return _score_documents(
        select_document_texts(docs, *_site_columns(host, path)),
        labels,
        threshold,
        training_size,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    training_size: int = 30_000,
) -> DataFrame:
    """Return the documents that `score_quality` flags as `keep`, preserving all their columns."""
    texts = select_document_texts(
        docs, *_site_columns(host, path), pack_passthrough_columns(docs)
    )
    scores = _score_documents(texts.drop("others"), labels, threshold, training_size)
    rejected_ids = LookupTable.of(
        scores.filter("not keep").select("doc_id"), ["doc_id"]
    )
    return restore_passthrough_columns(rejected_ids.join(texts, "left_anti"), docs)


def _site_columns(host: Column, path: Column) -> tuple[Column, Column]:
    return host.cast("string").alias("host"), path.cast("string").alias("path")


def _score_documents(
    texts: DataFrame, labels: DataFrame, threshold: float, training_size: int
) -> DataFrame:
    doc_labels = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.avg((F.col("quality").cast("double") > 0).cast("int")).alias("label")
    )
    features = texts.mapInArrow(with_shape, f"{SITE_SCHEMA}, shape array<float>")
    with limit_arrow_batch_size(texts):
        features = write_scratch_table(features.join(doc_labels, "doc_id", "left"))
    sample = (
        take_random_sample(features.dropna(subset="label"), training_size, "doc_id")
        .select("shape", "label")
        .toArrow()
    )
    classifier = TextClassifier.fit(
        _to_feature_matrix(sample["shape"].combine_chunks()), sample["label"].to_numpy()
    )

    scored = features.mapInArrow(
        classifier.with_evidence, f"{SITE_SCHEMA}, label double, evidence double"
    )
    scored = write_scratch_table(
        scored.withColumn(
            "text_chance", _sigmoid_column(F.col("evidence") + classifier.prior_odds)
        )
    )
    scored = scored.withColumn("good", F.coalesce("label", "text_chance"))

    with_posteriors = LookupTable.of(
        _compute_path_posteriors(scored), ["host", "path"]
    ).join(scored)
    site_prob = (F.col("path_good") - F.col("good")) / (F.col("path_count") - 1)
    site_prob = F.least(F.greatest(site_prob, F.lit(1e-6)), F.lit(1 - 1e-6))
    quality = F.round(
        _sigmoid_column(F.col("evidence") + F.log(site_prob / (1 - site_prob))), 9
    )
    return with_posteriors.select(
        "doc_id",
        "host",
        "path",
        F.round("text_chance", 9).alias("text_chance"),
        F.round(site_prob, 9).alias("site_chance"),
        quality.alias("quality"),
        (quality >= threshold).alias("keep"),
    )


def _compute_path_posteriors(scored: DataFrame) -> DataFrame:
    """Compute a beta posterior per host and path, as `path_good` out of `path_count`, including the prior."""
    good, count = F.col("good"), F.col("n")
    path_stats = scored.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("n"),
        F.sum(good).alias("good"),
        F.sum(good * good).alias("squares"),
    )
    path_stats = checkpoint(path_stats)
    host_stats = path_stats.groupBy("host").agg(
        F.sum(count).alias("host_n"),
        F.sum(good).alias("host_good"),
        F.count("*").alias("paths"),
        F.sum("squares").alias("document_squares"),
        F.sum(good * good / count).alias("path_squares"),
        F.sum(count * count).alias("size_squares"),
    )
    host_stats = LookupTable.of(host_stats, ["host"])
    global_rate, host_strength, path_strength = _fit_priors(host_stats.entries)
    prior_mean = (F.col("host_good") - good + host_strength * global_rate) / (
        F.col("host_n") - count + host_strength
    )
    posterior = {
        "path_good": good + path_strength * prior_mean,
        "path_count": count + path_strength,
    }
    return (
        host_stats.join(path_stats)
        .withColumns(posterior)
        .select("host", "path", *posterior)
    )


def _fit_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths with a nested ANOVA."""
    totals = host_stats.selectExpr(
        "count(*) as hosts",
        "sum(paths) as paths",
        "sum(host_n) as n",
        "sum(host_good) as good",
        "sum(document_squares - path_squares) as within_paths",
        "sum(path_squares - host_good * host_good / host_n) as among_paths",
        "sum(host_good * host_good / host_n) - pow(sum(host_good), 2) / sum(host_n) as among_hosts",
        "sum(size_squares / host_n) as path_size_by_host",
        "sum(size_squares) / sum(host_n) as path_size",
        "sum(host_n * host_n) / sum(host_n) as host_size",
    ).first()
    if not totals.hosts:
        return 0.5, STRONGEST_PRIOR, STRONGEST_PRIOR

    def variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0) / weight if weight > 1e-9 else 0.0

    within_var = variance(totals.within_paths, totals.n - totals.paths)
    path_var = variance(
        totals.among_paths - (totals.paths - totals.hosts) * within_var,
        totals.n - totals.path_size_by_host,
    )
    expected_ss = (totals.hosts - 1) * within_var + (
        totals.path_size_by_host - totals.path_size
    ) * path_var
    host_var = variance(totals.among_hosts - expected_ss, totals.n - totals.host_size)

    def prior_strength(group_var: float) -> float:
        return (
            min(max(within_var / group_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
            if group_var > 1e-12
            else STRONGEST_PRIOR
        )

    return totals.good / totals.n, prior_strength(host_var), prior_strength(path_var)


def _sigmoid_column(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    values = features.flatten().to_numpy().astype(float)
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, plus a 0-to-1 ramp for each feature and knot interval."""
    ramps = np.clip(
        (features[:, None, :] - knots[:-1]) / np.maximum(np.diff(knots, axis=0), 1e-3),
        0,
        1,
    )
    return np.column_stack(
        [np.ones(len(features)), ramps[:, np.diff(knots, axis=0) > 0]]
    )
