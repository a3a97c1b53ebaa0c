"""Streaming scoring with champion/challenger retraining and model promotion.

Two independent queries read the topic, so training never blocks scoring. They share only the
`output` directory:

    verdicts/  every scored message, with the name of the model that scored it
    labelled/  the valid labelled messages received so far
    models/    the challengers; the most recently promoted one is the champion
    trials/    one JSON record per challenger: both ROC AUC scores and the promotion decision

Training may run ahead of scoring. To prevent data leakage, a promoted model records the last offset in
each partition used for its training or evaluation, and scores only messages after that offset.
"""

import json
import logging
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.draws import DEFAULT_SEED, uniform_draw
from txnrisk.functions.verdicts import ALERT_THRESHOLD
from txnrisk.models.fitting import BINARY_TREES, ForestSettings, fit_balanced_forest
from txnrisk.models.pipelines import PipelineScorer
from txnrisk.models.store import Model, load_binary_model, save_model
from txnrisk.operators.classes import ClassCounts, count_classes, filter_valid_records
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.metrics import compute_ranking_metrics
from txnrisk.schema import FIELDS, MESSAGE_KEY, MESSAGE_KEY_SCHEMA, RECORD_SCHEMA
from txnrisk.sources import files
from txnrisk.sources.tables import read_table, read_transactions, write_table
from txnrisk.sources.topics import EARLIEST, Topic
from txnrisk.sources.updates import write_batch
from txnrisk.streaming.records import stream_records, filter_valid_messages
from txnrisk.streaming.runner import StreamJob, to_batch_partitions
from txnrisk.streaming.scoring import score_messages

log = logging.getLogger(__name__)

# Fraction of addresses excluded from challenger training. All models are compared on their messages.
HELD_OUT_SHARE = 0.25
PROMOTED = "_PROMOTED"
LABELLED_SCHEMA = f"{MESSAGE_KEY_SCHEMA}, {RECORD_SCHEMA}"
SEEN_SCHEMA = "partition_id bigint, last_seen bigint"


def score_and_retrain(
    spark: SparkSession,
    topic: Topic | str,
    table: str,
    model: str,
    output: str,
    progress: str,
    *,
    model_name: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    min_new_flagged: int = 50,
    min_growth: float = 0.25,
    min_gain: float = 0.005,
    min_held_out: int = 30,
    num_trees: int = BINARY_TREES,
    seed: int = DEFAULT_SEED,
    start: str = EARLIEST,
    drain: bool = False,
) -> StreamJob:
    """Score the topic, starting with a saved model, and promote retrained models that improve ROC AUC.

    A challenger is trained on `table` and the labelled messages once the ransomware message count has
    grown since the last trial by at least `min_new_flagged` and by the fraction `min_growth`. The latter
    keeps the total retraining cost proportional to the data volume. The challenger is promoted if its
    ROC AUC on held-out addresses exceeds the champion's by at least `min_gain`. Trials run only once the
    held-out set has at least `min_held_out` messages of each class.
    """
    first_model = load_binary_model(spark, model, model_name)
    champion = ChampionModel(
        spark, f"{output}/models", model_name or "initial", first_model
    )
    past_records = read_transactions(spark, table)
    settings = ForestSettings(num_trees, seed=seed)
    trainer = ChallengerTrainer(
        past_records,
        output,
        champion,
        settings,
        min_new_flagged,
        min_growth,
        min_gain,
        min_held_out,
    )

    records = stream_records(spark, topic, progress, start).select(
        *MESSAGE_KEY, *FIELDS
    )
    labelled_records = filter_valid_records(records.filter(F.isnotnull("label")))
    score_batch = partial(champion.verdicts, threshold=threshold)
    writers = {
        "scoring": to_batch_partitions(
            filter_valid_messages(records), f"{output}/verdicts", score_batch
        ),
        "training": labelled_records.writeStream.foreachBatch(trainer.learn),
    }
    return StreamJob(writers, progress, drain)


class ChampionModel:
    """The model currently used for scoring. Promotions are stored as marker files to survive restarts."""

    def __init__(
        self, spark: SparkSession, models: str, first_name: str, first_model: Model
    ):
        self._spark = spark
        self._models = models
        self._first = (first_name, first_model)
        self._load = lru_cache(maxsize=2)(
            lambda name: load_binary_model(spark, self.path_of(name))
        )
        self._seen_by = lru_cache(maxsize=2)(self._read_seen)

    def current(self) -> tuple[str, Model]:
        """Return the champion's name and model."""
        promoted_names = self._promoted()
        return (
            (promoted_names[-1], self._load(promoted_names[-1]))
            if promoted_names
            else self._first
        )

    def verdicts(self, batch: DataFrame, threshold: float) -> DataFrame:
        """Score each message with the latest champion that was not trained or evaluated on it."""
        scored_dfs = []
        for name in reversed(self._promoted()):
            with_last_seen = self._seen_by(name).join(batch, "left")
            is_seen = F.coalesce(
                F.col("msg_offset") <= F.col("last_seen"), F.lit(False)
            )
            scored_dfs.append(
                score_messages(
                    with_last_seen.filter(~is_seen), self._load(name), name, threshold
                )
            )
            batch = with_last_seen.filter(is_seen).drop("last_seen")
            if batch.isEmpty():
                break
        else:
            first_name, first_model = self._first
            scored_dfs.append(score_messages(batch, first_model, first_name, threshold))
        return reduce(DataFrame.union, scored_dfs)

    def path_of(self, name: str) -> str:
        """Return the storage path of the named challenger."""
        return f"{self._models}/{name}"

    def promote(self, name: str, seen_messages: DataFrame) -> None:
        """Promote a saved challenger to score offsets after those in `seen_messages`."""
        max_offsets = seen_messages.groupBy("partition_id").agg(
            F.max("msg_offset").alias("last_seen")
        )
        write_table(max_offsets, f"{self.path_of(name)}/seen")
        files.write_text(self._spark, self._marker(name), "")

    def _promoted(self) -> list[str]:
        return [
            marker.split("/")[-2]
            for marker in files.matching(self._spark, self._marker("*"))
        ]

    def _read_seen(self, name: str) -> LookupTable:
        return LookupTable.of(
            read_table(self._spark, f"{self.path_of(name)}/seen", SEEN_SCHEMA),
            ["partition_id"],
        )

    def _marker(self, name: str) -> str:
        return f"{self.path_of(name)}/{PROMOTED}"


@dataclass
class ChallengerTrainer:
    """Stores labelled messages and, given enough new ones, trains a challenger and compares it with the champion."""

    past_records: DataFrame
    output: str
    champion: ChampionModel
    settings: ForestSettings
    min_new_flagged: int
    min_growth: float
    min_gain: float
    min_held_out: int

    def learn(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and run a trial if one is due. Retrying a failed batch produces the same decision."""
        spark = self.past_records.sparkSession
        flagged_count = count_classes(
            write_batch(batch, f"{self.output}/labelled", batch_id)
        ).flagged
        previous_counts = (
            json.loads(files.read_text(spark, self._tally_path(batch_id - 1)))
            if batch_id
            else {}
        )
        count_at_last_trial = previous_counts.get("tried", 0)
        new_count = previous_counts.get("new", 0) + flagged_count
        if new_count >= max(
            self.min_new_flagged, self.min_growth * count_at_last_trial
        ) and self._hold_trial(batch_id):
            count_at_last_trial = count_at_last_trial + new_count
            new_count = 0
        files.write_text(
            spark,
            self._tally_path(batch_id),
            json.dumps({"tried": count_at_last_trial, "new": new_count}),
        )

    def _tally_path(self, batch_id: int) -> str:
        """Return the path of the ransomware message counts as of a batch: up to the last trial, and since."""
        return f"{self.output}/labelled/batch={batch_id}/_tally.json"

    def _hold_trial(self, batch_id: int) -> bool:
        """Train and evaluate a challenger. Return False if training lacks a class or the held-out set is too small."""
        spark = self.past_records.sparkSession
        name = f"retrained-{batch_id:010d}"
        if self.champion.current()[0] == name:
            return True
        messages = filter_valid_records(
            read_table(spark, f"{self.output}/labelled", LABELLED_SCHEMA)
        )
        held_out = messages.filter(self._is_held_out())
        held_out_counts = count_classes(held_out)
        if min(held_out_counts.safe, held_out_counts.flagged) < max(
            self.min_held_out, 1
        ):
            return False
        training_counts = self._past_counts + count_classes(messages) - held_out_counts
        if not training_counts.has_both:
            return False

        keyed_messages = messages.withColumn("txn_id", F.xxhash64(*MESSAGE_KEY)).drop(
            *MESSAGE_KEY
        )
        training_records = (
            filter_valid_records(self.past_records)
            .unionByName(keyed_messages)
            .filter(~self._is_held_out())
        )
        pipeline = fit_balanced_forest(training_records, training_counts, self.settings)
        save_model(pipeline, self.champion.path_of(name))
        if self._wins(name, PipelineScorer(pipeline), held_out):
            self.champion.promote(name, messages)
        return True

    def _wins(self, name: str, challenger: Model, held_out: DataFrame) -> bool:
        champion_name, champion = self.champion.current()
        scored_messages = challenger.with_risk(
            champion.with_risk(held_out, "champion_area"), "challenger_area"
        )
        scores = scored_messages.unpivot(
            "binary_label", ["champion_area", "challenger_area"], "model", "probability"
        )
        auc_by_model = dict(
            compute_ranking_metrics(scores, ["model"])
            .select("model", "roc_area")
            .collect()
        )
        should_promote = (
            auc_by_model["challenger_area"]
            >= auc_by_model["champion_area"] + self.min_gain
        )
        trial_json = json.dumps(
            {
                "challenger": name,
                "champion": champion_name,
                **auc_by_model,
                "promoted": should_promote,
            }
        )
        log.info("Trial: %s", trial_json)
        files.write_text(
            held_out.sparkSession, f"{self.output}/trials/{name}.json", trial_json
        )
        return should_promote

    @cached_property
    def _past_counts(self) -> ClassCounts:
        return count_classes(
            filter_valid_records(self.past_records).filter(~self._is_held_out())
        )

    def _is_held_out(self) -> Column:
        return uniform_draw("address", "trial", self.settings.seed) < HELD_OUT_SHARE
