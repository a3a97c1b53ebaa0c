"""Score records in the JVM with any fitted MLlib classification pipeline."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.labels import SAFE_LABEL
from txnrisk.schema import FEATURES

BINARY_CLASS_LABELS = (SAFE_LABEL, "ransomware")


class PipelineScorer:
    """Adapts a pipeline to the `Forest` interface, isolating its intermediate columns from the input columns."""

    def __init__(self, pipeline: PipelineModel):
        indexers = [
            stage for stage in pipeline.stages if isinstance(stage, StringIndexerModel)
        ]
        labels = dict(
            enumerate(indexers[0].labels if indexers else BINARY_CLASS_LABELS)
        )
        self.class_labels = [
            labels.get(index, f"class {index}")
            for index in range(pipeline.stages[-1].numClasses)
        ]
        # Drop the label indexer: it is only needed for training and would fail on unseen labels.
        self._pipeline = PipelineModel(
            [stage for stage in pipeline.stages if stage not in indexers]
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Add `raw_prediction` and `probability`, as arrays in class order, and `prediction`."""
        return self._scored(records).select(
            "record.*", "raw_prediction", "probability", "prediction"
        )

    def with_risk(
        self, records: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add only the class 1 probability, as a double column."""
        return self._scored(records).select(
            "record.*", F.col("probability")[1].alias(output_col)
        )

    def _scored(self, records: DataFrame) -> DataFrame:
        classifier = self._pipeline.stages[-1]
        return self._pipeline.transform(
            records.select(F.struct("*").alias("record"), *FEATURES)
        ).select(
            "record",
            vector_to_array(classifier.getRawPredictionCol()).alias("raw_prediction"),
            vector_to_array(classifier.getProbabilityCol()).alias("probability"),
            F.col(classifier.getPredictionCol()).alias("prediction"),
        )
