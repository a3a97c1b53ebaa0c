"""Save and load models.

A model is stored either as an MLlib pipeline directory, which is what training writes, or as a named entry
in the `saved_models` and `forest_nodes` tables. All scoring jobs accept both formats. MLlib loads and
applies pipelines. It cannot read the table format, so those models are applied with `Forest`.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import ModelError
from txnrisk.functions.labels import SAFE_LABEL
from txnrisk.models.forest import Forest
from txnrisk.models.pipelines import PipelineScorer
from txnrisk.sources import files
from txnrisk.sources.tables import read_table

Model = Forest | PipelineScorer

# A forest loaded from the model tables is serialised with every task, taking up to n * n / 32 bytes for n nodes.
# Forests above the node limit are rejected unless this setting is raised.
MAX_NODES_SETTING = "spark.txnrisk.maxForestNodes"
DEFAULT_MAX_NODES = 100_000

MODEL_SCHEMA = (
    "model_name string, feature_scale array<double>, class_labels array<string>"
)
NODE_SCHEMA = (
    "node_id bigint, model_name string, tree_id bigint, depth int, feature_index int, threshold double, "
    "left_id bigint, right_id bigint, class_weights array<double>"
)


def save_model(pipeline: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, overwriting any existing model at `path`."""
    pipeline.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load the pipeline saved at `path` or, if `name` is given, that model from the model tables in `path`."""
    files.require_input(spark, path)
    if name is not None:
        return _load_forest_from_tables(spark, path, name)
    if not files.exists(spark, f"{path}/stages"):
        raise ModelError(
            f"{path} holds no saved pipeline; for a folder of model tables, name the model"
        )
    return PipelineScorer(PipelineModel.load(path))


def load_binary_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load a model and validate that it is binary, for jobs that treat class 1 as ransomware of any family."""
    model = load_model(spark, path, name)
    if len(model.class_labels) != 2 or model.class_labels[0] != SAFE_LABEL:
        raise ModelError(
            f"a binary model is needed, with the safe class first, and {name or path} is none"
        )
    return model


def save_and_reload(spark: SparkSession, pipeline: PipelineModel, path: str) -> Model:
    """Save a pipeline and reload it as a downstream job would."""
    save_model(pipeline, path)
    return load_model(spark, path)


def _load_forest_from_tables(spark: SparkSession, model_dir: str, name: str) -> Forest:
    matches_name = F.col("model_name") == name
    model_row = (
        read_table(spark, f"{model_dir}/saved_models.parquet", MODEL_SCHEMA)
        .filter(matches_name)
        .first()
    )
    if model_row is None:
        raise ModelError(f"no model named {name!r} in {model_dir}")
    all_nodes_df = read_table(spark, f"{model_dir}/forest_nodes.parquet", NODE_SCHEMA)
    max_nodes = int(spark.conf.get(MAX_NODES_SETTING, str(DEFAULT_MAX_NODES)))
    nodes = (
        all_nodes_df.filter(matches_name)
        .drop("model_name")
        .limit(max_nodes + 1)
        .toArrow()
    )
    if len(nodes) > max_nodes:
        raise ModelError(
            f"model {name!r} has more than {max_nodes} nodes; raise {MAX_NODES_SETTING} to load it"
        )
    return Forest(nodes, model_row["class_labels"], model_row["feature_scale"])
