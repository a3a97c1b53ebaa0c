"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns of any name. In every stage, null text is treated as
empty, long text is not truncated, ties are broken by lowest id, rows with a null id are dropped, rows are
deduplicated by id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.corpus import DOCUMENTS, LABELS
from txnrisk.llm.jaccard import drop_near_duplicates
from txnrisk.llm.packing import pack_pieces, tokenize_into_pieces
from txnrisk.llm.quality import drop_low_quality
from txnrisk.llm.queries import CONTEXT_TOKENS, END_OF_DOCUMENT, WORD_TOKENIZER
from txnrisk.llm.secret_scan import redact_secrets
from txnrisk.llm.substrings import drop_repeated_passages
from txnrisk.llm.tokenizer_files import tokenizer_path
from txnrisk.sources.scratch import write_scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality by a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(
        docs, LABELS.read(spark, sf_dir), host=F.col("source"), path=F.col("lang")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word span that occurs more than once, and drop documents left with no words as a result."""
    return _recompute_n_chars(drop_repeated_passages(docs, window=35))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized document piece, with its token ids and position in a training sequence."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    return pack_pieces(pieces, CONTEXT_TOKENS)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
