"""Corpus table definitions, and the edge-case rules that every operator follows.

- Rows with a null id are dropped, since no result could reference them.
- Rows are deduplicated by id. If duplicates differ, the one with the most content is kept.
- Null text is treated as an empty string.
- Columns that an operator does not read never affect it. When it passes them through, its result
  columns replace any of the same name.
- Empty input produces an empty result with the usual schema.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import named
from txnrisk.llm.arrays import SLICE_BYTES
from txnrisk.operators.lookup import LookupTable
from txnrisk.session import session_settings
from txnrisk.sources.data_folder import StandardTable

DOCUMENTS = StandardTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = StandardTable("labels", "doc_id bigint, quality int")
EMBEDDINGS = StandardTable("embeddings", "vec_id bigint, embedding array<float>")
PAGES = StandardTable("pages", "page_id bigint, url string, html string")

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep the row with the longest JSON encoding per non-null id. Shuffles only ids and rows with duplicate ids."""
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if not duplicate_ids.count():
        return df
    duplicate_lookup = LookupTable.of(duplicate_ids, [key])
    row_struct = F.struct(*map(named, df.columns))
    sort_key = F.struct(F.length(F.to_json(row_struct)), F.to_json(row_struct))
    deduplicated_df = (
        duplicate_lookup.join(df, "left_semi")
        .groupBy(key)
        .agg(F.max_by(row_struct, sort_key).alias("row"))
    )
    return duplicate_lookup.join(df, "left_anti").unionByName(
        deduplicated_df.select("row.*")
    )


def select_document_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_columns`, deduplicated by `doc_id`."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_columns
        )
    )


def well_formed_text() -> Column:
    """Sanitize `text` for tokenization, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def pack_passthrough_columns(docs: DataFrame, *result_columns: str) -> Column:
    """Pack all columns except `text` and `result_columns` into an `others` struct, to pass through a text rewrite."""
    return F.struct(*map(named, docs.drop("text", *result_columns).columns)).alias(
        "others"
    )


def restore_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the `others` struct alongside `text`, restoring the columns of `docs` in their original order."""
    return packed_df.select("others.*", "text").select(*map(named, docs.columns))


def limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to `SLICE_BYTES` instead of 64 MiB."""
    return session_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)},
    )
