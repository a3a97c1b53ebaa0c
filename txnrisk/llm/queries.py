"""Named queries, each applying one operator to a full table in a data directory.

Queries that can be expressed in plain SQL are followed by a constant with the equivalent DuckDB SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.errors import JobError
from txnrisk.llm.corpus import WHITESPACE_CHARS, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from txnrisk.llm.jaccard import cluster_and_count_near_duplicates
from txnrisk.llm.packing import pack_pieces, tokenize_into_pieces
from txnrisk.llm.quality import score_quality
from txnrisk.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from txnrisk.llm.segmentation import encode_n_best
from txnrisk.llm.substrings import remove_repeated_passages
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.tokenizer_files import tokenizer_path
from txnrisk.llm.vector_search import PivotIndex
from txnrisk.llm.warc import (
    LARGEST_RECORD,
    PAGE_ID_FIELD,
    read_warc,
    resolve_revisits,
    write_warc,
)
from txnrisk.sources.scratch import scratch_path, write_scratch_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 4096


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, after quantizing to 1/256 steps."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))),
    )
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", quantized.alias("vector")
    )
    neighbours = PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )
    return neighbours.withColumn("score", F.col("score").try_cast("bigint"))


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id)::INT AS rank, other.vec_id, score
FROM whole query JOIN whole other ON query.vec_id <> other.vec_id,
     LATERAL (SELECT list_dot_product(query.vector, other.vector)::BIGINT AS score)
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule, a digest of those spans, and the spans of all rules.

    Base rule spans cover the full match, so the span of an assignment starts at the key name.
    """
    rules = (*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(DOCUMENTS.read(spark, data_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so source and language serve as host and path."""
    docs = DOCUMENTS.read(spark, data_dir)
    labels = LABELS.read(spark, data_dir)
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 85% similarity of four-word shingles."""
    return cluster_and_count_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, threshold=0.85
    )


JACCARD_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^{WHITESPACE_CHARS}]+') AS words
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered FROM documents)
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reach AS (SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles, min(one) AS component_id,
       (SELECT count(*) FROM links WHERE links.one = reach.doc_id AND links.other <> links.one) AS n_links
FROM reach GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the number in repeated 35-word passages, and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), window=35
    )
    whitespace_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+') AS words FROM documents)
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM words)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents that exceed the context length."""
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), tokenizer_path(PIECE_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    docs = DOCUMENTS.read(spark, data_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT, CONTEXT_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece encoding and the next two best, each with a round-trip check."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    encoded = encode_n_best(docs, tokenizer_path(PIECE_MODEL), n_best=3, verify=True)
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "rank", "deviations", "score", n_tokens, "ids", "round_trip"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, read them back, and return metadata for each page.

    The reader's size limit covers the largest record written. Damaged or missing records raise a `JobError`.
    """
    warc_dir = scratch_path(spark, "warc")
    archives = write_warc(PAGES.read(spark, data_dir), warc_dir)
    n_written, max_size = archives.agg(
        F.zeroifnull(F.sum("records")), F.zeroifnull(F.max("largest_record"))
    ).first()
    page_id = F.col("fields")[PAGE_ID_FIELD].cast("bigint")
    response_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
        "response_id": page_id,
    }
    records = read_warc(spark, warc_dir, max(max_size, LARGEST_RECORD)).withColumns(
        {"page_id": page_id, **response_cols}
    )
    records = write_scratch_table(
        records.select(
            "page_id", "record_type", "record_id", "refers_to", "damage", *response_cols
        )
    )
    n_valid, n_gaps = records.agg(F.count("record_id"), F.count("damage")).first()
    if n_gaps or n_valid != n_written:
        raise JobError(
            f"{n_written} records were written to {warc_dir}, but {n_valid} were read back, with {n_gaps} gaps"
        )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_id"))
    return resolve_revisits(records, list(response_cols)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)
"""
