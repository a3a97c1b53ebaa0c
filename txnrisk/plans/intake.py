"""Ingestion and export queries for CSV files and topic messages."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.audits import audit_topic
from txnrisk.jobs.datasets import export_csv
from txnrisk.jobs.ingest import publish_table, quarantine_lines
from txnrisk.operators.lines import infer_file_schemas
from txnrisk.operators.messages import decode_records
from txnrisk.plans import sql_parts as sql
from txnrisk.schema import FIELDS, MESSAGE_KEY
from txnrisk.sources.data_folder import LINES, MESSAGES, RECORDS
from txnrisk.sources.scratch import scratch_path
from txnrisk.sources.topics import FolderTopic


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column names and types to help identify schema mismatches."""
    return infer_file_schemas(LINES.read(spark, data_dir))


INFER_CSV_SCHEMA_SQL = f"""
WITH cells AS {sql.CSV_CELLS},
header AS (
    SELECT file_name, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS column_name
    FROM cells WHERE is_header
),
data AS (
    SELECT header.*, line_no, cells[position] AS cell
    FROM header LEFT JOIN (FROM cells WHERE NOT is_header) USING (file_name)
)
SELECT file_name, position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({sql.csv_value_sql("cell", "int")}) THEN 'int'
           WHEN count({sql.csv_value_sql("cell", "bigint")}) THEN 'bigint'
           WHEN count({sql.csv_value_sql("cell", "double")}) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(line_no) AS data_rows, count(line_no) - count(cell) AS empty_cells
FROM data GROUP BY file_name, position, column_name
"""


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines and return the quarantined ones with their file, line number and reason."""
    output_dir = scratch_path(spark, "delivery")
    return quarantine_lines(
        LINES.read(spark, data_dir), f"{output_dir}/sound", f"{output_dir}/quarantine"
    )


QUARANTINE_CSV_LINES_SQL = f"""
WITH faults AS (
    SELECT *, {sql.FEATURE_LIST} AS x,
           list_filter({sql.FEATURE_NAMES}, lambda name, i: cells[i + 1] NOTNULL AND x[i] ISNULL)[1] AS bad,
           list_filter({sql.FEATURE_NAMES}, lambda name, i: isfinite(x[i]) IS NOT TRUE)[1] AS missing
    FROM {sql.CSV_RECORDS}
    JOIN (SELECT file_name, line AS header FROM {sql.CSV_CELLS} WHERE is_header) USING (file_name)
)
SELECT file_name, line_no, line,
       CASE WHEN line = header THEN 'repeated_header' WHEN len(cells) <> 10 THEN 'cell_count'
            WHEN bad NOTNULL THEN 'bad_number' WHEN missing NOTNULL THEN 'missing_feature'
            WHEN label ISNULL THEN 'missing_label' END AS reason,
       CASE WHEN line <> header AND len(cells) = 10 THEN coalesce(bad, missing, 'label') END AS field
FROM faults WHERE reason NOTNULL
"""


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transaction table to CSV with a header and read it back losslessly."""
    return export_csv(spark, RECORDS.path(data_dir), scratch_path(spark, "export"))


EXPORT_TABLE_CSV_SQL = """
SELECT * EXCLUDE (txn_id) REPLACE (nullif(address, '') AS address, nullif(label, '') AS label) FROM txn_records
"""


def publish_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transaction table to a topic and decode the messages as the streaming jobs would."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    publish_table(spark, RECORDS.path(data_dir), topic)
    return decode_records(topic.read(spark)).select(*FIELDS)


PUBLISH_TABLE_RECORDS_SQL = f"SELECT {sql.RECORD_COLUMNS} FROM txn_records"


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed record, with nulls for fields that cannot be parsed."""
    return decode_records(MESSAGES.read(spark, data_dir)).select(*MESSAGE_KEY, *FIELDS)


DECODE_MESSAGES_SQL = (
    f"SELECT partition_id, msg_offset, {sql.RECORD_COLUMNS} FROM {sql.DECODED_MESSAGES}"
)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, invalid messages and late arrivals for each topic partition."""
    return audit_topic(spark, MESSAGES.path(data_dir))


TOPIC_HEALTH_SQL = f"""
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(*) FILTER (NOT {sql.IS_VALID}) AS unusable_messages,
       count(*) FILTER (lateness > 600000000) AS late_messages, max(lateness) // 1000 AS max_lateness_ms
FROM (
    SELECT *, max(epoch_us(sent_at)) OVER (PARTITION BY partition_id ORDER BY msg_offset)
              - epoch_us(sent_at) AS lateness
    FROM {sql.DECODED_MESSAGES}
)
GROUP BY partition_id
"""
