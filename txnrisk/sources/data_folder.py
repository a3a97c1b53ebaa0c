"""The standard tables in a data directory, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnrisk.schema import LINE_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA, SCORE_SCHEMA
from txnrisk.sources.tables import read_table, read_transactions

# Entries expected in the data directory's model tables.
CURRENT_MODEL = "binary_current"
PREVIOUS_MODEL = "binary_previous"
FAMILY_MODEL = "family"


@dataclass(frozen=True)
class StandardTable:
    """The name and schema of a table in the data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return read_table(spark, self.path(data_dir), self.schema)


RECORDS = StandardTable("txn_records", RECORD_SCHEMA)
LINES = StandardTable("csv_lines", LINE_SCHEMA)
MESSAGES = StandardTable("topic_messages", MESSAGE_SCHEMA)
SCORES = StandardTable("past_scores", SCORE_SCHEMA)


def read_records_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction records, generating `txn_id` if the table does not have it."""
    return read_transactions(spark, RECORDS.path(data_dir))
