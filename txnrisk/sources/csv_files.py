"""Read and write UTF-8 CSV files of transaction records with a header row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_pushdown_barrier, row_index_in_partition
from txnrisk.functions.csv_cells import cell_text, is_blank, parse_number, split_cells
from txnrisk.operators.lookup import LookupTable
from txnrisk.operators.ordering import add_position
from txnrisk.schema import FEATURES, FIELD_TYPES, FIELDS
from txnrisk.session import session_settings
from txnrisk.sources.files import HOWEVER_OLD, require_input
from txnrisk.sources.scratch import write_scratch_table

DIALECT = {
    # RFC 4180: a quote inside a quoted cell is doubled, and a backslash is an ordinary character.
    "quote": '"',
    "escape": '"',
    # With the default, the parser drops NUL characters inside quotes.
    "charToEscapeQuoteEscaping": '"',
    # With the default, a single line with about 20,000 extra cells fails the whole job.
    "maxColumns": "1000000",
}

# Multiline CSV files are not splittable, so cap the size of each output file.
MAX_ROWS_PER_FILE = 2_000_000

CELL_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)


def read_csv_typed(
    spark: SparkSession, path: str, mode: str = "PERMISSIVE", line_breaks: bool = False
) -> DataFrame:
    """Read `file_name` and the ten typed fields, mapping cells to fields by position.

    Blank lines and each file's header (its first non-blank line) are skipped. A cell that cannot be cast
    becomes null, or raises with `mode="FAILFAST"`. Set `line_breaks` if quoted cells may span multiple
    lines; this limits parallelism to one task per file.
    """
    require_input(spark, path)
    raw_df = spark.read.csv(
        path, CELL_SCHEMA, header=True, mode=mode, multiLine=line_breaks, **DIALECT
    )
    is_valid = F.least(
        *(F.isnull(name) | _cast_field(name).isNotNull() for name in FEATURES)
    )
    if mode.upper() == "FAILFAST":
        raw_df = raw_df.filter(
            F.assert_true(
                is_valid, F.concat_ws(" ", F.lit("MALFORMED_RECORD:"), *FIELDS)
            ).isNull()
        )
    elif mode.upper() == "DROPMALFORMED":
        raw_df = raw_df.filter(is_valid)
    return raw_df.select(_file_name(), *map(_cast_field, FIELDS))


def read_csv_inferred(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read files that share an unknown schema, using header names and an extra pass to infer types."""
    require_input(spark, path)
    return spark.read.csv(
        path, header=True, inferSchema=True, multiLine=line_breaks, **DIALECT
    )


def stream_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Stream typed records, each with its `file_name`, from CSV files arriving in a directory."""
    require_input(spark, path)
    reader = spark.readStream.options(**HOWEVER_OLD)
    return reader.csv(path, CELL_SCHEMA, header=True, **DIALECT).select(
        _file_name(), *map(_cast_field, FIELDS)
    )


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Overwrite `path` as CSV with headers. All values round-trip except empty strings, which read back as null."""
    writer = df.write.mode("overwrite").options(
        **DIALECT, quoteAll=quote_all, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    writer.csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_csv_cells(df: DataFrame, columns: Mapping[str, Column], path: str) -> None:
    """Write string columns with `write_csv`, allowing arbitrary names, even ones that differ only in case."""
    with session_settings(df.sparkSession, {"spark.sql.caseSensitive": "true"}):
        # Always quote single-column output so that an empty cell does not become a blank line.
        write_csv(
            df.select(*columns.values()).toDF(*columns),
            path,
            quote_all=len(columns) == 1,
        )


def read_keyed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten fields with a `line_key` that distinguishes duplicate lines and is stable across clusters."""
    return _add_line_numbers(read_csv_typed(spark, path)).select(
        *FIELDS, _line_key("address")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text as `file_name`, `line_no` (1-based) and `line`."""
    return _add_line_numbers(_read_lines(spark, path)).select(
        "file_name", "line_no", "line"
    )


def read_csv_by_header(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse each file using its own header. Return the records and each file's column `names`.

    Each record has a `line_key` and `cells`, a map from header name to cell text. Empty and missing cells
    are null. Unnamed columns are ignored, and only the first occurrence of a duplicate name is used.
    """
    lines = _add_line_numbers(_read_lines(spark, path).filter(~is_blank(F.col("line"))))
    cell_values = F.transform(split_cells(F.col("line")), cell_text)
    headers = lines.filter("line_no = 1").select(
        "file_path", cell_values.alias("header")
    )
    headers = headers.withColumn("names", F.array_distinct(F.array_compact("header")))
    indices = F.transform(
        "names", lambda name: F.array_position("header", name).cast("int") - 1
    )
    header_lookup = LookupTable.of(
        headers.select("file_path", "names", indices.alias("places")), ["file_path"]
    )

    records = header_lookup.join(lines.filter("line_no > 1")).withColumn(
        "texts", with_pushdown_barrier(cell_values)
    )
    cells = F.map_from_arrays(
        "names", F.transform("places", lambda index: F.get("texts", index))
    )
    records = records.select(
        "file_name", "line_no", _line_key("line"), cells.alias("cells")
    )
    return records, header_lookup.entries.select("names")


def read_csv_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Return `read_csv_by_header` records with a 0-based `position`, assigned by file name and line number."""
    return add_position(read_csv_by_header(spark, path)[0], ["file_name", "line_no"])


def _cast_field(field: str) -> Column:
    return (
        parse_number(F.col(field), FIELD_TYPES[field]).alias(field)
        if field in FEATURES
        else F.col(field)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    require_input(spark, path)
    return spark.read.text(path).select(_file_name(), F.col("value").alias("line"))


def _add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add `file_path`, `file_size` and `line_no` (the row number within each file) to a text file scan.

    Each file split is numbered by the task that reads it, so the lines are not shuffled. The input is read once
    and materialised, because a second scan would use different splits if executors were added or removed.
    """
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = (f"_metadata.{name}" for name in (*split_keys, "file_size"))
    indexed_df = write_scratch_table(
        scan_df.select("*", *metadata_columns, row_index_in_partition().alias("place"))
    )
    splits = indexed_df.groupBy(split_keys).agg(
        F.count("*").alias("rows"), F.max("place").alias("last_place")
    )
    running_sum = F.sum("rows").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = LookupTable.of(
        splits.select(*split_keys, (running_sum - F.col("last_place")).alias("shift")),
        split_keys,
    )
    return offsets.join(indexed_df).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )


def _line_key(content_column: str) -> Column:
    """Build a hash key per line. It includes content, as files in different directories may share a name and size."""
    return F.xxhash64("file_name", "file_size", "line_no", content_column).alias(
        "line_key"
    )


def _file_name() -> Column:
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
