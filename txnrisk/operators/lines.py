"""Pre-load validation and schema inference for raw CSV lines (`file_name`, `line_no`, `line`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.columns import with_pushdown_barrier
from txnrisk.functions.csv_cells import cell_text, is_blank, parse_number, split_cells
from txnrisk.functions.features import is_finite
from txnrisk.operators.lookup import LookupTable
from txnrisk.schema import FEATURES, FIELD_TYPES, FIELDS
from txnrisk.sources.csv_files import CELL_SCHEMA, DIALECT

# From narrowest to widest: each type can hold the values of those before it.
COLUMN_TYPES = ("int", "bigint", "double", "string")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into its ten typed fields, adding the failure `reason` and `field` if it is invalid.

    The reason is the first of `repeated_header`, `cell_count`, `bad_number`, `missing_feature` and
    `missing_label` that applies.
    """
    marked_df = _mark_headers(lines)
    # Files in different directories can share a name, so deduplicate to one header per file name.
    headers_df = (
        marked_df.filter("is_header")
        .groupBy("file_name")
        .agg(F.min("line").alias("header"))
    )
    data_df = LookupTable.of(headers_df, ["file_name"]).join(
        marked_df.filter("NOT is_header"), "left"
    )

    string_schema = f"{CELL_SCHEMA}, misshapen string"
    cells = F.from_csv(
        "line", string_schema, DIALECT | {"columnNameOfCorruptRecord": "misshapen"}
    )
    typed_df = data_df.withColumn("cells", with_pushdown_barrier(cells)).withColumns(
        {
            name: (
                parse_number(F.col("cells")[name], data_type)
                if name in FEATURES
                else F.col("cells")[name]
            )
            for name, data_type in FIELD_TYPES.items()
        }
    )

    checks = [
        (F.col("line") == F.col("header"), "repeated_header", None),
        (F.isnotnull("cells.misshapen"), "cell_count", None),
        *(
            (F.isnotnull(f"cells.{name}") & F.isnull(name), "bad_number", name)
            for name in FEATURES
        ),
        *((~is_finite(name), "missing_feature", name) for name in FEATURES),
        (F.isnull("label"), "missing_label", "label"),
    ]
    failure_conditions, reasons, fields = zip(*checks)
    first_failure = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(failure_conditions)
        )
    )
    return typed_df.withColumn("failure", with_pushdown_barrier(first_failure)).select(
        *lines.columns,
        *FIELDS,
        F.get(F.lit(list(reasons)), "failure").alias("reason"),
        F.get(F.lit(list(fields)), "failure").alias("field"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, narrowest compatible type and empty cell count for each header column of each file.

    Spark's built-in inference produces one schema per directory. This infers a schema per file, still in
    one pass, so schema drift between files can be detected.
    """
    cells_df = (
        _mark_headers(lines)
        .select("file_name", "is_header", F.posexplode(split_cells(F.col("line"))))
        .select(
            "file_name",
            "is_header",
            (F.col("pos") + 1).alias("position"),
            cell_text(F.col("col")).alias("text"),
        )
    )
    is_header = F.col("is_header")
    text = F.col("text")
    type_matches = [
        F.when(parse_number(text, data_type).isNotNull(), type_index)
        for type_index, data_type in enumerate(COLUMN_TYPES[:-1])
    ]
    widest_type_index = len(COLUMN_TYPES) - 1
    type_index = F.when(
        ~is_header & text.isNotNull(),
        F.coalesce(*type_matches, F.lit(widest_type_index)),
    )

    # Use the column name as a grouping key first: aggregating a string would make Spark sort every cell.
    partial_stats_df = cells_df.groupBy(
        "file_name", "position", F.when(is_header, text).alias("column_name")
    ).agg(
        F.max(is_header).alias("in_header"),
        F.max(type_index).alias("width"),
        F.count_if(~is_header).alias("cells"),
        F.count_if(~is_header & text.isNotNull()).alias("filled"),
    )
    column_stats_df = partial_stats_df.groupBy("file_name", "position").agg(
        *(
            F.max(name).alias(name)
            for name in ("column_name", "in_header", "width", "cells", "filled")
        )
    )
    # Every data line has a first cell, so the highest per-column cell count is the file's row count.
    with_row_count_df = column_stats_df.withColumn(
        "data_rows", F.max("cells").over(Window.partitionBy("file_name"))
    )
    return with_row_count_df.filter("in_header").select(
        "file_name",
        "position",
        "column_name",
        F.lit(list(COLUMN_TYPES))[F.coalesce("width", F.lit(widest_type_index))].alias(
            "inferred_type"
        ),
        "data_rows",
        (F.col("data_rows") - F.col("filled")).alias("empty_cells"),
    )


def _mark_headers(lines: DataFrame) -> DataFrame:
    """Drop blank lines and set `is_header` on each file's first remaining line, which is almost always line 1."""
    is_blank_line = is_blank(F.col("line"))
    line_no = F.col("line_no")
    non_blank_df = lines.filter(~is_blank_line)
    if not lines.filter((line_no == 1) & is_blank_line).count():
        return non_blank_df.withColumn("is_header", line_no == 1)
    first_line_lookup = LookupTable.of(
        non_blank_df.groupBy("file_name").agg(F.min(line_no).alias("first_no")),
        ["file_name"],
    )
    return first_line_lookup.join(non_blank_df).withColumn(
        "is_header", line_no == F.col("first_no")
    )
