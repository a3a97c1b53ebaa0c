"""Column expressions for splitting CSV lines into cells and parsing cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DOUBLE_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)

# Matches a quoted cell (quotes escaped by doubling) or an unquoted cell, followed by its comma delimiter.
CELL_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Return true if a line contains only spaces and control characters. All readers skip such lines."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_cells(line: Column) -> Column:
    """Split a line with any number of columns into an array of cells, preserving quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CELL_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def cell_text(cell: Column) -> Column:
    """Unquote and unescape a cell, returning null if it is empty."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse a string as an `int`, `bigint` or `double`; null if it is malformed or out of range."""
    pattern = DOUBLE_PATTERN if data_type == "double" else INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def to_json_string(text: Column) -> Column:
    """Encode a string as a JSON string literal, or as JSON null if it is null."""
    json_array = F.to_json(F.array(text))
    return F.regexp_replace(json_array, r"\A.|.\z", "")


def to_json_number(text: Column) -> Column:
    """Format a cell as a JSON number without losing precision; null unless it is a finite numeric literal.

    JSON forbids a leading plus sign and leading zeros, and requires a digit on both sides of a decimal point.
    """
    unpadded = F.regexp_replace(text, r"\A(?:\+|(-))?(?:0+(?=[0-9]))?", "$1")
    normalised = F.regexp_replace(unpadded, r"(?<![0-9])(?=\.)|(?<=\.)(?![0-9])", "0")
    return F.when(text.rlike(DOUBLE_PATTERN) & text.rlike("[0-9]"), normalised)
