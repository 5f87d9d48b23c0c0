"""Parsing delivered CSV text with built-in expressions.

A delivered log file arrives as one row per text line. These expressions split a line
into cells and turn cells into typed values, entirely inside the JVM, so a feed of any
size is parsed in parallel by its partitions.

Rules:

* A line splits at commas, except inside double quotes; inside quotes a doubled quote
  stands for one quote. A final carriage return is not part of the line.
* An empty cell is NULL; other text is kept as is, outer spaces included.
* Timestamps are ISO-8601 in UTC, ending in ``Z`` or ``+00:00``; numbers are decimals with a
  ``.`` point; booleans are ``true`` or ``false`` in any case; dates are ``yyyy-MM-dd``. A cell that does not parse
  becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DoubleType, IntegerType, StringType, TimestampType

# A cell and the comma before it, read from left to right. A cell that starts with a quote
# goes on to the closing quote, past commas and doubled quotes, or to the end of the line.
_CELL = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BYTE_ORDER_MARK = "\ufeff"


def strip_line_end(line: Column) -> Column:
    """The line without a final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_byte_order_mark(line: Column) -> Column:
    """The line without a leading byte-order mark (headers of some files carry one)."""
    return F.regexp_replace(line, "^" + _BYTE_ORDER_MARK, "")


def unquote(cell: Column) -> Column:
    """Cell text without its enclosing quotes, doubled quotes made single; empty is NULL."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.regexp_replace(F.substr(cell, F.lit(2), F.length(cell) - 2), '""', '"')
    text = F.when(quoted, inner).otherwise(cell)
    return F.when(text != F.lit(""), text)


def split_cells(line: Column) -> Column:
    """``array<string>`` of the line's cells, unquoted, empty cells as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_line_end(line)), F.lit(_CELL), F.lit(1))
    return F.transform(raw, unquote)


def split_header(line: Column) -> Column:
    """Column names of a header line: byte-order mark and carriage return dropped, split at commas."""
    return F.split(strip_line_end(strip_byte_order_mark(line)), ",", -1)


def parse_timestamp(cell: Column) -> Column:
    in_utc = cell.endswith("Z") | cell.endswith("+00:00")
    return F.when(in_utc, F.try_to_timestamp(cell, F.lit(_TIMESTAMP_PATTERN)))


def parse_double(cell: Column) -> Column:
    return F.when(cell.rlike(_DECIMAL), cell.cast("double"))


def parse_boolean(cell: Column) -> Column:
    lowered = F.lower(cell)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def parse_integer(cell: Column) -> Column:
    return F.when(cell.rlike(r"^[+-]?[0-9]+$"), cell.try_cast("int"))


def parse_date(cell: Column) -> Column:
    return F.when(cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(cell, "yyyy-MM-dd"))


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Typed value of a cell, NULL when it does not parse."""
    if isinstance(data_type, TimestampType):
        return parse_timestamp(cell)
    if isinstance(data_type, DoubleType):
        return parse_double(cell)
    if isinstance(data_type, BooleanType):
        return parse_boolean(cell)
    if isinstance(data_type, IntegerType):
        return parse_integer(cell)
    if isinstance(data_type, DateType):
        return parse_date(cell)
    if isinstance(data_type, StringType):
        return cell
    raise TypeError(f"no CSV parser for {data_type.simpleString()}")


def is_unparsable(cell: Column, data_type: DataType) -> Column:
    """True for a non-empty cell that does not parse as ``data_type``."""
    return cell.isNotNull() & parse_cell(cell, data_type).isNull()
