"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return. Python's bytes.split() separates at the same six bytes.
WORD = r"[^\x20\x09-\x0D]++"


def filled(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    For pure ASCII texts ``lower`` does exactly that, and much faster than ``translate``.
    """
    translated = F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Number of words of a text; null and blank texts have none."""
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def slices(batch: pa.RecordBatch, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most_bytes``, so that long texts bound memory."""
    step = max(1, batch.num_rows * most_bytes // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)
