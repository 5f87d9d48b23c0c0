"""Delivered CSV feeds of the two logs.

The feed arrives as text lines (``file_name``, ``line_no``, ``line``); line 1 of each file
is its header. ``scan_feed`` reads the data lines the way a typed CSV reader with a fixed
schema does: cells bind by position whatever the header says, missing cells are NULL,
extra cells are ignored and unparsable cells become NULL without dropping the row.
``schema_contract_violations`` checks each file's header and cells against the declared
schema instead, binding cells by header name.

Both run line-parallel with built-in expressions. The contract check never joins lines to
headers: it first counts unparsable cells per (file, cell position, type) with map-side
aggregation, and only those small per-file counters meet the headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType, TimestampType

from audience_analytics import schemas
from audience_analytics.functions.csv_cells import is_unparsable, parse_cell, split_cells, split_header

FOLDERS = {"watch": "watch_events", "search": "search_events"}
DECLARED = {"watch": schemas.WATCH_EVENT, "search": schemas.SEARCH_EVENT}
_TYPE_CODES = {"timestamp": TimestampType(), "double": DoubleType(), "boolean": BooleanType()}


def _type_code(data_type) -> str | None:
    for code, t in _TYPE_CODES.items():
        if data_type == t:
            return code
    return None


def delivery_day(file_name: Column) -> Column:
    """The day in the file name's ``event_date=`` folder."""
    text = F.regexp_extract(file_name, r"event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def _dataset_of(file_name: Column) -> Column:
    return F.when(file_name.contains("/" + FOLDERS["watch"] + "/"), F.lit("watch")).when(
        file_name.contains("/" + FOLDERS["search"] + "/"), F.lit("search")
    )


def scan_feed(feed_lines: DataFrame, dataset: str) -> DataFrame:
    """Typed rows of one log's delivered files, one per data line."""
    schema: StructType = DECLARED[dataset]
    lines = feed_lines.where(
        F.col("file_name").contains("/" + FOLDERS[dataset] + "/") & (F.col("line_no") > F.lit(1))
    ).select("file_name", "line_no", split_cells(F.col("line")).alias("cells"))
    typed = [
        parse_cell(F.get(F.col("cells"), i), field.dataType).alias(field.name) for i, field in enumerate(schema.fields)
    ]
    return lines.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *typed,
        delivery_day(F.col("file_name")).alias("event_date"),
    )


def watch_feed_scan(feed_lines: DataFrame) -> DataFrame:
    return scan_feed(feed_lines, "watch")


def search_feed_scan(feed_lines: DataFrame) -> DataFrame:
    return scan_feed(feed_lines, "search")


def _declared_array(column: Column, values: dict[str, list[str]]) -> Column:
    return F.when(column == F.lit("watch"), F.array(*map(F.lit, values["watch"]))).otherwise(
        F.array(*map(F.lit, values["search"]))
    )


def _bad_cell_counts(feed_lines: DataFrame) -> DataFrame:
    """(file_name, pos, bad_timestamp, bad_double, bad_boolean) over data lines, pos 1-based."""
    cells = split_cells(F.col("line"))
    flags = F.transform(
        cells,
        lambda cell, i: F.struct(
            (i + 1).alias("pos"),
            is_unparsable(cell, TimestampType()).cast("long").alias("bad_timestamp"),
            is_unparsable(cell, DoubleType()).cast("long").alias("bad_double"),
            is_unparsable(cell, BooleanType()).cast("long").alias("bad_boolean"),
        ),
    )
    return (
        feed_lines.where(F.col("line_no") > F.lit(1))
        .select("file_name", F.inline(flags))
        .groupBy("file_name", "pos")
        .agg(
            F.sum("bad_timestamp").alias("bad_timestamp"),
            F.sum("bad_double").alias("bad_double"),
            F.sum("bad_boolean").alias("bad_boolean"),
        )
    )


def schema_contract_violations(feed_lines: DataFrame) -> DataFrame:
    """Per delivered file: missing, moved and extra columns, unparsable cells, and a verdict.

    ``missing`` lists declared columns absent from the header and ``moved`` those present at
    another position (both in declared order); ``extra`` lists undeclared header names in
    header order (additive columns are allowed). ``bad_cells`` counts non-empty cells of
    declared typed columns, bound by header name, that do not parse.
    """
    names = {d: [f.name for f in DECLARED[d].fields] for d in DECLARED}
    typed = {
        d: [f.name for f in DECLARED[d].fields if not isinstance(f.dataType, StringType)] for d in DECLARED
    }
    types = {d: [_type_code(f.dataType) for f in DECLARED[d].fields if not isinstance(f.dataType, StringType)] for d in DECLARED}

    headers = feed_lines.where(F.col("line_no") == F.lit(1)).select(
        "file_name",
        _dataset_of(F.col("file_name")).alias("dataset"),
        split_header(F.col("line")).alias("header"),
    )
    declared = _declared_array(F.col("dataset"), names)
    checked = headers.select(
        "file_name",
        "dataset",
        "header",
        F.filter(declared, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(
            declared,
            lambda c, i: F.array_contains(F.col("header"), c) & (F.array_position(F.col("header"), c) != i + 1),
        ).alias("moved"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(declared, h)).alias("extra"),
    )

    # Header position (1-based) and type of each declared typed column, bound by name.
    positions = checked.select(
        "file_name",
        F.explode(
            F.transform(
                F.arrays_zip(
                    _declared_array(F.col("dataset"), typed).alias("column"),
                    _declared_array(F.col("dataset"), types).alias("type"),
                ),
                lambda z: F.struct(
                    F.array_position(F.col("header"), z["column"]).cast("int").alias("pos"),
                    z["type"].alias("type"),
                ),
            )
        ).alias("t"),
    ).select("file_name", F.col("t.pos").alias("pos"), F.col("t.type").alias("type")).where(F.col("pos") > 0)

    counts = _bad_cell_counts(feed_lines)
    bad = (
        positions.join(counts, ["file_name", "pos"], "inner")
        .select(
            "file_name",
            F.when(F.col("type") == "timestamp", F.col("bad_timestamp"))
            .when(F.col("type") == "double", F.col("bad_double"))
            .when(F.col("type") == "boolean", F.col("bad_boolean"))
            .alias("bad"),
        )
        .groupBy("file_name")
        .agg(F.sum("bad").alias("bad_cells"))
    )
    return (
        checked.join(bad, "file_name", "left")
        .select(
            "file_name",
            "dataset",
            "missing",
            "moved",
            "extra",
            F.coalesce(F.col("bad_cells"), F.lit(0)).cast("bigint").alias("bad_cells"),
        )
        .withColumn(
            "passes",
            (F.size("missing") == 0) & (F.size("moved") == 0) & (F.col("bad_cells") == 0),
        )
    )
