"""Parse untrusted JSON strings into typed trip columns, parsing each string only once."""

import logging
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from farebox.functions import json_values
from farebox.schemas import JSON_KEYS, TRIP_COLUMNS, TRIP_TYPES
from farebox.session import checkpoint

log = logging.getLogger(__name__)

# Maps each column type to (type to parse the JSON value as, function that converts it).
_DECODERS = {
    "int": ("int", F.col),
    "bigint": ("bigint", F.col),
    "double": ("double", json_values.finite),
    "string": ("variant", json_values.text),
    "timestamp_ntz": ("string", json_values.iso_time),
}

# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


class MalformedLineError(ValueError):
    """Raised when a landed line is neither blank nor a JSON object."""


def _parse_with_sentinel(json_col: str, schema_ddl: str) -> Column:
    """Parse ``json_col`` into an array: ``[object, sentinel]`` if it is exactly one JSON object.

    On its own, ``from_json`` ignores trailing content after the first value and returns partial
    results for truncated input. In both cases, the sentinel will not be the second element.
    """
    element_type = DataType.fromDDL(schema_ddl)
    if isinstance(element_type, StructType):
        element_type.add(_END_SENTINEL, "boolean")
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":true}}]')
    )
    return F.from_json(wrapped_json, ArrayType(element_type), json_values.READ_OPTIONS)


def with_json_object(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, or null if it is not one complete JSON object.

    Fields that do not match their type are null. Parsing is wrapped in a single-row generator
    to stop Spark from inlining the expression into every filter that references the result.
    """
    parsed = df.withColumn(
        output_col, F.explode(F.array(_parse_with_sentinel(json_col, schema_ddl)))
    )
    is_complete = F.get(output_col, 1)[_END_SENTINEL].isNotNull()
    return parsed.withColumn(output_col, F.when(is_complete, F.get(output_col, 0)))


def trip_record_schema(columns: Sequence[str] = TRIP_COLUMNS) -> str:
    """Return the DDL schema for parsing a JSON trip record. Keys are case-sensitive."""
    fields = [
        f"{JSON_KEYS[name]}: {_DECODERS[TRIP_TYPES[name]][0]}" for name in columns
    ]
    return f"struct<{', '.join(fields)}>"


def extract_trip_columns(columns: Sequence[str] = TRIP_COLUMNS) -> list[Column]:
    """Extract trip columns from ``record``. Missing, mistyped and non-finite values are null."""
    return [
        _DECODERS[TRIP_TYPES[name]][1](f"record.{JSON_KEYS[name]}").alias(name)
        for name in columns
    ]


def parse_lines(lines: DataFrame, schema_ddl: str) -> DataFrame:
    """Add each line's parsed ``record`` and its ``line_kind``: record, blank, broken or none."""
    line_kind_sql = r"""
        CASE WHEN record IS NOT NULL THEN 'record'
             WHEN line_text IS NULL THEN 'none'
             WHEN line_text RLIKE r'(?U)\S' THEN 'broken'
             ELSE 'blank' END
    """
    parsed = with_json_object(lines, "line_text", schema_ddl, "record")
    return parsed.withColumn("line_kind", F.expr(line_kind_sql))


def parse_trip_lines(
    lines: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Add ``line_kind`` and the trip columns, which are null for non-record lines."""
    parsed = parse_lines(lines, trip_record_schema(columns))
    return parsed.select("*", *extract_trip_columns(columns)).drop("record")


def first_malformed_line() -> Column:
    """Return an aggregate giving ``FILE, line N`` for the first malformed line, or null if none."""
    first_location = "min(if(line_kind = 'broken', struct(file_path, line_no), NULL))"
    return F.expr(
        f"concat({first_location}.file_path, ', line ', {first_location}.line_no) AS first_broken"
    )


def report_malformed_lines(
    broken: int | None, first_broken: str | None, strict: bool = False
) -> None:
    """Warn about any malformed lines, or raise :class:`MalformedLineError` if ``strict``."""
    if not broken:
        return
    message = f"Neither blank nor a JSON object: {first_broken} ({broken} in all)"
    if strict:
        raise MalformedLineError(message)
    log.warning(message)


def count_lines_by_kind(
    parsed: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count parsed lines per group and ``line_kind``, recording each file's first malformed line.

    Malformed lines are grouped by file path, because ``min`` over a string would sort every line.
    """
    malformed_file = F.expr("if(line_kind = 'broken', file_path, NULL) AS file_path")
    return parsed.groupBy(*group_cols, "line_kind", malformed_file).agg(
        F.count("*").alias("lines"), F.min("line_no").alias("line_no"), *aggregates
    )


def aggregate_records(
    parsed: DataFrame,
    group_cols: Sequence[str],
    *aggregates: Column,
    strict: bool = False,
) -> DataFrame:
    """Count and aggregate valid records and report malformed lines in a single pass."""
    line_counts = checkpoint(count_lines_by_kind(parsed, group_cols, *aggregates))
    malformed = line_counts.filter("line_kind = 'broken'").agg(
        F.sum("lines"), first_malformed_line()
    )
    report_malformed_lines(*malformed.first(), strict)
    return line_counts.filter("line_kind = 'record'").drop(
        "line_kind", "file_path", "line_no"
    )
