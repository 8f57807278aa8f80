"""Raw data profiling: column statistics, schema conformance and month-over-month drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.ordering import with_count_rank
from farebox.operators.records import aggregate_records, parse_lines, parse_trip_lines
from farebox.schemas import TRIP_FIELDS, TRIP_TYPES
from farebox.session import checkpoint

NUMERIC_TRIP_COLUMNS = tuple(
    name for name, dtype in TRIP_TYPES.items() if dtype in ("int", "bigint", "double")
)

_FRACTIONAL = ("float", "double")
_BINS_PER_UNIT = 10

# The JSON type of a field's ``value``. Integers wider than 64 bits are detected from the raw text.
_JSON_KIND = r"""
    CASE substr(schema_of_variant(value), 1, 4)
        WHEN 'VOID' THEN 'null'
        WHEN 'BIGI' THEN 'integer'
        WHEN 'STRI' THEN 'text'
        WHEN 'BOOL' THEN 'boolean'
        WHEN 'ARRA' THEN 'nested'
        WHEN 'OBJE' THEN 'nested'
        ELSE if(
            abs(try_cast(value AS DOUBLE)) > 9e18
                AND from_json(line_text, 'map<string, string>')[field_name] RLIKE r'^-?\d+$',
            'integer',
            'float')
    END
"""


def _means(*columns: str) -> list[Column]:
    return [F.avg(name).alias(f"avg_{name}") for name in columns]


def landed_overview(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return exactly one row with the landed record count, mean distance and mean total amount."""
    columns = ["trip_distance", "total_amount"]
    parsed = parse_trip_lines(lines, columns)
    stats = aggregate_records(parsed, [], *_means(*columns), strict=strict)
    means = [F.first(f"avg_{name}").alias(f"avg_{name}") for name in columns]
    return stats.agg(F.zeroifnull(F.first("lines")).alias("trips"), *means)


def landed_payment_mix(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the landed trip count and mean total per raw payment code, most frequent first."""
    parsed = parse_trip_lines(lines, ["payment_type", "total_amount"])
    stats = aggregate_records(
        parsed, ["payment_type"], *_means("total_amount"), strict=strict
    )
    ranked = with_count_rank(
        stats.withColumnRenamed("lines", "trips"), "trips", "trips_rank"
    )
    return ranked.orderBy("trips_rank", "payment_type")


def _column_name(columns: Sequence[str]) -> Column:
    return F.lit(list(columns))[F.col("index")].alias("column_name")


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_TRIP_COLUMNS
) -> DataFrame:
    """Profile numeric columns by month: missing, zero, negative and distinct counts, range, mean.

    All statistics are derived from value counts computed in a single scan. Integers are also
    grouped by their exact value, since large ones can collide when cast to double.
    """
    dtypes = dict(raw.dtypes)
    stack_args = ", ".join(
        f"{index}, nanvl(CAST({name} AS DOUBLE), NULL), "
        + ("0L" if dtypes[name] in _FRACTIONAL else f"CAST({name} AS BIGINT)")
        for index, name in enumerate(columns)
    )
    return (
        raw.selectExpr(
            "source_month",
            f"stack({len(columns)}, {stack_args}) AS (index, value, exact)",
        )
        .groupBy("source_month", "index", "value", "exact")
        .agg(F.count("*").alias("n"))
        .groupBy("source_month", _column_name(columns))
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS missing_values"),
            F.expr("sum(if(value = 0, n, 0)) AS zero_values"),
            F.expr("sum(if(value < 0, n, 0)) AS negative_values"),
            F.expr("count(value) AS distinct_values"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("sum(value * n) / sum(if(value IS NULL, NULL, n)) AS mean_value"),
        )
    )


def measure_drift(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_TRIP_COLUMNS
) -> DataFrame:
    """Measure the month-over-month distribution drift of each numeric column.

    ``drift`` is the total variation distance between the two months' histograms, from 0 to 1.
    Integers get one bin per value, floats use bins of width 0.1 on an asinh scale, and missing
    values get a separate bin. The first month has no baseline and is omitted.
    """
    dtypes = dict(raw.dtypes)
    bins = [
        (
            F.floor(F.asinh(F.nanvl(name, F.lit(None))) * _BINS_PER_UNIT)
            if dtypes[name] in _FRACTIONAL
            else F.col(name).cast("bigint")
        )
        for name in columns
    ]
    bin_counts = checkpoint(
        raw.select("source_month", F.posexplode(F.array(*bins)).alias("index", "bin"))
        .groupBy("source_month", "index", "bin")
        .count()
    )
    month_window = Window.partitionBy("index").orderBy("source_month")
    monthly_totals = (
        bin_counts.groupBy("source_month", "index")
        .agg(F.sum("count").alias("size"))
        .withColumn("following", F.lead("source_month").over(month_window))
    )
    signed_shares = "stack(2, source_month, count / size, following, -count / size) AS (month, share)"
    return (
        bin_counts.join(monthly_totals, ["source_month", "index"])
        .selectExpr("source_month", "index", "bin", signed_shares)
        .groupBy("month", "index", "bin")
        .agg(F.sum("share").alias("change"), F.min("source_month").alias("earlier"))
        .groupBy(F.col("month").alias("source_month"), _column_name(columns))
        .agg(
            F.min("earlier").alias("previous_month"),
            F.expr("sum(abs(change)) / 2 AS drift"),
        )
        .filter("previous_month < source_month")
    )


def _records_as_maps(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, "map<string, variant>").filter("line_kind = 'record'")


def check_schema_conformance(
    lines: DataFrame, declared: Sequence[str] = tuple(TRIP_FIELDS)
) -> DataFrame:
    """Count landed records by month, top-level key and JSON value type.

    Records are pre-aggregated by schema (keys and types), so only distinct schemas are exploded.
    Absent declared keys are reported as ``missing``. For duplicate keys, the last value is used.
    """
    types_expr = f"map_values(transform_values(record, (field_name, value) -> {_JSON_KIND})) AS kinds"
    schema_counts = (
        _records_as_maps(lines)
        .groupBy("source_month", F.map_keys("record").alias("keys"), F.expr(types_expr))
        .count()
        .withColumn(
            "keys", F.concat("keys", F.array_except(F.lit(list(declared)), "keys"))
        )
    )
    return (
        schema_counts.selectExpr("*", "posexplode(keys) AS (index, field_name)")
        .filter("NOT array_contains(slice(keys, index + 2, size(keys)), field_name)")
        .groupBy(
            "source_month",
            "field_name",
            F.expr("coalesce(get(kinds, index), 'missing') AS json_kind"),
            F.col("field_name").isin(*declared).alias("declared"),
        )
        .agg(F.sum("count").alias("records"))
    )


def profile_landed_fields(
    lines: DataFrame, group_by: Sequence[str] = ("source_month",)
) -> DataFrame:
    """Count total, non-null and distinct values per key in landed records of any schema."""
    return (
        _records_as_maps(lines)
        .select(*group_by, F.explode("record"))
        .selectExpr(*group_by, "lower(key) AS column_name", "to_json(value) AS value")
        .groupBy(*group_by, "column_name", "value")
        .count()
        .groupBy(*group_by, "column_name")
        .agg(
            F.expr("sum(count) AS landed_rows"),
            F.expr("sum(if(value = 'null', 0, count)) AS filled_values"),
            F.expr("count_if(value <> 'null') AS distinct_values"),
        )
    )
