"""Build one typed table per dataset, inferring its schema from all of its JSON records."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.envelopes import BATCH_KEY, get_current_batches, decode_envelopes
from farebox.session import materialize, run_concurrently
from farebox.sinks.folders import overwrite_parquet
from farebox.sources.parquet import no_rows

_SPARK_TYPES = {"timestamp": "timestamp_ntz"}

# The narrowest type that fits a JSON ``value``. Evaluates to NULL for null and NaN.
_NARROWEST_TYPE = r"""
    CASE substr(schema_of_variant(value), 1, 4)
        WHEN 'BIGI' THEN 'bigint'
        WHEN 'DECI' THEN 'double'
        WHEN 'DOUB' THEN if(isnan(CAST(value AS DOUBLE)), NULL, 'double')
        WHEN 'BOOL' THEN 'boolean'
        WHEN 'STRI' THEN if(
            CAST(value AS STRING) RLIKE r'^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z'
                AND try_cast(CAST(value AS STRING) AS TIMESTAMP_NTZ) IS NOT NULL,
            'timestamp',
            'string')
        WHEN 'ARRA' THEN 'string'
        WHEN 'OBJE' THEN 'string'
    END
"""

_PROFILE_SCHEMA = (
    "dataset string, field_name string, inferred_type string, row_count bigint, "
    "filled_values bigint, min_value double, max_value double, "
    "earliest timestamp_ntz, latest timestamp_ntz"
)


class TypedTable(NamedTuple):
    """A stored table and its mapping of JSON keys to inferred types, in column order."""

    rows: DataFrame
    types: dict[str, str]


def publish_typed_tables(
    messages: DataFrame, output_dir: str, max_fields: int = 10_000
) -> dict[str, TypedTable]:
    """Overwrite ``output_dir/dataset=NAME`` with the JSON objects in each batch's current message.

    A field is inferred as ``bigint``, ``double``, ``boolean`` or ``timestamp`` if all its values
    fit that type, and as ``string`` otherwise. Columns are named after the JSON keys, with
    underscores appended to resolve case-insensitive collisions. Raises ``ValueError`` if the
    datasets have more than ``max_fields`` fields in total.
    """
    records = _current_records(messages)
    observed_fields = (
        records.select("dataset", F.explode("fields"))
        .select("dataset", "key", F.expr(_NARROWEST_TYPE).alias("kind"))
        .distinct()
        .groupBy("dataset", "key")
        .agg(F.collect_set("kind"))
        .take(max_fields + 1)
    )
    if len(observed_fields) > max_fields:
        raise ValueError(f"The records have more than {max_fields} different fields")
    schemas = defaultdict(dict)
    for dataset, key, dtypes in sorted(observed_fields):
        schemas[dataset][key] = _common_type(set(dtypes))

    def publish_table(dataset: str) -> TypedTable:
        columns = [
            _cast_value(F.col("fields")[key], dtype)
            for key, dtype in schemas[dataset].items()
        ]
        df = records.filter(F.col("dataset") == dataset).select(*columns)
        path = f"{output_dir}/dataset={quote(dataset, safe='')}"
        table = overwrite_parquet(df.toDF(*_column_names(list(schemas[dataset]))), path)
        return TypedTable(table, schemas[dataset])

    tables = run_concurrently(
        messages.sparkSession, *(partial(publish_table, name) for name in schemas)
    )
    return dict(zip(schemas, tables))


def profile_typed_tables(
    spark: SparkSession, tables: Mapping[str, TypedTable]
) -> DataFrame:
    """Return the inferred type, row and non-null counts, and min/max per dataset and field."""
    profiles = [no_rows(spark, _PROFILE_SCHEMA)]
    for dataset, (df, schema) in tables.items():
        aliases = [f"field_{index}" for index in range(len(schema))]
        stat_exprs = [
            _column_stats(alias, *field)
            for alias, field in zip(aliases, schema.items())
        ]
        stats = df.toDF(*aliases).agg(F.array(*stat_exprs).alias("figures"))
        profiles.append(stats.select(F.lit(dataset), F.inline("figures")))
    return reduce(DataFrame.union, profiles)


def _current_records(messages: DataFrame) -> DataFrame:
    """Parse and materialize the payloads once, then anti-join superseded messages on offset."""
    decoded = decode_envelopes(messages, "variant").filter("usable")
    batches = materialize(
        decoded.select(*BATCH_KEY, "queue_offset", "run_id", "record_count", "records")
    )
    superseded = batches.select("queue_offset").join(
        get_current_batches(batches), "queue_offset", "anti"
    )
    return (
        batches.join(materialize(superseded), "queue_offset", "anti")
        .select("dataset", F.explode("records").alias("record"))
        .selectExpr(
            "dataset",
            "explode(array(try_cast(record AS MAP<STRING, VARIANT>))) AS fields",
        )
        .filter("fields IS NOT NULL")
    )


def _common_type(dtypes: set[str]) -> str:
    if dtypes == {"bigint", "double"}:
        return "double"
    return dtypes.pop() if len(dtypes) == 1 else "string"


def _column_names(keys: Sequence[str]) -> list[str]:
    names = {}
    for name in keys:
        while not name or name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())


def _cast_value(value: Column, dtype: str) -> Column:
    is_nan = (F.schema_of_variant(value) == "DOUBLE") & F.isnan(
        value.try_cast("double")
    )
    return F.when(~is_nan, value.cast(_SPARK_TYPES.get(dtype, dtype)))


def _column_stats(column: str, key: str, dtype: str) -> Column:
    numeric = (F.col(column) if dtype in ("bigint", "double") else F.lit(None)).cast(
        "double"
    )
    timestamp = (F.col(column) if dtype == "timestamp" else F.lit(None)).cast(
        "timestamp_ntz"
    )
    base_stats = F.lit(key), F.lit(dtype), F.count("*"), F.count(column)
    return F.struct(
        *base_stats, F.min(numeric), F.max(numeric), F.min(timestamp), F.max(timestamp)
    )
