"""Readers that load landed JSON Lines as one unparsed row per line.

A bronze location is either a folder tree in which each file's parent folder is named after its
month, or a ``.parquet`` table into which such files were packed, one row per line.

Decoding is the same for all file sizes. A leading byte-order mark is stripped. A line feed
terminates a line, so a final one adds no empty line. Trailing carriage returns are stripped.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import clock, json_values
from farebox.operators.joins import join_lookup
from farebox.operators.ordering import with_preceding_total
from farebox.schemas import LINES_SCHEMA
from farebox.session import materialize
from farebox.sources import filesystem, small_files
from farebox.sources.monthly_files import validate_months
from farebox.sources.parquet import no_rows, spread, stream_parquet

FILES_SCHEMA = (
    "file_path string, source_month string, bytes bigint, modified_at timestamp_ntz"
)

# Match batch files and the part files of monthly output written by Spark.
_LISTING = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "{*.jsonl,*.json,part-*.txt}",
}
_LANDED_NAME = r"(\.jsonl?|/part-[^/]*\.txt)$"

_WHOLE_FILE_BYTES = 32 * 2**20

# Spark packs only about thirty files into a split, however small they are.
_SPLITS_PER_TASK = 8

# Above this file count, it is faster to list and open files on the executors.
_MOST_SCANNED_FILES = 10_000

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def is_packed(location: str) -> bool:
    """Return whether a bronze location is a Parquet table of lines rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def _filter_months(lines: DataFrame, months: Sequence[str] | None) -> DataFrame:
    return (
        lines
        if months is None
        else lines.filter(F.col("source_month").isin(list(months)))
    )


def _scan_packed(spark: SparkSession, table: str) -> DataFrame:
    if not filesystem.exists(spark, table):
        raise FileNotFoundError(f"No table of landed lines at {table}")
    return spark.read.schema(LINES_SCHEMA).parquet(table)


def _resolve_folders(
    spark: SparkSession, location: str, months: Sequence[str] | None
) -> list[str]:
    """Return the root folder, or the folders for ``months``, without listing their contents."""
    if months is None:
        return (
            [filesystem.qualify_path(spark, location)]
            if filesystem.exists(spark, location)
            else []
        )
    validate_months(months)
    names = [
        f"{prefix}{month}"
        for month in sorted(set(months))
        for prefix in ("", "source_month=")
    ]
    patterns = [
        f"{location}/{dataset}{name}" for dataset in ("", "*/") for name in names
    ]
    return [
        folder for pattern in patterns for folder in filesystem.glob(spark, pattern)
    ]


def _scan_files(spark: SparkSession, folders: list[str], location: str) -> DataFrame:
    """Return one row per non-empty file in ``folders``. Raise if there are no files at all."""
    if folders:
        files = spark.read.format("binaryFile").options(**_LISTING).load(folders)
        if files.select("length").take(1) or files.inputFiles():
            return files
    raise FileNotFoundError(f"No JSON Lines files selected under {location}")


def _month_from_path(path_expr: str) -> Column:
    folder_expr = f"substring_index(substring_index({path_expr}, '/', -2), '/', 1)"
    return F.expr(
        f"try_url_decode(substring_index({folder_expr}, '=', -1)) AS source_month"
    )


def _file_metadata_columns() -> list[Column]:
    """Return columns for the scanned file's path, source month and modification time."""
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    modified_at = clock.to_utc_ntz(F.col("_metadata.file_modification_time"))
    return [
        F.expr(f"{path_expr} AS file_path"),
        _month_from_path(path_expr),
        modified_at.alias("modified_at"),
    ]


def _read_whole_file_lines(files: DataFrame) -> DataFrame:
    without_bom = F.expr(
        "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    )
    raw_lines = F.split(without_bom.cast("string"), "\n").alias("pieces")
    return (
        files.select("file_path", "source_month", "modified_at", raw_lines)
        .withColumn("last", F.size("pieces") - 1)
        .selectExpr("* EXCEPT (pieces)", "posexplode(pieces) AS (preceding, line_text)")
        .filter("preceding < last OR line_text <> ''")
        .drop("last")
    )


def _read_split_file_lines(text: DataFrame) -> DataFrame:
    """Number the lines within each split, offset by the line count of the preceding splits."""
    lines = text.select(
        *_file_metadata_columns(),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    numbered = with_preceding_total(
        lines, ["file_path"], "read_order", F.lit(1), [F.col("split")]
    )
    return numbered.drop("split", "read_order")


def _read_lines(
    files: DataFrame, folders: list[str], file_filter: Column, whole_file_bytes: int
) -> DataFrame:
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files_df = files.filter(file_filter & ~is_large)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        2 * parallelism, small_files_df.rdd.getNumPartitions() // _SPLITS_PER_TASK
    )
    lines = _read_whole_file_lines(
        small_files_df.select(*_file_metadata_columns(), "content").coalesce(num_tasks)
    )
    if files.filter(file_filter & is_large).select("length").take(1):
        text = files.sparkSession.read.options(lineSep="\n", **_LISTING).text(folders)
        lines = lines.unionByName(
            _read_split_file_lines(text.filter(file_filter & is_large))
        )
    return _decode_lines(lines)


def _read_listed_file_lines(
    listing: DataFrame, location: str, whole_file_bytes: int
) -> DataFrame:
    """Read lines like :func:`_read_lines`, using Spark scans only for files that must be split."""
    max_file_bytes = listing.agg(F.max("bytes")).first()[0]
    if max_file_bytes is None:
        raise FileNotFoundError(f"No JSON Lines files selected under {location}")
    small_files_df = listing.filter(F.col("bytes").between(1, whole_file_bytes))
    lines = _read_whole_file_lines(small_files.with_content(small_files_df))
    if max_file_bytes > whole_file_bytes:
        large_files = (
            listing.filter(F.col("bytes") > whole_file_bytes)
            .select("file_path")
            .collect()
        )
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for (path,) in large_files]
        text = listing.sparkSession.read.options(lineSep="\n", **_LISTING).text(paths)
        lines = lines.unionByName(_read_split_file_lines(text))
    return _decode_lines(lines)


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "file_path",
        "CAST(preceding + 1 AS BIGINT) AS line_no",
        "source_month",
        "modified_at",
        r"trim(TRAILING '\r' FROM make_valid_utf8(line_text)) AS line_text",
    )


def read_landed_lines(
    spark: SparkSession,
    location: str,
    whole_file_bytes: int = _WHOLE_FILE_BYTES,
    months: Sequence[str] | None = None,
    with_empty_files: bool = False,
) -> DataFrame:
    """Read every line with its ``file_path``, ``line_no``, ``source_month`` and ``modified_at``.

    If ``months`` is given, only those folders are listed. ``with_empty_files`` adds a row with a
    null line for each zero-byte file. Files up to ``whole_file_bytes``, including all batch files,
    get line numbers without a shuffle. Larger files are split across tasks and need a shuffle,
    with identical results. For high file counts, files are listed and opened on the executors,
    and the listing is materialized in the shared folder.
    """
    if is_packed(location):
        return spread(
            _filter_months(_scan_packed(spark, location), months),
            "file_path",
            "line_no",
        )

    folders = _resolve_folders(spark, location, months)
    if small_files.exceeds_file_count(spark, folders, _MOST_SCANNED_FILES):
        listing = materialize(_list_files(spark, folders))
        lines = _read_listed_file_lines(listing, location, whole_file_bytes)
    else:
        listing = None
        files = _scan_files(spark, folders, location)
        lines = _read_lines(files, folders, F.lit(True), whole_file_bytes)
    if with_empty_files:
        empty_files_df = (
            (listing or _list_files(spark, folders))
            .filter("bytes = 0")
            .drop("bytes", "uri")
        )
        lines = lines.unionByName(empty_files_df, allowMissingColumns=True)
    return lines


def list_landed_files(
    spark: SparkSession, location: str, months: Sequence[str] | None = None
) -> DataFrame:
    """List every file in a bronze folder with its month, ``bytes`` and ``modified_at``.

    Spark scans skip empty files, so tasks list the folders directly.
    """
    folders = _resolve_folders(spark, location, months)
    return (
        _list_files(spark, folders).drop("uri")
        if folders
        else no_rows(spark, FILES_SCHEMA)
    )


def _list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    files = small_files.list_files(spark, folders).filter(
        F.col("file_path").rlike(_LANDED_NAME)
    )
    modified_at = clock.to_utc_ntz(F.expr("timestamp_millis(nanos DIV 1000000)"))
    return files.select(
        "file_path",
        _month_from_path("file_path"),
        "bytes",
        modified_at.alias("modified_at"),
        "uri",
    )


def read_files(listing: DataFrame) -> DataFrame:
    """Read the lines of the files in ``listing`` without opening older files or other folders."""
    spark = listing.sparkSession
    folder = F.regexp_extract("file_path", "^(.*)/", 1)
    mtime_seconds = clock.period_number("modified_at", clock.SECOND)
    min_mtime_by_folder = dict(
        listing.groupBy(folder).agg(F.min(mtime_seconds)).collect()
    )
    if not min_mtime_by_folder:
        return no_rows(spark, LINES_SCHEMA)
    folders = list(min_mtime_by_folder)
    cutoff = F.timestamp_seconds(F.lit(min(min_mtime_by_folder.values())))
    is_recent = F.col("_metadata.file_modification_time") >= cutoff
    lines = _read_lines(
        _scan_files(spark, folders, folders[0]), folders, is_recent, _WHOLE_FILE_BYTES
    )
    return join_lookup(lines, listing.select("file_path"), ["file_path"], "line_no")


def stream_packed_lines(
    spark: SparkSession, table: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Stream the ``source_month`` and ``line_text`` of every line in a packed table."""
    snapshot_df = _scan_packed(spark, table)
    stream_df = _filter_months(stream_parquet(spark, table, LINES_SCHEMA), months)
    lines = spread(stream_df, "file_path", "line_no", judged_by=snapshot_df)
    return lines.select("source_month", "line_text")


def read_json_lines(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read trusted JSON Lines of any dataset, inferring the schema unless one is given.

    Blank lines are skipped. Any line that is malformed or does not match the schema fails the job.
    """
    _scan_files(spark, _resolve_folders(spark, folder, None), folder)
    reader = spark.read.options(mode="FAILFAST", **_LISTING, **json_values.READ_OPTIONS)
    return reader.json(folder, schema=schema)
