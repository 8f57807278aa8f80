"""CLI command handlers. Each maps its parsed arguments to a library call."""

import uuid
from argparse import Namespace

from pyspark.sql import functions as F

from farebox.catalog import get_queries_by_name, get_query_description
from farebox.cli.options import STREAM_CONSUMERS
from farebox.data_folder import read_datasets, read_table, stream_table
from farebox.operators.batching import BatchSizes
from farebox.operators.envelopes import parse_valid_headers
from farebox.plans import batch_flow, ingest, landed, layers, monthly_loads, promotion
from farebox.plans.bronze_catalog import refresh_catalog
from farebox.plans.resend import resend_missing
from farebox.plans.typed_tables import profile_typed_tables, publish_typed_tables
from farebox.quality import gate, report
from farebox.quality.rules import Thresholds
from farebox.session import get_or_create_session
from farebox.sinks.folders import overwrite_parquet
from farebox.sinks.layers import LayerFolders, LayerTables
from farebox.sources.monthly_files import (
    find_monthly_files,
    read_monthly_files,
    scan_months,
    stream_monthly_files,
)
from farebox.sources.queues import Queue, queue_from_address
from farebox.streaming import landing, live_tables, monitors, publisher, reconciliation
from farebox.streaming.job import StreamJob


def _queue_from_args(args: Namespace) -> Queue:
    return queue_from_address(get_or_create_session(), args.queue)


def _stream_job_from_args(args: Namespace) -> StreamJob:
    return StreamJob(args.state, args.every)


def _layer_folders_from_args(args: Namespace) -> LayerFolders:
    return LayerFolders(get_or_create_session(), args.target)


def _batch_sizes_from_args(args: Namespace) -> BatchSizes:
    return BatchSizes(args.chunk_size, args.max_records)


def _thresholds_from_args(args: Namespace) -> Thresholds:
    return Thresholds(
        rows=args.min_rows,
        complete=args.min_complete,
        valid_amount=args.min_valid_amount,
        valid_zone=args.min_valid_zone,
        in_month=args.min_in_month,
    )


def build_tables(args: Namespace) -> None:
    """Rebuild the bronze, silver and gold catalog tables and the latest-hours view."""
    tables = LayerTables(get_or_create_session(), args.target, args.schema_prefix)
    layers.build_tables(tables, args.source, args.zones, args.refresh)
    layers.count_table_rows(tables).show(truncate=False)


def build_folders(args: Namespace) -> None:
    """Rebuild the layers as Parquet folders, validating trips by elapsed time."""
    layers.build_folders(_layer_folders_from_args(args), args.source, args.zones)


def run_batch(args: Namespace) -> None:
    """Stage monthly files and the zone CSV, then run both builds, retrying a failed stage."""
    batch_flow.run_batch_flow(
        get_or_create_session(),
        args.source,
        args.target,
        dataset=args.dataset,
        months=args.months,
        refresh=args.refresh,
        with_folders=not args.skip_folders,
        schema_prefix=args.schema_prefix,
    )


def load_months(args: Namespace) -> None:
    """Load or reload individual months of yellow trips, updating only the affected gold rows."""
    folders = _layer_folders_from_args(args)
    files = find_monthly_files(folders.spark, args.source, "yellow", args.months)
    zones = layers.load_zones(folders.spark, args.zones)
    marts = [monthly_loads.zone_hour_mart(zones), monthly_loads.payment_mart()]
    raw_trips = read_monthly_files(folders.spark, files)
    monthly_loads.MonthlyLayers(folders, marts).load(raw_trips, list(files))


def run_ingest(args: Namespace) -> None:
    """Ingest monthly files into bronze via the queue and verify that every message arrived."""
    queue = _queue_from_args(args)
    bronze = landing.Bronze(queue.spark, args.bronze)
    run = ingest.ingest_months(
        queue,
        args.source,
        bronze,
        args.dataset,
        args.months,
        _batch_sizes_from_args(args),
        args.log,
    )
    print(f"Run {run.run_id}: {run.messages} messages published and consumed")


def sync(args: Namespace) -> None:
    """Ingest the monthly files that are new or were rewritten since the last sync."""
    queue = _queue_from_args(args)
    bronze = landing.Bronze(queue.spark, args.bronze)
    run = ingest.sync_months(
        queue, args.source, bronze, args.dataset, _batch_sizes_from_args(args), args.log
    )
    print(
        f"Run {run.run_id}: {run.messages} messages" if run else "Bronze is up to date"
    )


def publish(args: Namespace) -> None:
    """Batch monthly files into envelopes and publish them to the queue. Logged runs get an ID."""
    run_id = args.run_id or (uuid.uuid4().hex if args.log else None)
    result = publisher.publish_months(
        _queue_from_args(args),
        args.source,
        args.dataset,
        args.months,
        run_id,
        _batch_sizes_from_args(args),
        None,
        args.log,
    )
    print(
        f"Run {run_id}: {result.messages} messages published, first offset {result.first_offset}"
    )


def resend(args: Namespace) -> None:
    """Rebuild and resend published batches that were lost or arrived invalid."""
    queue = _queue_from_args(args)
    manifest = read_table(queue.spark, args.data, "batch_manifest")
    datasets = read_datasets(queue.spark, args.data)
    result = resend_missing(queue, args.data, manifest, datasets, source_url=args.data)
    print(f"{result.messages} batches sent again; these cannot be rebuilt:")
    result.unsent.groupBy("run_id", "reason").count().show(truncate=False)
    if args.output:
        overwrite_parquet(result.unsent, args.output)


def land(args: Namespace) -> None:
    """Write queue messages to bronze as JSON Lines, optionally for a single run."""
    queue = _queue_from_args(args)
    job = StreamJob(args.state, args.every, args.idle_seconds)
    bronze = landing.Bronze(queue.spark, args.bronze)
    if args.max_batches is None:
        landing.land_queue(queue, bronze, job, args.run_id, args.start_offset)
    else:
        requested_run = queue.spark.range(1).select(F.lit(args.run_id).alias("run_id"))
        run_filter = None if args.run_id is None else requested_run
        landing.land_first_messages(
            queue, bronze, job, args.max_batches, run_filter, args.start_offset
        )
    print(f"{args.bronze} holds {bronze.batches().count()} batches")


def follow(args: Namespace) -> None:
    """Incrementally update a table from the queue."""
    STREAM_CONSUMERS[args.table](_queue_from_args(args), _stream_job_from_args(args))


def follow_zone_hours(args: Namespace) -> None:
    """Update the zone-hour metrics as monthly yellow trip files arrive."""
    spark = get_or_create_session()
    raw_trips = stream_monthly_files(spark, args.source)
    zones = layers.load_zones(spark, args.zones)
    live_tables.follow_zone_hours(raw_trips, zones, _stream_job_from_args(args))


def follow_demand(args: Namespace) -> None:
    """Update pickup counts per zone and 15-minute window as monthly yellow trip files arrive."""
    live_tables.stream_zone_demand(
        stream_monthly_files(get_or_create_session(), args.source),
        _stream_job_from_args(args),
    )


def follow_quality(args: Namespace) -> None:
    """Update each month's data quality counts and alert flag as JSON Lines land in bronze."""
    spark = get_or_create_session()
    thresholds = _thresholds_from_args(args)
    monitors.monitor_bronze_quality(
        spark, args.bronze, _stream_job_from_args(args), thresholds, args.months
    )


def follow_receipts(args: Namespace) -> None:
    """Match publish receipts to queue messages to detect lost messages and slow sends."""
    queue = _queue_from_args(args)
    receipts = stream_table(queue.spark, args.data, "publish_receipts")
    monitors.match_receipts(receipts, queue, _stream_job_from_args(args))


def reconcile(args: Namespace) -> None:
    """Reconcile consumed and published batches. If a run ID is given, fail on a mismatch."""
    queue = _queue_from_args(args)
    runs = read_table(queue.spark, args.data, "ingest_runs")
    receipts = read_table(queue.spark, args.data, "publish_receipts")
    headers = parse_valid_headers(queue.read())
    if args.run_id is None:
        statuses = reconciliation.run_statuses(runs, receipts, headers)
        statuses.orderBy("status", F.desc("first_offset")).show(truncate=False)
    else:
        reconciliation.check_run(args.run_id, runs, receipts, headers)


def promote(args: Namespace) -> None:
    """Overwrite each month of the data product with its latest fully reconciled run."""
    queue = _queue_from_args(args)
    runs = read_table(queue.spark, args.data, "ingest_runs")
    receipts = read_table(queue.spark, args.data, "publish_receipts")
    promotion.promote_complete_runs(queue.read(), runs, receipts, args.product).show(
        truncate=False
    )


def report_quality(args: Namespace) -> None:
    """Score each landed month against the quality thresholds."""
    report.run_bronze_quality_report(
        get_or_create_session(),
        args.bronze,
        args.output,
        args.write,
        _thresholds_from_args(args),
        months=args.months,
    )


def publish_passing(args: Namespace) -> None:
    """Publish the months of yellow trips that meet the thresholds; save all scores to the target."""
    raw_trips = scan_months(get_or_create_session(), args.source, "yellow", args.months)
    scores = gate.publish_passing_months(
        raw_trips, args.product, args.target, _thresholds_from_args(args)
    )
    scores.orderBy("published", "source_month").show()


def compact(args: Namespace) -> None:
    """Compact landed JSON Lines into a typed Parquet table partitioned by month."""
    landed.compact_landed(
        get_or_create_session(), args.bronze, args.target, args.strict, args.months
    )


def catalog_bronze(args: Namespace) -> None:
    """Refresh one dataset's entries in the catalog of a bronze folder."""
    entries = refresh_catalog(
        get_or_create_session(), args.bronze, args.target, args.dataset, args.months
    )
    entries.orderBy(F.desc("source_month"), "dataset").show(truncate=False)


def infer_tables(args: Namespace) -> None:
    """Infer the schema of each dataset in the queue and publish it as a typed table."""
    queue = _queue_from_args(args)
    field_profiles = profile_typed_tables(
        queue.spark, publish_typed_tables(queue.read(), args.target)
    )
    field_profiles.show(100, truncate=False)


def refine_landed(args: Namespace) -> None:
    """Rebuild silver and gold from landed JSON Lines."""
    folders = _layer_folders_from_args(args)
    landed.refine_landed(
        folders, args.bronze, layers.load_zones(folders.spark, args.zones)
    )


def run_query(args: Namespace) -> None:
    """Run a named query on a data folder. Show the first rows, or save the result as Parquet."""
    result = get_queries_by_name()[args.name](get_or_create_session(), args.data)
    if args.output:
        overwrite_parquet(result, args.output)
    else:
        result.show(truncate=False)


def list_queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in get_queries_by_name().items():
        print(f"{name:<33}{get_query_description(query)}")


_PRODUCER_OPTIONS = "--queue --source --dataset --chunk-size --max-records --log"
_THRESHOLD_OPTIONS = (
    "--min-rows --min-complete --min-valid-amount --min-valid-zone --min-in-month"
)

# Maps each command name to its handler and accepted options.
COMMANDS = {
    "build-tables": (
        build_tables,
        "--source --zones --target --refresh --schema-prefix",
    ),
    "build-folders": (build_folders, "--source --zones --target"),
    "batch": (
        run_batch,
        "--source --target --dataset --months --refresh --skip-folders --schema-prefix",
    ),
    "load-months": (load_months, "--source --zones --target --months"),
    "ingest": (run_ingest, f"{_PRODUCER_OPTIONS} --months --bronze"),
    "sync": (sync, f"{_PRODUCER_OPTIONS} --bronze"),
    "publish": (publish, f"{_PRODUCER_OPTIONS} --months --run-id"),
    "resend": (resend, "--queue --data --output"),
    "land": (
        land,
        "--queue --bronze --state --run-id --start-offset --max-batches --every --idle-seconds",
    ),
    "follow": (follow, "table --queue --state --every"),
    "follow-zone-hours": (follow_zone_hours, "--source --zones --state --every"),
    "follow-demand": (follow_demand, "--source --state --every"),
    "follow-quality": (
        follow_quality,
        f"--bronze --months --state --every {_THRESHOLD_OPTIONS}",
    ),
    "follow-receipts": (follow_receipts, "--queue --data --state --every"),
    "reconcile": (reconcile, "--queue --data --run-id"),
    "promote": (promote, "--queue --data --product"),
    "quality": (
        report_quality,
        f"--bronze --months --output --write {_THRESHOLD_OPTIONS}",
    ),
    "gate": (
        publish_passing,
        f"--source --months --product --target {_THRESHOLD_OPTIONS}",
    ),
    "compact": (compact, "--bronze --months --target --strict"),
    "catalog": (catalog_bronze, "--bronze --dataset --months --target"),
    "infer-tables": (infer_tables, "--queue --target"),
    "refine-landed": (refine_landed, "--bronze --zones --target"),
    "query": (run_query, "name --data --output"),
    "queries": (list_queries, ""),
}
