"""The ingest queue, backed by either a Kafka topic or a directory of Parquet files.

Both backends provide ``queue_offset`` (unique, and increasing across the messages of one batch),
``appended_at`` and ``payload``.
"""

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import clock
from farebox.schemas import QUEUE_SCHEMA
from farebox.session import materialize
from farebox.sources import filesystem
from farebox.sources.parquet import no_rows, spread, stream_parquet

type Start = int | Mapping[int, int] | None
"""A starting position: one offset, one offset per topic partition, or ``None`` for the earliest."""

# Payloads reach half a megabyte and compress well. Small row groups limit the size of a reader's
# in-memory batches and let many tasks share one file. A message is acknowledged only when its
# file is complete, so files are kept small.
_MESSAGE_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "256",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Decompressed, this is about 250 MB of JSON, which a core can keep cached during a micro-batch.
_MEGABYTES_PER_CORE = 16

# Stored alongside the payload so that receipts can be built without parsing it.
_BATCH_METADATA_COLUMNS = ("run_id", "batch_id", "row_count")
_BATCH_METADATA_SCHEMA = "run_id string, batch_id bigint, row_count int"

_MAX_TOPIC_PARTITIONS = 2**16
_CLOCK_SKEW_SECONDS = 60


class SendResult(NamedTuple):
    """The starting position of an append and one receipt per message."""

    start: Start
    receipts: DataFrame


class Queue(Protocol):
    """The transport interface used by the ingest jobs."""

    spark: SparkSession

    offset_step: ClassVar[int]
    """The maximum difference in ``queue_offset`` between consecutive messages."""

    streams_in_order: ClassVar[bool]
    """Whether streaming reads guarantee in-order delivery."""

    def read(self, start: Start = None) -> DataFrame:
        """Read the messages currently in the queue, beginning at ``start``."""

    def stream(self, start: Start = None) -> DataFrame:
        """Stream existing and future messages, beginning at ``start``."""

    def append(self, envelopes: DataFrame, min_offset: int = 0) -> SendResult:
        """Publish envelopes with a 1-based ``message_no`` at offsets of at least ``min_offset``."""


@dataclass(frozen=True)
class FolderQueue:
    """A queue stored as compressed Parquet files. Only one producer may append at a time.

    Each append writes to a directory named after its first offset, so readers that start past it
    can skip it. Files directly under ``path`` may contain any offsets.
    """

    spark: SparkSession
    path: str
    files_per_trigger: int | None = None

    offset_step = 1
    streams_in_order = False

    def read(self, start: int | None = None) -> DataFrame:
        return spread(self._scan(start), "queue_offset")

    def stream(self, start: int | None = None) -> DataFrame:
        path_glob = self._files_from(start)
        messages = stream_parquet(
            self.spark,
            path_glob,
            QUEUE_SCHEMA,
            self.files_per_trigger,
            _MEGABYTES_PER_CORE,
            True,
        )
        return spread(
            _filter_from_offset(messages, start),
            "queue_offset",
            judged_by=self._scan(start),
        )

    def append(self, envelopes: DataFrame, min_offset: int = 0) -> SendResult:
        latest_start = max(self._first_offsets(), default=0)
        start = max(_get_end_offset(self._scan(latest_start)), latest_start, min_offset)
        messages = envelopes.select(
            (F.col("message_no") + (start - 1)).alias("queue_offset"),
            clock.to_utc_ntz(clock.row_timestamp()).alias("appended_at"),
            "payload",
            *_BATCH_METADATA_COLUMNS,
        )
        messages.write.mode("append").options(**_MESSAGE_FILE_OPTIONS).parquet(
            self._folder(start)
        )
        stored = self.spark.read.schema(messages.schema).parquet(self._folder(start))
        # Create the next append's directory now so that it does not have to scan this one.
        filesystem.write_text(
            self.spark, f"{self._folder(max(_get_end_offset(stored), start))}/_OPENED"
        )

        file_modified_at = clock.to_utc_ntz(F.col("_metadata.file_modification_time"))
        acked_at = F.greatest("appended_at", file_modified_at).alias("acked_at")
        return SendResult(
            start, stored.select("queue_offset", *_BATCH_METADATA_COLUMNS, acked_at)
        )

    def _folder(self, first_offset: int) -> str:
        return f"{self.path}/from-{first_offset:019d}"

    def _first_offsets(self) -> list[int]:
        directories = filesystem.glob(self.spark, f"{self.path}/from-{'[0-9]' * 19}")
        return [int(directory.rpartition("-")[2]) for directory in directories]

    def _files_from(self, start: int | None) -> str:
        """Build a glob for the append containing ``start`` and all later ones, including future ones."""
        offsets = (
            []
            if start is None
            else [offset for offset in self._first_offsets() if offset <= start]
        )
        if not offsets:
            return self.path
        digits = f"{offsets[-1]:019d}"
        later_globs = [
            f"{digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit < "9"
        ]
        return f"{self.path}/{{*.parquet,{','.join(f'from-{suffix}' for suffix in [digits, *later_globs])}}}"

    def _scan(self, start: int | None) -> DataFrame:
        paths = filesystem.glob(self.spark, self._files_from(start))
        if not paths:
            return no_rows(self.spark, QUEUE_SCHEMA)
        messages = self.spark.read.schema(QUEUE_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
        return _filter_from_offset(messages, start)


def _get_end_offset(messages: DataFrame) -> int:
    return messages.selectExpr("coalesce(max(queue_offset) + 1, 0)").first()[0]


def _filter_from_offset(messages: DataFrame, start: int | None) -> DataFrame:
    return (
        messages if start is None else messages.filter(F.col("queue_offset") >= start)
    )


@dataclass(frozen=True)
class KafkaQueue:
    """A Kafka topic with any number of partitions. Requires Spark's Kafka connector.

    ``start`` uses native Kafka offsets. A single offset is only valid for a single-partition topic.
    Given a mapping of partitions to offsets, only those partitions are read.
    """

    spark: SparkSession
    servers: str
    topic: str
    messages_per_trigger: int = 100_000
    options: dict[str, str] = field(default_factory=dict)

    offset_step = _MAX_TOPIC_PARTITIONS
    streams_in_order = True

    def read(self, start: Start = None) -> DataFrame:
        return from_kafka_records(self.spark.read.load(**self.reader_options(start)))

    def stream(self, start: Start = None) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.messages_per_trigger
        )
        return from_kafka_records(reader.load(**self.reader_options(start)))

    def append(self, envelopes: DataFrame, min_offset: int = 0) -> SendResult:
        """Publish envelopes to the topic and return their receipts.

        Spark's Kafka sink does not report offsets, so the records are tagged and read back from the
        time the append began. ``min_offset`` is ignored because Kafka never reuses an offset.
        """
        tag = uuid.uuid4().hex
        start_time_ms = int(time.time() - _CLOCK_SKEW_SECONDS) * 1000
        writer = to_kafka_records(envelopes, tag).write.option(
            "kafka.compression.type", "gzip"
        )
        writer.save(topic=self.topic, **self._settings())

        seek_options = {
            "startingTimestamp": start_time_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        records = self.spark.read.load(
            includeHeaders=True, **seek_options, **self.reader_options(None)
        )
        receipts = materialize(kafka_receipts(records, tag))
        return SendResult(kafka_start_offsets(receipts), receipts)

    def reader_options(self, start: Start) -> dict[str, str | int]:
        """Build connector options that seek to ``start`` and parallelize the read across all cores."""
        if isinstance(start, Mapping):
            source = {"assign": json.dumps({self.topic: sorted(start)})}
        else:
            source = {"subscribe": self.topic}
            start = None if start is None else {0: start}
        offsets = "earliest" if start is None else json.dumps({self.topic: dict(start)})
        num_cores = self.spark.sparkContext.defaultParallelism
        return {
            **source,
            "startingOffsets": offsets,
            "minPartitions": num_cores,
            **self._settings(),
        }

    def _settings(self) -> dict[str, str]:
        return {
            "format": "kafka",
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }


def to_kafka_records(envelopes: DataFrame, tag: str) -> DataFrame:
    """Build Kafka records keyed by batch, so all versions of a batch stay ordered in one partition."""
    metadata = F.to_json(F.struct(*_BATCH_METADATA_COLUMNS)).cast("binary")
    return envelopes.select(
        F.concat_ws("/", "dataset", "source_month", "batch_id").alias("key"),
        F.col("payload").alias("value"),
        F.array(F.struct(F.lit(tag).alias("key"), metadata.alias("value"))).alias(
            "headers"
        ),
    )


def from_kafka_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert Kafka records to queue messages, encoding offset and partition in ``queue_offset``."""
    return records.select(
        (F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "queue_offset"
        ),
        clock.to_utc_ntz(F.col("timestamp")).alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
        *extra_columns,
    )


def kafka_receipts(records: DataFrame, tag: str) -> DataFrame:
    """Build receipts for the records tagged ``tag``, using each record's timestamp as ``acked_at``."""
    header = F.get(F.filter("headers", lambda header: header.key == tag), 0)
    parsed = records.withColumn(
        "label", F.from_json(header.value.cast("string"), _BATCH_METADATA_SCHEMA)
    )
    tagged_messages = from_kafka_records(parsed.filter("label IS NOT NULL"), "label")
    return tagged_messages.selectExpr(
        "queue_offset", "label.*", "appended_at AS acked_at"
    )


def kafka_start_offsets(receipts: DataFrame) -> dict[int, int]:
    """Return the earliest Kafka offset in ``receipts`` for each topic partition."""
    partition = F.col("queue_offset") % _MAX_TOPIC_PARTITIONS
    first_offset = F.expr(f"min(queue_offset) DIV {_MAX_TOPIC_PARTITIONS}")
    return dict(receipts.groupBy(partition).agg(first_offset).collect())


def queue_from_address(spark: SparkSession, address: str) -> Queue:
    """The topic at ``kafka://SERVERS/TOPIC``; any other address is a folder."""
    if not address.startswith("kafka://"):
        return FolderQueue(spark, address)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"A topic is written kafka://SERVERS/TOPIC, got {address!r}")
    return KafkaQueue(spark, servers, topic)
