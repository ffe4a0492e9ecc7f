"""Message feeds backed by a Kafka topic or a directory of Parquet files.

Both use the schema ``(message_id, arrived_at, payload)`` and publish in ``ARRIVAL_ORDER``. A directory preserves
global ordering regardless of micro-batch size, while a topic preserves ordering per avenue. Consumers start at the
earliest message; with ``startingOffsets=latest``, they skip the messages already present when they first start.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from roadpulse.functions import clock, payloads
from roadpulse.sources.dataset import SCHEMAS
from roadpulse.sources.files import Files
from roadpulse.sources.table import IdempotencyKey, Table

MESSAGE_SCHEMA = SCHEMAS["reading_messages"]
ARRIVAL_ORDER = ("arrived_at", "message_id")

# Serializes each row as a message. FolderFeed applies it after the sort, which evaluates its input twice.
Encoder = Callable[[DataFrame], DataFrame]

_PARTITION_BITS = 16
_FILE_MTIME_COLUMN = "_metadata.file_modification_time"


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by Parquet files. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(self.path, MESSAGE_SCHEMA).read(spark)

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the message stream for the job checkpointed at ``checkpoint_dir``."""
        return self.placed_stream(spark, checkpoint_dir).drop("place")

    def placed_stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the message stream with a ``place`` sort key giving each message's position in the feed."""
        fs = Files(spark, self.path)
        source_path = self.path
        if fs.is_file(self.path):
            # The streaming file source only accepts directories and glob patterns.
            parent_dir, separator, filename = self.path.rpartition("/")
            source_path = f"{parent_dir}{separator}{{{filename}}}"
        elif not fs.exists(self.path):
            fs.make_folder(self.path)
        options = {
            "recursiveFileLookup": "true",
            "ignoreMissingFiles": "true",
            **self.options,
        }
        messages = (
            spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(source_path)
        )
        if self.options.get("startingOffsets") == "latest":
            messages = messages.filter(
                col(_FILE_MTIME_COLUMN)
                > self._end_at_first_start(spark, checkpoint_dir)
            )
        return messages.select(
            "*", struct(_FILE_MTIME_COLUMN, "_metadata.row_index").alias("place")
        )

    def publish(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        encoder: Encoder | None = None,
    ) -> None:
        """Append messages as files range-partitioned by arrival order. Retries with the same key are idempotent."""
        sorted_df = rows.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(
            *ARRIVAL_ORDER
        )
        Table(self.path, MESSAGE_SCHEMA, keeps_order=True).append(
            encoder(sorted_df) if encoder else sorted_df, idempotency_key
        )

    def _end_at_first_start(self, spark: SparkSession, checkpoint_dir: str) -> Column:
        """Return the latest file modification time as of the job's first start, persisted in ``checkpoint_dir``."""
        fs = Files(spark, checkpoint_dir)
        marker_path = f"{checkpoint_dir}/feed_start"
        if not fs.read_text(marker_path):
            existing_df = spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
            fs.write_text(
                marker_path,
                str(
                    existing_df.agg(unix_micros(F.max(_FILE_MTIME_COLUMN))).first()[0]
                    or 0
                ),
            )
        return clock.timestamp_literal(int(fs.read_text(marker_path)))


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic, read from the earliest offset unless overridden in ``options``. Requires the Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.metadata.max.age.ms": "1000",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        return self.placed_stream(spark, checkpoint_dir).drop("place")

    def placed_stream(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        records = spark.readStream.format("kafka").options(**self.read_options).load()
        return from_kafka_records(records, struct("offset", "partition").alias("place"))

    def publish(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        encoder: Encoder | None = None,
    ) -> None:
        """Publish messages with at-least-once delivery; consumers deduplicate by ``message_id``."""
        to_kafka_records(encoder(rows) if encoder else rows).write.format(
            "kafka"
        ).options(**self.write_options).save()


Feed = FolderFeed | KafkaFeed


def open_feed(uri: str) -> Feed:
    """Return the feed for ``kafka://host:port/topic`` or a directory path; ``?name=value&...`` adds source options."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    parts = urlsplit(location)
    if parts.scheme == "kafka":
        return KafkaFeed(parts.netloc, parts.path.strip("/"), options)
    return FolderFeed(location, options)


def from_kafka_records(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert Kafka records to messages.

    If their headers are missing, ``message_id`` is derived from the offset and partition, and ``arrived_at`` falls
    back to the Kafka record timestamp.
    """

    def parse_header(name: str) -> Column:
        header = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return header["value"].cast("string").try_cast("long")

    fallback_id = shiftleft("offset", _PARTITION_BITS) + col("partition")
    return records.select(
        coalesce(parse_header("message_id"), fallback_id).alias("message_id"),
        coalesce(timestamp_micros(parse_header("arrived_at")), "timestamp").alias(
            "arrived_at"
        ),
        col("value").alias("payload"),
        *extra_cols,
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by avenue.

    Kafka only preserves per-key ordering within a producer, so each key is sent by a single task in arrival order.
    """
    header_values = {
        "message_id": col("message_id"),
        "arrived_at": unix_micros("arrived_at"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    keyed_df = messages.withColumn(
        "key", get_json_object(col("payload").cast("string"), "$.avenue")
    )
    sorted_df = keyed_df.repartition("key").sortWithinPartitions(*ARRIVAL_ORDER)
    return sorted_df.select(
        "key", col("payload").alias("value"), array(*headers).alias("headers")
    )


def to_messages(rows: DataFrame) -> DataFrame:
    """Serialize each row as a message whose JSON payload contains every column except ``arrived_at``."""
    payload_cols = [name for name in rows.columns if name != "arrived_at"]
    return rows.select(
        "message_id", "arrived_at", payloads.encode(*payload_cols).alias("payload")
    )


def from_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages produced by ``to_messages``, keeping the raw JSON in ``value``."""
    payload_json = col("payload").cast("string")
    passthrough_cols = messages.drop("message_id", "payload").columns
    return messages.select(
        *passthrough_cols,
        payload_json.alias("value"),
        inline(array(from_json(payload_json, schema))),
    )
