"""Topics of keyed text messages, backed by Kafka or the file system.

Both implementations accept ``msg_key`` and ``msg_value`` columns, partition messages by key, and return the
``TICK_MESSAGES`` schema on read.
"""

import hashlib
import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.times import timestamp_literal
from tapeloom.operators.windows import with_row_number
from tapeloom.sources.files import Folder
from tapeloom.sources.schemas import TICK_MESSAGES, to_ddl
from tapeloom.sources.scratch import materialize

# Kafka offsets are per partition. Multiplying by this and adding the partition makes them unique across the topic.
MAX_KAFKA_PARTITIONS = 2**16
# Maximum time by which Kafka record timestamps may lag behind the publisher's clock.
CLOCK_SKEW_SECONDS = 300


class Topic(Protocol):
    """Message transport between the tick publisher and the ingestion stream."""

    def publish(
        self, messages: DataFrame, sent_at: datetime, idempotency_key: str | None = None
    ) -> str:
        """Publish the messages, block until they are stored, and return a batch token for :meth:`read`.

        Extra columns define the message order within each key. ``idempotency_key`` identifies the batch across retries.
        """

    def read(self, spark: SparkSession, batch_token: str | None = None) -> DataFrame:
        """Read all messages or, given a batch token, a subset of the topic that includes that batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Each batch is published atomically as a folder, only once per idempotency key."""

    path: str
    partitions: int = 8

    def publish(
        self, messages: DataFrame, sent_at: datetime, idempotency_key: str | None = None
    ) -> str:
        folder = Folder(messages.sparkSession, self.path)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        digest = hashlib.sha1((idempotency_key or staging_dir).encode()).hexdigest()
        batch_dirs = folder.list(pattern="until=*")
        if already_published := [
            batch_dir for batch_dir in batch_dirs if batch_dir.endswith(digest)
        ]:
            return already_published[0]
        messages = materialize(messages)
        last_offset = self._last_offset(messages.sparkSession, batch_dirs)
        message_count = messages.count()
        order_by = [
            "msg_key",
            *messages.drop("msg_key", "msg_value").columns,
            "msg_value",
        ]
        records = (
            with_row_number(messages, order_by, row_count=message_count)
            .selectExpr(
                f"position + {last_offset}L AS msg_offset",
                "msg_key",
                "msg_value",
                f"pmod(xxhash64(msg_key), {self.partitions:d}) AS partition",
            )
            .withColumn("received_at", timestamp_literal(sent_at))
        )
        records.write.partitionBy("partition").parquet(folder.path_of(staging_dir))
        batch_token = f"until={last_offset + message_count:019d}-{digest}"
        folder.reveal(staging_dir, batch_token)
        return batch_token

    def read(self, spark: SparkSession, batch_token: str | None = None) -> DataFrame:
        return self._load(spark, spark.read, batch_token or "")

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream, "")

    def _last_offset(self, spark: SparkSession, batch_dirs: list[str]) -> int:
        """Parse the last offset from the latest batch folder's name. Only externally written data requires a scan."""
        if batch_dirs:
            return int(batch_dirs[-1].removeprefix("until=").partition("-")[0])
        has_data = Folder(spark, self.path).list(pattern="[^_]*")
        return (
            self.read(spark).selectExpr("coalesce(max(msg_offset), 0)").first()[0]
            if has_data
            else 0
        )

    def _load(self, spark: SparkSession, reader, batch_dir: str) -> DataFrame:
        folder = Folder(spark, self.path)
        folder.create()
        return reader.schema(to_ddl(TICK_MESSAGES)).parquet(
            folder.path_of(batch_dir), recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed to the connector."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def publish(
        self, messages: DataFrame, sent_at: datetime, idempotency_key: str | None = None
    ) -> str:
        """Publish with at-least-once delivery and return a lower bound on the Kafka-assigned timestamps.

        ``sent_at`` and ``idempotency_key`` are ignored.
        """
        batch_token = str(int(1000 * (time.time() - CLOCK_SKEW_SECONDS)))
        sorted_messages = messages.repartition("msg_key").sortWithinPartitions(
            *messages.drop("msg_value").columns
        )
        records = sorted_messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").option("kafka.acks", "all").options(
            topic=self.name, **self._options
        ).save()
        return batch_token

    def read(self, spark: SparkSession, batch_token: str | None = None) -> DataFrame:
        start_options = (
            {
                "startingTimestamp": batch_token,
                "startingOffsetsByTimestampStrategy": "latest",
            }
            if batch_token
            else {}
        )
        return self._load(spark.read.options(**start_options))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream)

    @property
    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader) -> DataFrame:
        reader = reader.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest"
        )
        return messages_from_kafka(reader.options(**self._options).load())


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``TICK_MESSAGES`` schema, preserving offset order within each partition."""
    return records.select(
        F.expr(f"offset * {MAX_KAFKA_PARTITIONS} + partition AS msg_offset"),
        F.expr("CAST(key AS string) AS msg_key"),
        F.expr("CAST(value AS string) AS msg_value"),
        F.expr("timestamp AS received_at"),
    )
