"""Kafka source and sink for the event stream. Requires the ``spark-sql-kafka`` package at runtime."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.functions.times import utc_timestamp

SERVERS = "spark.shelfrank.kafka.servers"
TOPIC = "spark.shelfrank.kafka.topic"
STARTING_OFFSETS = "spark.shelfrank.kafka.startingOffsets"

_PARTITION_BITS = 16


@dataclass(frozen=True)
class Topic:
    servers: str
    name: str
    starting_offsets: str = "earliest"

    @classmethod
    def configured(cls, spark: SparkSession) -> "Topic | None":
        """Return the event topic from the session config, or ``None`` if no bootstrap servers are set."""
        servers = spark.conf.get(SERVERS, None)
        offsets = spark.conf.get(STARTING_OFFSETS, cls.starting_offsets)
        return cls(servers, spark.conf.get(TOPIC), offsets) if servers else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a message stream, from ``starting_offsets`` unless resuming from a checkpoint."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return records_to_messages(
            spark.readStream.load(
                format="kafka", startingOffsets=self.starting_offsets, **options
            )
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that sends ``key, value`` rows to the topic with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return (
            records.select("key", "value")
            .writeStream.format("kafka")
            .options(**options)
        )


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``message_id, received_at, body``. IDs increase with offset within a partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        utc_timestamp(unix_millis("timestamp")).alias("received_at"),
        col("value").cast("string").alias("body"),
    )
