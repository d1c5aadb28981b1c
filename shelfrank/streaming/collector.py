"""Ingestion of tracking posts into the behavior log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators.events import ingest_posted_events, decode_for_log
from shelfrank.runtime import empty_dataframe
from shelfrank.sources.kafka import Topic
from shelfrank.sources.store import AppendTable
from shelfrank.streaming.sinks import Run, observe_counts


class Collector:
    """Validates posts and forwards the valid ones as JSON keyed by user.

    Forwarded and quarantined posts are two partitions of one file sink. They are therefore committed
    together, exactly once, and downstream queries can read the forwarded ones as a stream.
    """

    SCHEMA = "message_id bigint, received_at timestamp_ntz, key string, value string, accepted boolean"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, posts: DataFrame, run: Run) -> StreamingQuery:
        is_accepted = col("accepted")
        validated = observe_counts(
            ingest_posted_events(posts), forwarded=is_accepted, quarantined=~is_accepted
        )
        output = validated.select(
            "message_id",
            "received_at",
            "key",
            coalesce("value", "body").alias("value"),
            is_accepted,
        )
        writer = (
            output.writeStream.format("parquet")
            .partitionBy("accepted")
            .option("path", self.path)
        )
        return run.start("collector", self.spark, writer)

    def forwarded(self) -> DataFrame:
        return self._stored().filter(col("accepted"))

    def quarantined(self) -> DataFrame:
        """Return the rejected posts, with the raw body in ``value``."""
        return self._stored().filter(~col("accepted"))

    def forwarded_stream(self) -> DataFrame:
        """Return the forwarded messages as a stream with the post schema, for downstream consumers."""
        return self._following().select(
            "message_id", "received_at", col("value").alias("body")
        )

    def relay(self, topic: Topic, run: Run) -> StreamingQuery:
        """Publish the forwarded messages to a Kafka topic."""
        return run.start("relay", self.spark, topic.writer(self._following()))

    def _following(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.SCHEMA)
            .parquet(self.path)
            .filter(col("accepted"))
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


class LogWriter:
    """Appends parseable messages to the log and malformed payloads to a dead-letter table."""

    SCHEMA = """message_id bigint, user_id string, item_id string, behavior_type int, event_ms bigint,
                request_id string, scene string, source string"""

    def __init__(self, spark: SparkSession, path: str):
        self.log = AppendTable(f"{path}/rows", empty_dataframe(spark, self.SCHEMA))
        self.dropped = AppendTable(
            f"{path}/dropped",
            empty_dataframe(spark, "message_id bigint, payload string"),
        )

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        is_readable = col("readable")

        def write_batch(decoded: DataFrame, batch_id: int) -> None:
            self.log.append(decoded.filter(is_readable), batch_id)
            self.dropped.append(decoded.filter(~is_readable), batch_id)

        return run.for_each_batch(
            "log",
            observe_counts(
                decode_for_log(messages), logged=is_readable, dropped=~is_readable
            ),
            write_batch,
        )
