"""Helpers for starting streaming queries, writing their micro-batches and awaiting termination."""

import json
import logging
import threading
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from shelfrank.sources.store import write_small_file

logger = logging.getLogger(__name__)

FLUSH_INTERVAL = "30 seconds"
_POLL_SECONDS = 1
_LAST_REPORT_SECONDS = 60


class _BatchMetricsListener(StreamingQueryListener):
    """Logs one query's observed metrics, writes them to a JSON file per batch, and accumulates the totals."""

    def __init__(self, spark: SparkSession, query_name: str, folder: str):
        self.session = spark
        self.query_name = query_name
        self.folder = folder
        self.run_id = None
        self.counts = Counter()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query_name and not self.run_id:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self.run_id and (
            metrics := progress.observedMetrics.get("messages")
        ):
            self.counts.update(metrics.asDict())
            report = json.dumps({"batch": progress.batchId, **metrics.asDict()})
            write_small_file(
                self.session, f"{self.folder}/{progress.batchId}.json", report
            )
            logger.info("messages: %s", report)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()

    def total(self) -> Counter:
        """Wait for the termination event, unregister the listener and return the counts across all batches."""
        self.ended.wait(_LAST_REPORT_SECONDS)
        self.session.streams.removeListener(self)
        return self.counts


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger mode for queries, which either run indefinitely or stop once caught up."""

    progress_dir: str
    continuous: bool = False

    def start(
        self, name: str, spark: SparkSession, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a query, resuming from any checkpoint for ``name``, and attach its metrics listener as ``tally``."""
        trigger = (
            {"processingTime": FLUSH_INTERVAL}
            if self.continuous
            else {"availableNow": True}
        )
        folder = f"{self.progress_dir}/{name}"
        listener = _BatchMetricsListener(spark, folder, f"{folder}-counts")
        spark.streams.addListener(listener)
        query = (
            writer.queryName(folder)
            .option("checkpointLocation", folder)
            .trigger(**trigger)
            .start()
        )
        query.tally = listener
        return query

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to ``write_batch``, which must be idempotent."""

        def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
            # State is committed only if the batch is fully evaluated, so force that even when the write is a no-op.
            batch_df.persist().count()
            try:
                write_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        writer = stream.writeStream.outputMode("update").foreachBatch(
            materialize_and_write
        )
        return self.start(name, stream.sparkSession, writer)

    def clock(self, as_of: int) -> Callable[[], int]:
        """Return the clock used for state expiry: wall-clock time for continuous runs, otherwise ``as_of``."""
        return (
            (lambda: time.time_ns() // 1_000_000)
            if self.continuous
            else (lambda: as_of)
        )


def observe_counts(stream: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows that meet each condition, for the query's progress reports and for :func:`await_all`."""
    return stream.observe(
        "messages",
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def await_all(*queries: StreamingQuery) -> Counter:
    """Wait for all queries to terminate and return their total observed counts. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
        counts = sum((query.tally.total() for query in queries), Counter())
    if counts:
        logger.info("messages: %s", dict(counts))
    return counts
