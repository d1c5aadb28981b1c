"""Access to a shop's tables: read-only sources overlaid with stored job output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank.operators.lists import LIST_KEY
from shelfrank.runtime import core_count, new_shared_path, empty_dataframe
from shelfrank.settings import DAY_MS, POPULARITY_DAYS
from shelfrank.sources.schemas import SOURCE_SCHEMAS
from shelfrank.sources.store import (
    AppendTable,
    PatchedTable,
    SharedAppendTable,
    SnapshotTable,
)

_STREAM_BYTES_PER_CORE = 256 * 2**20


class Shop:
    """Entry point for reading and writing a shop's tables.

    ``data_dir`` is read-only and holds the source tables as ``<name>.parquet`` files or directories.
    Jobs write under ``store_dir``, and a table stored there takes precedence over its source.
    Jobs that share both directories therefore see each other's output.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.is_scratch = not store_dir
        self.store_dir = (
            str(store_dir).rstrip("/") if store_dir else new_shared_path(spark, "store")
        )

    def source(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def source_stream(self, name: str) -> DataFrame:
        """Stream a source table, processing any backlog in size-limited micro-batches and picking up new files."""
        batch_bytes = core_count(self.spark) * _STREAM_BYTES_PER_CORE
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source rejects a single-file path, but accepts a glob matching a file or directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def path(self, name: str) -> str:
        return f"{self.store_dir}/{name}"

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.path(name), empty_dataframe(self.spark, schema))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a snapshot table with the data and schema of ``df``, and return the stored rows."""
        return SnapshotTable(self.path(name), df).replace(df)

    def overwrite_folder(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet directory that external tools can also read, and return the stored rows."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.path(name), empty_dataframe(self.spark, schema))

    @property
    def log(self) -> SharedAppendTable:
        return SharedAppendTable(
            self.path("behavior_log"), self.source("behavior_log"), "event_ms"
        )

    def recent_log(self, as_of: int, lookback_days: int = POPULARITY_DAYS) -> DataFrame:
        """Read the behavior log starting ``lookback_days`` before ``as_of``, with no upper bound."""
        return self.log.read(as_of - lookback_days * DAY_MS)

    @property
    def catalog(self) -> SnapshotTable:
        return SnapshotTable(self.path("shop_items"), self.source("shop_items"))

    @property
    def tags(self) -> SnapshotTable:
        return SnapshotTable(
            self.path("item_tags"),
            self.source("item_tags").drop("tag_id", "updated_at"),
        )

    @property
    def accounts(self) -> SnapshotTable:
        return SnapshotTable(self.path("accounts"), self.source("accounts"))

    def lists(self, kind: str) -> SnapshotTable | PatchedTable:
        """Return the serving list table for ``kind``. Each kind is stored separately and overwritten independently.

        Candidate lists change for only a few users at a time, so they also support incremental patches.
        """
        entries = self.source("serving_lists").filter(col("list_kind") == kind)
        path = self.path(f"serving_lists/{kind}")
        return (
            PatchedTable(path, entries, LIST_KEY)
            if kind == "candidates"
            else SnapshotTable(path, entries)
        )

    def vectors(self, kind: str) -> DataFrame:
        """Read the precomputed ``user`` or ``item`` vectors as ``<kind>_id, embedding, model_version``."""
        vectors = self.source("tower_vectors").filter(col("owner_kind") == kind)
        return vectors.select(
            col("owner_id").alias(f"{kind}_id"), "embedding", "model_version"
        )
