"""Spark session setup, shared storage for intermediate results, and partitioning and query plan helpers."""

import math
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, xxhash64

CHECKPOINT_DIR = "spark.checkpoint.dir"
# A task can group and sort this many narrow rows without spilling them to disk.
ROWS_PER_TASK = 1_000_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("shelfrank").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder on storage that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. The path is not created until it is written to."""
    return f"{get_shared_dir(spark)}/shelfrank/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, purpose: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write ``rows`` to Parquet and read them back.

    Columnar storage is much more compact than a row-based checkpoint.
    Use this in iterative algorithms, where a checkpoint's size estimate squares on each iteration.
    """
    path = new_shared_path(rows.sparkSession, purpose)
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so that each expression is evaluated only once per row.

    Spark pushes a filter below a projection by inlining the projected expressions. It cannot push a filter on
    a generator's output, so the columns are passed through a single-row generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *other_cols, inline(array(struct(*columns)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the maximum useful number of tasks for a single stage on this cluster."""
    return 4 * max(get_shuffle_partitions(spark), core_count(spark))


def repartition_by_keys(rows: DataFrame, *keys: str, most_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` at full shuffle parallelism before a compute-heavy stage with a small input.

    Adaptive query execution sizes partitions by input bytes and would give such a stage too few tasks.
    ``most_rows`` is an upper bound on the row count, used to add partitions so that each fits in memory.
    """
    return rows.repartition(
        max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(most_rows / ROWS_PER_TASK),
        ),
        *keys,
    )


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but force the shuffle Spark would skip after a groupBy or join on ``keys``."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), xxhash64(*keys))


def ensure_scan_parallelism(
    scan: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a file scan before expensive per-row work, but only if it has fewer partitions than cores.

    A streaming DataFrame has no partition count, so pass the equivalent batch DataFrame as ``like``.
    """
    num_cores = core_count(scan.sparkSession)
    num_partitions = (scan if like is None else like).rdd.getNumPartitions()
    return scan.repartition(num_cores, key) if num_partitions < num_cores else scan
