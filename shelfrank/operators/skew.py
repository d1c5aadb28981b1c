"""Skew-aware joins and running aggregates.

Each operator first estimates key frequencies. Keys too large for one task are split, and all others use
a regular join or window. The estimate only affects partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import index_range
from shelfrank.runtime import (
    materialize,
    get_max_parallelism,
    get_shuffle_partitions,
    repartition_by_keys,
)

HOT_KEY_ROWS_CONF = "spark.shelfrank.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_ROWS_CONF = "spark.shelfrank.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
CHUNK_COL = "_piece"
SALT_COL = "_copy"

# Limits how much is collected and broadcast. Any key beyond this limit has under 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too large for one task, mapped to the number of tasks each needs."""

    keys: Sequence[str]
    tasks: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def holds_row(self) -> Column:
        """Return whether a row's key is hot."""
        return xxhash64(*self.keys).isin(list(self.tasks))

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add ``_tasks``, the task count for each row's key (1 for non-hot keys)."""
        table = pa.table(
            {"_key_hash": list(self.tasks), "_tasks": list(self.tasks.values())}
        )
        task_counts = broadcast(df.sparkSession.createDataFrame(table))
        joined = df.withColumn("_key_hash", xxhash64(*self.keys)).join(
            task_counts, "_key_hash", "left"
        )
        return joined.select(*df.columns, coalesce("_tasks", lit(1)).alias("_tasks"))

    def with_salt(self, df: DataFrame) -> DataFrame:
        """Add ``_salt``, distributing hot-key rows by content hash so that task retries are deterministic."""
        salt = when(col("_tasks") > 1, pmod(xxhash64(*df.columns), "_tasks")).otherwise(
            0
        )
        return self.with_tasks(df).select(*df.columns, salt.cast("int").alias("_salt"))

    def with_every_salt(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``_salt`` that :meth:`with_salt` can assign to its key."""
        return (
            self.with_tasks(df)
            .withColumn("_salt", explode(index_range(col("_tasks"))))
            .drop("_tasks")
        )


@dataclass(frozen=True)
class SaltedPartitioning:
    """A partitioning of up to ``most_rows`` rows, shared across steps so that they are shuffled only once.

    A hot key's rows are replicated for each ``SALT_COL`` value, and rows joined to them are salted to match.
    """

    hot: HotKeys
    most_rows: int = 0

    @property
    def columns(self) -> list[str]:
        return [*self.hot.keys, SALT_COL] if self.hot else list(self.hot.keys)

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows for every salt, then repartition."""
        return self.keep(
            self.hot.with_every_salt(df).withColumnRenamed("_salt", SALT_COL)
            if self.hot
            else df
        )

    def keep(self, partitioned: DataFrame) -> DataFrame:
        """Reapply this partitioning. Spark skips the shuffle if it knows the partitioning was preserved."""
        return repartition_by_keys(partitioned, *self.columns, most_rows=self.most_rows)

    def join_groups(
        self,
        left: DataFrame,
        partitioned: DataFrame,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        how: str,
    ) -> DataFrame:
        """Join ``left`` to the ``aggregates`` of ``partitioned``. ``keys`` may be a superset of the partition keys."""
        aliases = {name: f"_group_{name}" for name in (*keys, *self.columns)}
        groups = (
            self.keep(partitioned)
            .groupBy(*aliases)
            .agg(*aggregates)
            .withColumnsRenamed(aliases)
        )
        left = self.keep(
            self.hot.with_salt(left).withColumnRenamed("_salt", SALT_COL)
            if self.hot
            else left
        )
        # Spark partitions by every equi-join key, so match the extra keys as single-value ranges to avoid a shuffle.
        join_conditions = [
            (
                col(name) == col(alias)
                if name in self.columns
                else col(name).between(col(alias), col(alias))
            )
            for name, alias in aliases.items()
        ]
        return left.join(groups.hint("merge"), join_conditions, how).drop(
            SALT_COL, *aliases.values()
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> HotKeys:
    """Estimate which keys are hot, assuming each row expands to about ``fan_out`` rows."""
    return find_hot_keys_batch([(df, keys, fan_out)])[0]


def find_hot_keys_batch(
    tables: Sequence[tuple[DataFrame, Sequence[str], int]],
) -> list[HotKeys]:
    """Run :func:`find_hot_keys` for several ``(df, keys, fan_out)`` tuples in a single pass."""
    spark = tables[0][0].sparkSession
    hot_key_threshold = int(
        spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )

    def sample_keys(
        index: int, df: DataFrame, keys: Sequence[str], fan_out: int
    ) -> DataFrame:
        rows_per_task = max(1.0, hot_key_threshold / fan_out)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_task)
        sampled = df.select(*keys).sample(fraction, seed=0)
        return sampled.select(
            lit(index), xxhash64(*keys), lit(fraction * rows_per_task)
        ).toDF("table", "key", "task")

    samples = reduce(
        DataFrame.union,
        [sample_keys(index, *table) for index, table in enumerate(tables)],
    )
    task_estimates = samples.groupBy("table", "key").agg(
        (count("*") / F.max("task")).alias("tasks")
    )
    hottest_keys = (
        task_estimates.filter(col("tasks") > 1)
        .orderBy(desc("tasks"))
        .limit(_MAX_HOT_KEYS * len(tables))
        .collect()
    )
    max_tasks = get_max_parallelism(spark)
    return [
        HotKeys(
            keys,
            {
                key_hash: min(max_tasks, math.ceil(tasks) + 1)
                for table_index, key_hash, tasks in hottest_keys
                if table_index == index
            },
        )
        for index, (_, keys, _) in enumerate(tables)
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    fan_out: int = 1,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``left`` and replicating only their rows in ``right``.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``, or
    pass precomputed hot keys as ``hot``. A join with ``fan_out`` above 1 is shuffled at full parallelism,
    regardless of its estimated input size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot repeat its right side")
    join_keys = list(keys)
    if hot is None:
        hot = find_hot_keys(left if keys_like is None else keys_like, keys, fan_out)
    if hot:
        left = hot.with_salt(left)
        right = hot.with_every_salt(right)
        join_keys = [*keys, "_salt"]
    if fan_out > 1:
        left = repartition_by_keys(left, *join_keys)
        right = right.hint("merge")
    return left.join(right, join_keys, how).drop("_salt")


def join_groups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    how: str = "inner",
    *,
    fan_out: int,
    hot: HotKeys | None = None,
    placement: SaltedPartitioning | None = None,
) -> DataFrame:
    """Run :func:`salted_join` against the per-key ``aggregates`` of ``right``. Meant for large aggregates such as lists.

    Hot-key rows are replicated before grouping, so that the aggregation and the join share one shuffle.
    If ``right`` is already partitioned by ``placement``, that partitioning is reused.
    """
    if placement:
        return placement.join_groups(left, right, keys, aggregates, how)
    join_keys = list(keys)
    if hot is None:
        hot = find_hot_keys(left, keys, fan_out)
    if hot:
        left = hot.with_salt(left)
        right = hot.with_every_salt(right)
        join_keys = [*keys, "_salt"]
    return salted_join(
        left,
        right.groupBy(*join_keys).agg(*aggregates),
        join_keys,
        how,
        fan_out=fan_out,
        hot=HotKeys(join_keys, {}),
    )


def _is_small(df: DataFrame, most_rows: int | None) -> bool:
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if most_rows is None else most_rows) <= broadcast_threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a stored table of narrow rows and add a broadcast hint if it is within the row threshold."""
    return broadcast(df) if _is_small(df, None) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    most_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a narrow lookup table, broadcasting it if small and salting otherwise.

    The lookup table is counted unless ``most_rows`` gives an upper bound on its row count.
    """
    if _is_small(lookup_df, most_rows):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, hot=hot)


def split_hot_keys(
    df: DataFrame, hot: HotKeys, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return the non-hot rows, and the hot-key rows range-partitioned into chunks by key and ``order_by``."""
    with_task_counts = hot.with_tasks(df)
    non_hot_df, hot_df = (
        with_task_counts.filter(condition).drop("_tasks")
        for condition in (col("_tasks") == 1, col("_tasks") > 1)
    )
    return non_hot_df, _cut(
        hot_df,
        min(sum(hot.tasks.values()), get_max_parallelism(df.sparkSession)),
        [*hot.keys, *order_by],
    )


def _cut(
    df: DataFrame, num_partitions: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``CHUNK_COL``, a chunk ID that increases with ``order_by``.

    The result is materialized so that all downstream steps and task retries see the same chunk
    boundaries.
    """
    return materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            CHUNK_COL, spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace the named columns with their running sum or maximum per key, including the current row.

    A hot key's chunks are aggregated in parallel, then combined with the totals of the preceding chunks.
    If ``keys`` is empty, the whole DataFrame is treated as one hot key.
    """
    aggregates = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    def accumulate(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )

    def accumulate_chunks(chunks: DataFrame, *partition_cols: str) -> DataFrame:
        # Small enough to broadcast: at most one row per hot key plus one per chunk boundary.
        chunk_totals = chunks.groupBy(*partition_cols, CHUNK_COL).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        )
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(CHUNK_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_struct = struct(
            *[
                agg_fn(name).over(preceding_window).alias(name)
                for name, agg_fn in aggregates.items()
            ]
        )
        prefix_totals = broadcast(
            chunk_totals.select(
                *partition_cols, CHUNK_COL, prefix_struct.alias("_before")
            )
        )
        prefix = col("_before")
        combined = (
            accumulate(chunks, *keys, CHUNK_COL)
            .join(prefix_totals, [*partition_cols, CHUNK_COL])
            .withColumns(
                {
                    name: coalesce(col(name) + prefix[name], name, prefix[name])
                    for name in sums
                }
                | {name: greatest(name, prefix[name]) for name in maxima}
            )
        )
        return combined.select(*df.columns)

    if not keys:
        return accumulate_chunks(
            _cut(df, get_shuffle_partitions(df.sparkSession), order_by)
        )
    if hot is None:
        hot = find_hot_keys(df if keys_like is None else keys_like, keys)
    if not hot:
        return accumulate(df, *keys)
    non_hot_df, hot_chunks = split_hot_keys(df, hot, order_by)
    # Wrap the keys in a struct to make the join null-safe.
    return accumulate(non_hot_df, *keys).unionByName(
        accumulate_chunks(hot_chunks.withColumn("_key", struct(*keys)), "_key")
    )
