"""Versioned Parquet tables with atomic, idempotent writes.

Every write goes to a new version folder, which is committed only once Spark writes its ``_SUCCESS`` marker.
A job can therefore read the table it overwrites, an interrupted job exposes no partial data, and a given
version is never written twice. Each table supports one writer at a time. Folders are never deleted, since
readers may still be using them; ``outdated`` lists the folders that a retention policy can remove.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from shelfrank.functions.times import period_index
from shelfrank.operators.skew import lookup_join
from shelfrank.settings import DAY_MS

_DAY = "epoch_day"


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern on any Hadoop-compatible file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return bool(find_paths(spark, f"{folder}/_SUCCESS"))


def write_small_file(spark: SparkSession, file_path: str, text: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(file_path)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class _VersionedTable:
    """Base class for versioned tables. ``initial`` supplies the schema and the contents before the first write.

    Folders are named ``<version>-<attempt>``, so a write can locate its folder without listing the others.
    If ``time_column`` (epoch milliseconds) is set, each folder is partitioned by day.
    """

    def __init__(self, path: str, initial: DataFrame, time_column: str | None = None):
        self.path = path
        self.initial = initial
        self.time_column = time_column
        self.spark = initial.sparkSession

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return list(self._folders())

    def _folders(self) -> dict[int, str]:
        folders = [
            marker.rpartition("/")[0]
            for marker in sorted(find_paths(self.spark, f"{self.path}/*/_SUCCESS"))
        ]
        return {
            int(folder.rpartition("/")[2].partition("-")[0]): folder
            for folder in folders
        }

    def _folder_of(self, version: int, suffix: str = "") -> tuple[str, bool]:
        """Return ``(folder, is_committed)`` for the version's committed attempt, or else its next unused attempt."""
        for attempt in count():
            folder = f"{self.path}/{version:010d}-{attempt}{suffix}"
            if (
                is_committed := is_write_complete(self.spark, folder)
            ) or not find_paths(self.spark, folder):
                return folder, is_committed

    def _load(self, *folders: str, on_days: Column | None = None) -> DataFrame:
        if not self.time_column:
            return self.spark.read.schema(self.initial.schema).parquet(*folders)
        reader = self.spark.read.schema(
            StructType(list(self.initial.schema)).add(_DAY, "long")
        )
        df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
        return (df if on_days is None else df.filter(on_days)).drop(_DAY)

    def _write_once(
        self, df: DataFrame, version: int | None = None, suffix: str = ""
    ) -> DataFrame:
        folder, is_committed = self._folder_of(
            max(self.numbers(), default=-1) + 1 if version is None else version, suffix
        )
        if not is_committed:
            df = df.select(*self.initial.columns).to(self.initial.schema.toNullable())
            if self.time_column:
                df = df.withColumn(
                    _DAY, period_index(col(self.time_column), DAY_MS)
                ).hint("rebalance", _DAY)
            df.write.parquet(folder, partitionBy=_DAY if self.time_column else None)
        return self._load(folder)


class SnapshotTable(_VersionedTable):
    """A table in which every write is a full snapshot."""

    _APPLIED = "-applied-"

    def read(self) -> DataFrame:
        folders = list(self._folders().values())
        return self._load(folders[-1]) if folders else self.initial

    def replace(self, df: DataFrame, applied: int | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot, conformed to the table's schema, and return the stored rows.

        ``applied`` is the ID of the last change batch included in ``df``. It is committed atomically with the data.
        """
        return self._write_once(
            df, suffix="" if applied is None else f"{self._APPLIED}{applied}"
        )

    def last_applied(self) -> int:
        """Return the ID of the last change batch recorded by a snapshot, or -1 if there is none."""
        return max(
            (int(folder.rpartition(self._APPLIED)[2]) for folder in self._recording()),
            default=-1,
        )

    def outdated(self) -> list[str]:
        retained = self._recording()[-1:]
        return [
            folder
            for folder in list(self._folders().values())[:-1]
            if folder not in retained
        ]

    def _recording(self) -> list[str]:
        return [
            folder
            for folder in self._folders().values()
            if self._APPLIED in folder.rpartition("/")[2]
        ]


class PatchedTable:
    """A merge-on-read :class:`SnapshotTable` that can replace all rows for selected keys without a full rewrite.

    A patch writes the new rows together with a marker for each replaced key, so keys are replaced atomically.
    Readers merge up to ``rewrite_every`` patches, at which point they are compacted into a new snapshot.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        keys: Sequence[str],
        rewrite_every: int = 16,
    ):
        empty_patch = initial.limit(0).withColumns(
            {"_is_marker": lit(False), "_patch": lit(0).cast("long")}
        )
        self.snapshot = SnapshotTable(path, initial)
        self.patches = AppendTable(f"{path}-patches", empty_patch)
        self.keys = list(keys)
        self.rewrite_every = rewrite_every

    def read(self) -> DataFrame:
        pending_ids = self._pending()
        base = self.snapshot.read()
        if not pending_ids:
            return base
        patches = self.patches.batches(*pending_ids)
        latest = (
            patches.filter("_is_marker")
            .groupBy(*self.keys)
            .agg(F.max("_patch").alias("_patch"))
        )
        updates = patches.filter(~col("_is_marker")).join(
            latest, [*self.keys, "_patch"], "left_semi"
        )
        return (
            lookup_join(base, latest, self.keys, "left_anti")
            .select(*base.columns)
            .union(updates.select(*base.columns))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot that supersedes all patches, and return the stored rows."""
        return self.snapshot.replace(df, max(self.patches.numbers(), default=None))

    def patch(
        self,
        df: DataFrame,
        affected_keys: DataFrame,
        expire: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows for ``affected_keys`` with those in ``df``, if any. Compaction applies ``expire``."""
        patch_id = max(self.patches.numbers(), default=-1) + 1
        markers = affected_keys.select(*self.keys, lit(True).alias("_is_marker"))
        changes = df.withColumn("_is_marker", lit(False)).unionByName(
            markers, allowMissingColumns=True
        )
        self.patches.append(changes.withColumn("_patch", lit(patch_id)), patch_id)
        if len(self._pending()) >= self.rewrite_every:
            self.replace(expire(self.read()))

    def outdated(self) -> list[str]:
        """List old snapshot and compacted patch folders. The last compacted patch is kept to continue numbering."""
        applied = self.snapshot.last_applied()
        compacted = [
            folder
            for patch_id, folder in self.patches._folders().items()
            if patch_id < applied
        ]
        return self.snapshot.outdated() + compacted

    def _pending(self) -> list[int]:
        applied = self.snapshot.last_applied()
        return [patch_id for patch_id in self.patches.numbers() if patch_id > applied]


class AppendTable(_VersionedTable):
    """An append-only table written in batches. Its initial rows are read from their source and never copied."""

    def read(self, since_ms: int | None = None) -> DataFrame:
        """Read all rows, or only those at or after ``since_ms``, pruning earlier day partitions."""
        if since_ms is None:
            return self._read()
        return self._read(col(_DAY) >= since_ms // DAY_MS).filter(
            col(self.time_column) >= since_ms
        )

    def read_days(self, days: Sequence[int]) -> DataFrame:
        """Read the rows for the given epoch days, pruning all other partitions."""
        return self._read(col(_DAY).isin(*days)).filter(
            period_index(col(self.time_column), DAY_MS).isin(*days)
        )

    def _read(self, on_days: Column | None = None) -> DataFrame:
        folders = self._folders().values()
        return (
            self.initial.unionByName(self._load(*folders, on_days=on_days))
            if folders
            else self.initial
        )

    def batches(self, *batch_ids: int) -> DataFrame:
        folders = self._folders()
        return self._load(*[folders[batch_id] for batch_id in batch_ids])

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch unless ``batch_id`` is already committed, and return the stored batch."""
        return self._write_once(df, batch_id)


class SharedAppendTable:
    """A multi-writer :class:`AppendTable` in which each writer has its own sequence of batch IDs."""

    def __init__(self, path: str, initial: DataFrame, time_column: str | None = None):
        self.path = path
        self.initial = initial
        self.time_column = time_column

    def part(self, writer: str) -> AppendTable:
        return AppendTable(
            f"{self.path}/{writer}", self.initial.limit(0), self.time_column
        )

    def read(self, since_ms: int | None = None) -> DataFrame:
        writers = [
            folder.rpartition("/")[2]
            for folder in find_paths(self.initial.sparkSession, f"{self.path}/*")
        ]
        initial = (
            self.initial
            if since_ms is None
            else self.initial.filter(col(self.time_column) >= since_ms)
        )
        return reduce(
            DataFrame.unionByName,
            [self.part(writer).read(since_ms) for writer in writers],
            initial,
        )


class KeyedTable(_VersionedTable):
    """A table with one row per key, maintained by micro-batch upserts.

    A batch normally writes only its changed rows. The first batch in each interval of ``rewrite_every``
    batches compacts the whole table instead, which caps the number of folders a reader merges. ``expire``
    removes expired data from a DataFrame; it runs on every read, and therefore also during compaction.
    """

    def __init__(
        self,
        path: str,
        empty_df: DataFrame,
        keys: Sequence[str],
        expire: Callable[[DataFrame], DataFrame] = lambda df: df,
        rewrite_every: int = 32,
    ):
        super().__init__(
            path,
            empty_df.withColumns(
                {"_deleted": lit(False), "_batch": lit(0).cast("long")}
            ),
        )
        self.columns = empty_df.columns
        self.keys = list(keys)
        self.expire = expire
        self.rewrite_every = rewrite_every

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch ID."""
        return self.expire(self.as_stored(before))

    def as_stored(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include expired data that has not been deleted yet."""
        folders = self._in_use(before).values()
        df = self._load(*folders) if folders else self.initial
        if len(folders) > 1:
            values = struct(*[name for name in df.columns if name not in self.keys])
            latest = df.groupBy(*self.keys).agg(
                max_by(values, "_batch").alias("latest")
            )
            df = latest.select(*self.keys, "latest.*")
        return df.filter(~col("_deleted")).select(*self.columns)

    def upsert(
        self, changes: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Upsert ``changes`` by key, deleting the keys whose rows match the ``delete`` condition."""
        df = changes.select(
            *self.columns, (lit(False) if delete is None else delete).alias("_deleted")
        )
        if not any(
            self._same_rewrite(batch_id, earlier_id)
            for earlier_id in self._in_use(batch_id)
        ):
            unchanged = self.read(batch_id).join(df, self.keys, "left_anti")
            df = df.filter(~col("_deleted")).unionByName(
                unchanged.withColumn("_deleted", lit(False))
            )
        self._write_once(df.withColumn("_batch", lit(batch_id)), batch_id)

    def outdated(self) -> list[str]:
        """List the folders that are not needed to read the table or to retry the last batch."""
        folders = self._folders()
        retained = self._in_use(max(folders, default=0)) | self._in_use(None)
        return [
            folder for batch_id, folder in folders.items() if batch_id not in retained
        ]

    def _in_use(self, before: int | None) -> dict[int, str]:
        """Return the folders of the last compaction and subsequent batches, keyed by batch ID.

        Avoids a full listing when batch ``before - 1`` is committed, as it is for a stream's next batch.
        """
        if before and self._folder_of(before - 1)[1]:
            batch_ids = range(
                (before - 1) // self.rewrite_every * self.rewrite_every, before
            )
            candidates = {batch_id: self._folder_of(batch_id) for batch_id in batch_ids}
            return {
                batch_id: folder
                for batch_id, (folder, is_committed) in candidates.items()
                if is_committed
            }
        folders = {
            batch_id: folder
            for batch_id, folder in self._folders().items()
            if before is None or batch_id < before
        }
        latest_id = max(folders, default=0)
        return {
            batch_id: folder
            for batch_id, folder in folders.items()
            if self._same_rewrite(batch_id, latest_id)
        }

    def _same_rewrite(self, batch_id: int, other_id: int) -> bool:
        return batch_id // self.rewrite_every == other_id // self.rewrite_every
