"""Read and write raw CSV files as rows of the ``import_lines`` table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfrank.operators.skew import with_running_aggregates
from shelfrank.runtime import materialize, empty_dataframe, get_shuffle_partitions
from shelfrank.sources.schemas import SOURCE_SCHEMAS
from shelfrank.sources.store import find_paths


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read the files at ``paths[kind]`` as numbered lines for import, skipping missing paths.

    Large files are read in parallel splits. Each line number is the position within its split plus the
    line counts of the preceding splits, so no file has to be sorted or read by a single task.
    """
    split_keys = ["file_kind", "file_name", "split_start"]
    file_dfs = [
        spark.read.text(path).select(
            lit(kind).alias("file_kind"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").alias("line_text"),
        )
        for kind, path in paths.items()
        if find_paths(spark, path)
    ]
    if not file_dfs:
        return empty_dataframe(spark, SOURCE_SCHEMAS["import_lines"])
    lines = materialize(
        reduce(DataFrame.union, file_dfs).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        F.max("serial").alias("last_serial"), count("*").alias("last_line_no")
    )
    splits = with_running_aggregates(
        splits.withColumn("last_line_id", col("last_line_no")),
        [],
        split_keys,
        sums=["last_line_id"],
    )
    splits = with_running_aggregates(
        splits, split_keys[:2], split_keys[2:], sums=["last_line_no"]
    )

    offset_from_end = col("last_serial") - col("serial")
    return lines.join(splits, split_keys).select(
        (col("last_line_id") - offset_from_end).alias("line_id"),
        "file_name",
        "file_kind",
        (col("last_line_no") - offset_from_end).alias("line_no"),
        "line_text",
    )


def write_lines(lines: DataFrame, header: str, output_dir: str) -> None:
    """Write lines verbatim to a new directory as CSV files, each starting with ``header``."""
    spark = lines.sparkSession
    num_files = get_shuffle_partitions(spark)
    headers = spark.range(num_files).select(
        col("id").alias("file"), lit(header).alias("line_text")
    )
    bucketed_lines = lines.select(
        pmod(xxhash64("line_id"), lit(num_files)).alias("file"), "line_id", "line_text"
    )
    partitioned_lines = bucketed_lines.unionByName(
        headers, allowMissingColumns=True
    ).repartitionById(num_files, col("file").cast("int"))
    partitioned_lines.sortWithinPartitions(asc_nulls_first("line_id")).select(
        "line_text"
    ).write.text(output_dir)
