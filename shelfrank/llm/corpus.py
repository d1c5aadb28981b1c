"""Readers for the corpus tables: ``documents`` (training data) and ``benchmark`` (test items to exclude from it)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfrank.runtime import core_count

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the file layout would leave more than half of the cores idle.

    Only non-empty partitions count: a file with a single row group is read by one task regardless of its size.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    num_cores = core_count(spark)
    if (
        len(docs.inputFiles()) >= num_cores
        or 2 * docs.select(spark_partition_id()).distinct().count() >= num_cores
    ):
        return docs
    return docs.repartition(num_cores, "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
