import pytest
from pyspark.sql.functions import col

from shelfrank.llm.corpus import read_documents
from tests.compare import get_physical_plan


@pytest.mark.parametrize("files, is_shuffled", [(1, True), (2, False), (4, False)])
def test_repartitions_only_when_few_splits_are_nonempty(
    spark, tmp_path, configure, monkeypatch, files, is_shuffled
):
    monkeypatch.setattr("shelfrank.llm.corpus.core_count", lambda _: 4)
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    spark.range(0, 2_000, 1, files).select(col("id").alias("doc_id")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs_df = read_documents(spark, str(tmp_path))
    assert ("Exchange" in get_physical_plan(docs_df), docs_df.count()) == (
        is_shuffled,
        2_000,
    )
