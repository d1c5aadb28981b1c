"""Runnable reports. Each applies one operator to all documents in ``data_dir`` and returns one row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfrank.llm import personal_data_candidates, secret_scan
from shelfrank.llm.boilerplate import remove_boilerplate
from shelfrank.llm.corpus import read_benchmark, read_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.language_id import fit_language_model, identify_languages
from shelfrank.llm.license_notices import generate_training_paragraphs
from shelfrank.llm.licenses import find_licenses, fit_license_model
from shelfrank.llm.mixing import mix_sources, round_robin_weights
from shelfrank.llm.near_duplicates import cluster_near_duplicates
from shelfrank.llm.personal_data import find_personal_data, fit_personal_data_model
from shelfrank.llm.personal_data_examples import generate_training_examples
from shelfrank.llm.spot_signatures import cluster_fingerprints, with_fingerprints
from shelfrank.llm.token_counts import tokenizer_path, with_token_counts
from shelfrank.llm.words import with_word_counts

# Default mix: weights assigned to sources round-robin, and the budget as a multiple of the corpus size.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    budget: float = MIX_BUDGET,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Report how many words the default mix samples from each document, with its source's size and target."""
    docs = with_word_counts(read_documents(spark, data_dir))
    weights = round_robin_weights(*MIX_WEIGHTS)
    mix = mix_sources(
        docs, weights, size="n_words", budget=budget, max_copies=max_copies, seed=seed
    )
    doc_copies = mix.documents.select(
        "doc_id", col("source").alias("own"), col("n_words").alias("size"), "copies"
    )
    docs_with_quota = doc_copies.join(
        broadcast(mix.quotas), col("own").eqNullSafe(col("source")), "left"
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return docs_with_quota.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Each document's group of near duplicates on five-word shingles, and whether it is the one to keep."""
    return cluster_near_duplicates(read_documents(spark, data_dir), threshold=threshold)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4_096,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    docs = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path(tokenizer, tokenizer_dir)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return docs.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def without_boilerplate(
    spark: SparkSession, data_dir: str, *, max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Return each document's text after removing lines repeated across many pages of the same source."""
    cleaned_docs = remove_boilerplate(
        read_documents(spark, data_dir), max_ratio=max_ratio, min_pages=min_pages
    )
    return cleaned_docs.select(
        "doc_id", "source", "n_lines", "n_removed", col("clean_text").alias("text")
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 13, max_coverage: float = 0.05
) -> DataFrame:
    """Report each document's n-gram overlap with the benchmark, with a digest of the matched item ids."""
    docs = read_documents(spark, data_dir)
    benchmark_items = read_benchmark(spark, data_dir)
    annotated_docs = find_contamination(
        docs, benchmark_items, window=window, max_coverage=max_coverage
    )
    n_items = size("items").cast("long").alias("n_items")
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    return annotated_docs.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the fixed-rule matches."""
    annotated_docs = secret_scan.find_secrets(read_documents(spark, data_dir))
    rule_spans = F.filter(
        "secrets", lambda span: span["kind"].isin(*secret_scan.FIXED_KINDS)
    )
    return _span_report(
        annotated_docs,
        col("secrets"),
        rule_spans,
        secret_scan.KINDS,
        secret_scan.FIXED_KINDS,
    )


def license_families(
    spark: SparkSession, data_dir: str, *, labelled_dir: str | None = None
) -> DataFrame:
    """Report each document's licenses and notices, using a model trained on ``labelled_dir`` or built-in examples."""
    model = fit_license_model(
        spark.read.parquet(labelled_dir)
        if labelled_dir
        else generate_training_paragraphs(spark)
    )
    return find_licenses(read_documents(spark, data_dir), model).select(
        "doc_id", "license", "licenses", "notices"
    )


def same_stories(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents with near-duplicate body text, ignoring surrounding boilerplate."""
    return cluster_fingerprints(
        with_fingerprints(read_documents(spark, data_dir)), threshold=threshold
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, *, labelled_dir: str | None = None
) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the fixed rules find.

    The model learns from the labelled texts in ``labelled_dir``, or else from the built-in ones.
    """
    model = fit_personal_data_model(
        spark.read.parquet(labelled_dir)
        if labelled_dir
        else generate_training_examples(spark)
    )
    annotated_docs = find_personal_data(read_documents(spark, data_dir), model)
    spans = col("personal_data")
    rule_spans = F.filter(spans, lambda span: span["by_rule"])
    return _span_report(
        annotated_docs,
        spans,
        rule_spans,
        personal_data_candidates.KINDS,
        ("email", "ip", "card", "phone"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _span_report(
    docs: DataFrame,
    spans: Column,
    rule_spans: Column,
    kinds: Sequence[str],
    kinds_to_count: Sequence[str],
) -> DataFrame:
    """Build a report listing spans as ``kind:start:end``, sorted by start and then by position in ``kinds``."""

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(span["start"], rank, span["end"], label.alias("label"))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            sort_array(transform(span_array, to_sortable_entry))["label"], ","
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_rule_spans, kinds_to_count),
        digest,
        format_spans(spans).alias("spans"),
    )
