"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs`` and returns the same columns, passing extra
columns through unchanged. The last stage adds ``copy``. Every stage returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, length, lit, sequence

from shelfrank.llm.boilerplate import remove_boilerplate
from shelfrank.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.language_id import fit_language_model, identify_languages
from shelfrank.llm.mixing import mix_sources, round_robin_weights
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.reports import MIX_BUDGET, MIX_WEIGHTS
from shelfrank.llm.words import with_word_counts
from shelfrank.runtime import materialize_as_parquet

MIN_LANGUAGE_SCORE = 0.3
MIN_FAMILIARITY = 0.3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pipeline_stage(*added_columns: str) -> Callable[[Stage], Stage]:
    """Decorate a stage so that it returns its input columns plus ``added_columns``.

    Extra input columns are temporarily renamed so that the stage cannot overwrite them.
    """

    def decorator(stage_fn: Stage) -> Stage:
        @wraps(stage_fn)
        def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            aliases = [
                name if name in DOCUMENT_COLUMNS else f"extra_{i}"
                for i, name in enumerate(docs.columns)
            ]
            retained = [
                (alias, name)
                for alias, name in zip(aliases, docs.columns)
                if name.lower() not in added_columns
            ]
            result = stage_fn(spark, docs.toDF(*aliases), sf_dir)
            return result.select(
                *(col(alias).alias(name) for alias, name in retained), *added_columns
            )

        return wrapper

    return decorator


def _with_clean_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", col("clean_text")).withColumn(
        "n_chars", length("text").cast("long")
    )


@_pipeline_stage()
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents, filter out unknown languages and fill in missing labels.

    A document is dropped if its best language has a low score (an ambiguous prediction) or low familiarity (e.g. an
    unseen language or random letters). Null texts and texts without letters are always dropped. If no document is
    labelled, nothing else is dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("score") >= MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    return (
        identify_languages(docs, model)
        .filter(is_known)
        .withColumn("lang", coalesce("lang", "lang_pred"))
    )


@_pipeline_stage()
def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many distinct pages of a source. Documents are kept even if they become empty.

    Duplicate pages count once, so a heavily duplicated text reaches the next stage, which keeps one copy.
    """
    return _with_clean_text(remove_boilerplate(docs, count_copies=False))


@_pipeline_stage()
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, and of rows with one id, keep one. Wordless documents all stay."""
    return drop_near_duplicates(docs)


@_pipeline_stage()
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the matching spans from the rest."""
    return _with_clean_text(
        find_contamination(docs, read_benchmark(spark, sf_dir)).filter(
            ~col("contaminated")
        )
    )


@_pipeline_stage("copy")
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the default mix, with one row per document ``copy`` (1-based). Documents without words are excluded."""
    mixed = mix_sources(
        with_word_counts(docs),
        round_robin_weights(*MIX_WEIGHTS),
        size="n_words",
        budget=MIX_BUDGET,
    )
    return mixed.documents.filter(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
