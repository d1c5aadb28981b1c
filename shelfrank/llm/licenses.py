"""Detect license notices by classifying each paragraph and confirming the prediction with template matching."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfrank.llm.license_notices import TEMPLATES, UNKNOWN
from shelfrank.llm.rows import with_arrow_columns, text_of
from shelfrank.llm.softmax_regression import (
    SoftmaxRegression,
    SparseRows,
    fit_softmax_regression,
)
from shelfrank.llm.words import (
    LETTERS_AND_DIGITS,
    ROLLING_HASH_BASE,
    sorted_unique,
    split_unicode_words,
)

# A paragraph is a line plus any preceding lines that were hard-wrapped mid-sentence.
_PARAGRAPH = re.compile(
    r"(?:[^\n]{40,100}+(?<![.!?])(?<![.!?]\r)\n(?=[^\n\w]*+\w))*+[^\n]+"
)
# One in every N paragraphs is held out for calibration.
_HOLDOUT_INTERVAL = 5
_NOTICE_SCHEMA = "struct<family: string, start: int, end: int, probability: double, similarity: double, confirmed: boolean>"


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over the hashed word unigrams and bigrams in ``vocabulary``. The first family is ``unknown``."""

    families: tuple[str, ...]
    vocabulary: pd.Index
    classifier: SoftmaxRegression


def fit_license_model(
    labelled_df: DataFrame, *, max_paragraphs: int = 20_000
) -> LicenseModel:
    """Fit a classifier on ``text, family`` rows, where a null or ``unknown`` family means no listed license.

    Samples up to ``max_paragraphs`` distinct rows by hash and holds out a fifth of them to calibrate the
    probabilities and the bias toward ``unknown``. With no training data, the model always predicts ``unknown``.
    """
    paragraphs_df = labelled_df.select(
        text_of("text").alias("text"), coalesce("family", lit(UNKNOWN)).alias("family")
    )
    hashed_df = paragraphs_df.distinct().withColumn("draw", xxhash64("text"))
    examples = hashed_df.orderBy("draw", "family").limit(max_paragraphs).toArrow()
    family_names = examples["family"].to_pylist()
    families = (UNKNOWN, *sorted(set(family_names) - {UNKNOWN}))
    labels = np.array([families.index(name) for name in family_names], np.int64)
    is_holdout = examples["draw"].to_numpy() % _HOLDOUT_INTERVAL == 0

    row_ids, keys = _hash_ngrams(examples["text"].combine_chunks())
    vocabulary = pd.Index(sorted_unique(keys[~is_holdout[row_ids]]))
    features = _vectorize_ngrams(row_ids, keys, vocabulary, len(labels))
    classifier = fit_softmax_regression(
        features.subset(~is_holdout),
        labels[~is_holdout],
        len(families),
        len(vocabulary),
    )
    return LicenseModel(
        families,
        vocabulary,
        classifier.calibrated(features.subset(is_holdout), labels[is_holdout], 0),
    )


def find_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Classify every paragraph and add ``notices``, ``licenses`` and ``license`` columns.

    ``notices`` lists the paragraphs with a notice probability above 0.5, each with its predicted ``family``,
    ``start, end, probability`` and ``similarity``. Similarity is the highest fraction of a template's unigrams and
    bigrams found in the paragraph, across the family's templates. At ``min_similarity`` or above it is ``confirmed``.

    ``licenses`` holds the confirmed families, sorted. ``license`` is the most probable one, with ties broken by
    name, or ``unknown`` if there is none (for example, for null or empty text).
    """
    template_ngrams = {
        family: [_ngram_set(phrase) for phrase in phrases]
        for family, phrases in templates.items()
    }
    notices_df = with_arrow_columns(
        docs,
        f"notices array<{_NOTICE_SCHEMA}>",
        partial(_scan_notices, model, template_ngrams, min_similarity),
        text,
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    sort_keys = transform(
        confirmed,
        lambda notice: struct(-notice["probability"], notice["family"].alias("family")),
    )
    return notices_df.withColumns(
        {
            "licenses": sort_array(array_distinct(confirmed["family"])),
            "license": coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)),
        }
    )


def _scan_notices(
    model: LicenseModel,
    templates: Mapping[str, list[set]],
    min_similarity: float,
    texts: pa.Array,
) -> list:
    paragraphs = [
        (row_id, match)
        for row_id, text in enumerate(texts.to_pylist())
        for match in _PARAGRAPH.finditer(text)
    ]
    paragraph_ids, keys = _hash_ngrams(
        pa.array([match[0] for _, match in paragraphs], pa.string())
    )
    probabilities = model.classifier.probabilities(
        _vectorize_ngrams(paragraph_ids, keys, model.vocabulary, len(paragraphs))
    )
    notices: list[list[tuple]] = [[] for _ in range(len(texts))]
    for paragraph_id in np.flatnonzero(probabilities[0] < 0.5):
        row_id, match = paragraphs[paragraph_id]
        best_class = 1 + probabilities[1:, paragraph_id].argmax()
        family, ngrams = model.families[best_class], _ngram_set(match[0])
        similarity = max(
            (
                len(ngrams & template) / len(template)
                for template in templates.get(family, [])
                if template
            ),
            default=0.0,
        )
        confirmed = similarity >= min_similarity
        notices[row_id].append(
            (
                family,
                *match.span(),
                probabilities[best_class, paragraph_id],
                similarity,
                confirmed,
            )
        )
    return [notices]


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word unigram and bigram."""
    words = split_unicode_words(paragraphs, LETTERS_AND_DIGITS)
    row_ids, hashes = words.owners(), words.hashes()
    same_paragraph = row_ids[1:] == row_ids[:-1]
    bigram_hashes = (hashes[:-1] * ROLLING_HASH_BASE + hashes[1:])[same_paragraph]
    return np.concatenate([row_ids, row_ids[1:][same_paragraph]]), np.concatenate(
        [hashes, bigram_hashes]
    )


def _ngram_set(paragraph: str) -> set[int]:
    return set(_hash_ngrams(pa.array([paragraph]))[1].tolist())


def _vectorize_ngrams(
    row_ids: np.ndarray, keys: np.ndarray, vocabulary: pd.Index, num_rows: int
) -> SparseRows:
    feature_ids = vocabulary.get_indexer(keys)
    num_features = max(1, len(vocabulary))
    in_vocab = feature_ids >= 0
    return SparseRows(
        *np.divmod(
            sorted_unique(row_ids[in_vocab] * num_features + feature_ids[in_vocab]),
            num_features,
        ),
        num_rows,
    )
