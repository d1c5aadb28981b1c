"""Word-based language identification with character n-gram backoff (Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its longest in-vocabulary n-grams. A text's scores are summed over its words.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, floor, log2, struct

from shelfrank.llm.layout import create_local_dataframe, scratch_space
from shelfrank.llm.rows import with_arrow_columns, text_of, text_slices
from shelfrank.llm.words import (
    LETTERS,
    ROLLING_HASH_BASE,
    SPACE,
    WordBatch,
    concat_ranges,
    split_unicode_words,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# Level used for whole words. For other features, the level is the n-gram length.
_WORD_LEVEL = 0
_COUNT_BINS_PER_DOUBLING = 4
# Familiarity uses each language's longest n-grams with at least this expected coverage of new text in that language.
_EXPECTED_COVERAGE = 0.9
_CUTOFFS_SCHEMA = "lang string, level int, language long, cutoff long, total long"


@dataclass(frozen=True)
class _Level:
    """Sparse feature table for one level. Entries ``bounds[i]`` to ``bounds[i + 1]`` belong to ``keys[i]``.

    An entry's gain is its log frequency relative to the floor assigned to features missing from a language.
    """

    keys: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @staticmethod
    def of(
        keys: np.ndarray, languages: np.ndarray, frequencies: np.ndarray
    ) -> "_Level":
        order = np.lexsort([languages, keys])
        unique_keys, starts = np.unique(keys[order], return_index=True)
        gains = np.log(frequencies[order] / (frequencies.min(initial=1.0) / 2))
        return _Level(
            pd.Index(unique_keys), np.append(starts, len(keys)), languages[order], gains
        )

    def mean_gains(
        self, keys: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of in-vocabulary features per language and word, or 0 if the word has none."""
        entries, flat_indices, matched_word_ids = self._look_up(
            keys, word_ids, shape[1]
        )
        sums = np.bincount(flat_indices, self.gains[entries], math.prod(shape)).reshape(
            shape
        )
        return sums / np.maximum(np.bincount(matched_word_ids, minlength=shape[1]), 1)

    def known_shares(
        self, keys: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return, per language and word, the fraction of the word's features in that language's vocabulary."""
        _, flat_indices, _ = self._look_up(keys, word_ids, shape[1])
        match_counts = np.bincount(flat_indices, minlength=math.prod(shape)).reshape(
            shape
        )
        return match_counts / np.maximum(np.bincount(word_ids, minlength=shape[1]), 1)

    def _look_up(
        self, keys: np.ndarray, word_ids: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matched keys' entries, each entry's flat (language, word) index, and each matched key's word ID."""
        key_indices = self.keys.get_indexer(keys)
        key_indices, word_ids = (
            key_indices[key_indices >= 0],
            word_ids[key_indices >= 0],
        )
        entry_counts = self.bounds[key_indices + 1] - self.bounds[key_indices]
        entries = concat_ranges(self.bounds[key_indices], entry_counts)
        return (
            entries,
            self.languages[entries] * num_words + np.repeat(word_ids, entry_counts),
            word_ids,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier: languages in descending order of training word count, and features by level.

    ``covered_lengths`` holds, for each language, the longest n-gram length that covers nearly all of its text.
    It is short for scripts with thousands of characters and for languages with little training data.
    """

    languages: tuple[str, ...]
    levels: tuple[_Level, ...]
    covered_lengths: tuple[int, ...]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        words = split_unicode_words(texts, LETTERS)
        codes, hashes, unique_indices = _factorize_words(words)
        gains = self.levels[_WORD_LEVEL].mean_gains(
            hashes, np.arange(len(hashes)), (len(self.languages), len(hashes))
        )
        coverage = self._familiar_shares(
            words, unique_indices, np.flatnonzero(~gains.any(axis=0))
        )
        for length in range(len(self.levels) - 1, 0, -1):
            unscored = np.flatnonzero(~gains.any(axis=0))
            keys, word_ids = _hash_ngrams(
                _padded_code_points(words, unique_indices[unscored]), length
            )
            gains[:, unscored] = self.levels[length].mean_gains(
                keys, word_ids, (len(self.languages), len(unscored))
            )

        row_ids = words.owners()
        *totals, num_scored = (
            np.bincount(row_ids, values[codes], len(texts))
            for values in [*gains, gains.any(axis=0)]
        )
        # Words in a text are highly correlated, so divide the totals by the square root of the scored word count.
        logits = np.array(totals) / np.sqrt(np.maximum(num_scored, 1))
        scores = (
            num_scored
            / np.maximum(words.counts(), 1)
            / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_lang = logits.argmax(axis=0)
        word_lengths = words.ends - words.starts
        weighted_coverage = np.bincount(
            row_ids, coverage[best_lang[row_ids], codes] * word_lengths, len(texts)
        )
        familiarity = weighted_coverage / np.maximum(
            np.bincount(row_ids, word_lengths, len(texts)), 1
        )
        predictions = np.where(
            has_letter, np.array(self.languages, object)[best_lang], UNDETERMINED
        )
        return predictions, scores * has_letter, familiarity * has_letter

    def _familiar_shares(
        self, words: WordBatch, unique_indices: np.ndarray, oov_ids: np.ndarray
    ) -> np.ndarray:
        """Return coverage per language and distinct word: 1 if in vocabulary, else the language's n-gram coverage."""
        coverage = np.ones((len(self.languages), len(unique_indices)))
        code_points = _padded_code_points(words, unique_indices[oov_ids])
        shape = (len(self.languages), len(oov_ids))
        for length in set(self.covered_lengths):
            lang_ids = np.flatnonzero(np.equal(self.covered_lengths, length))
            ngram_coverage = self.levels[length].known_shares(
                *_hash_ngrams(code_points, length), shape
            )
            coverage[np.ix_(lang_ids, oov_ids)] = ngram_coverage[lang_ids]
        return coverage


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity`` columns, using only the text.

    ``score`` (0 to 1) is the top language's softmax probability times the fraction of words that could be
    scored, so text in an unknown script scores 0. Ties go to the language with the most training words.

    The score only compares the model's languages, so any long text in their script can score near 1.
    ``familiarity`` (0 to 1) indicates whether the text is actually in the predicted language. It is the
    length-weighted fraction of in-vocabulary words, with OOV words credited by their n-gram coverage in that language.

    Null texts and texts without letters get ``und`` with both values 0, as do all texts if the model has no languages.
    """
    return with_arrow_columns(
        docs, "lang_pred string, score double, familiarity double", model.predict, text
    )


def fit_language_model(
    docs: DataFrame,
    *,
    max_ngram: int = 4,
    max_entries: int = 2_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all rows with a language label. Rows are not deduplicated.

    Words are lowercased runs of letters. The model has at most ``max_entries`` entries, split evenly across
    languages and levels, and keeps the most frequent features of each. Rarer words back off to their n-grams.
    """
    labelled_df = docs.select(
        col(lang).cast("string").alias("lang"), text_of(text).alias("text")
    ).dropna()
    with scratch_space(docs.sparkSession, "languages") as materialize:
        words_df = labelled_df.mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        words_df = words_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        features_df = words_df.mapInArrow(
            partial(_count_features, max_ngram),
            "lang string, level int, key long, n long",
        )
        features_df = materialize(
            features_df.groupBy("lang", "level", "key").agg(F.sum("n").alias("n"))
        )
        languages, covered_lengths, entries = _select_top_features(
            features_df, max_entries
        )
    by_level = [
        entries.filter(pc.field("level") == level) for level in range(max_ngram + 1)
    ]
    levels = [
        _Level.of(
            *(table[name].to_numpy() for name in ("key", "language", "frequency"))
        )
        for table in by_level
    ]
    return LanguageModel(languages, tuple(levels), covered_lengths)


def _select_top_features(
    features_df: DataFrame, max_entries: int
) -> tuple[tuple[str, ...], tuple[int, ...], pa.Table]:
    """Select the most frequent features and return the languages, their covered n-gram lengths and the entries.

    Cutoffs come from a histogram of counts to avoid sorting the features. A level's coverage of new text is
    estimated as the probability mass of its retained features that occurred more than once (Good 1953).
    """
    binned_df = features_df.withColumn(
        "count_class", floor(log2("n") * _COUNT_BINS_PER_DOUBLING)
    )
    histogram_df = binned_df.groupBy("lang", "level", "count_class").agg(
        F.count("*").alias("entries"), F.sum("n").alias("n")
    )
    by_language_df = histogram_df.groupBy("lang").agg(
        collect_list(struct("count_class", "level", "entries", "n"))
    )
    histograms = dict(by_language_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    max_per_group = max_entries / max(
        1,
        len(
            {
                (lang, count_bin.level)
                for lang, bins in histograms.items()
                for count_bin in bins
            }
        ),
    )
    totals = defaultdict(int)
    entry_counts = defaultdict(int)
    covered = defaultdict(int)
    cutoffs = {}
    for lang, bins in histograms.items():
        for count_bin in sorted(bins, reverse=True):
            totals[lang, count_bin.level] += count_bin.n
            entry_counts[lang, count_bin.level] += count_bin.entries
            if entry_counts[lang, count_bin.level] <= max_per_group:
                cutoffs[lang, count_bin.level] = count_bin.count_class
                covered[lang, count_bin.level] += (
                    count_bin.n if count_bin.n > count_bin.entries else 0
                )
    lengths = dict(
        sorted(
            group
            for group in covered
            if covered[group] >= _EXPECTED_COVERAGE * totals[group]
        )
    )
    languages = tuple(
        sorted(histograms, key=lambda lang: (-totals[lang, _WORD_LEVEL], lang))
    )
    cutoff_lookup = [
        (*group, languages.index(group[0]), cutoff, totals[group])
        for group, cutoff in cutoffs.items()
    ]
    cutoff_lookup = broadcast(
        create_local_dataframe(features_df.sparkSession, cutoff_lookup, _CUTOFFS_SCHEMA)
    )
    selected_df = binned_df.join(cutoff_lookup, ["lang", "level"]).where(
        col("count_class") >= col("cutoff")
    )
    frequency = (col("n") / col("total")).alias("frequency")
    covered_lengths = tuple(lengths.get(lang) or 1 for lang in languages)
    return (
        languages,
        covered_lengths,
        selected_df.select("level", "key", "language", frequency).toArrow(),
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, lang_batch in _group_by_language(batch):
            for chunk in text_slices(lang_batch["text"]):
                words = split_unicode_words(lang_batch["text"][chunk], LETTERS)
                codes, _, unique_indices = _factorize_words(words)
                word_counts = {
                    "word": words.strings(unique_indices),
                    "n": np.bincount(codes),
                }
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(unique_indices)), **word_counts}
                )


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand distinct word counts into counts of hashed words and their n-grams."""
    for batch in batches:
        for lang, lang_batch in _group_by_language(batch):
            for chunk in text_slices(lang_batch["word"]):
                words = split_words(lang_batch["word"][chunk], LETTERS)
                counts = lang_batch["n"][chunk].to_numpy()
                indices = np.arange(len(counts))
                code_points = _padded_code_points(words, indices)
                for level in range(max_ngram + 1):
                    keys, word_ids = (
                        _hash_ngrams(code_points, level)
                        if level
                        else (words.hashes().view(np.int64), indices)
                    )
                    codes, keys = pd.factorize(keys)
                    feature_counts = {
                        "key": keys,
                        "n": np.bincount(codes, counts[word_ids]).astype(np.int64),
                    }
                    levels = np.full(len(keys), level, np.int32)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(keys)),
                            "level": levels,
                            **feature_counts,
                        }
                    )


def _factorize_words(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an integer code per word, plus each distinct word's hash and the index of one occurrence."""
    codes, hashes = pd.factorize(words.hashes().view(np.int64))
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, hashes, unique_indices


def _padded_code_points(words: WordBatch, indices: np.ndarray) -> np.ndarray:
    """Return the code points of the words at ``indices``, each padded with its own leading and trailing space."""
    padded = words.data[
        concat_ranges(
            words.starts[indices] - 1, words.ends[indices] - words.starts[indices] + 2
        )
    ]
    return np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")


def _hash_ngrams(code_points: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word ID of every n-gram in the padded words, excluding space-only unigrams."""
    word_ids = (np.cumsum(code_points == SPACE) - 1) >> 1
    count = max(0, len(code_points) - length + 1)
    keys = np.zeros(count, np.uint64)
    for offset in range(length):
        keys = (keys + code_points[offset : offset + count]) * ROLLING_HASH_BASE
    is_valid = (
        word_ids[:count] == word_ids[length - 1 :]
        if length > 1
        else code_points != SPACE
    )
    return keys[is_valid].view(np.int64), word_ids[:count][is_valid]
