import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfrank.llm.rows import text_slices
from shelfrank.llm.spans import split_at_matches, locate_matches, replace_spans
from shelfrank.llm.words import (
    LETTERS,
    NON_WHITESPACE,
    split_unicode_words,
    split_words,
    with_word_counts,
)
from tests.llm.texts import collect_column, make_documents_df


def to_word_lists(words) -> list[list[str]]:
    strings = words.strings(np.arange(len(words.starts))).to_pylist()
    return [strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(st.lists(st.text("aB \t\n\x0b\x1f\x00é 😀.")))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", text.replace("B", "b")) for text in texts
    ]
    assert (
        to_word_lists(split_words(pa.array(texts, pa.string()), NON_WHITESPACE))
        == expected
    )


def test_split_unicode_words_extracts_lowercased_words_in_any_script():
    words = split_unicode_words(pa.array(["ÉTÉ—Привет, a1b «x»"]), LETTERS)
    assert to_word_lists(words) == [["été", "привет", "a", "b", "x"]]


def test_word_hashes_match_iff_words_are_equal():
    distinct_words = [
        "a" * size + suffix for size in range(70) for suffix in ("b", "\0", "b\0")
    ]
    hashes = (
        split_words(
            pa.array([" ".join(distinct_words), "  ".join(distinct_words)]),
            NON_WHITESPACE,
        )
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(distinct_words)


def test_text_slices_cover_batch_with_bounded_size():
    assert text_slices(pa.array(["x" * 1_500_000] * 3 + [""])) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


def test_word_counts_tolerate_invalid_utf8(spark):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff b").cast("string").alias("text")
    )
    assert collect_column(with_word_counts(docs_df), "n_words") == [3]


def test_matches_are_located_and_replaced_by_code_point(spark):
    texts = ["😀 12 é345﻿6", "7", "none", "﻿1", " 1" * 3_000]
    matches = locate_matches(split_at_matches(col("text"), "[0-9]+"), 2)
    matches_df = make_documents_df(spark, texts).withColumn("matches", matches)
    spans = [
        [(match["start"], match["end"]) for match in doc_matches]
        for doc_matches in collect_column(matches_df, "matches")
    ]
    assert spans == [
        [match.span() for match in re.finditer("[0-9]+", text)] for text in texts
    ]
    replaced_df = matches_df.withColumn(
        "text", replace_spans(col("text"), col("matches"), lambda span: lit("#"))
    )
    assert collect_column(replaced_df, "text") == [
        re.sub("[0-9]+", "#", text) for text in texts
    ]
