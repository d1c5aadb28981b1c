"""Benchmark decontamination: detect and remove test set passages by scanning documents with a suffix automaton."""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.llm.rows import (
    with_arrow_columns,
    left_join_column,
    row_key,
    unique_column_name,
    text_of,
)
from shelfrank.llm.spans import replace_spans
from shelfrank.llm.suffix_automaton import ROOT, SuffixAutomaton
from shelfrank.llm.words import LETTERS_AND_DIGITS, WordBatch, split_words
from shelfrank.runtime import materialize_as_parquet

_SPAN = "struct<start: int, end: int, first_word: int, end_word: int>"
_MATCH_FIELDS = f"longest_match long, items array<string>, spans array<{_SPAN}>"
_OUTPUT_FIELDS = f"n_words long, n_hit long, {_MATCH_FIELDS}"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 4 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Annotate documents with their n-gram overlap with the benchmark ``items``.

    Both inputs are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. A match must be at least ``window`` words long or cover an entire shorter item. Adds these columns:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``longest_match``: the length of the longest match in words, or 0 if there is none;
    - ``items``: the sorted ids of all matched items, as strings;
    - ``spans``: the contiguous ranges of matched words, as ``start, end, first_word, end_word``;
    - ``contaminated``: true if there is a match and the fraction of matched words is at least ``max_coverage``;
    - ``clean_text``: the text with the spans removed; null stays null.

    Items with null text or no words never match. Items with a null id can match but are not listed, and duplicate
    ids are listed once. Items are split into shards of about ``shard_bytes`` to bound driver and task memory;
    the documents are scanned once per shard.
    """
    item_rows = items.select(
        col(item_id).cast("string").alias("item_id"), text_of(item_text).alias("text")
    )
    *other_shards, last_shard = _shard_items(item_rows.distinct(), shard_bytes)
    join_key = row_key(doc_id, text)
    prior_col = unique_column_name(docs, "earlier")
    null_matches = lit(None).cast(f"array<struct<{_MATCH_FIELDS}>>")

    def scan(df: DataFrame, shard: DataFrame, prior_matches: Column) -> DataFrame:
        return with_arrow_columns(
            df,
            _OUTPUT_FIELDS,
            _ItemIndex(shard.toArrow(), window).scan,
            text,
            prior_matches,
        )

    def find_matches(shard: DataFrame) -> DataFrame:
        matched = scan(docs, shard, null_matches).where(col("n_hit") > 0)
        findings = struct("longest_match", "items", "spans")
        return materialize_as_parquet(
            matched.select(join_key.alias("key"), findings.alias("findings")),
            "test-passages",
        )

    if other_shards:
        matches = (
            reduce(DataFrame.union, map(find_matches, other_shards))
            .groupBy("key")
            .agg(collect_list("findings"))
        )
        annotated = scan(
            left_join_column(docs, join_key, matches, prior_col),
            last_shard,
            col(prior_col),
        ).drop(prior_col)
    else:
        annotated = scan(docs, last_shard, null_matches)
    threshold = Fraction(max_coverage).limit_denominator(1_000_000)
    n_hit = col("n_hit")
    return annotated.withColumns(
        {
            "contaminated": (n_hit > 0)
            & (n_hit * threshold.denominator >= col("n_words") * threshold.numerator),
            "clean_text": replace_spans(col(text), col("spans"), lambda span: lit("")),
        }
    )


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    return [
        items.where(pmod(xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    ]


class _ItemIndex:
    """Suffix automaton over one shard of benchmark items, with an index of the states where item n-grams end."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        token_ids, vocabulary = pd.factorize(words.hashes())
        sequences = [
            token_ids[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self.window = window
        self.shortest = min([window, *filter(None, map(len, sequences))])
        self.vocabulary = pd.Index(vocabulary)
        self.automaton = automaton = SuffixAutomaton(sequences)

        states = automaton.states_by_length()
        ngram_state = list(range(len(states) + 1))
        for state in states:
            if automaton.longest[automaton.link[state]] >= window:
                ngram_state[state] = ngram_state[automaton.link[state]]
        self.items_at: dict[int, list[str | None]] = defaultdict(list)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            for state, match_length in automaton.matches(sequence):
                if match_length >= min(window, len(sequence)):
                    self.items_at[ngram_state[state]].append(item_id)
        # For each state, the nearest state along the suffix links that ends an n-gram, or the root if there is none.
        self.next_window = [ROOT] * len(ngram_state)
        for state in states:
            self.next_window[state] = (
                state
                if state in self.items_at
                else self.next_window[automaton.link[state]]
            )

    def scan(self, texts: pa.Array, prior_matches: pa.Array) -> list:
        """Compute the ``_OUTPUT_FIELDS`` columns, merging in the matches from other shards."""
        words = split_words(texts, LETTERS_AND_DIGITS)
        longest_match = np.zeros(len(texts), np.int64)
        item_ids = defaultdict(set)
        hits = defaultdict(list)
        for row in np.flatnonzero(prior_matches.is_valid()).tolist():
            for findings in prior_matches[row].as_py():
                longest_match[row] = max(longest_match[row], findings["longest_match"])
                item_ids[row].update(findings["items"])
                hits[row] += [
                    (span["first_word"], span["end_word"]) for span in findings["spans"]
                ]
        for row, offset, token_ids in self._known_runs(words):
            matched_states = set()
            for start, end, state, match_length in self._windows(token_ids):
                hits[row].append((offset + start, offset + end))
                longest_match[row] = max(longest_match[row], match_length)
                matched_states.add(state)
            item_ids[row].update(*(self.items_at[state] for state in matched_states))
        spans = [
            _spans(words, row, hits[row]) if row in hits else []
            for row in range(len(texts))
        ]
        n_hit = [
            sum(end - start for *_, start, end in row_spans) for row_spans in spans
        ]
        return [
            words.counts(),
            n_hit,
            longest_match,
            [sorted(item_ids[row] - {None}) for row in range(len(texts))],
            spans,
        ]

    def _known_runs(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row, word offset and token ids of each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton to its root, so the runs can be scanned independently.
        """
        token_ids = self.vocabulary.get_indexer(words.hashes())
        oov_positions = np.flatnonzero(token_ids < 0)
        starts = np.sort(
            np.concatenate([oov_positions + 1, words.bounds[:-1]]), kind="stable"
        )
        ends = np.sort(np.concatenate([oov_positions, words.bounds[1:]]), kind="stable")
        is_long_enough = ends - starts >= self.shortest
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        for row, offset, start, end in zip(
            rows.tolist(), (starts - words.bounds[rows]).tolist(), starts, ends
        ):
            yield row, offset, token_ids[start:end].tolist()

    def _windows(self, token_ids: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matching n-gram's start and end word offsets, its state, and the match length at its end."""
        suffix_link = self.automaton.link
        longest = self.automaton.longest
        next_window = self.next_window
        for end, (state, match_length) in enumerate(
            self.automaton.matches(token_ids), 1
        ):
            state = next_window[state]
            while state != ROOT:
                if (ngram_size := min(longest[state], self.window)) <= match_length:
                    yield end - ngram_size, end, state, match_length
                state = next_window[suffix_link[state]]


def _spans(
    words: WordBatch, row: int, hits: list[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge a text's overlapping or adjacent word ranges and compute their start and end code point offsets."""
    merged: list[list[int]] = []
    for start, end in sorted(hits):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_offset = words.bounds[row]
    byte_offset = words.text_starts[row]
    char_starts = byte_offset + np.flatnonzero(
        words.data[byte_offset : words.text_starts[row + 1]] & 0xC0 != 0x80
    )
    starts, ends = np.array(merged).T
    offsets = np.searchsorted(
        char_starts,
        [words.starts[word_offset + starts], words.ends[word_offset + ends - 1]],
    )
    return list(zip(*offsets.tolist(), starts.tolist(), ends.tolist()))
