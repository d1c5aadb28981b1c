import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    collect_column,
    collect_sorted_rows,
    make_documents_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


@given(st.lists(st.text("abc")), st.text("abcd"))
def test_suffix_automaton_tracks_longest_match(sequences, stream):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(stream[end - size : end] in seq for seq in ["", *sequences])
        )
        for end in range(1, len(stream) + 1)
    ]
    assert [length for _, length in automaton.matches(stream.encode())] == expected
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, sequences))


@pytest.mark.parametrize("shard_bytes", [10_000, 200])
def test_contamination_matches_brute_force_sliding_window(spark, shard_bytes):
    rng, window = random.Random(0), 5
    items = ["".join(rng.choices("abcd", k=rng.randint(3, 12))) for _ in range(30)]
    texts = ["".join(rng.choices("abcde", k=rng.randint(0, 80))) for _ in range(200)]
    benchmark_df = create_local_dataframe(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    docs_df = make_documents_df(spark, [", ".join(text).upper() for text in texts])
    for text, row in zip(
        texts,
        collect_sorted_rows(
            find_contamination(
                docs_df, benchmark_df, window=window, shard_bytes=shard_bytes
            )
        ),
    ):
        matches = [
            (str(item_id), range(start, start + size))
            for item_id, item in enumerate(items)
            for size in [min(window, len(item))]
            for start in range(len(text) - size + 1)
            if text[start : start + size] in item
        ]
        assert row["items"] == sorted({item_id for item_id, _ in matches})
        assert (row["n_words"], row["n_hit"]) == (
            len(text),
            len({index for _, span in matches for index in span}),
        )


def test_removes_benchmark_quote_and_flags_at_five_percent_overlap(spark):
    quote = generate_text("item", 15)
    benchmark_df = create_local_dataframe(
        spark,
        [(10, quote), (9, quote), (9, quote), (None, "no id"), (1, None), (2, "?!")],
        ITEMS_SCHEMA,
    )
    texts = [
        f"é😀 {quote}. End",
        f"{quote} {generate_text(1, 285)}",
        f"{quote} {generate_text(1, 286)}",
        "No-ID",
    ]
    texts += [generate_text("item", 12), None]
    rows = collect_sorted_rows(
        find_contamination(make_documents_df(spark, texts), benchmark_df)
    )
    assert [row["contaminated"] for row in rows] == [
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row["clean_text"] for row in rows] == [
        "é😀 . End",
        f" {generate_text(1, 285)}",
        f" {generate_text(1, 286)}",
        "",
        *texts[4:],
    ]
    assert (rows[0]["items"], rows[0]["longest_match"], rows[3]["items"]) == (
        ["10", "9"],
        15,
        [],
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_column(
        find_contamination(
            make_documents_df(spark, ["a b"]),
            create_local_dataframe(spark, [], ITEMS_SCHEMA),
        ),
        "n_hit",
    ) == [0]
