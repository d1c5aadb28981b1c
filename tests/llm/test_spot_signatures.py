import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.set_matching import SETS_PER_BLOCK_CONF
from shelfrank.llm.spot_signatures import (
    SpotSigs,
    cluster_fingerprints,
    jaccard_similarity,
    with_fingerprints,
)
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column,
    reference_connected_components,
    replace_random_words,
    make_documents_df,
    words,
)


def story(seed: object, num_anchors: int) -> str:
    return " ".join(
        word if position % 4 else "the"
        for position, word in enumerate(words(seed, 4 * num_anchors))
    )


def reference_signatures(tokens: list[str], spot_sigs: SpotSigs) -> set[tuple]:
    def get_content_words_after(position: int) -> list[str]:
        return [
            word
            for word in tokens[position + 1 :]
            if word not in spot_sigs.anchors + spot_sigs.stop_words
        ]

    anchor_positions = [
        position
        for position, word in enumerate(tokens)
        if word in spot_sigs.anchors and get_content_words_after(position)
    ]
    return {
        (
            tokens[position],
            *get_content_words_after(position)[
                spot_sigs.distance - 1 :: spot_sigs.distance
            ][: spot_sigs.chain_length],
        )
        for position in anchor_positions or range(len(tokens))
    }


@given(
    st.lists(
        st.lists(st.sampled_from("the is of x y z".split())), min_size=2, max_size=3
    ),
    st.integers(1, 2),
)
def test_signatures_match_reference_anchor_chains(token_lists, distance):
    spot_sigs = SpotSigs(chain_length=2, distance=distance, max_gap=10_000)
    actual = [
        set(fingerprint.tolist())
        for fingerprint in spot_sigs.fingerprints(pa.array(map(" ".join, token_lists)))
    ]
    expected = [reference_signatures(tokens, spot_sigs) for tokens in token_lists]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(actual[0] & actual[1]) == len(expected[0] & expected[1])


def test_fingerprint_ignores_case_punctuation_and_boilerplate():
    noisy_text = f"Home | News | Login\n{story(1, 20).upper().replace(' ', ', ')}\nImprint | Contact"
    clean_fingerprint, noisy_fingerprint = SpotSigs().fingerprints(
        pa.array([story(1, 20), noisy_text])
    )
    assert (
        len(clean_fingerprint) == 20
        and clean_fingerprint.tolist() == noisy_fingerprint.tolist()
    )


def test_long_table_keeps_signatures_when_prose_is_appended():
    table = " | ".join(words("table", 400))
    original, extended = (
        set(fingerprint.tolist())
        for fingerprint in SpotSigs().fingerprints(
            pa.array([table, f"{table} {story(1, 3)}"])
        )
    )
    assert len(original) > 20 and len(original & extended) >= len(original) - 3


def test_jaccard_similarity_handles_overlapping_and_empty_fingerprints(spark):
    rows = [(0, [1, 2, 3], [2, 3, 4]), (1, [], []), (2, [1], [])]
    pairs_df = create_local_dataframe(
        spark, rows, "doc_id long, a array<long>, b array<long>"
    )
    assert collect_column(
        pairs_df.withColumn("near", jaccard_similarity("a", "b")), "near"
    ) == [0.5, 1.0, 0.0]


@pytest.mark.parametrize("percent", [75, 40])
def test_pruned_matching_equals_all_pairs_comparison(spark, configure, percent):
    configure(SETS_PER_BLOCK_CONF, 16)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[story("copied", 10)] * 20,
        *[
            replace_random_words(story("varied", 32), seed, seed % 12)
            for seed in range(100)
        ],
        *[f"{story('passage', 20)} {story(seed, 1 + seed)}" for seed in range(40)],
        *[story("growing", size) for size in (3, 4, 6, 15, 20, 27, 60, 80, 107)],
    ]
    docs_df = with_fingerprints(make_documents_df(spark, texts))
    signature_sets = list(map(set, collect_column(docs_df, "fingerprint")))
    expected = [
        (i, len(signature_sets[i]), cluster_id)
        for i, cluster_id in enumerate(
            reference_connected_components(signature_sets, percent)
        )
    ]
    assert (
        collect_sorted_tuples(cluster_fingerprints(docs_df, threshold=percent / 100))
        == expected
    )
