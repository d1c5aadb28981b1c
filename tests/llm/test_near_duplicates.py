import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.components import connected_components
from shelfrank.llm.layout import create_local_dataframe, scratch_space
from shelfrank.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelfrank.llm.set_matching import SETS_PER_BLOCK_CONF, build_prefix_filter_cells
from shelfrank.llm.set_tiles import Similarity
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    replace_random_words,
    make_documents_df,
    generate_text,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def make_edge_case_corpus() -> list[str | None]:
    chain_words = words("chain", 400)
    threshold_words = words("limit", 104)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["one two", "ONE\ttwo", "one two three", "two one", "É", "é"],
        *[generate_text("copied", 50)] * 40,
        *[
            replace_random_words(generate_text("varied", 150), seed, seed % 9)
            for seed in range(120)
        ],
        *[
            f"{generate_text('passage', 100)} {generate_text(seed, 5 + seed)}"
            for seed in range(60)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)],
        *[
            " ".join(threshold_words),
            " ".join(threshold_words[:79]),
            " ".join(threshold_words[26:]),
        ],
        *[
            generate_text("long", 30_000),
            replace_random_words(generate_text("long", 30_000), 0, 300),
        ],
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("layout", ["plain", "crowded and salted"])
def test_clusters_match_brute_force_pairwise_comparison(
    spark, layout, configure, request
):
    if layout != "plain":
        configure(SETS_PER_BLOCK_CONF, 8)
        request.getfixturevalue("nothing_is_small")
    texts = make_edge_case_corpus()
    shingle_sets = list(map(shingles, texts))
    expected = [
        (i, len(shingle_sets[i]), cluster_id, i == cluster_id)
        for i, cluster_id in enumerate(reference_connected_components(shingle_sets))
    ]
    assert (
        collect_sorted_tuples(cluster_near_duplicates(make_documents_df(spark, texts)))
        == expected
    )


def test_deduplicates_by_cluster_and_id_and_preserves_null_ids(spark):
    a, b, c = (generate_text(seed, 30) for seed in "abc")
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (None, a),
        (3, b),
        (3, c),
        (4, c),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, a),
        (None, a),
        (1, a),
        (3, min(b, c)),
        (5, None),
        (6, None),
    ]


def test_minhash_signatures_approximate_jaccard_similarity():
    minhash, errors = MinHash(), []
    for seed in range(200):
        pair = [
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), seed, 6),
        ]
        signature_a, signature_b = (
            np.frombuffer(buffer, np.uint32)
            for buffer in minhash.signatures(minhash.shingle_sets(pa.array(pair)))
        )
        a, b = map(shingles, pair)
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.045


def test_prefix_filter_prunes_dissimilar_sets_with_common_elements(spark):
    rows = [
        (i, 100, [*range(80), *range(1_000 * i, 1_000 * i + 20)]) for i in range(1, 300)
    ]
    with scratch_space(spark, "test") as materialize:
        sets_df = create_local_dataframe(
            spark, rows, "id long, size long, members array<long>"
        )
        assert build_prefix_filter_cells(
            sets_df, Similarity.of(0.75), materialize
        ).isEmpty()


def test_connected_components_maps_path_and_star_graphs_to_min_node(spark):
    path = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (501, None),
        (999, 100),
    ]
    with scratch_space(spark, "test") as materialize:
        actual = collect_sorted_tuples(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long"), materialize
            )
        )
    assert actual == [(node, -50) for node in range(-49, 50)] + [
        (node, 100) for node in [*range(101, 200), 999]
    ]
