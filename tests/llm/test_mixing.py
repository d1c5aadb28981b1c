import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm.flows import allocate_capped_budget, solve_min_cost_flow
from shelfrank.llm.layout import create_local_dataframe
from shelfrank.llm.mixing import mix_sources
from tests.compare import get_physical_plan, collect_rows, collect_sorted_tuples
from tests.llm.texts import collect_sorted_rows

SOURCE_COMBINATIONS = [
    sources for size in (1, 2, 3) for sources in combinations("abc", size)
]
DOCS_SCHEMA = "doc_id long, sources array<string>, n long"


def test_redistributes_excess_budget_from_capped_sources():
    caps = {"a": 10, "b": 50, "c": 500, "d": 9, "e": 9}
    allocations = allocate_capped_budget(
        Fraction(100), {"a": 5, "b": 2, "c": 1, "d": 0}, caps
    )
    assert allocations == {"a": 10, "b": 50, "c": 40, "d": 0, "e": 0}


def test_allocates_shared_documents_to_minimize_repetition():
    flow = solve_min_cost_flow(
        {("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 200, "b": 100}, 2
    )
    assert flow == {
        ("a",): {"a": 100},
        ("a", "b"): {"a": 100, "b": 0},
        ("b",): {"b": 100},
    }


@given(
    st.dictionaries(st.sampled_from(SOURCE_COMBINATIONS), st.integers(1, 50)),
    st.tuples(*[st.integers(0, 150)] * 3),
)
def test_flow_equals_min_cut_and_balances_epochs(sizes, quota_values):
    quotas = dict(zip("abc", quota_values))
    flow = solve_min_cost_flow(sizes, quotas, 2)
    epochs = {group: sum(flow[group].values()) / sizes[group] for group in sizes}
    cut_capacities = [
        sum(quotas[source] for source in cut)
        + sum(2 * sizes[group] for group in sizes if not set(group) <= set(cut))
        for cut in [(), *SOURCE_COMBINATIONS]
    ]
    assert sum(sum(allocation.values()) for allocation in flow.values()) == min(
        cut_capacities
    )
    for group, allocation in flow.items():
        overlapping_groups = [
            other
            for other in sizes
            if any(allocation[source] for source in set(group) & set(other))
        ]
        assert all(
            epochs[group] <= min(2, epochs[other] + Fraction(1, 16))
            for other in overlapping_groups
        )


def test_overlapping_sources_reach_targets_without_shuffle(spark):
    rng = random.Random(0)
    source_lists = [
        ["a"],
        ["a"],
        ["b", "a"],
        ["a", "b", "b"],
        ["b", None],
        [None],
        ["unweighted"],
        [],
        None,
    ]
    rows = [
        (doc_id, rng.choice(source_lists), rng.choice([None, -1, 0, *range(1, 20)]))
        for doc_id in range(20_000)
    ]
    docs_df = create_local_dataframe(spark, rows, DOCS_SCHEMA)
    options = {"size": "n", "sources": "sources", "identity": ["doc_id"]}
    weights = {"a": 3, "b": 2, None: 1}
    mix = mix_sources(docs_df, weights, **options)
    mixed_rows = collect_sorted_rows(mix.documents)
    sampled_sizes = Counter()
    for row in mixed_rows:
        assert row["copies"] == len(row["drawn_for"]) <= 2 and set(
            row["drawn_for"]
        ) <= set(row["sources"] or [])
        for source in row["drawn_for"]:
            sampled_sizes[source] += row["n"]
    total_size = sum(max(n or 0, 0) for *_, n in rows)
    for quota in collect_rows(mix.quotas):
        assert quota["target"] == pytest.approx(
            total_size * weights.get(quota["source"], 0) / 6
        )
        assert abs(sampled_sizes[quota["source"]] - quota["target"]) < 2 * 20
    assert ") Exchange" not in get_physical_plan(mix.documents)
    assert (
        collect_sorted_rows(
            mix_sources(docs_df.repartition(5), weights, **options).documents
        )
        == mixed_rows
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df, weights, seed=1, **options).documents)
        != mixed_rows
    )


def test_samples_duplicates_identically_and_raises_above_max_patterns(spark):
    docs_df = create_local_dataframe(
        spark, [(1, ["a"], 5)] * 3 + [(None, ["b"], 5)], DOCS_SCHEMA
    )
    options = {"size": "n", "sources": "sources", "identity": ["doc_id"]}
    assert (
        collect_sorted_tuples(
            mix_sources(docs_df, {"a": 3, "b": 1}, **options).documents, "copies"
        )
        == [(1,)] * 4
    )
    with pytest.raises(ValueError, match="combinations"):
        mix_sources(docs_df, {"a": 1}, max_patterns=1, **options)
