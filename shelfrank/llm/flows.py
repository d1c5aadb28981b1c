"""Token budget allocation for source mixing, using totals per source and per membership pattern."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of piecewise-linear cost segments per pass over a pattern.
_STEPS_PER_PASS = 16


def allocate_capped_budget(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict:
    """Allocate a budget by weight, redistributing any excess over a source's cap to the other sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    allocations = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        allocations[source] = min(
            Fraction(caps[source]), budget * positive_weights[source] / remaining_weight
        )
        budget = budget - allocations[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return allocations


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, Fraction],
    max_passes: int,
) -> dict[Pattern, dict[Source, Fraction]]:
    """Return the token flow from each pattern to its sources, filling the quotas as far as possible at minimum cost.

    The network is supply -> patterns -> sources -> quotas. Making ``p`` passes over a pattern costs
    ``size * p**2``, approximated piecewise-linearly by parallel arcs of increasing cost. All other arcs have zero
    cost, so the shortest augmenting path always starts with the cheapest arc that can still reach an unfilled
    quota. Successive shortest paths therefore reduces to saturating the segments in order.
    """
    demand = {
        source: round(quota * _STEPS_PER_PASS) for source, quota in quotas.items()
    }
    flow: dict[Source, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    dead_ends: set[Source] = set()
    for _ in range(max_passes * _STEPS_PER_PASS):
        for pattern, supply in pattern_sizes.items():
            while supply and (
                path := _find_augmenting_path(pattern, demand, flow, dead_ends)
            ):
                reverse_arcs = [
                    (source, next_pattern)
                    for (_, source), (next_pattern, _) in zip(path, path[1:])
                ]
                target = path[-1][1]
                bottleneck = min(
                    supply,
                    demand[target],
                    *(flow[source][supplier] for source, supplier in reverse_arcs),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for source, supplier in reverse_arcs:
                    flow[source][supplier] -= bottleneck
                supply, demand[target] = (
                    supply - bottleneck,
                    demand[target] - bottleneck,
                )
    return {
        pattern: {
            source: Fraction(flow[source][pattern], _STEPS_PER_PASS)
            for source in pattern
        }
        for pattern in pattern_sizes
    }


def _find_augmenting_path(
    start: Pattern,
    demand: Mapping[Source, int],
    flow: Mapping[Source, Mapping[Pattern, int]],
    dead_ends: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find the shortest augmenting path by breadth-first search, as a list of (pattern, source) arcs.

    If there is none, the visited sources can never reach an unfilled quota again and are added to ``dead_ends``.
    """
    paths = {source: [(start, source)] for source in start if source not in dead_ends}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if demand[source]:
            return paths[source]
        for supplier in (
            supplier for supplier, amount in flow[source].items() if amount
        ):
            for neighbor in supplier:
                if neighbor not in paths and neighbor not in dead_ends:
                    paths[neighbor] = [*paths[source], (supplier, neighbor)]
                    queue.append(neighbor)
    dead_ends.update(paths)
    return []
