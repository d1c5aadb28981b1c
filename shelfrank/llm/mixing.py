"""Mix sources to target weights, where a document may belong to several sources.

Token counts are aggregated by membership *pattern* (the set of sources a document belongs to), and a min-cost
flow allocates each pattern's tokens to its sources. Within a pattern, documents are ordered by a seeded hash,
the sample key, and each source is assigned the next contiguous range, wrapping around for another pass if
needed. No document is therefore repeated until every document in its pattern has been used.

Only the sample keys at range boundaries are searched for, so the documents are never sorted or shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    flatten,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from shelfrank.functions.hashing import seeded_hash
from shelfrank.llm.flows import (
    Pattern,
    Source,
    allocate_capped_budget,
    solve_min_cost_flow,
)
from shelfrank.llm.layout import create_local_dataframe, scratch_space
from shelfrank.llm.rows import left_join_column, unique_column_name

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_SAMPLE_KEY_BITS = 62
# Cutoffs are found in two stages: locate one of 2**12 sample key buckets, then search within it.
_BUCKET_SHIFT = _SAMPLE_KEY_BITS - 12
_SAMPLE_RANGE_SCHEMA = (
    "struct<source: string, laps: int, from_draw: long, to_draw: long>"
)
_QUOTAS_SCHEMA = (
    "source string, source_size long, weight double, target double, routed double"
)


@dataclass(frozen=True)
class MixResult:
    """Mixing output. ``documents`` is the input plus ``drawn_for`` (the source of each sampled copy) and ``copies``.

    ``quotas`` has each source's ``source_size, weight, target`` and the tokens ``routed`` to it. ``routed`` is
    below the target only when the combined targets of overlapping sources exceed what their documents can supply.
    """

    documents: DataFrame
    quotas: DataFrame


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in the data, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    size: str,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    sources: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
    max_patterns: int = 100_000,
) -> MixResult:
    """Sample whole documents totalling ``budget`` times the corpus size, split across sources by weight.

    ``size`` is a column of token counts. Null and negative values count as 0, and such documents are never
    sampled. ``sources`` is a column holding one name or an array of names. A null name is a regular source,
    while a null or empty array means the document has no source. Sources without a weight get no tokens.

    A document is sampled at most ``max_copies`` times, so each target is capped at that multiple of its source's
    size and the excess is redistributed. A source's allocation from each pattern is met to within one document.

    Sampling order is a hash of ``seed`` and the nullable ``identity`` columns, so results are deterministic
    regardless of partitioning or row order. Rows with the same identity and pattern are selected or skipped together.
    The flow is solved on the driver, so exceeding ``max_patterns`` raises an error; group the sources more coarsely.
    """
    spark = docs.sparkSession
    pattern_col = _source_pattern(docs, sources)
    token_count = greatest(col(size).cast("long"), lit(0))
    sample_key = shiftrightunsigned(
        seeded_hash("mix", seed, *identity), 64 - _SAMPLE_KEY_BITS
    )
    with scratch_space(spark, "mix") as materialize:
        keys_df = materialize(
            docs.select(
                pattern_col.alias("pattern"),
                sample_key.alias("draw"),
                token_count.alias("size"),
            )
        )
        pattern_sizes = _collect_pattern_sizes(keys_df, max_patterns)
        source_sizes = _sum_by_source(
            {
                pattern: dict.fromkeys(pattern, total)
                for pattern, total in pattern_sizes.items()
            }
        )
        source_weights = weights(list(source_sizes)) if callable(weights) else weights
        caps = {source: max_copies * total for source, total in source_sizes.items()}
        targets = allocate_capped_budget(
            Fraction(budget) * sum(pattern_sizes.values()), source_weights, caps
        )
        flow = solve_min_cost_flow(pattern_sizes, targets, max_copies)
        sample_ranges = _assign_sample_ranges(keys_df, flow, pattern_sizes)

    temp_col = unique_column_name(docs, "stretches")
    ranges_df = broadcast(
        create_local_dataframe(
            spark,
            sample_ranges,
            f"pattern array<string>, stretches array<{_SAMPLE_RANGE_SCHEMA}>",
        )
    )
    drawn_for = flatten(
        transform(
            temp_col, lambda sample_range: _copies_in_range(sample_range, sample_key)
        )
    )
    assigned_df = left_join_column(docs, pattern_col, ranges_df, temp_col).withColumn(
        temp_col, coalesce(when(token_count > 0, drawn_for), array())
    )
    routed = _sum_by_source(flow)
    quotas = [
        (
            source,
            total,
            float(source_weights.get(source, 0)),
            float(targets[source]),
            float(routed[source]),
        )
        for source, total in source_sizes.items()
    ]
    result_df = assigned_df.withColumns(
        {"drawn_for": col(temp_col), "copies": F.size(temp_col)}
    ).drop(temp_col)
    return MixResult(result_df, create_local_dataframe(spark, quotas, _QUOTAS_SCHEMA))


def _source_pattern(docs: DataFrame, sources: str) -> Column:
    is_array = isinstance(docs.select(sources).schema[0].dataType, ArrayType)
    source_names = coalesce(sources, array()) if is_array else array(sources)
    return array_sort(array_distinct(source_names.cast("array<string>")))


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_sizes(keys_df: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    totals = (
        keys_df.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .limit(max_patterns + 1)
        .collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"documents belong to more than {max_patterns} different combinations of sources"
        )
    return {tuple(pattern): total for pattern, total in totals}


def _sum_by_source(amounts: Mapping[Pattern, Mapping[Source, int | Fraction]]) -> dict:
    totals = Counter()
    for source_amounts in amounts.values():
        totals.update(source_amounts)
    return {source: totals[source] for source in sorted(totals, key=_nulls_last_key)}


def _assign_sample_ranges(
    keys_df: DataFrame,
    flow: Mapping[Pattern, Mapping],
    pattern_sizes: Mapping[Pattern, int],
) -> list[tuple]:
    """Return the sample key range assigned to each source within each pattern."""
    boundaries = {
        pattern: [
            divmod(round(end), pattern_sizes[pattern])
            for end in accumulate(amounts.values(), initial=0)
        ]
        for pattern, amounts in flow.items()
        if pattern_sizes[pattern]
    }
    cutoffs = _find_sample_key_cutoffs(
        keys_df,
        {
            (pattern, offset)
            for pattern, positions in boundaries.items()
            for _, offset in positions
            if offset
        },
    )

    def build_range(
        pattern: Pattern, source: Source, start: tuple[int, int], end: tuple[int, int]
    ) -> tuple:
        return (
            source,
            end[0] - start[0],
            cutoffs.get((pattern, start[1]), 0),
            cutoffs.get((pattern, end[1]), 0),
        )

    return [
        (
            pattern,
            [
                build_range(pattern, source, *endpoints)
                for source, endpoints in zip(pattern, pairwise(positions))
            ],
        )
        for pattern, positions in boundaries.items()
    ]


def _find_sample_key_cutoffs(
    keys_df: DataFrame, offsets: set[tuple[Pattern, int]]
) -> dict[tuple[Pattern, int], int]:
    """Map each (pattern, token offset) to the sample key below which document midpoints precede the offset."""
    offsets_df = broadcast(
        create_local_dataframe(
            keys_df.sparkSession, list(offsets), "pattern array<string>, offset long"
        )
    )
    bucketed_df = keys_df.withColumn("sector", shiftright("draw", _BUCKET_SHIFT))
    size, offset = col("size"), col("offset")

    bucket_totals_df = bucketed_df.groupBy("pattern", "sector").agg(
        F.sum("size").alias("size")
    )
    bucket_totals_df = bucket_totals_df.withColumn(
        "start",
        F.sum(size).over(Window.partitionBy("pattern").orderBy("sector")) - size,
    )
    contains_offset = (col("start") <= offset) & (offset < col("start") + size)
    boundary_buckets_df = (
        bucket_totals_df.join(offsets_df, "pattern")
        .filter(contains_offset)
        .drop("size")
    )

    candidates_df = bucketed_df.join(
        broadcast(boundary_buckets_df), ["pattern", "sector"]
    )
    candidates_df = candidates_df.groupBy(
        "pattern", "offset", "sector", "start", "draw"
    ).agg(F.sum("size").alias("size"))
    midpoint = (
        col("start")
        + F.sum(size).over(Window.partitionBy("pattern", "offset").orderBy("draw"))
        - size / 2
    )
    bound = when(midpoint < offset, col("draw") + 1).otherwise(
        shiftleft("sector", _BUCKET_SHIFT)
    )
    cutoff_rows = (
        candidates_df.withColumn("bound", bound)
        .groupBy("pattern", "offset")
        .agg(F.max("bound"))
        .collect()
    )
    return {
        (tuple(pattern), token_offset): cutoff
        for pattern, token_offset, cutoff in cutoff_rows
    }


def _copies_in_range(sample_range: Column, sample_key: Column) -> Column:
    num_copies = (
        sample_range["laps"]
        + (sample_key < sample_range["to_draw"]).cast("int")
        - (sample_key < sample_range["from_draw"]).cast("int")
    )
    return array_repeat(sample_range["source"], num_copies)
