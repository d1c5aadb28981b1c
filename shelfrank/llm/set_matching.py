"""Cluster similar sets without enumerating the pairs within a bucket.

Candidates are grouped into *cells*: rows of ``leader, id, size, pull``. A cell is the union of all buckets with
the same leader, and ``pull`` is a set's affinity score for that cell. Any two sets in a cell are a candidate pair.

The first pass assigns each set to a single cell and compares it with the leader and a bounded block of other
sets. This resolves a near-duplicate group of any size in linear time. The second pass covers only cells that
still span multiple components, and compares only the sets outside the largest component with the rest.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.arrays import index_range
from shelfrank.llm.components import connected_components
from shelfrank.llm.layout import Materializer
from shelfrank.llm.set_tiles import TILE_KEYS, Similarity, link_tiles
from shelfrank.operators.skew import broadcast_if_small, lookup_join, salted_join
from shelfrank.runtime import repartition_by_keys, materialize_as_parquet

SETS_PER_BLOCK_CONF = "spark.shelfrank.blockSets"
DEFAULT_SETS_PER_BLOCK = 500
# A set occupies one block slot per this many members, rounded up.
_MEMBERS_PER_SLOT = 2_000


def get_sets_per_block(spark: SparkSession) -> int:
    """Return the configured number of sets that a task compares at a time."""
    return int(spark.conf.get(SETS_PER_BLOCK_CONF, str(DEFAULT_SETS_PER_BLOCK)))


def cluster_similar_sets(
    sketches: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
) -> DataFrame:
    """Cluster a materialized ``id, size, digest`` table into ``id, size, component_id``, saved to shared storage.

    Identical sets share a digest and are deduplicated to the smallest id before ``find_edges`` is called. Empty
    sets and rows with a null id are never matched.
    """
    valid_sets = sketches.filter((col("size") > 0) & col("id").isNotNull())
    digests = valid_sets.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_digests = materialize(
        digests.filter(col("first") < col("last")).drop("last")
    )
    with_first_id = lookup_join(valid_sets, duplicate_digests, ["digest"], "left")
    distinct_sets = with_first_id.filter(coalesce("first", "id") == col("id")).drop(
        "first"
    )
    components = connected_components(
        with_first_id.select("id", "first").union(find_edges(distinct_sets)),
        materialize,
    )
    clustered = sketches.join(broadcast_if_small(components), "id", "left")
    component_id = coalesce("component_id", "id").alias("component_id")
    return materialize_as_parquet(
        clustered.select("id", "size", component_id), "classes"
    )


def build_prefix_filter_cells(
    sets: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Build candidate cells from ``id, size, members`` by prefix filtering, with no false negatives.

    With members ordered by ascending frequency, the first member that two similar sets share must leave a long
    enough suffix in each to reach the required overlap. A set therefore needs buckets only for its rarest members,
    which exclude those shared by many dissimilar sets. Buckets are also partitioned by set size, in powers of
    two: a set is assigned to its own partition and to any that could contain a larger match.
    """
    size, suffix_size = col("size"), col("rest")
    entries = sets.select("id", "size", explode("members").alias("member"))
    frequencies = materialize(
        entries.groupBy("member")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    set_window = Window.partitionBy("id")
    ranked = salted_join(entries, frequencies, ["member"]).withColumns(
        {
            "rest": row_number()
            .over(set_window.orderBy(desc("holders"), "member"))
            .cast("long"),
            "centrality": F.sum("holders").over(set_window) / size,
        }
    )
    max_match_size = ceil(size / float(similarity.threshold))
    partitions = sequence(floor(log2(size)), floor(log2(max_match_size)))
    prefixes = ranked.filter(
        similarity.reached(suffix_size, size, suffix_size)
    ).withColumn("partition", explode(partitions))
    bucket = xxhash64("member", "partition").alias("bucket")
    prefixes = materialize(prefixes.select(bucket, "id", "size", "rest", "centrality"))

    # The smaller set of a matching pair must have a suffix long enough to match a set of its own size.
    buckets = prefixes.groupBy("bucket").agg(
        count("*").alias("pull"),
        F.max(struct("centrality", "id"))["id"].alias("leader"),
        F.min(when(similarity.reached(suffix_size, size, size), size)).alias(
            "smallest"
        ),
    )
    buckets = materialize(
        buckets.filter((col("pull") > 1) & col("smallest").isNotNull())
    )
    candidates = lookup_join(prefixes, buckets, ["bucket"]).filter(
        similarity.reached(suffix_size, size, col("smallest"))
    )
    return materialize(merge_buckets(candidates))


def merge_buckets(memberships: DataFrame) -> DataFrame:
    """Merge buckets into cells by ``leader``. Expects one row per set and bucket, with the bucket size as ``pull``."""
    return memberships.groupBy("leader", "id").agg(
        F.max("size").alias("size"), F.sum("pull").alias("pull")
    )


def find_spanning_edges(
    cells: DataFrame, sets: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Return id pairs that form the same connected components as all matching pairs within the cells.

    ``sets`` must have ``id, members`` and may have ``signature``.
    """
    cell_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("pull"), "leader")
    )
    assigned = cells.withColumns(
        {"label": col("id"), "visits": col("id") == col("leader"), "choice": cell_rank}
    )
    assigned = materialize(assigned.filter(col("visits") | (col("choice") == 1)))
    cell_sizes = assigned.groupBy("leader").agg(
        F.sum(_slots_per_set()).alias("places"), count("*").alias("heads")
    )
    cell_sizes = materialize(
        cell_sizes.filter(col("heads") > 1).withColumn("visitor_places", lit(1))
    )
    initial_edges = materialize(
        _compare_in_tiles(
            lookup_join(assigned, cell_sizes, ["leader"]), sets, similarity
        )
    )

    labelled = cells.join(broadcast_if_small(initial_edges), "id", "left").withColumn(
        "label", coalesce("root", "id")
    )
    component_sizes = labelled.groupBy("leader", "label").agg(
        F.sum(_slots_per_set()).alias("places")
    )
    unresolved = component_sizes.groupBy("leader").agg(
        F.max(struct("places", "label"))["label"].alias("host"),
        (F.sum("places") - F.max("places")).alias("visitor_places"),
        F.sum("places").alias("places"),
    )
    unresolved = materialize(unresolved.filter(col("visitor_places") > 0))
    if unresolved.isEmpty():
        return initial_edges
    second_pass = lookup_join(labelled, unresolved, ["leader"]).withColumn(
        "visits", col("label") != col("host")
    )
    return initial_edges.union(_compare_in_tiles(second_pass, sets, similarity))


def _slots_per_set() -> Column:
    return ceil(col("size") / _MEMBERS_PER_SLOT)


def _compare_in_tiles(
    cells: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Hash each cell and its probe rows (``visits``) into blocks, and compare every block with every probe block."""
    block_size = get_sets_per_block(cells.sparkSession)
    n_blocks, n_probe_blocks = (
        ceil(col(name) / block_size).cast("int")
        for name in ("places", "visitor_places")
    )

    def tile_key(probe_block: Column, block: Column) -> Column:
        return struct(probe_block.alias("visitor_block"), block.alias("block"))

    base_tiles = transform(
        index_range(n_probe_blocks), lambda i: tile_key(i, pmod(F.hash("id"), n_blocks))
    )
    probe_tiles = transform(
        index_range(n_blocks), lambda i: tile_key(pmod(F.hash("id"), n_probe_blocks), i)
    )
    extra_tiles = F.filter(
        probe_tiles, lambda tile: tile["block"] != pmod(F.hash("id"), n_blocks)
    )
    tiles = when(col("visits"), concat(base_tiles, extra_tiles)).otherwise(base_tiles)
    set_cols = [name for name in ("members", "signature") if name in sets.columns]
    tile_rows = cells.join(sets.select("id", *set_cols), "id").select(
        "leader", inline(tiles), "label", *set_cols
    )
    by_tile = repartition_by_keys(tile_rows, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "label"
    )
    return by_tile.mapInArrow(partial(link_tiles, similarity), "id long, root long")
