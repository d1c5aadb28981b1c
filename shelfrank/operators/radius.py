"""Top-N radius search that avoids a cross join between query locations and items.

Geohash prefixes form a tree of cells, each storing the bounding box of its items and its top ``n`` items.
A query traverses the tree with one join per level. It stops at a cell that is small or fully inside the
radius, since such a cell can only contribute its top ``n``. It prunes a cell that is outside the radius,
or whose best item ranks below ``n`` items already known to be inside it. The result is exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    left,
    length,
    lit,
    rpad,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.geo import (
    GEOHASH_ALPHABET,
    MAX_GEOHASH_LENGTH,
    geohash_center,
    chord_length,
    great_circle_km,
    is_geohash,
    to_unit_sphere,
)
from shelfrank.functions.scores import ranking_order
from shelfrank.operators.ranks import top_n_per_key
from shelfrank.operators.skew import salted_join
from shelfrank.runtime import materialize, force_repartition
from shelfrank.settings import GEO_RECALL_SIZE

SEARCH_KEY = ["geohash", "max_km"]

_AXES = ("x", "y", "z")
# Chord lengths within this tolerance (about 6 mm) of the radius are deferred to the final distance check.
_CHORD_TOLERANCE = 1e-9
# Broadcast the top levels of the tree: every query visits them, and they have under 40,000 cells.
_BROADCAST_LEVELS = 3


def top_items_within_radius(
    queries: DataFrame, items: DataFrame, n: int = GEO_RECALL_SIZE
) -> DataFrame:
    """Return the top ``n`` items in range of each distinct ``geohash, max_km``, with ``distance_km`` and ``rank``.

    ``items`` has ``item_id, item_geohash, score``. Geohashes are decoded to their centers; invalid ones are ignored.
    """
    item_locations = materialize(
        _with_coordinates(
            force_repartition(
                items.select("item_id", "item_geohash", "score"), "item_id"
            ),
            "item_geohash",
        )
    )
    cells, cell_top_items, depth = _build_cell_tree(item_locations, n)
    queries = _with_coordinates(
        queries.select(*SEARCH_KEY).distinct().filter(col("max_km") >= 0), "geohash"
    )
    terminal_cells = materialize(
        _traverse_cell_tree(queries, cells, depth).select(
            *SEARCH_KEY, "lat", "lon", "floor", "cell"
        )
    )
    candidates = salted_join(
        terminal_cells, cell_top_items, ["cell"], fan_out=n
    ).withColumn("item", explode("head"))

    distance = great_circle_km(col("lat"), col("lon"), col("item.lat"), col("item.lon"))
    with_distance = candidates.filter(_meets_threshold(col("item.merit"))).select(
        *SEARCH_KEY,
        "item.merit.item_id",
        distance.alias("distance_km"),
        "item.merit.score",
    )
    return top_n_per_key(
        with_distance.filter(col("distance_km") <= col("max_km")),
        SEARCH_KEY,
        ranking_order(),
        n,
    )


def _with_coordinates(df: DataFrame, geohash_col: str) -> DataFrame:
    centers = df.filter(is_geohash(col(geohash_col))).withColumns(
        geohash_center(col(geohash_col))
    )
    return centers.withColumns(to_unit_sphere(col("lat"), col("lon")))


def _meets_threshold(sort_key: Column) -> Column:
    return isnull("floor") | (sort_key >= col("floor"))


def _build_cell_tree(
    item_locations: DataFrame, n: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the cell summaries, the top ``n`` items per cell, and the maximum traversal depth."""
    # Pad short geohashes to a full path, so a cell on the last level is always a single location.
    path = rpad("item_geohash", MAX_GEOHASH_LENGTH, ".")

    def explode_to_cells(num_levels: int) -> DataFrame:
        with_level = item_locations.withColumn(
            "level", explode(sequence(lit(1), lit(num_levels)))
        )
        return with_level.withColumn("cell", left(path, "level"))

    needs_split = (count("*") > n) & (F.min(xxhash64(path)) != F.max(xxhash64(path)))
    split_flags = (
        explode_to_cells(MAX_GEOHASH_LENGTH)
        .groupBy("level", "cell")
        .agg(needs_split.alias("crowded"))
    )
    depth = (split_flags.filter("crowded").agg(F.max("level")).first()[0] or 0) + 1

    cell_items = explode_to_cells(depth).withColumn("merit", struct("score", "item_id"))
    top_items = top_n_per_key(
        cell_items.select("cell", "merit", "lat", "lon"), ["cell"], [desc("merit")], n
    )
    cell_top_items = materialize(
        top_items.groupBy("cell").agg(
            collect_list(struct("merit", "lat", "lon")).alias("head")
        )
    )
    bounding_boxes = cell_items.groupBy("cell").agg(
        needs_split.alias("crowded"),
        collect_set(left(path, col("level") + 1)).alias("children"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )
    score_bounds = cell_top_items.select(
        "cell",
        array_max("head.merit").alias("best"),
        when(size("head") == n, array_min("head.merit")).alias("nth_best"),
    )
    return materialize(bounding_boxes.join(score_bounds, "cell")), cell_top_items, depth


def _traverse_cell_tree(queries: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    """Return each query's terminal cells with ``floor``, the minimum ``merit`` an item needs to qualify."""

    def chord_to_box(axis_offset: Callable[[Column, Column], Column]) -> Column:
        offsets = [
            axis_offset(col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
            for axis in _AXES
        ]
        return sqrt(sum(offset * offset for offset in offsets))

    min_distance = chord_to_box(lambda below, above: greatest(below, above, lit(0.0)))
    max_distance = chord_to_box(least)
    intersects_radius = min_distance <= col("reach") + _CHORD_TOLERANCE
    inside_radius = max_distance <= col("reach") - _CHORD_TOLERANCE
    threshold = F.max(when(inside_radius, col("nth_best"))).over(
        Window.partitionBy(*SEARCH_KEY)
    )
    meets_threshold = _meets_threshold(col("best"))
    next_cells = when(col("crowded") & ~inside_radius, col("children")).otherwise(
        array("cell")
    )

    queries = queries.withColumn("reach", chord_length(col("max_km")))
    frontier = queries.withColumn("cell", explode(lit(list(GEOHASH_ALPHABET))))
    for level in range(1, depth + 1):
        if level <= _BROADCAST_LEVELS:
            joined = frontier.join(
                broadcast(cells.filter(length("cell") <= _BROADCAST_LEVELS)), "cell"
            )
        else:
            joined = salted_join(materialize(frontier), cells, ["cell"])
        visited = (
            joined.filter(intersects_radius)
            .withColumn("floor", threshold)
            .filter(meets_threshold)
        )
        frontier = visited.select(
            *queries.columns, "floor", explode(next_cells).alias("cell")
        )
    return frontier
