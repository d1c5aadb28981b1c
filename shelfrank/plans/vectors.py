"""Jobs that compute, publish, index and compare user and item vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from shelfrank.functions.scores import SCORE_SCALE, quantize_score
from shelfrank.models.features import ITEM_CATEGORICAL
from shelfrank.models.model import ModelNotFoundError, Model
from shelfrank.models.networks import RECALL
from shelfrank.models.scoring import embed_items, embed_users, score_with_vectors
from shelfrank.operators.catalog import active_items
from shelfrank.operators.profiles import build_item_sequences, filter_valid_events
from shelfrank.operators.requests import get_requesting_users
from shelfrank.operators.skew import lookup_join
from shelfrank.operators.vector_index import (
    CELL_SCHEMA,
    MEMBER_SCHEMA,
    Cells,
    VectorIndex,
    build_index,
)
from shelfrank.operators.vector_search import (
    build_knn_graph,
    brute_force_search,
    search_index,
)
from shelfrank.plans.inputs import read_candidate_pairs, load_model
from shelfrank.runtime import materialize, ensure_scan_parallelism
from shelfrank.settings import DEFAULT_AS_OF, SEQUENCES, VECTOR_RECALL_SIZE
from shelfrank.sources.shop import Shop
from shelfrank.sources.store import SnapshotTable

_COLLECTION_SCHEMA = """item_id string, embedding array<float>, item_category string, model_version string,
                        updated_ms bigint"""


def item_vectors_publish(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
    model_version: str | None = None,
) -> DataFrame:
    """Overwrite the published item vectors with embeddings of all active items and return the new vectors.

    If there are no active items, the old collection is retained: serving stale vectors is better than serving none.
    """
    shop = Shop(spark, data_dir, store_dir)
    return publish_item_vectors(shop, load_model(shop, RECALL, model_version), as_of)


def user_tower_vectors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
) -> DataFrame:
    """Embed every user in the log or with an open request, using their ID and recent items."""
    shop = Shop(spark, data_dir, store_dir)
    all_users = get_requesting_users(
        shop.log.read()
        .select("user_id")
        .union(shop.source("feed_requests").select("user_id"))
    )
    model = load_model(shop, RECALL, model_version)
    return _compute_vectors_from_events(
        all_users.filter(col("user_id") != ""),
        filter_valid_events(shop.log.read()),
        model,
    )


def model_vector_recall(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
    size: int = VECTOR_RECALL_SIZE,
) -> DataFrame:
    """Return each requesting user's nearest items, recomputing user and item vectors with the model's towers."""
    shop = Shop(spark, data_dir, store_dir)
    model = load_model(shop, RECALL, model_version)
    users = compute_user_vectors(
        shop, get_requesting_users(shop.source("feed_requests")), model
    )
    items = materialize(_embed_active_items(shop, model))
    return round_ranking_scores(find_nearest_items(shop, users, items, size))


def pair_similarity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Score each user-item pair in the stored candidate lists by the dot product of its precomputed vectors."""
    shop = Shop(spark, data_dir, store_dir)
    return score_with_vectors(
        read_candidate_pairs(shop, as_of), shop.vectors("user"), shop.vectors("item")
    )


def vector_index_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
    cells: int | None = None,
) -> DataFrame:
    """Build and store an index of the item vectors if none exists, and return each item's cell assignment."""
    shop = Shop(spark, data_dir, store_dir)
    index = get_or_build_index(shop, item_vectors(shop, model_version), cells)
    return index.members.select("item_id", "cell", "centroid_cosine")


def item_neighbor_graph(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model_version: str | None = None,
    neighbors: int = 16,
) -> DataFrame:
    """Build the item k-nearest-neighbor graph. The search is approximate, with about 97% recall."""
    return build_knn_graph(
        item_vectors(Shop(spark, data_dir, store_dir), model_version), neighbors
    )


def item_vectors_table(shop: Shop) -> SnapshotTable:
    return shop.snapshot_table("item_vectors", _COLLECTION_SCHEMA)


def publish_item_vectors(shop: Shop, model: Model, as_of: int) -> DataFrame:
    table = item_vectors_table(shop)
    if active_items(shop.catalog.read()).isEmpty():
        return table.initial
    vectors = _embed_active_items(shop, model).fillna("", ["item_category"])
    return table.replace(vectors.withColumn("updated_ms", lit(as_of)))


def item_vectors(shop: Shop, model_version: str | None) -> DataFrame:
    """Read the item vectors published for ``model_version``, or those in ``tower_vectors`` if it is ``None``."""
    if model_version is None:
        return shop.vectors("item")
    published = (
        item_vectors_table(shop).read().filter(col("model_version") == model_version)
    )
    if published.isEmpty() and not active_items(shop.catalog.read()).isEmpty():
        raise ModelNotFoundError(
            f"the published item vectors are not those of model {model_version}"
        )
    return published


def compute_user_vectors(shop: Shop, users: DataFrame, model: Model) -> DataFrame:
    """Compute ``user_id, embedding, model_version`` with the user tower, reading only the given users' events."""
    users = materialize(users)
    return _compute_vectors_from_events(
        users,
        lookup_join(
            filter_valid_events(shop.log.read()), users, ["user_id"], "left_semi"
        ),
        model,
    )


def compute_vectors_from_sequences(
    users: DataFrame, sequences: DataFrame, model: Model
) -> DataFrame:
    """Compute user vectors from newest-first item sequences, truncated to the model's sequence length.

    Users missing from ``sequences`` are treated as having empty sequences.
    """
    truncated_cols = [
        F.slice(name, 1, model.settings.sequence_length).alias(name)
        for name in SEQUENCES
    ]
    return embed_users(
        users.join(sequences.select("user_id", *truncated_cols), "user_id", "left"),
        model,
    ).drop(*SEQUENCES)


def _compute_vectors_from_events(
    users: DataFrame, events: DataFrame, model: Model
) -> DataFrame:
    return compute_vectors_from_sequences(
        users, build_item_sequences(events, model.settings.sequence_length), model
    )


def find_nearest_items(
    shop: Shop,
    users: DataFrame,
    items: DataFrame,
    k: int,
    target_recall: float | None = None,
) -> DataFrame:
    """Find each user's ``k`` nearest items by brute force, or with the stored index if ``target_recall`` is set."""
    queries = users.select(col("user_id").alias("query_id"), "embedding")
    if target_recall is None:
        hits = brute_force_search(materialize(queries), items, k)
    else:
        hits = search_index(queries, get_or_build_index(shop, items), k, target_recall)
    return hits.withColumnRenamed("query_id", "user_id")


def round_ranking_scores(hits: DataFrame) -> DataFrame:
    """Quantize search scores to the precision used for ranking, so that they never increase with rank."""
    return hits.select(
        "user_id",
        "rank",
        "item_id",
        (quantize_score("score") / SCORE_SCALE).alias("score"),
    )


def get_or_build_index(
    shop: Shop, items: DataFrame, cell_count: int | None = None
) -> VectorIndex:
    """Return the index for these vectors, building it on first use or when a different ``cell_count`` is requested.

    The index is keyed by a fingerprint of the vectors, so a new collection never uses a stale index.
    """
    count, digest = items.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("item_id", "embedding")))
    ).first()
    members = shop.append_table(f"vector_index/{count}-{digest}/members", MEMBER_SCHEMA)
    cells = shop.append_table(f"vector_index/{count}-{digest}/cells", CELL_SCHEMA)
    batch_ids = cells.numbers()
    if not batch_ids or (
        cell_count and cells.batches(batch_ids[-1]).count() != min(cell_count, count)
    ):
        index = build_index(items, cell_count)
        batch_ids = [max(members.numbers(), default=-1) + 1]
        members.append(index.members, batch_ids[-1])
        cells.append(shop.spark.createDataFrame(index.cells.to_arrow()), batch_ids[-1])
    return VectorIndex(
        Cells.from_arrow(cells.batches(batch_ids[-1]).toArrow()),
        members.batches(batch_ids[-1]),
    )


def _embed_active_items(shop: Shop, model: Model) -> DataFrame:
    items = ensure_scan_parallelism(
        active_items(shop.catalog.read()).select(*ITEM_CATEGORICAL), "item_id"
    )
    return embed_items(items, model).select(
        "item_id", "embedding", "item_category", "model_version"
    )
