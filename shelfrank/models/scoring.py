"""Batch inference on DataFrames."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import dot_product
from shelfrank.functions.matrices import to_list_array, to_matrix
from shelfrank.models.features import FeatureEncoder
from shelfrank.models.lookup import (
    EmbeddingRows,
    compute_num_blocks,
    broadcast_rows,
    chunk_slices,
    sequential_block_id,
    map_blocks,
    map_blocks_with_embeddings,
    split_hot_embeddings,
    get_required_embeddings,
)
from shelfrank.models.model import Model
from shelfrank.models.networks import (
    TASKS,
    DenseWeights,
    item_tower,
    ranker,
    two_towers,
    user_tower,
)
from shelfrank.operators.skew import (
    SaltedPartitioning,
    find_hot_keys_batch,
    salted_join,
)
from shelfrank.runtime import with_columns_no_pushdown, materialize_as_parquet
from shelfrank.settings import RANK_WEIGHTS

BROADCAST_EMBEDDING_ROWS = "spark.shelfrank.broadcastEmbeddingRows"
# About 35 MB.
DEFAULT_BROADCAST_EMBEDDING_ROWS = 250_000


def get_max_broadcast_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_EMBEDDING_ROWS, str(DEFAULT_BROADCAST_EMBEDDING_ROWS))
    )


def _is_broadcastable(model: Model) -> bool:
    return (model.row_count or model.embeddings.count()) <= get_max_broadcast_rows(
        model.embeddings.sparkSession
    )


def _forward(
    network: Callable,
    dense: DenseWeights,
    embeddings: EmbeddingRows,
    slots: np.ndarray,
    values: np.ndarray,
) -> list[np.ndarray]:
    """Run the forward pass and return one output array per chunk of examples."""
    return [
        network(dense, embeddings.take(slots[chunk]), values[chunk])[0]
        for chunk in chunk_slices(len(slots))
    ]


def _output_schema(df: DataFrame) -> StructType:
    return df.withColumn("output", lit(None).cast("array<double>")).schema


def _run_inference(
    df: DataFrame,
    inputs: Mapping[str, Column],
    model: Model,
    network: Callable,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Add the network's ``output`` array. Embeddings are broadcast if small enough, and joined otherwise.

    The join shuffles an embedding once per block of consecutive rows, so clustering ``df`` by user or item is cheaper.
    """
    if once_per:
        return _run_inference_per_key(df, inputs, model, network, once_per)
    spark, dense = df.sparkSession, model.dense

    def forward(
        slots: pa.Array, values: pa.Array, embeddings: EmbeddingRows
    ) -> pa.Array:
        return to_list_array(
            np.vstack(
                _forward(
                    network,
                    dense,
                    embeddings,
                    to_matrix(slots, np.int64),
                    to_matrix(values),
                )
            )
        )

    if _is_broadcastable(model):
        broadcast = spark.sparkContext.broadcast(
            tuple(EmbeddingRows.from_arrow(model.embeddings.toArrow().to_batches()))
        )

        @arrow_udf("array<double>")
        def apply_network(slots: pa.Array, values: pa.Array) -> pa.Array:
            return forward(slots, values, EmbeddingRows(*broadcast.value))

        return df.withColumn("output", apply_network(inputs["slots"], inputs["values"]))

    def score_block(examples: pa.Table, embeddings: EmbeddingRows) -> pa.Table:
        output = forward(examples["slots"], examples["values"], embeddings)
        return examples.drop_columns(["block", "slots", "values"]).append_column(
            "output", output
        )

    blocks = materialize_as_parquet(
        df.withColumns({**inputs, "block": sequential_block_id()}), "inputs"
    )
    num_blocks = compute_num_blocks(spark, blocks.count())
    return map_blocks(
        blocks,
        num_blocks,
        model.embeddings,
        score_block,
        _output_schema(blocks.select(*df.columns)),
    )


def _run_inference_per_key(
    df: DataFrame,
    inputs: Mapping[str, Column],
    model: Model,
    network: Callable,
    keys: Sequence[str],
) -> DataFrame:
    """Like :func:`_run_inference`, but once per key, for a materialized DataFrame whose ``keys`` determine the inputs.

    Rows are shuffled once, into blocks hashed on the first key column, or on all of them if its value is hot.
    Rows with the same key are adjacent within a block. Only keys too large for one task are joined to their output.
    """
    spark, dense, last_input, last_output = df.sparkSession, model.dense, None, []

    def score_distinct(examples: pa.Table, embeddings: EmbeddingRows) -> pa.Table:
        """Score consecutive duplicate inputs only once, including across batch boundaries."""
        nonlocal last_input, last_output
        slots, values = to_matrix(examples["slots"], np.int64), to_matrix(
            examples["values"]
        )
        features = np.hstack([slots, values])
        is_new = np.append(
            not np.array_equal(features[0], last_input),
            (features[1:] != features[:-1]).any(axis=1),
        )
        predictions = np.vstack(
            [
                *last_output,
                *_forward(network, dense, embeddings, slots[is_new], values[is_new]),
            ]
        )
        output = predictions[len(last_output) + is_new.cumsum() - 1]
        last_input, last_output = features[-1], [output[-1]]
        return examples.drop_columns(["block", "slots", "values"]).append_column(
            "output", to_list_array(output)
        )

    hot_prefixes, hot_keys = find_hot_keys_batch([(df, keys[:1], 1), (df, keys, 1)])
    num_blocks = compute_num_blocks(spark, df.count())
    key_hash = when(hot_prefixes.holds_row(), xxhash64(*keys)).otherwise(
        xxhash64(keys[0])
    )
    block = pmod(key_hash, lit(num_blocks)).cast("int")
    blocks = with_columns_no_pushdown(
        df.filter(~hot_keys.holds_row()), {**inputs, "block": block}
    )
    if _is_broadcastable(model):
        lookup_df, broadcast = None, broadcast_rows(model.embeddings)
    else:
        required_embeddings = materialize_as_parquet(
            get_required_embeddings(blocks, model.embeddings), "wanted"
        )
        lookup_df, broadcast = split_hot_embeddings(
            required_embeddings, get_max_broadcast_rows(spark)
        )
    scored = map_blocks_with_embeddings(
        blocks,
        num_blocks,
        lookup_df,
        score_distinct,
        _output_schema(df),
        broadcast,
        keys,
    )
    if not hot_keys:
        return scored
    hot_df = df.filter(hot_keys.holds_row())
    hot_outputs = _run_inference(
        hot_df.select(*keys).distinct(), inputs, model, network
    )
    return scored.unionByName(salted_join(hot_df, hot_outputs, keys, hot=hot_keys))


def _output_to_embedding(scored: DataFrame, model: Model) -> DataFrame:
    columns = {
        "embedding": col("output").cast("array<float>"),
        "model_version": lit(model.version),
    }
    return scored.withColumns(columns).drop("output")


def embed_items(items: DataFrame, model: Model) -> DataFrame:
    """Add each item's L2-normalized ``embedding`` from the item tower, and the ``model_version``."""
    return _output_to_embedding(
        _run_inference(
            items,
            FeatureEncoder(items, model.settings).item_tower_inputs(),
            model,
            item_tower,
        ),
        model,
    )


def embed_users(users: DataFrame, model: Model) -> DataFrame:
    """Add each user's L2-normalized ``embedding`` from the user tower, and the ``model_version``."""
    return _output_to_embedding(
        _run_inference(
            users,
            FeatureEncoder(users, model.settings).user_tower_inputs(),
            model,
            user_tower,
        ),
        model,
    )


def score_with_towers(
    pairs: DataFrame, model: Model, once_per: Sequence[str] = ()
) -> DataFrame:
    """Add the cosine similarity of each user-item pair as ``score``.

    For a materialized DataFrame with duplicates, ``once_per`` lists the non-null columns that determine model inputs.
    """
    scored = _run_inference(
        pairs,
        FeatureEncoder(pairs, model.settings).two_tower_inputs(),
        model,
        two_towers,
        once_per,
    )
    return scored.withColumn(
        "score", greatest(least(get("output", 0), lit(1.0)), lit(-1.0))
    ).drop("output")


def score_with_ranker(
    pairs: DataFrame,
    model: Model,
    weights: Mapping[str, float] = RANK_WEIGHTS,
    placement: SaltedPartitioning | None = None,
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Add the probabilities ``ctr`` and ``cvr``, their logits, and their weighted sum ``rank_score``.

    Scoring does not preserve partitioning. If ``placement`` is given, it is reapplied before the sum widens the rows.
    See :func:`score_with_towers` for ``once_per``.
    """
    predictions = (
        _run_inference(
            pairs,
            FeatureEncoder(pairs, model.settings).ranker_inputs(),
            model,
            ranker,
            once_per,
        )
        .withColumns(
            {f"{task}_logit": get("output", index) for index, task in enumerate(TASKS)}
        )
        .withColumns({task: 1 / (1 + exp(-col(f"{task}_logit"))) for task in TASKS})
        .drop("output")
    )
    predictions = placement.keep(predictions) if placement else predictions
    return predictions.withColumn(
        "rank_score", sum(col(task) * weights[task] for task in TASKS)
    )


def score_with_vectors(
    pairs: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame
) -> DataFrame:
    """Add the dot product of each pair's precomputed vectors as ``score``, or null if either is missing."""
    joined = pairs
    for side, vectors in (("user", user_vectors), ("item", item_vectors)):
        lookup_df = vectors.select(
            f"{side}_id", col("embedding").alias(f"{side}_vector")
        )
        joined = salted_join(joined, lookup_df, [f"{side}_id"], "left", keys_like=pairs)
    return joined.select(
        *pairs.columns, dot_product("user_vector", "item_vector").alias("score")
    )


def mean_cross_entropy(
    logit: str, positives: Column | str, examples: Column | str | None = None
) -> Column:
    """Aggregate the mean log loss, or 0 if empty. ``examples`` and ``positives`` (label 1) are per-row counts."""
    positives, examples = (
        col(c) if isinstance(c, str) else c for c in (positives, examples)
    )
    examples = lit(1) if examples is None else examples
    softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    return coalesce(
        try_divide(
            F.sum(examples * softplus - positives * col(logit)), F.sum(examples)
        ),
        lit(0.0),
    )
