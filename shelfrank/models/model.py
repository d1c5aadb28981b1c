"""Model serialization and versioned storage.

Weights are exchanged as a table of ``tensor, row_no, row_values``, with tensors such as
``rank.emb.brand`` and ``rank.ctr.l1``. A network's dense tensors have under 100,000 values, fixed by its
architecture, and are held in memory. Its embedding tables can be large, so they stay in a DataFrame.
"""

import re
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from shelfrank.functions.matrices import to_matrix
from shelfrank.models.features import (
    CATEGORICAL,
    SCALED,
    SETTINGS_SCHEMA,
    SLOTS_PER_FEATURE,
    FeatureSettings,
)
from shelfrank.models.networks import SHAPES, DenseWeights
from shelfrank.runtime import empty_dataframe
from shelfrank.sources.store import AppendTable

TENSOR_SCHEMA = "tensor string, row_no int, row_values array<float>"
_ARROW_TENSOR_SCHEMA = pa.schema(
    {"tensor": pa.string(), "row_no": pa.int32(), "row_values": pa.list_(pa.float32())}
)
_MEANS, _STDS = "config.mean", "config.std"


class ModelNotFoundError(LookupError):
    """Raised when a model is missing, rather than silently serving random weights."""


@dataclass(frozen=True)
class Model:
    """One network's weights and feature settings.

    ``embeddings`` has the columns ``slot, row_values``. Missing rows are treated as zeros, so a model stores only
    the rows updated in training, not its full vocabularies. ``row_count`` is the number of stored rows, if known.
    """

    version: str
    settings: FeatureSettings
    dense: DenseWeights
    embeddings: DataFrame
    row_count: int | None = None

    @property
    def network(self) -> str:
        return self.dense.network

    def tensors(self) -> DataFrame:
        dense_rows = [
            (f"{self.network}.{name}", row_no, row)
            for name in SHAPES[self.network]
            for row_no, row in enumerate(self.dense[name].tolist())
        ]
        embedding_rows = self.embeddings.select(
            get(
                lit(_embedding_tensor_names(self.network)),
                (col("slot") / SLOTS_PER_FEATURE).cast("int"),
            ),
            (col("slot") % SLOTS_PER_FEATURE).cast("int"),
            col("row_values").cast("array<float>"),
        )
        return _create_tensor_table(self.embeddings.sparkSession, dense_rows).union(
            embedding_rows
        )

    @classmethod
    def from_tensors(
        cls, tensors: DataFrame, network: str, version: str, settings: FeatureSettings
    ) -> "Model":
        dense_names = [f"{network}.{name}" for name in SHAPES[network]]
        dense_rows = (
            tensors.filter(col("tensor").isin(dense_names)).toArrow().sort_by("row_no")
        )
        dense = DenseWeights(network)
        for tensor, (name, shape) in zip(dense_names, SHAPES[network].items()):
            matrix = to_matrix(
                dense_rows.filter(pc.field("tensor") == tensor)["row_values"]
            )
            if matrix.shape != shape:
                raise ModelNotFoundError(
                    f"model {version} needs a tensor {tensor} of shape {shape}, not {matrix.shape}"
                )
            dense[name][:] = matrix

        embedding_names = _embedding_tensor_names(network)
        slot = (
            array_position(lit(embedding_names), col("tensor")) - 1
        ) * SLOTS_PER_FEATURE + col("row_no")
        embeddings = tensors.filter(col("tensor").isin(embedding_names)).select(
            slot.alias("slot"), "row_values"
        )
        return cls(version, settings, dense, embeddings)


def _embedding_tensor_names(network: str) -> list[str]:
    return [f"{network}.emb.{name}" for name in CATEGORICAL]


def _create_tensor_table(
    spark: SparkSession, rows: list[tuple[str, int, list[float]]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=_ARROW_TENSOR_SCHEMA)
    ).coalesce(1)


def import_scaling(weights: DataFrame) -> FeatureSettings:
    """Return default settings with the means and standard deviations from a weight table's ``config`` tensors."""
    rows = dict(
        weights.filter(col("tensor").isin(_MEANS, _STDS))
        .select("tensor", "row_values")
        .collect()
    )
    return FeatureSettings(
        means=dict(zip(SCALED, rows.get(_MEANS, ()))),
        stds=dict(zip(SCALED, rows.get(_STDS, ()))),
    )


def export_scaling(spark: SparkSession, settings: FeatureSettings) -> DataFrame:
    """Export the means and standard deviations as ``config`` tensors. The inverse of :func:`import_scaling`."""
    means = [settings.means.get(name, 0.0) for name in SCALED]
    stds = [settings.stds.get(name, 1.0) for name in SCALED]
    return _create_tensor_table(spark, [(_MEANS, 0, means), (_STDS, 0, stds)])


def import_model(weights: DataFrame, network: str) -> Model:
    """Load one network from a complete weight table, inferring vocabulary sizes from embedding row counts."""
    features = dict(zip(_embedding_tensor_names(network), CATEGORICAL))
    tensor_counts = (
        weights.filter(col("tensor").isin(*features))
        .groupBy("model_version", "tensor")
        .count()
        .collect()
    )
    if len(tensor_counts) != len(features):
        raise ModelNotFoundError(
            f"the weight table does not hold exactly one {network} model"
        )
    scaling = import_scaling(weights)
    vocabulary_sizes = {
        features[tensor]: row_count for _, tensor, row_count in tensor_counts
    }
    settings = FeatureSettings(vocabulary_sizes, scaling.means, scaling.stds)
    model = Model.from_tensors(
        weights, network, tensor_counts[0].model_version, settings
    )
    return replace(model, row_count=sum(vocabulary_sizes.values()))


class ModelStore:
    """Stores models under ``<path>/<version>/<network>``. Settings are written last and act as the commit marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, model: Model) -> Model:
        """Save a model without affecting other models, and return it reloaded from storage."""
        weights, settings = self._tables(model.version, model.network)
        batch_id = max(weights.numbers(), default=-1) + 1
        weights.append(model.tensors(), batch_id)
        settings.append(model.settings.to_table(self.spark), batch_id)
        return self.load(model.version, model.network)

    def load(self, version: str, network: str) -> Model:
        weights, settings = self._tables(version, network)
        if not (batch_ids := settings.numbers()):
            raise ModelNotFoundError(
                f"there is no {network} model of version {version} in {self.path}"
            )
        feature_settings = FeatureSettings.from_table(settings.batches(batch_ids[-1]))
        return Model.from_tensors(
            weights.batches(batch_ids[-1]), network, version, feature_settings
        )

    def _tables(self, version: str, network: str) -> list[AppendTable]:
        folder = f"{self.path}/{version_folder(version)}/{network}"
        schemas = {"weights": TENSOR_SCHEMA, "settings": SETTINGS_SCHEMA}
        return [
            AppendTable(f"{folder}/{name}", empty_dataframe(self.spark, schema))
            for name, schema in schemas.items()
        ]


def version_folder(version: str) -> str:
    """Return the folder name for a version, escaping unsafe characters to prevent path traversal."""
    return (
        re.sub(r"[^A-Za-z0-9_-]|^_", lambda match: f"~{ord(match[0]):x}~", version)
        or "~"
    )
