"""Feature encoding shared by training and serving.

Encoders use whichever feature columns a DataFrame has. A missing categorical feature gets index 0, a missing
continuous feature gets the value 0, and a missing sequence is all padding.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    nanvl,
    stddev_pop,
    struct,
    transform,
)

from shelfrank.functions.arrays import coalesce_empty_array
from shelfrank.functions.hashing import vocabulary_index, vocabulary_indexes
from shelfrank.settings import (
    CROSS_FEATURES,
    ITEM_COUNTS,
    MODEL_SEQUENCE_LENGTH,
    SEQUENCES,
    UNKNOWN_TOKEN,
    USER_COUNTS,
)

# Feature groups, in the order the networks expect them.
USER_CATEGORICAL = ("user_id", "gender", "age_level")
ITEM_CATEGORICAL = ("item_id", "item_category", "brand", "price_bucket")
CATEGORICAL = (*USER_CATEGORICAL, *ITEM_CATEGORICAL)
USER_CONTINUOUS = tuple(f"user_{name}" for name in USER_COUNTS)
ITEM_CONTINUOUS = tuple(f"item_{name}" for name in ITEM_COUNTS)
SCALED = (*USER_CONTINUOUS, *ITEM_CONTINUOUS)
CONTINUOUS = (*SCALED, *CROSS_FEATURES.values())
FEATURES = (*CATEGORICAL, *CONTINUOUS, *SEQUENCES)

# Number of hash buckets (embedding rows) per categorical feature.
VOCABULARY_SIZES = {
    "user_id": 1_000_000,
    "gender": 8,
    "age_level": 32,
    "item_id": 2_000_000,
    "item_category": 100_000,
    "brand": 100_000,
    "price_bucket": 1_000,
}
DEFAULT_VOCABULARY_SIZE = 100_000
EMBEDDING_WIDTH = 16

# A slot identifies a row across all embedding tables: feature index * SLOTS_PER_FEATURE + row index.
SLOTS_PER_FEATURE = 2**32

SETTINGS_SCHEMA = """vocabulary_sizes map<string, bigint>, means map<string, double>, stds map<string, double>,
                     features array<string>, unknown_token string, embedding_width int, sequence_length int"""


@dataclass(frozen=True)
class FeatureSettings:
    """Feature encoding configuration for a model.

    ``features`` lists the features the model was trained with. Others are treated as missing even if a
    DataFrame has them, to prevent training-serving skew.
    """

    vocabulary_sizes: Mapping[str, int] = field(
        default_factory=lambda: dict(VOCABULARY_SIZES)
    )
    means: Mapping[str, float] = field(default_factory=dict)
    stds: Mapping[str, float] = field(default_factory=dict)
    features: Sequence[str] = FEATURES
    unknown_token: str = UNKNOWN_TOKEN
    embedding_width: int = EMBEDDING_WIDTH
    sequence_length: int = MODEL_SEQUENCE_LENGTH

    def limited_to(self, columns: Sequence[str]) -> "FeatureSettings":
        return replace(
            self, features=tuple(name for name in self.features if name in columns)
        )

    def scaled_by(self, moments: DataFrame) -> "FeatureSettings":
        """Return a copy with the means and standard deviations from :func:`fit_moments`."""
        stats = moments.filter(col("feature").isin(*CONTINUOUS)).collect()
        return replace(
            self,
            means={row.feature: row.mean for row in stats},
            stds={row.feature: row.std for row in stats},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the settings to a single-row DataFrame with ``SETTINGS_SCHEMA``."""
        row = from_json(lit(json.dumps(asdict(self))), SETTINGS_SCHEMA)
        return spark.range(1, numPartitions=1).select(inline(array(row)))

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeatureSettings":
        if (row := df.first()) is None:
            raise LookupError("no feature settings have been saved")
        return cls(**{**row.asDict(), "features": tuple(row.features)})


class FeatureEncoder:
    """Builds the column expressions that encode a DataFrame's features."""

    def __init__(self, df: DataFrame, settings: FeatureSettings):
        self.settings = settings
        self.supplied = set(settings.features) & set(df.columns)

    def indexes(self, names: Sequence[str]) -> Column:
        """Encode categorical features as vocabulary indexes."""
        return array(*map(self._index, names))

    def scaled(self, names: Sequence[str]) -> Column:
        """Standardize features as ``(value - mean) / std``. A zero std is treated as 1; nulls and NaNs become 0."""
        return array(*map(self._scaled, names))

    def sequence(self, name: str) -> Column:
        """Encode the last items of a sequence as item indexes, left-padded to the model's sequence length."""
        length = self.settings.sequence_length
        padding = array_repeat(lit(0).cast("long"), length)
        if name not in self.supplied:
            return padding
        indexes = vocabulary_indexes(
            col(name), self._vocabulary_size("item_id"), self.settings.unknown_token
        )
        return F.slice(concat(padding, coalesce_empty_array(indexes)), -length, length)

    def item_tower_inputs(self) -> dict[str, Column]:
        return {
            "slots": self._slots(ITEM_CATEGORICAL),
            "values": self.scaled(ITEM_CONTINUOUS),
        }

    def user_tower_inputs(self) -> dict[str, Column]:
        first_item_slot = _slot_offset("item_id")
        if self.supplied.isdisjoint(SEQUENCES):
            # Mean pooling an all-padding sequence gives the padding embedding, so one slot per sequence is enough.
            history = array_repeat(lit(first_item_slot), len(SEQUENCES))
        else:
            history = transform(
                concat(*map(self.sequence, SEQUENCES)),
                lambda index: index + first_item_slot,
            )
        return {
            "slots": concat(self._slots(USER_CATEGORICAL), history),
            "values": self.scaled(USER_CONTINUOUS),
        }

    def two_tower_inputs(self) -> dict[str, Column]:
        """Concatenate the item tower and user tower inputs, in that order."""
        user_inputs = self.user_tower_inputs()
        return {
            name: concat(item_input, user_inputs[name])
            for name, item_input in self.item_tower_inputs().items()
        }

    def ranker_inputs(self) -> dict[str, Column]:
        return {"slots": self._slots(CATEGORICAL), "values": self.scaled(CONTINUOUS)}

    def _vocabulary_size(self, name: str) -> int:
        return self.settings.vocabulary_sizes.get(name, DEFAULT_VOCABULARY_SIZE)

    def _index(self, name: str) -> Column:
        if name not in self.supplied:
            return lit(0).cast("long")
        return vocabulary_index(
            col(name), self._vocabulary_size(name), self.settings.unknown_token
        )

    def _slots(self, names: Sequence[str]) -> Column:
        return array(*[self._index(name) + _slot_offset(name) for name in names])

    def _scaled(self, name: str) -> Column:
        if name not in self.supplied:
            return lit(0.0)
        centered = col(name).try_cast("double") - self.settings.means.get(name, 0.0)
        return coalesce(
            nanvl(centered / (self.settings.stds.get(name) or 1.0), lit(0.0)), lit(0.0)
        )


def _slot_offset(name: str) -> int:
    return CATEGORICAL.index(name) * SLOTS_PER_FEATURE


def as_user_features(counts: DataFrame) -> DataFrame:
    """Prefix the count columns with ``user_``, since users and items both have a ``purchase_cnt_7d``."""
    return counts.withColumnsRenamed(dict(zip(USER_COUNTS, USER_CONTINUOUS)))


def as_item_features(counts: DataFrame) -> DataFrame:
    """Prefix the count columns with ``item_``."""
    return counts.withColumnsRenamed(dict(zip(ITEM_COUNTS, ITEM_CONTINUOUS)))


def encode_users(users: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return ``user_id, user_cat, user_cont`` and the three encoded sequences for each user."""
    encoder = FeatureEncoder(users, settings)
    return users.select(
        "user_id",
        encoder.indexes(USER_CATEGORICAL).alias("user_cat"),
        encoder.scaled(USER_CONTINUOUS).alias("user_cont"),
        *[encoder.sequence(name).alias(name) for name in SEQUENCES],
    )


def encode_items(items: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return ``item_id, item_cat, item_cont`` for each item."""
    encoder = FeatureEncoder(items, settings)
    return items.select(
        "item_id",
        encoder.indexes(ITEM_CATEGORICAL).alias("item_cat"),
        encoder.scaled(ITEM_CONTINUOUS).alias("item_cont"),
    )


def encode_pairs(pairs: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add the ranker's ``user_cat``, ``item_cat`` and ``dense_values`` columns."""
    encoder = FeatureEncoder(pairs, settings)
    return pairs.withColumns(
        {
            "user_cat": encoder.indexes(USER_CATEGORICAL),
            "item_cat": encoder.indexes(ITEM_CATEGORICAL),
            "dense_values": encoder.scaled(CONTINUOUS),
        }
    )


def fit_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``feature, value_count, mean, std`` for each named column. An empty column gets mean 0 and std 1."""
    moments = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            coalesce(avg(name), lit(0.0)).alias("mean"),
            coalesce(stddev_pop(name), lit(1.0)).alias("std"),
        )
        for name in names
    ]
    return df.agg(array(*moments).alias("moments")).select(inline("moments"))
