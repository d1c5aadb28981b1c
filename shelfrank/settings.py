"""Business constants shared by the jobs. Timestamps are epoch milliseconds and durations are milliseconds."""

from dataclasses import dataclass

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
MAX_TIMESTAMP_MS = 2**63 - 1

SHOP_TIME_ZONE = "Asia/Shanghai"
# Default as-of timestamp for jobs: 2025-06-16 00:00 in the shop's time zone.
DEFAULT_AS_OF = 1_750_003_200_000

# Behavior type codes and their weights.
EXPOSURE = 0
CLICK = 1
FAVORITE = 2
CART = 3
PURCHASE = 4
POSITIVE_BEHAVIORS = (CLICK, FAVORITE, CART, PURCHASE)
CLICKED_BEHAVIORS = (CLICK, PURCHASE)
POPULARITY_WEIGHTS = {CLICK: 1.0, CART: 3.0, PURCHASE: 5.0}
PREFERENCE_WEIGHTS = {CLICK: 1.0, FAVORITE: 2.0, CART: 3.0, PURCHASE: 5.0}

# Behavioral features: feature name -> behavior type, plus the lookback window for user counts.
ITEM_COUNTS = {
    "exposure_cnt_7d": EXPOSURE,
    "click_cnt_7d": CLICK,
    "cart_cnt_7d": CART,
    "purchase_cnt_7d": PURCHASE,
}
USER_COUNTS = {
    "click_cnt_1h": (CLICK, HOUR_MS),
    "click_cnt_1d": (CLICK, DAY_MS),
    "cart_cnt_1d": (CART, DAY_MS),
    "purchase_cnt_7d": (PURCHASE, 7 * DAY_MS),
}
SEQUENCES = {"click_seq": CLICK, "cart_seq": CART, "purchase_seq": PURCHASE}
POPULARITY_DAYS = 7
STORED_SEQUENCE_LENGTH = 50
MODEL_SEQUENCE_LENGTH = 20

# Catalog attributes that become tags, and the cross feature holding a user's preference for each.
CROSS_FEATURES = {
    "item_category": "user_item_category_pref",
    "brand": "user_brand_pref",
    "price_bucket": "user_price_bucket_pref",
}

# TTL for each part of a user's online state, measured from its last write.
STATE_IDLE_MS = {
    "counters": 7 * DAY_MS,
    "click_seq": 7 * DAY_MS,
    "cart_seq": 7 * DAY_MS,
    "purchase_seq": 30 * DAY_MS,
    "last_geo": 7 * DAY_MS,
    "category_scores": 7 * DAY_MS,
}
EXPOSURE_IDLE_MS = DAY_MS

# Recall: channel weights in reporting order ("lbs" is the location channel), and list lengths.
CHANNEL_WEIGHTS = {"vector": 0.5, "lbs": 0.15, "tag": 0.2, "cache": 0.15}
VECTOR_RECALL_SIZE = 500
GEO_RECALL_SIZE = 200
ITEMS_PER_TAG = 60
TAGS_PER_USER = 10
CACHE_SIZE = 50
HOT_LIST_SIZE = 500
GEO_CELL_LENGTH = 5
DEFAULT_RADIUS_KM = 50.0
DEFAULT_TAG_DIMENSIONS = ("item_category", "brand", "style", "price_bucket")

# Ranking and serving.
RANK_WEIGHTS = {"ctr": 0.7, "cvr": 0.3}
DEFAULT_LIST_SIZE = 500
MAX_LIST_SIZE = 2_000
PAGE_SIZE = 20
DEFAULT_SCENE = "home"
DEFAULT_TRIGGER = "manual"
LIST_TTL_MS = DAY_MS
CACHE_TTL_MS = 3 * DAY_MS
CACHE_MAX_SERVES = 10
SHOWN_HISTORY_SIZE = 1_500
ACTIVE = 1

# Training data.
UNKNOWN_TOKEN = "<UNK>"
UNKNOWN_USER_RATE = 0.05
NEGATIVE_POOL_SIZE = 50_000
TRAINING_DAYS = 7
TRAINING_ROW_BUDGET = 10_000_000
BATCH_SIZE = 256


@dataclass(frozen=True)
class TuningConfig:
    """Weights and sizes that can be overridden for each run of a recommendation job."""

    vector_weight: float = CHANNEL_WEIGHTS["vector"]
    lbs_weight: float = CHANNEL_WEIGHTS["lbs"]
    tag_weight: float = CHANNEL_WEIGHTS["tag"]
    cache_weight: float = CHANNEL_WEIGHTS["cache"]
    ctr_weight: float = RANK_WEIGHTS["ctr"]
    cvr_weight: float = RANK_WEIGHTS["cvr"]
    vector_size: int = VECTOR_RECALL_SIZE
    lbs_size: int = GEO_RECALL_SIZE
    items_per_tag: int = ITEMS_PER_TAG
    tags_per_user: int = TAGS_PER_USER
    cache_size: int = CACHE_SIZE
    cell_length: int = GEO_CELL_LENGTH

    def channel_weights(self) -> dict[str, float]:
        return {
            channel: getattr(self, f"{channel}_weight") for channel in CHANNEL_WEIGHTS
        }

    def rank_weights(self) -> dict[str, float]:
        return {"ctr": self.ctr_weight, "cvr": self.cvr_weight}
