"""Ranking and top-N operators. Every ``order_by`` must break any ties that could affect the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from shelfrank.functions.scores import normalize_by_max
from shelfrank.operators.skew import HotKeys, find_hot_keys, with_running_aggregates


def position(keys: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return the 1-based row number within each key. Use only for groups of bounded size."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the global top ``n`` rows, with ``rank``. Only each partition's top ``n`` rows are shuffled."""
    return df.orderBy(*order_by).limit(n).withColumn("rank", position([], order_by))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with ``rank``.

    Up to the window group limit threshold, Spark keeps ``n`` rows per key in each partition before the
    shuffle. For a larger ``n``, hot keys are salted and pre-filtered to ``n`` rows per salt instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        if hot := find_hot_keys(df, keys):
            salted = hot.with_salt(df).withColumn(
                "rank", position([*keys, "_salt"], order_by)
            )
            df = salted.filter(col("rank") <= n).select(*df.columns)
    return df.withColumn("rank", position(keys, order_by)).filter(col("rank") <= n)


def rank_all(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "rank",
    *,
    data_type: str = "int",
    keys_like: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key. Safe for groups of any size."""
    ranked = with_running_aggregates(
        df.withColumn(name, lit(1)),
        keys,
        order_by,
        sums=[name],
        keys_like=keys_like,
        hot=hot,
    )
    return ranked.withColumn(name, col(name).cast(data_type))


def top_n_distributed(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the global top ``n`` rows when ``n`` may be too large for the single task :func:`top_n` uses."""
    return (
        rank_all(df, [], order_by, "_place", data_type="long")
        .filter(col("_place") <= n)
        .drop("_place")
    )


def scale_by_max(keys: Sequence[str], score_col: str = "score") -> Column:
    """Divide each score by the maximum for its key. Use only for groups of bounded size."""
    return normalize_by_max(
        col(score_col), F.max(score_col).over(Window.partitionBy(*keys))
    )
