"""Join a large table to a lookup table with one row per join key."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_CONF = "spark.macropanel.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64

_broadcastable_cache: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if its estimated size is within the threshold.

    Row size is estimated from its JSON encoding, which supports any column type and tends to overestimate.
    The scan stops once row overhead alone exceeds the threshold, and the result is cached per DataFrame.
    """
    if table not in _broadcastable_cache:
        threshold = get_broadcast_threshold(table.sparkSession)
        limited_rows = table.coalesce(1).limit(threshold // ROW_OVERHEAD_BYTES + 1)
        size_bytes = (
            limited_rows.selectExpr(
                f"sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES})"
            ).first()[0]
            or 0
        )
        _broadcastable_cache[table] = size_bytes <= threshold
    return F.broadcast(table) if _broadcastable_cache[table] else table


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a stored or checkpointed lookup table with unique keys.

    A small table is broadcast, so ``rows`` is not shuffled. A large table uses a shuffle join, where
    adaptive query execution (AQE) splits skewed partitions. AQE cannot do that when an aggregate
    feeds the join directly, which is why aggregates are checkpointed first.
    """
    return rows.join(broadcast_if_small(table), list(on), how)
