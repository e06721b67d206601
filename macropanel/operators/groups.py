"""Isolate skewed groups that are too large for one task, so that only they need the more expensive plan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookup import broadcast_if_small
from macropanel.scratch import checkpoint_rows

MAX_GROUP_ROWS_CONF = "spark.macropanel.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000
ROWS_PER_TASK = 500_000


def split_by_group_size(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into small and skewed groups. The second result is ``None`` if no group is skewed.

    Counting reads only the grouping columns and shuffles one hash per group and task. Groups whose
    hashes collide are counted together, which at worst treats a small group as skewed.
    """
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_hash = F.xxhash64(*group_cols)
    skewed_groups = checkpoint_rows(
        rows.groupBy(group_hash.alias("_group"))
        .count()
        .filter(F.col("count") > max_rows)
        .drop("count")
    )
    if skewed_groups.isEmpty():
        return rows, None
    skewed_groups = broadcast_if_small(skewed_groups)
    join_condition = group_hash == F.col("_group")
    return rows.join(skewed_groups, join_condition, "left_anti"), rows.join(
        skewed_groups, join_condition, "left_semi"
    )


def repartition_by_group(
    rows: DataFrame, group_cols: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by group, using ``estimated_rows`` to size partitions so that each can be sorted in memory.

    Spark sizes partitions by compressed bytes, but series rows are many times larger once decompressed.
    """
    num_partitions = math.ceil(estimated_rows / ROWS_PER_TASK)
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_partitions, *group_cols)
    return rows.repartition(*group_cols)
