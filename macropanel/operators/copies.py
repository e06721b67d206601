"""Deduplicate redelivered rows. Rows with the same ID are assumed to be identical."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookup import broadcast_if_small
from macropanel.scratch import checkpoint_rows


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID. Duplicates are detected from the ID column alone, and only their rows are shuffled."""
    duplicate_ids = checkpoint_rows(
        rows.groupBy(id_col).count().filter(F.col("count") > 1).drop("count")
    )
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(duplicate_ids)
    unique_rows, duplicate_rows = (
        rows.join(duplicate_ids, id_col, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([id_col])).select(
        *rows.columns
    )


def deduplicate_stream_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ID in a stream of narrow rows.

    Spark does no map-side deduplication for streams, so each Arrow batch is deduplicated before
    the shuffle. Otherwise every copy of a heavily duplicated row would be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([id_col])
