"""Filter large tables to the series or countries affected by an incoming batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookup import broadcast_if_small, get_broadcast_threshold
from macropanel.schemas import SERIES_KEY
from macropanel.scratch import checkpoint_rows

# A function that returns a subset of a table's rows.
ScopeFilter = Callable[[DataFrame], DataFrame]
MAX_IN_LIST_VALUES = 100
# Conservative size estimate for one 64-bit bitmap word stored as a broadcast row.
BITMAP_WORD_BYTES = 128


def everything(rows: DataFrame) -> DataFrame:
    return rows


def build_scope_filter(
    batch: DataFrame, key_cols: Sequence[str] = SERIES_KEY, exact: bool = True
) -> ScopeFilter:
    """Build a filter that keeps rows matching any row of ``batch`` on ``key_cols``.

    The batch's keys are computed and sized once, however many tables are filtered. If the first key column has
    few distinct values, an IN predicate is added so that Parquet scans can skip most of a sorted table.

    If the keys are too large to broadcast, a fixed-size bitmap filter drops most unmatched rows before the
    shuffle join. With ``exact=False`` that join is skipped, so a few false-positive groups are kept in full.
    """
    batch_keys = checkpoint_rows(
        batch.select(*[F.col(name).alias(f"_{name}") for name in key_cols]).distinct()
    )
    in_values = (
        batch_keys.select(batch_keys.columns[0])
        .distinct()
        .limit(MAX_IN_LIST_VALUES + 1)
        .toArrow()[0]
        .to_pylist()
    )
    first_col = F.col(key_cols[0])
    pushdown_filter = (
        first_col.isin(in_values)
        if len(in_values) <= MAX_IN_LIST_VALUES and None not in in_values
        else F.lit(True)
    )
    hinted_keys = broadcast_if_small(batch_keys)
    join_condition = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols]
    if hinted_keys is not batch_keys:
        return lambda rows: rows.filter(pushdown_filter).join(
            hinted_keys, join_condition, "left_semi"
        )
    bitmap_filter = _build_bitmap_filter(batch_keys, key_cols)
    if exact:
        return lambda rows: bitmap_filter(rows.filter(pushdown_filter)).join(
            batch_keys, join_condition, "left_semi"
        )
    return lambda rows: bitmap_filter(rows.filter(pushdown_filter))


def _build_bitmap_filter(batch_keys: DataFrame, key_cols: Sequence[str]) -> ScopeFilter:
    """Build a single-hash Bloom filter over ``batch_keys``, backed by a broadcast bitmap."""
    num_words = max(
        get_broadcast_threshold(batch_keys.sparkSession) // BITMAP_WORD_BYTES, 1
    )

    def get_bit_position(columns: Sequence[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*[F.col(name).cast("string") for name in columns])
        return F.pmod(F.shiftright(key_hash, 6), num_words), F.pmod(key_hash, 64).cast(
            "int"
        )

    word, bit = get_bit_position(batch_keys.columns)
    set_bits = batch_keys.select(word.alias("_word"), bit.alias("_bit"))
    bitmap = F.broadcast(
        checkpoint_rows(
            set_bits.groupBy("_word").agg(
                F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
            )
        )
    )
    word, bit = get_bit_position(key_cols)
    is_set = (word == F.col("_word")) & (F.bit_get("_bits", bit) == 1)
    return lambda rows: rows.join(bitmap, is_set, "left_semi")
