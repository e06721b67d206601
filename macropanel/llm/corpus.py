"""Corpus readers, row key expressions, and helpers for joining results back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.lookup import broadcast_if_small

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Names of the two columns returned by :func:`row_key`.
ROW_KEY = ["id", "version"]
_SIGN_BIT = -(2**63)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single file may have only one row group, so it is repartitioned across all cores."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    if len(documents.inputFiles()) == 1:
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def document_id() -> Column:
    """Return ``doc_id``, falling back to a negative hash of the text when it is null."""
    return F.coalesce(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).bitwiseOR(F.lit(_SIGN_BIT)),
    )


def row_key(*extra_cols: str) -> list[Column]:
    """Return the document id and a hash of the text and ``extra_cols`` that distinguishes rows sharing an id."""
    return [
        document_id().alias("id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("version"),
    ]


class ScratchColumns:
    """Manage temporary columns on a DataFrame, using names that do not collide with its existing columns.

    Each temporary column is computed once per row, however often later expressions or lambdas reference it.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._taken = {name.lower() for name in rows.columns}
        self._held: list[str] = []

    def hold(self, value: Column) -> Column:
        name = self._new_name()
        self._rows = self._rows.withColumn(name, value)
        return F.col(name)

    def drop_repeats(self, key: Sequence[Column]) -> list[Column]:
        """Deduplicate on ``key``, keeping an arbitrary row, and return the key as temporary columns."""
        key_cols = [self.hold(expr) for expr in key]
        self._rows = self._rows.dropDuplicates(self._held[-len(key_cols) :])
        return key_cols

    def look_up(
        self, key: Sequence[Column], lookup_df: DataFrame, usually_small: bool = False
    ) -> Column:
        """Left join ``lookup_df`` and return each row's match as a struct, or null if there is none.

        The leading columns of ``lookup_df`` are the join key, which must be unique. With ``usually_small``,
        a materialized lookup table is broadcast if a size check confirms it is small. Otherwise a shuffle hash
        join is used, since the table is far narrower than the texts a sort-merge join would have to sort.
        """
        right_keys = [self._new_name() for _ in key]
        struct_name = self._new_name()
        right_df = lookup_df.select(
            *lookup_df.columns[: len(key)], F.struct(*lookup_df.columns[len(key) :])
        ).toDF(*right_keys, struct_name)
        right_df = (
            broadcast_if_small(right_df)
            if usually_small
            else right_df.hint("shuffle_hash")
        )
        left_keys = [self.hold(expr) for expr in key]
        # Only plain equality can reuse an earlier shuffle on the key; null-safe equality cannot.
        nullable = any(field.nullable for field in self._rows.select(*left_keys).schema)
        conditions = [
            left.eqNullSafe(F.col(right)) if nullable else left == F.col(right)
            for left, right in zip(left_keys, right_keys)
        ]
        self._rows = self._rows.join(right_df, conditions, "left")
        return F.col(struct_name)

    def finish(self, where: Column | None = None, **results: Column) -> DataFrame:
        """Apply the optional ``where`` filter, add the result columns and drop the temporary columns."""
        df = self._rows if where is None else self._rows.filter(where)
        return (df.withColumns(results) if results else df).drop(*self._held)

    def _new_name(self) -> str:
        name = f"_held{len(self._held)}"
        while name in self._taken:
            name += "_"
        self._held.append(name)
        return name
