"""Remove boilerplate lines shared by many documents, such as menus, footers and disclaimers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import (
    ROW_KEY,
    WHITESPACE,
    ScratchColumns,
    ascii_lower,
    row_key,
    text_or_empty,
)
from macropanel.scratch import staged

# Line keys are shuffled as two 64-bit hashes to avoid collisions even across trillions of lines.
_LINE_HASH_COLUMNS = ["high", "low"]


def drop_common_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points is common if it appears under at least ``min_documents`` distinct ids. The
    document with the largest of those ids keeps every occurrence, and the line is removed from the rest.

    A null or empty text counts as one empty line and is returned as an empty string. A text with all its lines
    removed is also returned empty. Rows that share an id count as one document, but all are returned.
    """
    line_hashes = staged(_hash_lines(documents, min_length))
    common_lines = staged(
        line_hashes.groupBy(*_LINE_HASH_COLUMNS)
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    lines_to_drop = (
        line_hashes.join(common_lines, _LINE_HASH_COLUMNS)
        .filter(F.col("id") != F.col("keeper"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )

    scratch = ScratchColumns(documents)
    dropped_positions = F.coalesce(
        scratch.look_up(row_key(), lines_to_drop)["positions"],
        F.array().cast("array<int>"),
    )
    lines = scratch.hold(F.split(text_or_empty(), "\n"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return scratch.finish(
        text=F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        ),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.size(dropped_positions).cast("long"),
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hashes of each normalized line with at least ``min_length`` code points."""
    return (
        documents.select(*row_key(), text_or_empty().alias("text"))
        .select(*ROW_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            *ROW_KEY,
            "position",
            F.xxhash64("line").alias("high"),
            F.xxhash64(F.lit(1), "line").alias("low")
        )
    )
