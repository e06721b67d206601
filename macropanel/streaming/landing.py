"""Read landing directories as streams and replay archived tables through them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.files import list_names
from macropanel.schemas import Table
from macropanel.sources.tables import read_table

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    output_dir: str,
    job: Callable[[DataFrame], None],
) -> None:
    """Replay an entire archived table, unchanged, through a streaming job in several micro-batches.

    Rows are written under ``output_dir`` in two chunks, in arrival order. The job processes the first and
    stops, then restarts from its checkpoint for the second, as it would under a scheduler.
    """
    rows = read_table(spark, data_dir, table)
    landing_dir = f"{output_dir}/landing"
    arrival_order = F.col(table.key[0])
    row_count, cutoff = rows.agg(
        F.count("*"), F.percentile_approx(arrival_order, 1 - 1 / REPLAY_BATCHES, 100)
    ).first()
    rows_per_file = math.ceil(
        row_count / (REPLAY_BATCHES * spark.sparkContext.defaultParallelism)
    )
    for chunk_filter, batch_count in (
        (arrival_order <= F.lit(cutoff), REPLAY_BATCHES - 1),
        (arrival_order > F.lit(cutoff), 1),
    ):
        existing_file_count = len(list_names(spark, landing_dir))
        rows.filter(chunk_filter).write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(landing_dir)
        new_file_count = len(list_names(spark, landing_dir)) - existing_file_count
        job(
            read_landing(
                spark,
                landing_dir,
                table,
                min(math.ceil(new_file_count / batch_count), FILES_PER_BATCH),
            )
        )
