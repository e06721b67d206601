"""Materialise intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from macropanel.files import create_temp_folder, generate_unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="macropanel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, chosen: str | None = None) -> str:
    """Return ``chosen`` if provided, otherwise a unique path under the shared directory."""
    return chosen or generate_unique_path(get_shared_dir(spark), "output")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage. Best for aggregates and narrow rows."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Best for large results that benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, get_shared_dir(spark))}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
