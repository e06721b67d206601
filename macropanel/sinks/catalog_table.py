"""Register views and catalog tables so that users can query them with Spark SQL."""

from pyspark.sql import DataFrame

from macropanel.files import generate_unique_path
from macropanel.schemas import Table
from macropanel.sinks.store import Snapshot, conform_to_schema


def register_views(store: Snapshot) -> None:
    """Register each table in the store as a temporary view of the same name. No data is copied."""
    for table in store.tables:
        store.read(table).createOrReplaceTempView(table.name)


def save_as_table(
    rows: DataFrame, table: Table, output_dir: str, cluster_by: list[str]
) -> DataFrame:
    """Create or overwrite a Spark catalog table with ``rows`` and return that table.

    The rows are written to a new Parquet directory before the table location is switched, so reruns
    are idempotent and readers never see a partial write. Files hold disjoint ranges of ``cluster_by``,
    which lets a filter on the leading columns skip nearly all files.
    """
    spark = rows.sparkSession
    sql_params = {
        "name": table.name,
        "location": generate_unique_path(output_dir, "version"),
    }
    conform_to_schema(rows, table).orderBy(*cluster_by).write.parquet(
        sql_params["location"]
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.ddl}) USING parquet LOCATION :location",
        sql_params,
    )
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_params)
    spark.catalog.refreshTable(table.name)
    return spark.table(table.name)
