"""Read and write response bodies as JSON Lines files, one line per response, partitioned by run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.schemas import Table
from macropanel.sources.responses import (
    deduplicate_responses,
    explode_entries,
    has_failed,
    outcomes,
    transport_failure,
)

UNREADABLE_BODIES = Table(
    "unreadable_bodies", ["response_id"], {"response_id": "bigint", "body": "string"}
)
LINE_SCHEMA = "response_id bigint, body string, run string"


def write_response_bodies(responses: DataFrame, folder: str) -> None:
    """Write the response bodies of successful requests to a new folder. JSON escaping preserves line breaks."""
    successful = responses.filter(
        transport_failure().isNull() & F.col("body").isNotNull()
    )
    run = F.date_format(
        F.to_utc_timestamp("run_at", F.current_timezone()),
        "yyyyMMdd'T'HHmmss.SSSSSS'Z'",
    )
    deduplicate_responses(successful).select(
        "response_id", "body", run.alias("run")
    ).write.partitionBy("run").json(folder)


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved bodies as successful (HTTP 200) responses."""
    lines = spark.read.schema(LINE_SCHEMA).json(folder).select("response_id", "body")
    return lines.withColumns(
        {"status": F.lit(200), "error": F.lit(None).cast("string")}
    )


def unreadable_bodies(bodies: DataFrame) -> DataFrame:
    """Return the bodies that are not well-formed JSON arrays, with their response IDs."""
    parsed = outcomes(bodies.withColumn("text", F.col("body")))
    return parsed.filter(has_failed()).select(
        "response_id", F.col("text").alias("body")
    )


def raw_records(bodies: DataFrame) -> DataFrame:
    """Return every raw record, including those with null values, with its page metadata."""
    fields = [
        "country_id",
        "iso3",
        "country_name",
        "indicator_code",
        "date_text",
        "value",
    ]
    return (
        explode_entries(bodies)
        .filter(F.col("pos").isNotNull())
        .select(
            "response_id",
            "pos",
            "pages",
            "total",
            *[f"record.{name}" for name in fields],
        )
    )
