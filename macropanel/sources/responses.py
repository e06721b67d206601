"""Parse raw responses from the statistics service into typed records.

There are two views of a response. Its *outcome* holds its failure type and page and record counts,
which is all that monitoring needs. Its *entries* are its records, one per row. Both are computed
row by row, support batch and streaming DataFrames, and parse each body once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions import envelope
from macropanel.operators.copies import deduplicate_by_id
from macropanel.schemas import RUN_SERIES_KEY
from macropanel.scratch import checkpoint_rows

FIRST_ERROR_STATUS = 400
_PAGES_PER_STEP = 50_000

# The fields of an entry's record. Catalogs use three-letter codes, so the two-letter ID is only a fallback.
_RECORD_EXPR = """struct(
    coalesce(nullif(raw.countryiso3code, ''), raw.country.id) AS country_code,
    raw.country.id AS country_id,
    raw.countryiso3code AS iso3,
    raw.country.value AS country_name,
    raw.indicator.id AS indicator_code,
    raw.indicator.value AS indicator_name,
    raw.date AS date_text,
    typed.year AS year,
    typed.value AS value,
    typed.has_value AS has_value,
    CASE WHEN NOT typed.has_value THEN NULL
         WHEN raw.country IS NULL THEN 'no_country'
         WHEN raw.indicator IS NULL THEN 'no_indicator'
         WHEN typed.year IS NULL THEN 'bad_date'
         WHEN typed.value IS NULL THEN 'bad_value' END AS fault)"""


def transport_failure() -> Column:
    """Return 'network' or 'http' if the request itself failed, or null if the body should be parsed."""
    status = F.col("status")
    return F.when(F.col("error").isNotNull() | status.isNull(), "network").when(
        status >= FIRST_ERROR_STATUS, "http"
    )


def has_failed() -> Column:
    return F.col("failure").isNotNull()


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id`` without shuffling the bodies of responses that occur only once."""
    return deduplicate_by_id(responses, "response_id")


def materialize_parsed_responses(responses: DataFrame) -> DataFrame:
    """Parse and checkpoint the bodies so that :func:`outcomes` and :func:`explode_entries` share one read and parse.

    Only failed responses retain their raw ``body``. Streaming DataFrames are not supported.
    """
    parsed = _parse_envelope(responses.withColumn("_text", F.col("body")))
    return checkpoint_rows(
        parsed.withColumn("body", F.when(has_failed(), F.col("_text"))).drop("_text")
    )


def outcomes(responses: DataFrame) -> DataFrame:
    """Replace each body with ``failure``, the reported number of ``pages`` and the number of ``records``.

    ``failure`` is 'network', 'http' or 'body' (not a well-formed JSON array), or null for a successful response.
    """
    body = F.col("envelope")
    return (
        _parse_envelope(responses)
        .withColumns(
            {
                "pages": envelope.get_metadata_integer(body, "pages"),
                "records": envelope.count_records(body),
            }
        )
        .drop("envelope")
    )


def explode_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its index ``pos`` and typed fields in the ``record`` struct.

    A response without records, failed or not, produces one row with a null ``pos``.
    ``record.fault`` gives the reason when a record has a value but is malformed.
    """
    parsed = _parse_envelope(responses)
    body = F.col("envelope")
    with_metadata = parsed.withColumns(
        {name: envelope.get_metadata_integer(body, name) for name in ("pages", "total")}
    )
    exploded = with_metadata.select(
        "*", F.posexplode_outer(envelope.extract_records(body)).alias("pos", "raw")
    )
    typed_fields = F.struct(
        envelope.parse_year(F.col("raw.date")).alias("year"),
        envelope.parse_number(F.col("raw.value"), F.col("value_text")).alias("value"),
        F.col("value_text").isNotNull().alias("has_value"),
    )
    return (
        exploded.withColumn("value_text", F.col("raw.value").try_cast("string"))
        .withColumn("typed", _evaluate_once(typed_fields))
        .withColumn("record", F.expr(_RECORD_EXPR))
        .drop("envelope", "raw", "value_text", "typed")
    )


def with_pages(rows: DataFrame, first: int, last: Column) -> DataFrame:
    """Explode into one row per ``page`` from ``first`` to ``last``, in chunks as the reported page count is unbounded."""
    chunk_start = F.col("_start")
    chunks = rows.withColumn(
        "_start", F.explode(F.sequence(F.lit(first), last, F.lit(_PAGES_PER_STEP)))
    )
    pages = F.sequence(
        chunk_start,
        chunk_start + F.least(last - chunk_start, F.lit(_PAGES_PER_STEP - 1)),
    )
    return chunks.withColumn("page", F.explode(pages)).drop("_start")


def is_first_entry() -> Column:
    """True for exactly one entry of each response."""
    return F.col("pos").isNull() | (F.col("pos") == 0)


def is_observation() -> Column:
    """True for entries that have a value and are not malformed."""
    return F.col("record.has_value") & F.col("record.fault").isNull()


def observation_columns() -> list[Column | str]:
    """Return the columns that flatten an entry into an observation. Codes come from the record, not the request."""
    fields = [
        "country_code",
        "country_name",
        "indicator_code",
        "indicator_name",
        "year",
        "value",
    ]
    extracted_at = F.col("fetched_at").alias("extracted_at")
    return [
        "response_id",
        "pos",
        "run_at",
        *[f"record.{name}" for name in fields],
        extracted_at,
    ]


def select_observations(entries: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flatten the well-formed entries that have a value into observations."""
    return entries.filter(is_observation()).select(
        *observation_columns(), *extra_columns
    )


def select_failed_requests(parsed: DataFrame) -> DataFrame:
    """Select the failed requests from outcomes or entries, each with its ``reason``."""
    return parsed.filter(has_failed()).select(
        "response_id",
        *RUN_SERIES_KEY,
        "page",
        "status",
        F.col("failure").alias("reason"),
    )


def select_malformed_records(entries: DataFrame) -> DataFrame:
    """Select the malformed records, each with its ``reason`` and the codes of its request."""
    return entries.filter(F.col("record.fault").isNotNull()).select(
        "response_id",
        "pos",
        *RUN_SERIES_KEY,
        "record.date_text",
        F.col("record.fault").alias("reason"),
    )


def extract_report(entries: DataFrame) -> DataFrame:
    """Aggregate deduplicated entries into per-run metrics and a ``status`` of 'empty', 'garbled' or 'ok'."""
    metrics = {
        "responses": F.count_if(is_first_entry()),
        "failed": F.count("failure"),
        "records": F.count("pos"),
        "extracted": F.count_if("record.has_value"),
        "garbled": F.count("record.fault"),
        "total_ms": F.sum(F.when(is_first_entry(), F.col("elapsed_ms"))),
    }
    per_series = entries.groupBy(*RUN_SERIES_KEY).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    per_run = per_series.groupBy("run_at").agg(
        F.count("*").alias("series"),
        F.count_if(F.col("failed") == F.col("responses")).alias("lost_series"),
        *[F.sum(name).alias(name) for name in metrics],
    )
    status = (
        F.when(F.col("extracted") == 0, "empty")
        .when(F.col("garbled") > 0, "garbled")
        .otherwise("ok")
    )
    return per_run.withColumn("status", status).select(
        "run_at",
        "status",
        "responses",
        "failed",
        "series",
        "lost_series",
        "records",
        "extracted",
        "garbled",
        "total_ms",
    )


def _parse_envelope(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``failure`` and the parsed ``envelope``, which is null for a failed response."""
    if "envelope" in responses.columns:
        return responses.drop("body")
    # Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session setting.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_body = envelope.parse_envelope(
        F.when(transport_failure().isNull(), F.col("body"))
    )
    with_envelope = responses.withColumn("envelope", _evaluate_once(parsed_body)).drop(
        "body"
    )
    failure = F.coalesce(
        transport_failure(), F.when(~envelope.is_well_formed(F.col("envelope")), "body")
    )
    return with_envelope.withColumn("failure", failure).withColumn(
        "envelope", F.when(~has_failed(), F.col("envelope"))
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark evaluates it once instead of inlining it into every filter."""
    return F.explode(F.array(expr))
