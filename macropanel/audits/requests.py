"""Request monitoring for the extraction step.

These functions take response outcomes (:func:`macropanel.sources.responses.outcomes`), in which
each body is already reduced to a few metrics, so response bodies are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookup import lookup
from macropanel.operators.ordering import with_running_totals
from macropanel.schemas import PAGE_REQUEST_KEY, RUN_SERIES_KEY
from macropanel.scratch import checkpoint_rows
from macropanel.sources.responses import select_failed_requests, has_failed, with_pages


def failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return failed requests with their reason, flagged ``recovered`` if the page succeeded in the same run."""
    attempts = checkpoint_rows(
        outcomes.select("response_id", *PAGE_REQUEST_KEY, "status", "failure")
    )
    recovered = (
        attempts.groupBy(*PAGE_REQUEST_KEY)
        .agg((F.bool_or(has_failed()) & F.bool_or(~has_failed())).alias("recovered"))
        .filter("recovered")
    )
    failures = select_failed_requests(attempts)
    flagged = lookup(failures, checkpoint_rows(recovered), PAGE_REQUEST_KEY)
    return flagged.select(
        *failures.columns, F.col("recovered").isNotNull().alias("recovered")
    ).distinct()


def retry_plan(outcomes: DataFrame) -> DataFrame:
    """Return the pages still missing from each run: those that failed or were expected but never requested."""
    page_stats = checkpoint_rows(
        outcomes.groupBy(*PAGE_REQUEST_KEY).agg(
            F.count_distinct("response_id").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.bool_or(~has_failed()).alias("answered"),
            F.max("pages").alias("pages"),
        )
    )
    return (
        page_stats.groupBy(*RUN_SERIES_KEY)
        .agg(F.greatest(F.max("pages"), F.lit(1)).alias("expected_pages"))
        .transform(with_pages, 1, F.col("expected_pages"))
        .join(page_stats, PAGE_REQUEST_KEY, "left")
        .filter(~F.col("answered").eqNullSafe(True))
        .fillna(0, ["attempts"])
        .select(*PAGE_REQUEST_KEY, "expected_pages", "attempts", "last_attempt_at")
    )


def find_outage_episodes(outcomes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find sequences of at least ``min_failures`` consecutive failed requests within a run.

    Uses gaps-and-islands grouping: failures preceded by the same number of successful responses form one episode.
    """
    order_cols = ["fetched_at", "response_id"]
    attempts = checkpoint_rows(
        outcomes.select(
            "run_at", *order_cols, "country_code", has_failed().alias("failed")
        ).distinct()
    )
    with_success_counts = with_running_totals(
        attempts, ["run_at"], order_cols, {"sound": (~F.col("failed")).cast("int")}
    )
    return (
        with_success_counts.filter("failed")
        .groupBy("run_at", "sound_before")
        .agg(
            F.min_by("response_id", F.struct(*order_cols)).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("country_code").alias("countries"),
        )
        .filter(F.col("failures") >= min_failures)
        .select(
            "first_response_id",
            "run_at",
            "started_at",
            "ended_at",
            "failures",
            "countries",
        )
    )
