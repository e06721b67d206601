"""Load and maintenance jobs for the tables in a data directory.

The data directory is treated as read-only. Jobs write to a store under ``output_dir``, which
defaults to a new subdirectory of the shared directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.calendar import Calendar
from macropanel.plans import revisions
from macropanel.plans.backlog import prepare_backlog
from macropanel.plans.labels import LABEL_COLUMNS, repair_labels
from macropanel.schemas import (
    DECADE_AVERAGES,
    PANEL_KEY,
    LATEST,
    MAIN,
    SERIES_KEY,
    SUMMARY,
    YEARLY_CHANGES,
    YOY_CHANGES,
    ZERO_BASES,
)
from macropanel.scratch import resolve_output_dir
from macropanel.sinks.store import Store
from macropanel.sources.tables import (
    read_continents,
    read_countries,
    read_indicators,
    read_observations,
    read_panel,
    read_reloads,
    read_responses,
)

CALENDAR_SINCE_1990 = Calendar(
    1990,
    (1990, 1998, 2007, 2019, 2025),
    ("1990-1998", "1999-2007", "2008-2019", "2020-2025"),
)


def repair_stored_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel with current names, continents, decades and periods; return the rows that changed."""
    repaired = repair_labels(
        read_panel(spark, data_dir),
        read_countries(spark, data_dir),
        read_indicators(spark, data_dir),
        read_continents(spark, data_dir),
    )
    Store(spark, resolve_output_dir(spark, output_dir)).replace({MAIN: repaired})
    return repaired.filter(F.col("changed_fields") > 0).select(
        *PANEL_KEY, *LABEL_COLUMNS, "changed_fields"
    )


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the extracts and return what it would insert, fill or revise in the stored panel."""
    facts = prepare_backlog(read_observations(spark, data_dir), details=[]).facts
    return revisions.pending_changes(read_panel(spark, data_dir), facts)


def panel_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 5, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the panel with runs up to and including ``as_of`` applied, to reproduce an earlier analysis."""
    observations = read_observations(spark, data_dir).filter(
        F.col("run_at") <= F.lit(as_of)
    )
    return revisions.get_merged_values(
        read_panel(spark, data_dir), prepare_backlog(observations, details=[]).facts
    )


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of every value, with its validity interval."""
    store = Store(spark, resolve_output_dir(spark, output_dir))
    facts = prepare_backlog(read_observations(spark, data_dir), details=[]).facts
    revisions.write_history(store, read_panel(spark, data_dir), facts)
    return store.read(revisions.REVISION_HISTORY)


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and magnitude of revisions to first releases, per indicator."""
    return revisions.revision_stats(read_observations(spark, data_dir))
