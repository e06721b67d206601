"""Clean pending observations once, validate them per run, and prepare the rows for each target table.

A backlog of any size takes the same small number of Spark jobs as a single run, because every step
groups by ``run_at`` instead of looping over runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.calendar import STANDARD_CALENDAR, Calendar
from macropanel.functions.numbers import (
    overflows_percent,
    stored_decimal,
    stored_percent,
)
from macropanel.functions.rules import fits_storage
from macropanel.operators.cleaning import (
    passes_cleaning,
    with_cleaning_flags,
    round_values,
)
from macropanel.operators.lookup import lookup
from macropanel.operators.quality import compute_run_metrics
from macropanel.operators.series import series_window, with_changes, year_if_not_null
from macropanel.operators.summary import LATEST_ROW_COLUMNS, get_latest_rows_per_name
from macropanel.schemas import PANEL_KEY, RUN_PANEL_KEY, RUN_SERIES_KEY, SERIES_KEY
from macropanel.scratch import checkpoint_rows, staged

LOADED = "loaded"
FACTS_ONLY = "facts_only"
EMPTY = "empty"
DETAIL_COLUMNS = ("country_name", "indicator_name", "extracted_at")


def is_loadable_run() -> Column:
    """Return true for runs whose rows can be loaded into the main table."""
    return F.col("status").isin(LOADED, FACTS_ONLY)


@dataclass(frozen=True)
class PriorLoadState:
    """State from earlier loads that is needed to process late-arriving rows.

    ``keys`` holds each previously seen run and key, with its ``value`` (if written) and the ``status`` of its
    load. ``runs`` holds the ``verdict`` for each run that was rejected or loaded into the main table only.
    """

    keys: DataFrame
    runs: DataFrame


@dataclass(frozen=True)
class Backlog:
    """Pending runs after cleaning and validation.

    ``runs`` holds the status and counts of every run. ``keys`` holds the first row received per run and key,
    including any rows from earlier loads, which are flagged ``prior``.

    The status applies to a run's pending rows, and is the first match from this list:

    * ``empty``: the rows contain no values;
    * ``garbled``: a record failed type conversion;
    * ``invalid``: a cleaned row violates the data quality rule named in ``broken_rule``;
    * ``unstorable``: a cleaned row exceeds the storage limits;
    * the status of the run's earlier load, if that was a rejection or ``facts_only``;
    * ``facts_only``: a year-over-year change is too large to store, so only the main table is loaded;
    * ``loaded``.
    """

    runs: DataFrame
    keys: DataFrame
    has_past: bool

    @property
    def facts(self) -> DataFrame:
        """The rows to upsert into the main table."""
        return self._current(is_loadable_run(), PANEL_KEY).filter(~F.col("prior"))

    def new_keys(self) -> DataFrame:
        """Return the deduplicated pending rows in the schema of :attr:`PriorLoadState.keys`."""
        value = F.when(is_loadable_run(), F.col("value")).alias("value")
        return self.keys.filter(~F.col("prior")).select(*RUN_PANEL_KEY, value, "status")

    def condensed(self) -> "Backlog":
        """Return a backlog that is cheaper to scan but has the same :meth:`latest`, :meth:`heads` and written series.

        Only the latest year per run and series is kept. A backlog with prior load state is returned unchanged,
        because late-arriving rows are compared with previously loaded rows of any year.
        """
        if self.has_past:
            return self
        columns = [
            "run_at",
            *LATEST_ROW_COLUMNS,
            "is_head",
            "prior",
            "status",
            "summarised_at",
        ]
        return replace(self, keys=staged(self.keys.filter("is_head").select(*columns)))

    def latest(self) -> DataFrame:
        """Return the latest year and its value for each series in each loaded run."""
        latest_rows = self._current(F.col("status") == LOADED, SERIES_KEY).filter(
            F.col("is_head") & ~F.col("prior")
        )
        return latest_rows.select(
            *RUN_SERIES_KEY,
            F.col("year").alias("latest_year"),
            F.col("value").alias("latest_value")
        )

    def changes(self) -> DataFrame:
        """Return the year-over-year changes per loaded run. A late-arriving year also updates the next change."""
        needs_upsert = ~F.col("prior") | (
            F.col("base_is_new") & (F.col("run_status") == LOADED)
        )
        has_change = (
            F.when(needs_upsert, F.col("yoy_change"))
            .otherwise(F.col("prior_change"))
            .isNotNull()
        )
        changes = self._current(
            (F.col("status") == LOADED) & has_change, PANEL_KEY
        ).filter(needs_upsert)
        return changes.select(
            *RUN_PANEL_KEY,
            "value",
            stored_percent(F.col("yoy_change")).alias("yoy_change")
        )

    def heads(self, stored_panel: DataFrame) -> DataFrame:
        """Return the latest row per series from the pre-load main table and from each run, with ``summarised_at``.

        A summary is computed after each loaded run, and ``summarised_at`` identifies the first to include the row.
        Rows with no subsequent summary are dropped.
        """
        incoming = self.facts.filter("is_head").select(
            "run_at", "summarised_at", *LATEST_ROW_COLUMNS
        )
        stored = get_latest_rows_per_name(stored_panel).withColumn(
            "summarised_at", self.runs.agg(F.min("summarised_at")).scalar()
        )
        return incoming.unionByName(stored, allowMissingColumns=True).dropna(
            subset="summarised_at"
        )

    def _current(self, condition: Column, key: Sequence[str]) -> DataFrame:
        """Return the rows that match ``condition`` and have a value, with that value cast to the storage type.

        A row is dropped if an earlier load had a matching row with the same ``key`` from a newer run.
        """
        rows = self.keys.filter(condition & F.col("value").isNotNull())
        if self.has_past:
            latest_prior_run = F.max(F.when(F.col("prior"), F.col("run_at"))).over(
                Window.partitionBy(*key)
            )
            rows = rows.withColumn("newest", latest_prior_run).filter(
                F.col("run_at") >= F.coalesce("newest", "run_at")
            )
        return rows.withColumn("value", stored_decimal(F.col("value")))


def prepare_backlog(
    observations: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    extract_runs: DataFrame | None = None,
    calendar: Calendar = STANDARD_CALENDAR,
    prior_state: PriorLoadState | None = None,
) -> Backlog:
    """Clean and validate the runs in ``observations`` without writing to any table.

    All columns are validated, but only run, key, value and the ``details`` columns are retained.
    For parsed responses, ``extract_runs`` is the extraction report. It supplies the runs that
    produced no observations because they were empty or malformed.
    """
    rows = observations.select(
        "seq", *RUN_PANEL_KEY, "value", *details, fits_storage().alias("fits")
    )
    flagged = round_values(with_cleaning_flags(rows)).withColumn("prior", F.lit(False))
    if prior_state is None:
        enriched = _with_series_metrics(flagged).withColumns(
            {"base_is_new": F.lit(True), "prior_change": F.lit(0.0)}
        )
    else:
        enriched = _with_incremental_series_metrics(prior_state, flagged)
    staged_rows = staged(enriched)

    run_metrics = compute_run_metrics(
        observations if extract_runs is None else extract_runs,
        staged_rows.filter(~F.col("prior")),
        calendar,
        misfits=~F.col("fits"),
        overflows=F.col("overflows"),
        zero_bases=F.col("from_zero"),
    )
    if extract_runs is None:
        run_metrics = run_metrics.withColumn("garbled", F.lit(0))
    else:
        run_metrics = run_metrics.drop("extracted").join(
            extract_runs.select("run_at", "extracted", "garbled"), "run_at"
        )
    run_metrics = (
        run_metrics.withColumn("verdict", F.lit(None))
        if prior_state is None
        else run_metrics.join(prior_state.runs, "run_at", "left")
    )
    validated_runs = run_metrics.select(
        "run_at",
        _run_status(),
        "broken_rule",
        "extracted",
        "duplicates",
        "kept",
        "zero_bases",
    )
    # This unpartitioned window holds only one row per run.
    next_loaded_run = F.min(F.when(F.col("status") == LOADED, F.col("run_at"))).over(
        Window.orderBy(F.desc("run_at"))
    )
    runs = checkpoint_rows(validated_runs.withColumn("summarised_at", next_loaded_run))

    run_statuses = runs.select(
        "run_at", F.col("status").alias("run_status"), "summarised_at"
    )
    keys = lookup(staged_rows.filter("is_first"), run_statuses, ["run_at"])
    status = (
        F.col("run_status")
        if prior_state is None
        else F.coalesce("status", "run_status")
    )
    return Backlog(
        runs, keys.withColumn("status", status), has_past=prior_state is not None
    )


def _with_series_metrics(rows: DataFrame) -> DataFrame:
    """Add ``yoy_change`` and flags for a zero base, an overflow and the latest non-null year per run and series."""
    full_series_window = series_window(RUN_SERIES_KEY).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Keep rows that fail cleaning for the counts, but null their values so they are never used as a base.
    return (
        rows.withColumn("value", F.when(passes_cleaning(), F.col("value")))
        .withColumn(
            "last_year", F.max(year_if_not_null("value")).over(full_series_window)
        )
        .transform(with_changes, RUN_SERIES_KEY)
        .withColumns(
            {
                "from_zero": F.col("base") == 0,
                "is_head": F.col("year") == F.col("last_year"),
                "overflows": overflows_percent(F.col("yoy_change")),
            }
        )
        .drop("seq", "last_year", "base", "base_year")
    )


def _with_incremental_series_metrics(
    prior_state: PriorLoadState, new_rows: DataFrame
) -> DataFrame:
    """Apply :func:`_with_series_metrics` to new and prior rows. Within a run, prior rows take precedence on a key."""
    is_prior = F.col("prior")
    has_value = F.col("value").isNotNull()
    prior_rows = with_changes(prior_state.keys, RUN_SERIES_KEY).select(
        *prior_state.keys.columns,
        F.col("yoy_change").alias("prior_change"),
        F.lit(True).alias("prior")
    )
    is_first = is_prior | (
        F.col("is_first")
        & ~F.bool_or(is_prior).over(Window.partitionBy(*RUN_PANEL_KEY))
    )
    enriched = _with_series_metrics(
        new_rows.unionByName(prior_rows, allowMissingColumns=True)
        .repartition(*SERIES_KEY)
        .withColumn("is_first", is_first)
    )
    window = series_window(RUN_SERIES_KEY)
    base_is_new = F.last(F.when(has_value, ~is_prior), True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A late-arriving year can also cause the next change in the series to overflow.
    overflows = F.bool_or("overflows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return enriched.withColumns({"base_is_new": base_is_new, "overflows": overflows})


def _run_status() -> Column:
    return (
        F.when(F.col("extracted") == 0, EMPTY)
        .when(F.col("garbled") > 0, "garbled")
        .when(F.col("broken_rule").isNotNull(), "invalid")
        .when(F.col("misfits") > 0, "unstorable")
        .when(F.col("verdict").isNotNull(), F.col("verdict"))
        .when(F.col("overflows") > 0, FACTS_ONLY)
        .otherwise(LOADED)
        .alias("status")
    )
