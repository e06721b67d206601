"""Repair stale label columns, which loads set on insert and never update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.calendar import (
    STANDARD_CALENDAR,
    Calendar,
    decade_of,
    period_of,
)
from macropanel.operators.lookup import lookup

LABEL_COLUMNS = ["country_name", "indicator_name", "continent", "decade", "period"]


def repair_labels(
    panel: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    continents: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
) -> DataFrame:
    """Return the full panel with refreshed labels and ``changed_fields``, the number of labels changed per row.

    Codes missing from a catalog keep their stored label. Values and audit timestamps are unchanged.
    """
    label_sources = {
        "country_name": (countries, "country_code"),
        "indicator_name": (indicators, "indicator_code"),
        "continent": (continents, "country_code"),
    }
    rows = panel
    expected_labels = {
        "decade": decade_of(F.col("year")),
        "period": period_of(F.col("year"), calendar),
    }
    for label, (catalog, join_key) in label_sources.items():
        rows = lookup(
            rows,
            catalog.select(join_key, F.col(label).alias(f"listed_{label}")),
            [join_key],
        )
        expected_labels[label] = F.coalesce(f"listed_{label}", label)
    changed_count = sum(
        (~expected_labels[label].eqNullSafe(F.col(label))).cast("int")
        for label in LABEL_COLUMNS
    )
    repaired_columns = [
        expected_labels.get(name, F.col(name)).alias(name) for name in panel.columns
    ]
    return rows.select(*repaired_columns, changed_count.alias("changed_fields"))
