"""Data quality rules and storage limits for validating observations."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.functions.calendar import STANDARD_CALENDAR, Calendar
from macropanel.functions.numbers import is_number
from macropanel.schemas import NAMED_KEY_COLUMNS, TEXT_LIMITS, VALUE_LIMIT


def check_quality_rules(calendar: Calendar = STANDARD_CALENDAR) -> dict[str, Column]:
    """Map each quality rule to a non-null boolean column that is true if the row violates it."""
    year = F.col("year")
    return {
        "null_country": F.col("country_code").isNull(),
        "null_year": year.isNull(),
        "early_year": year.isNotNull() & (year < calendar.earliest_year),
    }


def is_invalid() -> Column:
    """Return true if the row violates any quality rule."""
    return reduce(or_, check_quality_rules().values())


def check_storage_limits() -> dict[str, Column]:
    """Map each checked field to its violation ('null', 'too_long' or 'overflow'), or null if it can be stored."""
    violations = {}
    for name in NAMED_KEY_COLUMNS:
        violations[name] = F.when(F.col(name).isNull(), "null")
        if name in TEXT_LIMITS:
            violations[name] = violations[name].when(
                F.length(name) > TEXT_LIMITS[name], "too_long"
            )
    violations["value"] = F.when(F.abs("value") >= VALUE_LIMIT, "overflow")
    return violations


def fits_storage() -> Column:
    """Return true if every field in the row is within the storage limits."""
    return F.coalesce(*check_storage_limits().values()).isNull()


def is_usable() -> Column:
    """Return true if the row is loadable on its own: it has a numeric value and passes quality and storage checks."""
    return is_number(F.col("value")) & ~is_invalid() & fits_storage()
