"""Rounding, percent changes and conversions to the storage types."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from macropanel.schemas import (
    PERCENT_LIMIT,
    STORED_PERCENT_TYPE,
    STORED_VALUE_TYPE,
    VALUE_LIMIT,
)

# Below this magnitude, a double has enough precision to distinguish every cent.
_EXACT_CENTS_LIMIT = 1e13


def is_number(value: Column) -> Column:
    """Return true unless the double is null or NaN. Infinities count as numbers."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    return is_number(value) & (F.abs(value) < math.inf)


def round_cents(value: Column) -> Column:
    """Round a double to two places in floating point, half to even: 0.125 gives 0.12, 0.545 gives 0.55.

    Spark's ``round`` and ``bround`` use the decimal representation and can give different results for such values.
    """
    return F.rint(value * 100) / 100


def stored_decimal(value: Column) -> Column:
    """Convert a double already rounded to cents to its shortest decimal form, or null if it can't be stored.

    Typical values are converted via an integer number of cents, which is exact and fast. For very
    large values Java prints more digits than necessary, so the integer with the most trailing zeros
    that round-trips to the same double is preferred.
    """
    from_cents = F.rint(value * 100).try_cast("bigint") * F.lit(Decimal("0.01"))
    candidates = [F.bround(value.try_cast("bigint"), -zeros) for zeros in (3, 2, 1)]
    shortest = F.coalesce(
        *[F.when(candidate == value, candidate) for candidate in candidates],
        value.try_cast(STORED_VALUE_TYPE),
    )
    magnitude = F.abs(value)
    return (
        F.when(magnitude < _EXACT_CENTS_LIMIT, from_cents)
        .when(magnitude < VALUE_LIMIT, shortest)
        .cast(STORED_VALUE_TYPE)
    )


def rounded_decimal(value: Column) -> Column:
    """Convert any double for storage, rounding its shortest decimal form half away from zero: 1.005 gives 1.01."""
    return F.when(
        F.abs(value) < _EXACT_CENTS_LIMIT, value.try_cast(STORED_VALUE_TYPE)
    ).otherwise(stored_decimal(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(value: Column, base: Column) -> Column:
    """Return ``(value / base - 1) * 100``, or null if the base is zero. A negative base flips the sign."""
    return (ratio(value, base) - 1) * 100


def overflows_percent(value: Column) -> Column:
    """Return true if a percentage overflows its storage type."""
    return F.abs(value) >= PERCENT_LIMIT


def stored_percent(value: Column) -> Column:
    """Round a percentage half away from zero for storage. Overflow fails the job regardless of ANSI mode."""
    error_message = F.concat(
        value.cast("string"), F.lit(f" percent does not fit {STORED_PERCENT_TYPE}")
    )
    return F.when(overflows_percent(value), F.raise_error(error_message)).otherwise(
        value.try_cast(STORED_PERCENT_TYPE)
    )
