"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A gift is valid when its amount is a number in (0, MAX_AMOUNT). Larger values are keying
# errors (and would not fit the exact money type below).
MAX_AMOUNT = 1e14

# Money is summed exactly as DECIMAL(18,4) and returned as DOUBLE, so totals do not depend on
# how rows were partitioned or in which order they were added.
MONEY = "decimal(18,4)"

# Volunteer age bands, inclusive; any other age is 'Unknown'.
AGE_BANDS = (("16-25", 16, 25), ("26-35", 26, 35), ("36-45", 36, 45),
             ("46-55", 46, 55), ("56-65", 56, 65), ("66-80", 66, 80))
UNKNOWN_AGE = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_amount(amount: str | Column = "amount") -> Column:
    """NULL-safe validity test: not NULL, not NaN, greater than 0 and below MAX_AMOUNT."""
    a = col(amount)
    return F.coalesce(a.isNotNull() & ~F.isnan(a) & (a > 0) & (a < MAX_AMOUNT), F.lit(False))


def money_sum(amount: str | Column = "amount") -> Column:
    """Exact sum of valid amounts, as DOUBLE."""
    return F.sum(col(amount).cast(MONEY)).cast("double")


def money_partial(amount: str | Column = "amount") -> Column:
    """Exact partial sum kept as DECIMAL, for totals that are added again after a join."""
    return F.sum(col(amount).cast(MONEY))


def round2(x: Column) -> Column:
    """Round to 2 decimals, half away from zero."""
    return F.round(x, 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 rounded to 2 decimals; NULL on a zero or NULL denominator."""
    return round2(F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0))


def seconds_sum_hours(seconds: str | Column) -> Column:
    """Hours from whole seconds, summed exactly as integers first."""
    return (F.sum(col(seconds)) / F.lit(3600.0)).cast("double")


def age_group(age: str | Column = "age") -> Column:
    a = col(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(UNKNOWN_AGE)


def clock_seconds(text: str | Column) -> Column:
    """Seconds after midnight of a strict ``HH:MM:SS`` time of day (00-23, 00-59, 00-59), else NULL."""
    t = col(text)
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    secs = (F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))
    return F.when(ok, secs)


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def days_between(start: Column, as_of: dt.date | str | Column) -> Column:
    """Calendar days from the (UTC) date of ``start`` to ``as_of``."""
    return F.datediff(as_date(as_of), F.to_date(start))


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row whose ``order`` values are smallest.

    Implemented as ``min(struct(order..., payload...))``, an aggregate with a map-side
    partial step, so a hot key never lands whole in one task the way a window would.
    Struct comparison puts NULL fields first; callers encode other NULL orders in ``order``.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{p}").alias(p) for p in payload])
