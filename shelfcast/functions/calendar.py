"""Calendar column expressions: date parts, holidays and demand multipliers.

Everything here is a plain ``Column`` built from Spark's date functions, so it is
evaluated per row inside generated code with no join, lookup table or Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(d) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(d))


def is_weekend(d) -> Column:
    return (day_of_week(d) >= 5).cast("int")


# Fixed-date federal holidays as (month, day); each one is also observed on the Friday
# before when it falls on a Saturday and on the Monday after when it falls on a Sunday.
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Juneteenth is a federal holiday from this year on.
JUNETEENTH_FIRST_YEAR = 2021
# Floating federal holidays as (month, weekday with Monday = 0, first and last day of month
# the date can fall on): third Monday of January and of February, last Monday of May,
# first Monday of September, second Monday of October, fourth Thursday of November.
FLOATING_HOLIDAYS = ((1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31), (9, 0, 1, 7),
                     (10, 0, 8, 14), (11, 3, 22, 28))


def _is_fixed_holiday(d: Column) -> Column:
    month, dom, year = F.month(d), F.dayofmonth(d), F.year(d)
    hits = []
    for m, day in FIXED_HOLIDAYS:
        hit = (month == m) & (dom == day)
        if (m, day) == (6, 19):
            hit = hit & (year >= JUNETEENTH_FIRST_YEAR)
        hits.append(hit)
    out = hits[0]
    for hit in hits[1:]:
        out = out | hit
    return out


def is_federal_holiday(d) -> Column:
    """1 on a federal public holiday or its observed weekday, else 0 (null date: null)."""
    d = _col(d)
    dow = day_of_week(d)
    month, dom = F.month(d), F.dayofmonth(d)
    observed = (_is_fixed_holiday(d)
                | ((dow == 4) & _is_fixed_holiday(F.date_add(d, 1)))
                | ((dow == 0) & _is_fixed_holiday(F.date_sub(d, 1))))
    for m, weekday, first, last in FLOATING_HOLIDAYS:
        observed = observed | ((month == m) & (dow == weekday) & dom.between(first, last))
    return observed.cast("int")


def date_part(d, name: str) -> Column:
    """One named calendar part of a date column."""
    d = _col(d)
    parts = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "dayofweek": day_of_week(d),
        "quarter": F.quarter(d),
        "weekofyear": F.weekofyear(d),
        "week": F.weekofyear(d),
        "dayofyear": F.dayofyear(d),
        "is_weekend": is_weekend(d),
        "is_holiday": is_federal_holiday(d),
    }
    if name not in parts:
        raise ValueError(f"unknown date feature {name!r}; known: {sorted(parts)}")
    return parts[name].cast("int")


def cyclical(value: Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    angle = F.lit(2 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def month_position(d) -> dict[str, Column]:
    """Position-in-month and position-in-quarter features of a date."""
    d = _col(d)
    day, month = F.dayofmonth(d), F.month(d)
    return {
        "day_of_month": day,
        "is_month_start": (day <= 5).cast("int"),
        "is_month_end": (day >= 25).cast("int"),
        "week_of_month": (F.floor((day - 1) / 7) + 1).cast("int"),
        "days_since_month_start": day,
        "quarter_progress": ((month - 1) % 3 + 1).cast("int"),
        "is_quarter_end": month.isin(3, 6, 9, 12).cast("int"),
    }


# Day-of-week demand multipliers, Monday to Sunday.
WEEKDAY_FACTORS = (0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2)


def weekday_factor(d) -> Column:
    factors = F.array(*[F.lit(v) for v in WEEKDAY_FACTORS])
    return F.element_at(factors, day_of_week(d) + 1)


def _sine_profile(n: Column, amplitude: float, shift: int, period: int = 365) -> Column:
    return 1 + amplitude * F.sin(F.lit(2 * math.pi) * (n - shift) / F.lit(float(period)))


def seasonality_factor(d, profile) -> Column:
    """Seasonal demand multiplier of a product profile on a date.

    Profiles: holiday (November and December peak, holiday bump otherwise), summer,
    winter and spring sine waves over the day of the year, back_to_school (August and
    September), fitness (January, May and June); anything else is flat at 1.0.
    """
    d, profile = _col(d), _col(profile)
    n, month = F.dayofyear(d), F.month(d)
    holiday = (F.when(month.isin(11, 12), 1.5 + 0.3 * F.sin(F.lit(2 * math.pi) * (n - 300) / F.lit(60.0)))
               .when(is_federal_holiday(d) == 1, F.lit(1.3))
               .otherwise(F.lit(1.0)))
    return (F.when(profile == "holiday", holiday)
            .when(profile == "summer", _sine_profile(n, 0.4, 80))
            .when(profile == "winter", _sine_profile(n, 0.3, -90))
            .when(profile == "spring", _sine_profile(n, 0.3, 20))
            .when(profile == "back_to_school", F.when(month.isin(8, 9), 1.4).otherwise(0.9))
            .when(profile == "fitness", F.when(month == 1, 1.5).when(month.isin(5, 6), 1.3).otherwise(1.0))
            .otherwise(F.lit(1.0))).cast("double")


def day_of(ts) -> Column:
    """Calendar day of a date or timestamp column."""
    return F.to_date(_col(ts))
