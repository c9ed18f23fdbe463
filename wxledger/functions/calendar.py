"""Calendar helpers: meteorological seasons, period labels and month lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season names in chart order (northern-hemisphere meteorological seasons).
SEASONS = ["spring", "summer", "autumn", "winter"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month: Column | str) -> Column:
    """Months 3-5 spring, 6-8 summer, 9-11 autumn, anything else (null too) winter."""
    m = _col(month)
    return (
        F.when(m.between(3, 5), "spring")
        .when(m.between(6, 8), "summer")
        .when(m.between(9, 11), "autumn")
        .otherwise("winter")
    )


def season_index(season_name: Column | str) -> Column:
    """Position 1-4 of a season name in chart order, null for other text."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), _col(season_name))
    return F.when(pos > 0, pos.cast("int"))


def period_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` with a zero-padded month."""
    return F.format_string("%d-%02d", _col(year), _col(month))


def days_in_month(year: Column | str, month: Column | str) -> Column:
    """Calendar length of a month, leap years counted."""
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))
