"""Column-level helpers: text parsing, calendar parts, labels, geodesy and statistics."""

from wxledger.functions.calendar import days_in_month, period_label, season, season_index
from wxledger.functions.geo import haversine_km
from wxledger.functions.labels import correlation_strength, fixed_decimals_label
from wxledger.functions.parsing import (
    attribute_part,
    cell_class,
    measure_value,
    strict_date,
)
from wxledger.functions.stats import pearson_r, t_test_p_value

__all__ = [
    "attribute_part",
    "cell_class",
    "correlation_strength",
    "days_in_month",
    "fixed_decimals_label",
    "haversine_km",
    "measure_value",
    "pearson_r",
    "period_label",
    "season",
    "season_index",
    "strict_date",
    "t_test_p_value",
]
