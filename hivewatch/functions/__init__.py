"""Column expressions shared by the operators: field splitting, strict number and time
parsing, UTC conversions, tokens and great-circle distance."""

from hivewatch.functions.geo import EARTH_RADIUS_KM, haversine_km, parse_latlon
from hivewatch.functions.parsing import (
    field, finite_decimal, has_fields, last_field, nth_field, split_fields, strict_date,
    strict_datetime,
)
from hivewatch.functions.text import term_tokens, word_tokens
from hivewatch.functions.time import (
    as_instant, as_utc_wallclock, day_bounds, instant_lit, utc_date, wallclock_lit,
)

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "parse_latlon", "field", "finite_decimal", "has_fields",
    "last_field", "nth_field", "split_fields", "strict_date", "strict_datetime",
    "term_tokens", "word_tokens", "as_instant", "as_utc_wallclock", "day_bounds",
    "instant_lit", "utc_date", "wallclock_lit",
]
