"""Column functions: scalar expressions that stay inside whole-stage codegen."""

from ductile.functions.scalar import (
    ascii_lower,
    celsius_from_fahrenheit,
    date_parts,
    day_period,
    decode_category,
    duration_minutes,
    extract_date_time,
    haversine_km,
    hour_sequence,
    is_digits,
    label_by_code,
    parse_temperature,
    parse_timestamp,
    rescale,
    slugify,
    snapshot_stamp,
)

__all__ = [
    "ascii_lower",
    "celsius_from_fahrenheit",
    "date_parts",
    "day_period",
    "decode_category",
    "duration_minutes",
    "extract_date_time",
    "haversine_km",
    "hour_sequence",
    "is_digits",
    "label_by_code",
    "parse_temperature",
    "parse_timestamp",
    "rescale",
    "slugify",
    "snapshot_stamp",
]
