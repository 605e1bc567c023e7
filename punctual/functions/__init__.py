"""Native column expressions shared by every job."""

from punctual.functions.parse import (
    NUMBER_PATTERN,
    delayed_flag,
    flight_date,
    hour_of_day,
    is_present,
    number_text,
    parse_double,
    parse_int,
)

__all__ = [
    "NUMBER_PATTERN",
    "delayed_flag",
    "flight_date",
    "hour_of_day",
    "is_present",
    "number_text",
    "parse_double",
    "parse_int",
]
