"""Column functions shared by the operators: parsing, trimming, UTC calendar helpers."""

from eventloom.functions.parse import (
    as_date,
    as_instant,
    exact_total,
    java_trim,
    parse_bool,
    parse_decimal,
    parse_instant,
    parse_long,
    url_host,
    utc_date,
    week_start,
    whole_seconds,
    written_date,
)

__all__ = [
    "as_date", "as_instant", "exact_total", "java_trim", "parse_bool", "parse_decimal", "parse_instant", "parse_long",
    "url_host", "utc_date", "week_start", "whole_seconds", "written_date",
]
