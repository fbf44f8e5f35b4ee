"""Column expressions used by the cleaning, search and dashboard operators."""

from revlens.functions.expressions import (
    DEFAULT_SEARCH,
    VERIFIED_MARK,
    cast_rating,
    cast_verified,
    cast_votes,
    contains_marker,
    epoch_millis_to_timestamp,
    epoch_seconds_to_date,
    epoch_seconds_to_text,
    format_date,
    narrow_count,
    split_search_input,
    strip_line_breaks,
    strip_quote_entities,
    text_to_date,
    utc_date,
    verified_mark,
)

__all__ = [
    "DEFAULT_SEARCH",
    "VERIFIED_MARK",
    "cast_rating",
    "cast_verified",
    "cast_votes",
    "contains_marker",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_date",
    "epoch_seconds_to_text",
    "format_date",
    "narrow_count",
    "strip_line_breaks",
    "strip_quote_entities",
    "text_to_date",
    "utc_date",
    "verified_mark",
]
