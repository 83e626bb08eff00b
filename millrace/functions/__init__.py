"""Scalar Column expressions used by the jobs: trimming, strict parsing, codes."""

from millrace.functions.codes import PART_TYPE_NAMES, decode, lifecycle_status
from millrace.functions.parse import (
    DECIMAL_TEXT,
    ISO_INSTANT,
    ZERO_DATETIME,
    is_instant_text,
    json_object_to_map,
    look_back,
    to_date,
    to_decimal6,
    to_float,
    to_instant,
    to_integer,
    to_unsigned,
    utc_date,
    utc_hour,
)
from millrace.functions.text import blank_to_null, empty_to_null, is_padded, non_empty, strip_ws, trim_spaces

__all__ = [
    "DECIMAL_TEXT",
    "ISO_INSTANT",
    "PART_TYPE_NAMES",
    "ZERO_DATETIME",
    "blank_to_null",
    "decode",
    "empty_to_null",
    "is_instant_text",
    "is_padded",
    "json_object_to_map",
    "lifecycle_status",
    "look_back",
    "non_empty",
    "strip_ws",
    "to_date",
    "to_decimal6",
    "to_float",
    "to_instant",
    "to_integer",
    "to_unsigned",
    "trim_spaces",
    "utc_date",
    "utc_hour",
]
