"""Column expressions shared by the workloads; all are Spark built-ins."""

from quarry.functions.text import (
    field,
    is_strict_int,
    is_decimal_number,
    let,
    parsed_once,
    split_fields,
    strict_int,
)
from quarry.functions.binary import decode_int32_be, decode_utf8, encode_int32_be, is_utf8
from quarry.functions.dates import calendar_date, day_key_date, year_of_day_key

__all__ = [
    "field",
    "is_strict_int",
    "is_decimal_number",
    "let",
    "parsed_once",
    "split_fields",
    "strict_int",
    "decode_int32_be",
    "decode_utf8",
    "encode_int32_be",
    "is_utf8",
    "calendar_date",
    "day_key_date",
    "year_of_day_key",
]
