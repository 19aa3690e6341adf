"""Message payload codecs: UTF-8 text and 4-byte big-endian signed integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(payload) -> Column:
    """True when the bytes are valid UTF-8; NULL for a NULL payload."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def decode_utf8(payload) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def decode_int32_be(payload) -> Column:
    """Read exactly four bytes as a big-endian signed integer, else NULL."""
    b = _col(payload)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def encode_int32_be(value) -> Column:
    """Write a 32-bit integer as four big-endian bytes (two's complement)."""
    v = _col(value).cast("bigint")
    return F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
