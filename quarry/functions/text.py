"""Delimited-text helpers with the semantics of a plain ``String.split``.

A plain split on a delimiter drops trailing empty fields, and integers are
written as an optional sign followed by ASCII digits. Spark's ``split`` keeps
trailing empty fields and ``try_cast`` accepts surrounding spaces, so both are
guarded here. ``\\z`` anchors are used because ``$`` also matches before a
final carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER_PATTERN = r"\A(NaN|[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, sep: str = ",") -> Column:
    """Split ``line`` on a one-character separator, dropping trailing empty fields.

    An empty line gives one empty field.
    """
    stripped = F.rtrim(_col(line), F.lit(sep))
    return F.split(stripped, "\\" + sep)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and return ``body(value)``.

    Catalyst substitutes a projected column into every predicate and
    expression that uses it, so a parsed field array referenced twenty times
    would be parsed twenty times. Binding it as a lambda variable keeps one
    evaluation however often ``body`` refers to it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parsed_once(value: Column, body, keep=None) -> Column:
    """Generate the fields of the struct ``body(value)`` as columns, for rows whose struct passes ``keep``.

    A filter on parsed columns makes Spark parse in the filter and again in
    the projection. Here the condition is part of the generator, so each row is
    parsed once whether it stays or not.
    """
    parsed = F.transform(F.array(value), body)
    return F.inline(F.filter(parsed, keep) if keep else parsed)


def field(fields, index: int) -> Column:
    """Field ``index`` (from 0) of an array of fields; NULL past the end."""
    return F.get(_col(fields), index)


def is_strict_int(text) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within 32 bits."""
    t = _col(text)
    return F.coalesce(t.rlike(STRICT_INT_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def strict_int(text) -> Column:
    """``text`` as a 32-bit integer, or NULL unless it passes :func:`is_strict_int`."""
    t = _col(text)
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))


def is_decimal_number(text) -> Column:
    """True for an optional sign, digits, optional fraction and exponent, or ``NaN``."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))
