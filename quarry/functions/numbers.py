"""Number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPONENT_FROM = 1e7
EXPONENT_BELOW = 1e-3


def float_text(value) -> Column:
    """A value rounded to single precision, as the shortest decimal that identifies it.

    At least one digit follows the point (``185000.0``, ``7.5``); from 1.0E7 up and
    below 1.0E-3 the exponent form ``1.2345679E7`` is used. Spark's own float to
    string cast already gives the shortest digits in plain form; in exponent form
    the shortest mantissa is the first of 1 to 9 significant digits that reads
    back as the same single-precision number.
    """
    v = value if isinstance(value, Column) else F.col(value)
    f = v.cast("float")
    candidates = [F.format_string(f"%.{p - 1}e", f.cast("double")) for p in range(1, 10)]
    shortest = F.coalesce(*[F.when(c.cast("float") == f, c) for c in candidates])
    mantissa = F.regexp_extract(shortest, r"^(-?[0-9](\.[0-9]+)?)e", 1)
    mantissa = F.when(mantissa.contains("."), mantissa).otherwise(F.concat(mantissa, F.lit(".0")))
    exponent = F.regexp_extract(shortest, r"e([+-][0-9]+)$", 1).cast("int")
    exp_form = F.concat(mantissa, F.lit("E"), exponent.cast("string"))
    magnitude = F.abs(f)
    use_exp = (magnitude >= EXPONENT_FROM) | ((magnitude < EXPONENT_BELOW) & (magnitude > 0))
    return F.when(f.isNull(), F.lit(None)).when(F.isnan(f) | (magnitude == float("inf")), f.cast("string")).when(
        use_exp, exp_form
    ).otherwise(f.cast("string"))
