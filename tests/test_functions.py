import numpy as np
from pyspark.sql import functions as F

from quarry.functions.numbers import float_text


def shortest_float_text(x):
    """Shortest round-trip digits of a single-precision value, written in the same style."""
    f = np.float32(x)
    if f == 0:
        return "0.0"
    a = abs(float(f))
    if 1e-3 <= a < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    mant, exp = np.format_float_scientific(f, unique=True, trim="0", exp_digits=1).split("e")
    mant = mant + "0" if mant.endswith(".") else mant
    return f"{mant}E{int(exp)}"


def test_float_text_is_shortest(spark):
    rng = np.random.default_rng(3)
    values = list(rng.uniform(0, 1000, 3000)) + list(rng.uniform(1e6, 1e9, 3000)) + list(10 ** rng.uniform(-6, 12, 3000))
    values += [185000.0, 7.5, 1.0e7, 12345678.9, 0.0009, 149.68710888610764, 2.0e9]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rows = df.select("v", float_text(F.col("v")).alias("s")).collect()
    bad = [(r.v, r.s, shortest_float_text(r.v)) for r in rows if r.s != shortest_float_text(r.v)]
    assert bad == []
    assert {r.s for r in rows if r.v in (185000.0, 7.5, 1.0e7)} == {"185000.0", "7.5", "1.0E7"}
