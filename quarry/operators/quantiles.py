"""Approximate quantiles per group with exact counts.

``percentile_approx`` keeps a bounded-size sketch per group and task and merges
sketches after the shuffle, so memory does not grow with the group.
With ``accuracy`` A the returned value's rank is within ``n / A`` of the exact
rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def approx_quantiles(value: Column, probabilities: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles of ``value`` for the given probabilities."""
    return F.percentile_approx(value, list(probabilities), accuracy)
