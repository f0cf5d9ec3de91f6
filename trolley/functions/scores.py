"""Feature formulas of the reorder model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_periodicity(periodicity: Column | str = "periodicity",
                          missing: float = 1.0, floor: float = 7.0) -> Column:
    """Periodicity with a missing value set to ``missing``, then raised to at least ``floor``."""
    p = F.col(periodicity) if isinstance(periodicity, str) else periodicity
    filled = F.coalesce(p, F.lit(missing))
    return F.when(filled < floor, F.lit(floor)).otherwise(filled)


def attractiveness(d: Column | str = "d", p: Column | str = "p") -> Column:
    """How due a product is: ``d/p`` while fewer than ``p`` days have passed,
    then ``1 - (d - p) / 3 / p``. It peaks at 1 when ``d = p``, is 0 at
    ``d = 4p`` and turns negative after that; it is not clamped. NULL ``d``
    gives NULL."""
    d = F.col(d) if isinstance(d, str) else d
    p = F.col(p) if isinstance(p, str) else p
    return F.when(d < p, d / p).when(d >= p, F.lit(1.0) - (d - p) / F.lit(3.0) / p)
