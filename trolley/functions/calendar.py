"""Weekday labels for the order calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in the order of their codes: 0 is Sunday ... 6 is Saturday.
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(dow: Column | str = "order_dow") -> Column:
    """Name of a weekday code: 0-5 map to Sunday-Friday, any other code to
    Saturday, and NULL stays NULL (the last branch is guarded, since a bare
    ``otherwise`` would also catch NULL)."""
    dow = _col(dow)
    expr = None
    for code, name in enumerate(WEEKDAYS[:6]):
        expr = F.when(dow == code, name) if expr is None else expr.when(dow == code, name)
    return expr.when(dow.isNotNull(), WEEKDAYS[6])


def day_rank(weekday: Column | str = "weekday") -> Column:
    """1 (Sunday) to 7 (Saturday) for a weekday name; NULL for anything else."""
    weekday = _col(weekday)
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday).cast("int")
    return F.nullif(pos, F.lit(0))
