"""Column expressions shared by the analyses. All are built-in Spark
expressions, so they compile into whole-stage generated code."""

from trolley.functions.calendar import WEEKDAYS, day_rank, weekday_name
from trolley.functions.scores import attractiveness, effective_periodicity
from trolley.functions.hashing import unit_hash, sample_hash

__all__ = ["WEEKDAYS", "weekday_name", "day_rank", "attractiveness",
           "effective_periodicity", "unit_hash", "sample_hash"]
