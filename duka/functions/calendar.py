"""Calendar parts of a TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full English day names, Monday first (the numbering of Spark's weekday()).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(ts: Column) -> Column:
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(ts) - 1)


def day_name(ts: Column) -> Column:
    return F.get(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(ts))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """year, month, month_name, hour_of_day, day_of_week and is_weekend of a sale time.

    Names come from lookup lists rather than date_format, which would shift a wall-clock
    time that falls in a daylight-saving gap of the session zone.  A NULL time has NULL
    parts and is no weekend; ``get`` is used because ``element_at`` in ANSI mode takes a
    NULL position for the last one.
    """
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "month_name": month_name(ts),
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": day_name(ts),
        "is_weekend": F.coalesce(F.weekday(ts) >= F.lit(5), F.lit(False)),
    }
