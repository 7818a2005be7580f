"""Calendar and trading-day expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock used when a row carries no time of its own.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)

# Store names that may trade on Saturdays and Sundays start with one of these
# prefixes (case-sensitive, no trimming).
WEEKEND_STORE_PREFIXES = ("Mega", "Veliki")

# Text format of promotion bounds typed by staff: dd/mm/yy hh24:mi, 20yy.
_TILL_TIME = r"^(\d{2})/(\d{2})/(\d{2}) (\d{2}):(\d{2})$"


def as_of_literal(as_of: dt.datetime | None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def sale_time(date_time: Column, as_of: dt.datetime | None = None) -> Column:
    """The sale's own time, or the job clock when the till sent none."""
    return F.coalesce(date_time, as_of_literal(as_of))


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(ts).isin(1, 7)


def trades_at_weekend(store_name: Column, prefixes=WEEKEND_STORE_PREFIXES) -> Column:
    """True when a store of this name may open at weekends; NULL names are closed."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | store_name.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def date_id(ts: Column) -> Column:
    """The ``yyyymmdd`` day key of a timestamp."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("bigint")


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def parse_till_time(text: Column) -> Column:
    """Parse ``dd/mm/yy hh24:mi`` text (two-digit years are 20yy); NULL if malformed."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _TILL_TIME, i).try_cast("int")

    return F.when(
        text.rlike(_TILL_TIME),
        F.try_make_timestamp_ntz(
            part(3) + F.lit(2000), part(2), part(1), part(4), part(5), F.lit(0)
        ),
    )
