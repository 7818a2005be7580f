"""Text expressions used by the warehouse dimensions and the till journal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column) -> Column:
    """Plain decimal text without trailing zeros or point: 12.50 -> '12.5', 15.00 -> '15'."""
    s = value.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)


def after_last_space(text: Column) -> Column:
    """'Visa Card' -> 'Card'; text without a space is returned whole."""
    return F.substring_index(text, " ", -1)


def before_first_space(text: Column) -> Column:
    """'Visa Card' -> 'Visa'; text without a space is returned whole."""
    return F.substring_index(text, " ", 1)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part drops out, both NULL give NULL."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )
