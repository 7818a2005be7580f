"""Adding requested promotions to the promotion table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar, keys

ADDED = "ADDED"
BAD_DATE = "BAD_DATE"
BAD_PERCENT = "BAD_PERCENT"


@dataclass
class PromotionRequests:
    outcomes: DataFrame  # one row per request with its status and new id
    promotion: DataFrame  # the promotion table with ADDED rows appended


def add_promotions(requests: DataFrame, promotion: DataFrame,
                   as_of: dt.datetime | None = None) -> PromotionRequests:
    """Parse, validate and number requested promotions, then append the added ones.

    Dates are only parsed, not otherwise checked (an end before the start is
    accepted), and no product is linked to the new promotions.
    """
    start = calendar.parse_till_time(F.col("start_text"))
    end = calendar.parse_till_time(F.col("end_text"))
    pct = F.col("discount_percent")
    bad_date = (
        F.col("start_text").isNull()
        | start.isNull()
        | (F.col("end_text").isNotNull() & end.isNull())
    )
    status = (
        F.when(bad_date, F.lit(BAD_DATE))
        .when(pct.isNotNull() & (F.abs(pct) >= 100), F.lit(BAD_PERCENT))
        .otherwise(F.lit(ADDED))
    )
    parsed = requests.select(
        "request_id", "promotion_name",
        pct.try_cast("decimal(4,2)").alias("discount_percentage"),
        start.alias("start_date"), end.alias("end_date"), status.alias("status"),
    )
    top = promotion.agg(F.max("promotion_id")).first()[0] or 0
    # Requests are a small back-office table; one ordered window numbers them.
    added = keys.assign_keys(parsed.filter(F.col("status") == ADDED), "request_id",
                             "promotion_id", start=top + 1, buckets=1)
    outcomes = parsed.join(added.select("request_id", "promotion_id"), "request_id", "left").select(
        "request_id", "promotion_id", "promotion_name", "discount_percentage", "start_date",
        "end_date", "status",
    )
    appended = promotion.unionByName(
        added.select(
            "promotion_id", "promotion_name", "discount_percentage", "start_date", "end_date",
            calendar.as_of_literal(as_of).alias("last_updated"),
        )
    )
    return PromotionRequests(outcomes, appended)


ADD_PROMOTIONS_SQL = """
with p as (
  select request_id, promotion_name, discount_percent,
         case when regexp_full_match(start_text, '\\d{2}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
              then try_strptime('20' || substr(start_text, 7), '%Y %H:%M') end as dummy,
         try_strptime(substr(start_text, 1, 6) || '20' || substr(start_text, 7),
                      '%d/%m/%Y %H:%M') as s,
         try_strptime(substr(end_text, 1, 6) || '20' || substr(end_text, 7),
                      '%d/%m/%Y %H:%M') as e,
         start_text, end_text
  from promotion_request),
q as (
  select *, case when start_text is null or s is null
                   or not regexp_full_match(start_text, '\\d{2}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
                   or (end_text is not null and (e is null or
                       not regexp_full_match(end_text, '\\d{2}/\\d{2}/\\d{2} \\d{2}:\\d{2}')))
                 then 'BAD_DATE'
                 when discount_percent is not null and abs(discount_percent) >= 100
                 then 'BAD_PERCENT' else 'ADDED' end as status
  from p)
select request_id,
       case when status = 'ADDED'
            then (select max(promotion_id) from promotion)
                 + row_number() over (partition by status = 'ADDED' order by request_id) end
         as promotion_id,
       promotion_name,
       case when abs(discount_percent) < 100
            then cast(discount_percent as decimal(4,2)) end as discount_percentage,
       case when regexp_full_match(start_text, '\\d{2}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
            then cast(s as timestamp) end as start_date,
       case when regexp_full_match(end_text, '\\d{2}/\\d{2}/\\d{2} \\d{2}:\\d{2}')
            then cast(e as timestamp) end as end_date,
       status
from q
"""
