"""Forecasts made at 10:00 for the same day, from how many people have come by then.

What share of the people present at 10:00 is there later, or buys a meal, changes little from day to day.  It differs between
weekdays and drifts over the year, so the forecast lies halfway between the share usual on that weekday and the recent one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.operators.seasonal import by_site

#: Forecast columns and the snapshot columns whose value they foretell.
TARGETS = {"people_1130": "people_1130", "people_1220": "people_1220", "meals": "meals_sold"}
#: Earlier rows from which a share is read: of the same weekday, and of any.
SAME_WEEKDAY_ROWS = 8
RECENT_ROWS = 40


def _usual_share(share: Column) -> Column:
    """Share to expect on a row, from earlier rows only; NULL where none of them has one."""
    weekday = Window.partitionBy("site_id", C.weekday(F.col("date"))).orderBy("date").rowsBetween(-SAME_WEEKDAY_ROWS, -1)
    same, recent = (F.percentile(share, 0.5).over(frame) for frame in (weekday, by_site().rowsBetween(-RECENT_ROWS, -1)))
    ever = F.avg(share).over(by_site().rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce((same + recent) / 2, same, recent, ever)


def same_day_forecasts(snapshots: DataFrame) -> DataFrame:
    """``(site_id, date, people_1130, people_1220, meals)`` for each Monday-to-Friday row with people present at 10:00.

    Of the day itself only ``people_1000`` is used.  A forecast is never negative, and NULL until the site has an earlier value.
    """
    days = snapshots.where(C.is_weekday(F.col("date")) & (F.col("people_1000") > 0))
    present = F.col("people_1000").cast("double")
    return days.select("site_id", "date", *[
        (present * _usual_share(F.when(F.col(value).isNotNull(), F.greatest(F.col(value) / present, F.lit(0.0))))).alias(name)
        for name, value in TARGETS.items()])
