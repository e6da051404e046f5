"""Attendance and meals of an office without history, from how full the other offices were on the same day.

Holidays, events and the season move all offices together, so the share of its capacity that the middle one of the others reached
says most.  The middle without a site's own value follows from the few values around the middle of all, which are found once per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C

TARGETS = {"people": "people_1130", "meals": "meals_sold"}
#: Weight of the weekday's usual share, counted in offices known on the date.
USUAL_WEIGHT = 1.0


def middle_shares(shares: DataFrame) -> DataFrame:
    """Per date: ``n`` known values of ``share`` and three of them in ascending order, the first the ``floor(n / 2)``-th smallest."""
    by_date = Window.partitionBy("date")
    known = shares.where("share is not null").withColumns(
        {"n": F.count(F.lit(1)).over(by_date), "rank": F.row_number().over(by_date.orderBy("share"))})
    at = F.col("rank") - F.floor(F.col("n") / 2)
    return known.where(at.between(0, 2)).groupBy("date").agg(
        F.first("n").alias("n"), *[F.max(F.when(at == i, F.col("share"))).alias(name) for i, name in enumerate(["low", "mid", "high"])])


def middle_of_others(own: Column) -> Column:
    """Median of a date's values without ``own``, one of them, or of all where ``own`` is NULL; from :func:`middle_shares`."""
    low, mid, high = F.col("low"), F.col("mid"), F.col("high")
    even = F.when(own.isNull(), (low + mid) / 2).when(own >= mid, low).otherwise(mid)
    odd = F.when(own.isNull(), mid).when(own >= high, (low + mid) / 2).when(own <= low, (mid + high) / 2).otherwise((low + high) / 2)
    return F.when(F.col("n") % 2 == 0, even).otherwise(odd)


def new_site_estimates(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """``(site_id, date, people, meals)`` for each site with a capacity and Monday-to-Friday date on which any site has a snapshot.

    What was counted or sold at a site is never used for its own estimates.  They are NULL where no other site with a capacity has
    a value on the same weekday, and never negative.
    """
    sized = sites.where("capacity > 0").select("site_id", F.col("capacity").cast("double").alias("capacity"))
    days = snapshots.where(C.is_weekday(F.col("date"))).select("site_id", "date", *TARGETS.values())
    shares = days.join(sized, "site_id").select("site_id", "date", *[(F.col(value) / F.col("capacity")).alias(name) for name, value in TARGETS.items()])
    # Tables by date are bounded by the calendar.
    dates = days.select("date").distinct()
    for name in TARGETS:
        found = middle_shares(shares.select("date", F.col(name).alias("share")))
        dates = dates.join(found.select("date", F.struct("n", "low", "mid", "high").alias(f"{name}_middle")), "date", "left")
    first, last = days.agg(F.min("date"), F.max("date")).first()
    rows = (sized.withColumn("date", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))).join(F.broadcast(dates), "date")
            .join(shares, ["site_id", "date"], "left"))
    weekday = Window.partitionBy("site_id", C.weekday(F.col("date")))
    for name in TARGETS:
        rows = rows.withColumns({c: F.col(f"{name}_middle.{c}") for c in ("n", "low", "mid", "high")})
        rows = rows.withColumns({"today": middle_of_others(F.col(name)), "others": F.col("n") - F.col(name).isNotNull().cast("int")})
        usual = F.median("today").over(weekday)
        share = F.coalesce((F.col("others") * F.col("today") + USUAL_WEIGHT * usual) / (F.col("others") + USUAL_WEIGHT), usual)
        rows = rows.withColumn(f"{name}_estimate", F.when(share.isNotNull(), F.greatest(share, F.lit(0.0)) * F.col("capacity")))
    return rows.select("site_id", "date", *[F.col(f"{name}_estimate").alias(name) for name in TARGETS])
