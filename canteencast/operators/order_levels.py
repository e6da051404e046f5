"""Meal orders that suffice on a chosen share of days, and what they would have cost in leftovers and missing meals.

An order is the expected number of meals plus a margin.  The margin is read from how far the site's sales
recently lay from what was expected of them, so it needs no assumption about their distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.operators import meal_orders
from canteencast.operators.seasonal import by_site

LEVELS = (0.5, 0.8, 0.9, 0.95)
#: Earlier days from which the margin is read.
MARGIN_DAYS = 150


def daily_orders(days: DataFrame, levels: tuple[float, ...] = LEVELS, start: int = 150) -> DataFrame:
    """``(site_id, date, level, sold, ordered)`` for each site's days from row ``start`` on.

    ``days`` has a row per site and date with ``meals`` sold and the calendar flags.  An order uses earlier days' sales only.
    """
    expected = (meal_orders.forecast(days, "meals", F.col("days_ahead") == 1)
                .select("site_id", "date", F.col("meals").alias("expected")))
    scale = F.greatest("expected", F.lit(1.0))
    rows = days.select("site_id", "date", F.col("meals").alias("sold")).join(expected, ["site_id", "date"])
    rows = rows.withColumns({"pos": F.row_number().over(by_site()) - 1, "miss": (F.col("sold") - F.col("expected")) / scale})
    margins = F.percentile("miss", F.array(*map(F.lit, levels))).over(by_site().rowsBetween(-MARGIN_DAYS, -1))
    orders = rows.withColumn("margins", margins).where(F.col("pos") >= start)
    pairs = F.arrays_zip(F.array(*map(F.lit, levels)).alias("level"), F.col("margins").alias("margin"))
    orders = orders.select("site_id", "date", "sold", "expected", F.inline(pairs).alias("level", "margin"))
    return orders.select("site_id", "date", "level", "sold",
                         F.greatest(F.ceil(F.col("expected") + F.col("margin") * scale), F.lit(0)).cast("double").alias("ordered"))


def waste_tradeoff(orders: DataFrame) -> DataFrame:
    """Meals left over and missing per site and level."""
    surplus = F.col("ordered") - F.col("sold")
    return orders.groupBy("site_id", "level").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sold").alias("sold"), F.sum("ordered").alias("ordered"),
        F.count_if(surplus < 0).alias("short_days"), F.sum(F.greatest(surplus, F.lit(0.0))).alias("leftover"),
        F.sum(F.greatest(-surplus, F.lit(0.0))).alias("missing"))
