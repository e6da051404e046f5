"""From clean sensor intervals to per-site occupancy curves.

Plan shape: the clean table (one row per sensor and interval) is tagged with the
site's local date through a size-checked join to ``sites``, repartitioned once by
that date, and then both the per-site interval sum and the running day sums run
inside that partitioning: a single shuffle, after which the curves can be stored by
month.  A day holds at most one row per sensor and interval, so even the largest site
splits into many small tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.operators.local_time import with_local_time


def occupancy_curves(clean_flow: DataFrame, sites: DataFrame) -> DataFrame:
    """Running occupancy per site and local day.

    One row per ``(site_id, ts)`` with sensor counts summed (NULLs ignored, 0 when all
    are NULL); ``cum_in``/``cum_out`` accumulate over the local day ordered by ``ts``
    and ``occupancy = cum_in - cum_out`` (not clamped).
    """
    local = with_local_time(clean_flow.select("site_id", "ts", "count_in", "count_out"), sites)
    per_site = (local.drop("time_zone").repartition("date")
                .groupBy("site_id", "date", "ts")
                .agg(F.first("local_ts").alias("local_ts"),
                     F.coalesce(F.sum("count_in"), F.lit(0)).alias("count_in"),
                     F.coalesce(F.sum("count_out"), F.lit(0)).alias("count_out")))
    day = (Window.partitionBy("site_id", "date").orderBy("ts")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_site
            .withColumn("cum_in", F.sum("count_in").over(day))
            .withColumn("cum_out", F.sum("count_out").over(day))
            .select("site_id", "ts", "local_ts", "date",
                    C.minute_of_day(F.col("local_ts")).alias("minute_of_day"),
                    C.decimal_hour(F.col("local_ts")).alias("decimal_hour"),
                    C.weekday(F.col("date")).alias("weekday"),
                    C.weekday_name(F.col("date")).alias("weekday_name"),
                    "count_in", "count_out", "cum_in", "cum_out",
                    (F.col("cum_in") - F.col("cum_out")).alias("occupancy")))


def smoothed_flow(curves: DataFrame, width: int = 3) -> DataFrame:
    """Centred box filter of entries and exits over a site's rows ordered by ``ts``,
    across midnight, zero-padded at the ends of the series.

    Rows are windowed per ``(site_id, date)``; the neighbours across a day boundary
    come from a one-row-per-site-day summary (the nearest earlier and later day
    that has rows), so no task ever holds a site's whole series.
    """
    if width % 2 != 1:
        raise ValueError("width must be odd")
    half = width // 2
    cols = ["count_in", "count_out"]
    rows = curves.select("site_id", "date", "ts", *cols)
    in_day = Window.partitionBy("site_id", "date").orderBy("ts")
    ranked = (rows.withColumn("pos", F.row_number().over(in_day))
              .withColumn("n_day", F.count(F.lit(1)).over(Window.partitionBy("site_id", "date")).cast("int")))
    # Per site-day: the first and last `half` values of each column, in order.
    edges = (ranked.filter((F.col("pos") <= half) | (F.col("pos") > F.col("n_day") - half))
             .groupBy("site_id", "date")
             .agg(*[F.sort_array(F.collect_list(F.struct("ts", c))).alias(f"e_{c}") for c in cols]))
    site_days = Window.partitionBy("site_id").orderBy("date")
    edges = edges.select(
        "site_id", "date",
        *[F.lag(f"e_{c}").over(site_days).alias(f"prev_{c}") for c in cols],
        *[F.lead(f"e_{c}").over(site_days).alias(f"next_{c}") for c in cols])
    out = ranked.join(edges, ["site_id", "date"], "left")
    result = {}
    for c in cols:
        terms = [F.col(c)]
        for k in range(1, half + 1):
            # Neighbour k rows back: inside the day, else from the previous day's tail.
            back_idx = F.col("pos") - k  # 1-based position in the day; <= 0 means previous day
            prev_arr = F.col(f"prev_{c}")
            from_prev = F.when(prev_arr.isNotNull() & (F.size(prev_arr) + back_idx >= 1),
                               F.try_element_at(prev_arr, F.size(prev_arr) + back_idx)[c])
            terms.append(F.coalesce(F.when(back_idx >= 1, F.lag(c, k).over(in_day)).otherwise(from_prev),
                                    F.lit(0)))
            fwd_idx = F.col("pos") + k - F.col("n_day")  # > 0 means next day
            next_arr = F.col(f"next_{c}")
            from_next = F.when(next_arr.isNotNull() & (fwd_idx <= F.size(next_arr)),
                               F.try_element_at(next_arr, F.greatest(fwd_idx, F.lit(1)))[c])
            terms.append(F.coalesce(F.when(fwd_idx <= 0, F.lead(c, k).over(in_day)).otherwise(from_next),
                                    F.lit(0)))
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        result[f"smooth_{c.split('_')[1]}"] = total / float(width)
    return out.select("site_id", "ts", *[v.alias(k) for k, v in result.items()])


def daily_totals(curves: DataFrame) -> DataFrame:
    """Entries, exits, interval count and closing occupancy per site and local day."""
    return (curves.groupBy("site_id", "date")
            .agg(F.sum("count_in").alias("entries"), F.sum("count_out").alias("exits"),
                 F.count(F.lit(1)).alias("intervals"))
            .withColumn("closing_occupancy", F.col("entries") - F.col("exits")))
