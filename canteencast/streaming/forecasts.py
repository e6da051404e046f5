"""The daily forecasting step as a stream over arriving head counts.

For each micro-batch: merge the counts into the head-count state, write the
current counts into the serving table, refit each touched site's seasonal model on
its observed history, forecast its next workday (skipping listed holidays), convert
head count to meals with the site's people-to-meals model and upsert the result into
the forecast store, replacing only the touched sites' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.operators import forecasting, regression, serving
from canteencast.sources import head_counts, schemas, stored
from canteencast.streaming.head_counts import merge_batch, state

STORE_COLUMNS = ["site_id", "date", "log_people", "people", "meals"]


def next_workday_targets(table: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per site, the first date after the last observed one that has no target and is
    not a listed holiday."""
    last = table.groupBy("site_id").agg(F.max(F.when(F.col("log_people").isNotNull(), F.col("date"))).alias("_last"))
    cand = (table.join(last, "site_id")
            .filter(F.col("log_people").isNull() & (F.col("date") > F.col("_last")))
            .join(F.broadcast(holidays.select(F.col("day").alias("date"))), "date", "left_anti"))
    return cand.groupBy("site_id").agg(F.min("date").alias("target_date"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, extended: DataFrame,
                  base: DataFrame, model: DataFrame, holidays: DataFrame) -> None:
    merge_batch(spark, batch, batch_id, f"{root}/state")
    touched = batch.select("site_id").distinct()
    latest = head_counts.state_to_latest(state(spark, root).join(touched, "site_id", "left_semi"))
    table = serving.append_observations(extended.join(touched, "site_id", "left_semi"), latest, base)
    flat = table.select("site_id", "date", "log_people", "is_event", "is_holiday_adjacent")
    targets = next_workday_targets(flat, holidays)
    fc = forecasting.forecast_sarimax(flat, horizon=None)
    picked = fc.join(targets, (fc.site_id == targets.site_id) & (fc.date == targets.target_date), "left_semi")
    # A quadratic meal model can turn negative far outside its training range; no
    # canteen sells fewer than zero meals.
    new_rows = (regression.predict_meals(picked, model, "people", "meals")
                .withColumn("meals", F.when(F.col("meals").isNotNull(), F.greatest(F.col("meals"), F.lit(0.0))))
                .select(*STORE_COLUMNS).checkpoint())
    serving.update_forecasts(spark, f"{root}/forecasts", new_rows)


def start(spark: SparkSession, source: str, root: str, extended: DataFrame, base: DataFrame, model: DataFrame,
          holidays: DataFrame, glob: str | None = None, max_files_per_trigger: int | None = None):
    """Run the forecasting stream over head-count files until all available files are
    processed.  The forecast store is created (one empty row per serving date) when
    absent."""
    serving.create_forecasts(spark, f"{root}/forecasts", extended)
    reader = spark.readStream.schema(schemas.HEAD_COUNTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, root, extended, base, model, holidays))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast store as it stands."""
    return stored.read(spark, f"{root}/forecasts")
