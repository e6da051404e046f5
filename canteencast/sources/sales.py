"""Meal-sales deliveries: one row per site and day, corrections applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.sources import schemas

#: Sales days are written day.month.year with one or two digits for day and month.
SALE_DATE_REGEX = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``;``-separated sales files with the declared schema."""
    return (spark.read.schema(schemas.MEAL_SALES).option("header", True).option("sep", ";")
            .csv(path))


def parse_sale_date(text: Column) -> Column:
    """``d.M.yyyy`` with surrounding white space removed; NULL when it does not parse."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(SALE_DATE_REGEX), F.try_to_date(trimmed, "d.M.yyyy"))


def clean_meal_sales(raw: DataFrame) -> DataFrame:
    """One row per ``(site_id, date)``: a ``_corr.csv`` file wins over the others;
    among equal candidates a non-null value wins."""
    return merge_sales(sales_rows(raw)).drop("corrected")


def sales_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date parses, with a mark for those from a correction file."""
    return (raw.select("site_id", parse_sale_date(F.col("sale_date")).alias("date"), F.col("sold_menus").alias("meals_sold"),
                       F.col("file_name").endswith("_corr.csv").alias("corrected")).filter(F.col("date").isNotNull()))


def merge_sales(rows: DataFrame) -> DataFrame:
    """Collapse rows, delivered or already merged, to one per ``(site_id, date)``."""
    order = F.struct("corrected", F.col("meals_sold").isNotNull(), "meals_sold")
    return (rows.groupBy("site_id", "date").agg(F.max_by(F.struct("meals_sold", "corrected"), order).alias("w"))
            .select("site_id", "date", "w.meals_sold", "w.corrected"))


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose sale date does not parse."""
    return raw.filter(parse_sale_date(F.col("sale_date")).isNull())
