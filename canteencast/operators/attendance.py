"""What moves attendance: one regression of log head counts over all sites together.

Every site and weekday has a level of its own, and so has every month.  The site levels are taken out by subtracting means,
so the equations left to solve have one row per term and month, however many sites there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C

TERMS = ["is_event", "is_holiday", "is_holiday_adjacent", "is_regional_holiday", "is_vacation", "is_before_event", "is_after_event",
         "is_rain", "temp_deviation"]
_LAYOUT = "term string, days bigint, coefficient double, effect double, std_error double"


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of all pairs of values over a task's rows."""
    total = None
    for batch in batches:
        if len(batch):
            x = np.stack(batch["values"].to_numpy())
            total = x.T @ x + (0 if total is None else total)
    if total is not None:
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})


def solve(products: np.ndarray, terms: int, rows: int, levels: int) -> list[tuple[float | None, float | None]]:
    """Coefficient and standard error of the first ``terms`` columns; None for both where the rows don't determine them.

    ``products`` are those of all columns, the label last, after the means of ``levels`` groups were subtracted.
    """
    xtx, xty, yty = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    size = np.sqrt(np.diag(xtx))
    size = np.where(size > 1e-7, size, np.inf)
    values, vectors = np.linalg.eigh(xtx / np.outer(size, size))
    solid = values > 1e-9
    inverse = (vectors[:, solid] / values[solid]) @ vectors[:, solid].T
    coef = inverse @ (xty / size)
    # A coefficient is determined if no combination of columns that adds up to nothing contains its column.
    free = (vectors[:, ~solid] ** 2).sum(axis=1) > 1e-9
    spare = rows - levels - int(solid.sum())
    variance = max(yty - coef @ (xty / size), 0.0) / spare if spare > 0 else None
    return [(None, None) if free[i] else (float(coef[i] / size[i]), None if variance is None else float(np.sqrt(variance * inverse[i, i]) / size[i]))
            for i in range(terms)]


def attendance_effects(days: DataFrame) -> DataFrame:
    """Effect of each of ``TERMS`` on head counts: always one row per term.

    ``days`` has a row per site and date with ``people`` above 0 and the terms.  ``days`` of the result counts rows where the term
    isn't 0, and ``effect`` is the relative change of the head count, per degree for the temperature.  A term without a
    determined coefficient, as one that no row has, gets nulls.
    """
    spark = days.sparkSession
    # One number per calendar month: bounded by the span of the calendar, not by the number of sites.
    months = [row[0] for row in days.select(C.month_of("date").alias("month")).distinct().orderBy("month").collect()]
    columns = [F.col(term).cast("double") for term in TERMS] + [(C.month_of("date") == month).cast("double") for month in months]
    columns.append(F.ln("people"))
    group = Window.partitionBy("site_id", C.weekday(F.col("date")))
    centred = days.select(F.array(*[value - F.avg(value).over(group) for value in columns]).alias("values"))
    sums = centred.mapInPandas(_products, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    width = len(columns)
    products = np.zeros(width * width)
    for at, value in sums.collect():
        products[at] = value
    counts = days.agg(F.count(F.lit(1)), F.count_distinct("site_id", C.weekday(F.col("date"))), *[F.count_if(F.col(term) != 0) for term in TERMS]).first()
    found = solve(products.reshape(width, width), len(TERMS), counts[0], counts[1])
    return spark.createDataFrame([(term, n, coef, None if coef is None else float(np.expm1(coef)), error)
                                  for term, n, (coef, error) in zip(TERMS, counts[2:], found)], _LAYOUT)
