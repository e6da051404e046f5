"""Seasonal forecasting across many series: decomposition, smoothing, regression with
seasonal ARIMA errors, order search and walk-forward backtests.

Fits of one model per site are grouped Spark jobs.  A group is one site's daily weekday
series, sized by the calendar and not by the sensor volume.  Walk-forward jobs and the
order search fit thousands of models: their tasks read whole series one after the other
and fit many of them together, so that a task holds a bounded number of series.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from canteencast.functions import many_series
from canteencast.functions import timeseries as ts
from canteencast.functions.linear_models import elastic_net_cd
from canteencast.operators.seasonal import by_site

EXOG = ["is_event", "is_holiday_adjacent"]
SERVING_ORDER = ((1, 0, 1), (0, 1, 1, 5))
BACKTEST_ORDER = ((0, 0, 1), (0, 1, 1, 5))
STL_SPANS = [7, 13, 23, 33]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by the group keys into about twice as many partitions as the
    cluster has cores.  Grouped fits are small in bytes but costly in CPU; an explicit
    repartition keeps adaptive execution from coalescing many groups into one task, and
    the following grouping reuses this partitioning without another shuffle.

    Spark leaves out a repartition that deals rows as the shuffle before it did, and may
    then merge those partitions; one partition more than that shuffle has prevents this."""
    tasks = max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(tasks + (tasks == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def numbered(series: DataFrame, value: str) -> DataFrame:
    """Rows of each site with a non-null ``value``, renumbered ``pos = 0..n-1`` and
    carrying the site's row count ``n``."""
    rows = series.filter(F.col(value).isNotNull())
    return (rows.withColumn("pos", (F.row_number().over(by_site()) - 1).cast("int"))
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("site_id")).cast("int")))


# ----------------------------------------------------------------------------- STL

def stl_decompose(series: DataFrame, value: str = "filled_people", spans: list[int] | None = None,
                  period: int = 5, robust: bool = True) -> DataFrame:
    """Trend, season, remainder, robustness weight and seasonally adjusted value per
    site, seasonal span and date."""
    spans = spans or STL_SPANS
    rows = (series.filter(F.col(value).isNotNull()).select("site_id", "date", F.col(value).alias("y"))
            .withColumn("seasonal_span", F.explode(F.array(*[F.lit(s) for s in spans]))))
    schema = _schema(("site_id", T.LongType()), ("seasonal_span", T.IntegerType()), ("date", T.DateType()),
                     ("observed", T.DoubleType()), ("trend", T.DoubleType()), ("seasonal", T.DoubleType()),
                     ("remainder", T.DoubleType()), ("weight", T.DoubleType()), ("adjusted", T.DoubleType()))

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["y"].to_numpy(dtype=float)
        out = pd.DataFrame({"site_id": pdf["site_id"].to_numpy(), "seasonal_span": pdf["seasonal_span"].astype("int32"),
                            "date": pdf["date"].to_numpy(), "observed": y})
        try:
            r = ts.stl(y, period, int(pdf["seasonal_span"].iloc[0]), robust)
        except ValueError:
            return out.assign(trend=np.nan, seasonal=np.nan, remainder=np.nan, weight=np.nan, adjusted=np.nan)
        return out.assign(trend=r["trend"], seasonal=r["seasonal"], remainder=r["remainder"], weight=r["weights"],
                          adjusted=y - r["seasonal"])

    return spread(rows, "site_id", "seasonal_span").groupBy("site_id", "seasonal_span").applyInPandas(per_group, schema)


# ----------------------------------------------------------------------------- Holt-Winters

def _next_weekdays(last, count: int) -> list:
    return list(pd.bdate_range(pd.Timestamp(last) + pd.Timedelta(days=1), periods=count).date)


def holt_winters(series: DataFrame, value: str = "filled_people", period: int = 5,
                 kinds: tuple[str, ...] = ("add", "mul"), horizon: int = 5) -> DataFrame:
    """Holt-Winters fit per site and seasonal kind: one-step fitted values for the
    observed rows and ``horizon`` forecasts for the following weekdays.  A series that cannot
    be fitted (too short, or not positive for the multiplicative kind) keeps its rows, with
    NULL values and the reason in ``status``."""
    rows = (series.filter(F.col(value).isNotNull()).select("site_id", "date", F.col(value).alias("y"))
            .withColumn("seasonal", F.explode(F.array(*[F.lit(k) for k in kinds]))))
    schema = _schema(("site_id", T.LongType()), ("seasonal", T.StringType()), ("date", T.DateType()),
                     ("kind", T.StringType()), ("actual", T.DoubleType()), ("value", T.DoubleType()),
                     ("alpha", T.DoubleType()), ("beta", T.DoubleType()), ("gamma", T.DoubleType()),
                     ("status", T.StringType()))

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["y"].to_numpy(dtype=float)
        site, kind = pdf["site_id"].iloc[0], pdf["seasonal"].iloc[0]
        try:
            r = ts.holt_winters(y, period, kind, horizon)
        except ValueError as reason:
            r = {"fitted": np.full(len(y), np.nan), "forecast": np.full(horizon, np.nan), "alpha": np.nan,
                 "beta": np.nan, "gamma": np.nan, "status": str(reason)}
        fitted = pd.DataFrame({"date": pdf["date"].to_numpy(), "kind": "fitted", "actual": y, "value": r["fitted"]})
        future = pd.DataFrame({"date": _next_weekdays(pdf["date"].iloc[-1], horizon), "kind": "forecast",
                               "actual": np.nan, "value": r["forecast"]})
        out = pd.concat([fitted, future], ignore_index=True)
        return out.assign(site_id=site, seasonal=kind, alpha=r["alpha"], beta=r["beta"], gamma=r["gamma"],
                          status=r.get("status", "fitted"))[
            [f.name for f in schema.fields]]

    return spread(rows, "site_id", "seasonal").groupBy("site_id", "seasonal").applyInPandas(per_group, schema)


# ----------------------------------------------------------------------------- SARIMAX

FIT_SCHEMA = _schema(("site_id", T.LongType()), ("date", T.DateType()), ("y", T.DoubleType()),
                     ("fitted", T.DoubleType()), ("residual", T.DoubleType()), ("aic", T.DoubleType()),
                     ("param_names", T.ArrayType(T.StringType())), ("param_values", T.ArrayType(T.DoubleType())))


def fit_sarimax(series: DataFrame, value: str = "log_people", exog: list[str] | None = None,
                order=SERVING_ORDER[0], seasonal_order=SERVING_ORDER[1]) -> DataFrame:
    """Regression on the calendar flags with seasonal ARIMA errors per site: fitted
    values, residuals, AIC and parameters (as a map)."""
    exog = EXOG if exog is None else exog
    rows = series.filter(F.col(value).isNotNull()).select("site_id", "date", F.col(value).alias("y"),
                                                          *[F.col(c).cast("double").alias(c) for c in exog])

    def per_site(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["y"].to_numpy(dtype=float)
        x = pdf[exog].to_numpy(dtype=float) if exog else None
        out = pd.DataFrame({"site_id": pdf["site_id"].to_numpy(), "date": pdf["date"].to_numpy(), "y": y})
        try:
            fit = ts.fit_sarimax(y, x, order, seasonal_order)
        except ValueError:
            return out.assign(fitted=np.nan, residual=np.nan, aic=np.nan, param_names=None, param_values=None)
        names = [n if not n.startswith("x") else exog[int(n[1:])] for n in fit.params]
        return out.assign(fitted=fit.fitted, residual=fit.residuals, aic=fit.aic,
                          param_names=[names] * len(out), param_values=[list(fit.params.values())] * len(out))

    fitted = spread(rows, "site_id").groupBy("site_id").applyInPandas(per_site, FIT_SCHEMA)
    return fitted.select("site_id", "date", "y", "fitted", "residual", "aic",
                         F.map_from_arrays("param_names", "param_values").alias("params"))


def forecast_sarimax(extended: DataFrame, value: str = "log_people", exog: list[str] | None = None,
                     horizon: int | None = 5, order=SERVING_ORDER[0], seasonal_order=SERVING_ORDER[1]) -> DataFrame:
    """Fit each site's observed prefix (rows up to the last non-null target, missing
    targets skipped) and forecast the next ``horizon`` rows (``None``: all) from their known calendar
    flags; ``people`` is ``exp`` of the log forecast."""
    exog = EXOG if exog is None else exog
    rows = extended.select("site_id", "date", F.col(value).alias("y"), *[F.col(c).cast("double").alias(c) for c in exog])
    schema = _schema(("site_id", T.LongType()), ("date", T.DateType()), ("step", T.IntegerType()),
                     ("log_people", T.DoubleType()), ("people", T.DoubleType()))

    def per_site(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date").reset_index(drop=True)
        observed = pdf.index[pdf["y"].notna()]
        if len(observed) == 0:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        last = observed[-1]
        hist = pdf.iloc[:last + 1]
        hist = hist[hist["y"].notna()]
        future = pdf.iloc[last + 1:][:horizon]
        if future.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        try:
            fit = ts.fit_sarimax(hist["y"].to_numpy(float), hist[exog].to_numpy(float) if exog else None,
                                 order, seasonal_order)
            pred = ts.forecast_sarimax(fit, future[exog].to_numpy(float) if exog else None, len(future))
        except ValueError:
            pred = np.full(len(future), np.nan)
        return pd.DataFrame({"site_id": future["site_id"].to_numpy(), "date": future["date"].to_numpy(),
                             "step": np.arange(1, len(future) + 1, dtype="int32"), "log_people": pred,
                             "people": np.exp(pred)})

    return spread(rows, "site_id").groupBy("site_id").applyInPandas(per_site, schema)


def origin_blocks(rows: DataFrame, start: int, block: int) -> DataFrame:
    """Tag each numbered row with every origin block whose fits need it.

    Block ``b`` holds the origins ``start + b*block .. start + (b+1)*block - 1`` that the series reaches, and
    needs all rows up to its last one.  Blocks spread the origins of few series over many tasks.
    """
    n_blocks = F.greatest(F.ceil((F.col("n") - start) / float(block)), F.lit(0)).cast("int")
    first = F.greatest(F.floor((F.col("pos") - start) / float(block)), F.lit(0)).cast("int")
    return (rows.withColumn("_nb", n_blocks).filter(F.col("_nb") > 0)
            .withColumn("block", F.explode(F.sequence(first, F.col("_nb") - 1))).drop("_nb"))


def deal_by_block(rows: DataFrame) -> DataFrame:
    """Bring the series of many sites with the same origin block together, as their fits take each step side by side.

    Blocks are dealt out in turn, so that tasks have equal shares; with many cores, each block is split by site."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    groups = math.ceil(cores / 8)
    task = F.col("block") * groups + F.pmod(F.xxhash64("site_id"), F.lit(groups))
    return rows.repartitionById(4 * cores, F.pmod(task, F.lit(4 * cores)).cast("int"))


#: Series that a task holds and fits together, beside those that arrive with the last of them.
SERIES_TOGETHER = 384


def _whole_series(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
    """Lists of whole series from rows in order, each series beginning at ``pos = 0``."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero(held["pos"] == 0)
        if len(starts) > SERIES_TOGETHER:
            yield [held.iloc[a:b] for a, b in itertools.pairwise(starts)]
            held = held.iloc[starts[-1]:]
    if held is not None and len(held):
        yield [held.iloc[a:b] for a, b in itertools.pairwise([*np.flatnonzero(held["pos"] == 0), len(held)])]


def fit_together(rows: DataFrame, work: Callable[[list[pd.DataFrame]], pd.DataFrame], schema: T.StructType, *keys: str,
                 dealt: bool = False) -> DataFrame:
    """Hand the numbered rows to ``work`` as lists of whole series, one series for each value of the keys.

    ``dealt`` tells that the rows are already where they are to be fitted.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in _whole_series(batches):
            yield work(series)

    keys = keys or ("site_id",)
    return (rows if dealt else spread(rows, *keys)).sortWithinPartitions(*keys, "pos").mapInPandas(run, schema)


BACKTEST_SCHEMA = _schema(("site_id", T.LongType()), ("date", T.DateType()), ("pos", T.IntegerType()),
                          ("actual_log", T.DoubleType()), ("pred_log", T.DoubleType()),
                          ("actual", T.DoubleType()), ("pred", T.DoubleType()))


def sarimax_backtest(series: DataFrame, value: str = "log_people", level: str = "filled_people",
                     exog: list[str] | None = None, start: int = 150, stop: int | None = None, block: int = 10,
                     order=BACKTEST_ORDER[0], seasonal_order=BACKTEST_ORDER[1]) -> DataFrame:
    """Walk-forward: at each origin ``i >= start`` refit on rows ``< i`` and forecast row
    ``i`` from its calendar flags.  One row per site and origin."""
    exog = EXOG if exog is None else exog
    rows = numbered(series.select("site_id", "date", F.col(value).alias("yl"), F.col(level).alias("ylev"),
                                  *[F.col(c).cast("double").alias(c) for c in exog]), "yl")

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        found = many_series.walk_forward_sarimax(
            [(one["yl"].to_numpy(float), one[exog].to_numpy(float)) for one in series],
            [range(start, len(one) if stop is None else min(len(one), stop)) for one in series], order, seasonal_order, block=block)
        out = pd.concat([one.iloc[start:start + len(pred)].assign(pred_log=pred[:, 0]) for one, pred in zip(series, found)])
        with np.errstate(over="ignore"):
            out["pred"] = np.exp(out["pred_log"])
        return out.rename(columns={"yl": "actual_log", "ylev": "actual"})[BACKTEST_SCHEMA.names]

    return fit_together(rows, work, BACKTEST_SCHEMA)


HORIZON_SCHEMA = _schema(("site_id", T.LongType()), ("origin_date", T.DateType()), ("date", T.DateType()),
                         ("step", T.IntegerType()), ("actual_log", T.DoubleType()), ("pred_log", T.DoubleType()),
                         ("actual", T.DoubleType()), ("pred", T.DoubleType()), ("naive", T.DoubleType()))


def horizon_backtest(series: DataFrame, value: str = "log_people", level: str = "filled_people",
                     exog: list[str] | None = None, start: int = 150, horizon: int = 5, block: int = 10,
                     period: int = 5, order=SERVING_ORDER[0], seasonal_order=SERVING_ORDER[1]) -> DataFrame:
    """Multi-step walk-forward: at each origin ``i >= start`` refit on rows ``< i`` and
    forecast rows ``i .. i + horizon - 1`` from their known calendar flags.

    One row per site, origin and step (1-based) whose target row exists.  ``naive`` is
    the same-weekday value one season before the target, taken from rows before the
    origin (``step <= period``) so it is a fair forecast made at the same origin;
    beyond one season it is NULL.  Each origin costs one fit, whatever the horizon.
    """
    exog = EXOG if exog is None else exog
    rows = numbered(series.select("site_id", "date", F.col(value).alias("yl"), F.col(level).alias("ylev"),
                                  *[F.col(c).cast("double").alias(c) for c in exog]), "yl")

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        found = many_series.walk_forward_sarimax(
            [(one["yl"].to_numpy(float), one[exog].to_numpy(float)) for one in series],
            [range(start, len(one)) for one in series], order, seasonal_order, horizon, block)
        parts = []
        for one, preds in zip(series, found):
            dates, level = one["date"].to_numpy(), one["ylev"].to_numpy(float)
            for step in range(1, horizon + 1):
                origin = np.arange(start, len(one) - step + 1)
                at = origin + step - 1
                naive = np.where((step <= period) & (at >= period), level[at - period], np.nan)
                parts.append(pd.DataFrame({
                    "site_id": one["site_id"].iloc[0], "origin_date": dates[origin], "date": dates[at], "step": np.int32(step),
                    "actual_log": one["yl"].to_numpy(float)[at], "pred_log": preds[:len(at), step - 1], "actual": level[at], "naive": naive}))
        out = pd.concat(parts)
        with np.errstate(over="ignore"):
            out["pred"] = np.exp(out["pred_log"])
        return out[HORIZON_SCHEMA.names]

    return fit_together(rows, work, HORIZON_SCHEMA)


def order_grid(period: int = 5) -> list[tuple]:
    """The 96 candidate orders: p, d, q, P, Q in {0, 1} and D in {0, 1, 2}."""
    return [((p, d, q), (sp, sd, sq, period))
            for p, d, q, sp, sq in itertools.product((0, 1), repeat=5) for sd in (0, 1, 2)]


def deal_by_differencing(rows: DataFrame) -> DataFrame:
    """The rows once for each differencing pair ``(d, D)`` as ``d`` and ``sd``, with one pair in each partition."""
    pairs = list(itertools.product((0, 1), (0, 1, 2)))
    groups = max(math.ceil(2 * rows.sparkSession.sparkContext.defaultParallelism / len(pairs)), 1)
    rows = rows.select("*", F.inline(F.array(*[F.struct(F.lit(at).alias("pair"), F.lit(d).alias("d"), F.lit(sd).alias("sd"))
                                               for at, (d, sd) in enumerate(pairs)])))
    task = F.col("pair") + len(pairs) * F.pmod(F.xxhash64("site_id"), F.lit(groups))
    return rows.repartitionById(len(pairs) * groups, task.cast("int")).drop("pair")


def search_orders(series: DataFrame, value: str = "log_people", exog: list[str] | None = None,
                  period: int = 5) -> DataFrame:
    """Fit every order of :func:`order_grid` per site; AIC, residual RMSE (skipping the
    first 2 residuals, or 11 with regressors) and the best AIC within each differencing
    pair ``(d, D)``.  Each order is fitted to many sites together: a task has one such pair and
    as many sites as leave work for all cores."""
    exog = ["is_event"] if exog is None else exog
    rows = deal_by_differencing(numbered(
        series.select("site_id", "date", F.col(value).alias("y"), *[F.col(c).cast("double").alias(c) for c in exog]), "y"))
    schema = _schema(("site_id", T.LongType()), ("p", T.IntegerType()), ("d", T.IntegerType()),
                     ("q", T.IntegerType()), ("sp", T.IntegerType()), ("sd", T.IntegerType()),
                     ("sq", T.IntegerType()), ("aic", T.DoubleType()), ("rmse", T.DoubleType()),
                     ("n_resid", T.IntegerType()))
    skip = 11 if exog else 2

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        out = []
        for (d, sd), group in itertools.groupby(series, key=lambda one: (int(one["d"].iloc[0]), int(one["sd"].iloc[0]))):
            group = list(group)
            for order, seasonal in order_grid(period):
                if (order[1], seasonal[1]) != (d, sd):
                    continue
                ready = [many_series.prepare(one["y"], one[exog], order, seasonal) for one in group]
                fits = many_series.fit_sarimax(ready, [(at, len(one)) for at, one in enumerate(group)], order, seasonal)
                for one, aic, residuals in zip(group, fits.aic, fits.residuals):
                    r = residuals[skip:]
                    out.append((one["site_id"].iloc[0], *order, *seasonal[:3], aic, float(np.sqrt(np.mean(r * r))) if len(r) else math.nan, len(r)))
        return pd.DataFrame(out, columns=schema.names).astype({c: "int32" for c in ["p", "d", "q", "sp", "sd", "sq", "n_resid"]})

    fits = fit_together(rows, work, schema, "d", "sd", "site_id", dealt=True)
    rank = Window.partitionBy("site_id", "d", "sd").orderBy(F.col("aic").asc_nulls_last(), "p", "q", "sp", "sq")
    return fits.withColumn("best_in_pair", F.row_number().over(rank) == 1)


# ----------------------------------------------------------------------------- STL hybrids

def _seasons(series: list[pd.DataFrame], firsts: list[int], spans: list[int], period: int) -> Iterator[tuple]:
    """``(i, span, numbers, seasons)`` for each origin ``i`` and span: the robust season of the rows before the origin of
    all series that have it, and as last column the season reused for the origin, from the row dated 7 days earlier, else
    ``period`` rows back."""
    values, reused = [one["y"].to_numpy(float) for one in series], []
    for one in series:
        dates = pd.to_datetime(one["date"]).to_numpy()
        week = dates - np.timedelta64(7, "D")
        at = np.searchsorted(dates, week, side="right") - 1
        reused.append(np.where((at >= 0) & (dates[at] == week), at, np.arange(len(one)) - period))
    for i in range(max(min(firsts), 2 * period + 1), max(map(len, values))):
        numbers = [at for at, (first, y) in enumerate(zip(firsts, values)) if first <= i < len(y)]
        if not numbers:
            continue
        y = np.stack([values[at][:i] for at in numbers])
        for span in spans:
            season = many_series.stl_season(y, period, span)
            yield i, span, numbers, np.column_stack([season, season[np.arange(len(y)), [reused[at][i] for at in numbers]]])


#: Columns of the rolling design with five lags.
ROLLING_FEATURES = 8


def _rolling_design(labels: np.ndarray, event: np.ndarray, n_roll: int = 5, lags: int = 5, ewm_alpha: float = 0.2) -> np.ndarray:
    """Per series and row: mean of the ``n_roll`` previous labels, lags 1..``lags`` of the gap between label and that mean,
    the weight-normalised exponential mean of earlier labels, and the event flag.  NaN where undefined."""
    count, n = labels.shape
    out = np.full((count, n, lags + 3), np.nan)
    out[:, n_roll:, 0] = np.lib.stride_tricks.sliding_window_view(labels, n_roll, axis=1)[:, :-1].mean(axis=2)
    gap = labels - out[:, :, 0]
    for k in range(1, lags + 1):
        out[:, k:, k] = gap[:, :-k]
    age = np.arange(n)[None, :] - 1 - np.arange(n)[:, None]
    weights = np.where(age >= 0, (1 - ewm_alpha) ** np.maximum(age, 0), 0.0)
    out[:, 1:, lags + 1] = (labels @ weights)[:, 1:] / weights.sum(axis=0)[1:]
    out[:, :, lags + 2] = event
    return out


def _regression_forecasts(labels: np.ndarray, event: np.ndarray, first_row: int, alpha: np.ndarray, l1_ratio: np.ndarray,
                          before: np.ndarray | None = None) -> np.ndarray:
    """Elastic-net forecasts of the last label of each series from the rows before it (series x penalties).

    ``before`` holds the coefficients of the origin before, which are nearly the same, and takes the new ones."""
    design = _rolling_design(labels, event)
    known = ~np.isnan(design[0]).any(axis=1)
    known[:first_row] = False
    if known[:-1].sum() <= design.shape[2] or not known[-1]:
        return np.full((len(labels), len(alpha)), np.nan)
    x, y, new = design[:, :-1][:, known[:-1]], labels[:, :-1][:, known[:-1]], design[:, -1:]
    mean, sd = x.mean(axis=1, keepdims=True), x.std(axis=1, keepdims=True)
    sd = np.where(sd > 0, sd, 1.0)
    z, middle, rows = (x - mean) / sd, y.mean(axis=1, keepdims=True), y.shape[1]
    zc = z - z.mean(axis=1, keepdims=True)
    turned = zc.transpose(0, 2, 1)
    trials = len(alpha)
    coef = elastic_net_cd(np.repeat(turned @ zc / rows, trials, axis=0), np.repeat((turned @ (y - middle)[..., None])[..., 0] / rows, trials, axis=0),
                          np.tile(alpha, len(y)), np.tile(l1_ratio, len(y)),
                          start=None if before is None else before.reshape(len(y) * trials, -1)).reshape(len(y), trials, -1)
    if before is not None:
        before[:] = coef
    return middle + (((new - mean) / sd - z.mean(axis=1, keepdims=True)) * coef).sum(axis=2)


PRED_SCHEMA = _schema(("site_id", T.LongType()), ("date", T.DateType()), ("pos", T.IntegerType()),
                      ("actual", T.DoubleType()), ("pred", T.DoubleType()))


def _first_origins(series: list[pd.DataFrame], start: int, block: int) -> list[int]:
    return [start + block * int(one["block"].iloc[0]) for one in series]


def _origin_rows(series: list[pd.DataFrame], firsts: list[int], found: dict) -> pd.DataFrame:
    """One row per series and origin with the forecasts found by series number and origin."""
    rows = pd.concat([one.iloc[first:].assign(pred=[found.get((number, i), math.nan) for i in range(first, len(one))])
                      for number, (one, first) in enumerate(zip(series, firsts))])
    return rows.rename(columns={"y": "actual"})[PRED_SCHEMA.names]


def stl_regression_forecast(series: DataFrame, value: str = "filled_people", start: int = 150,
                            block: int = 10, seasonal: int = 13, alpha: float = 1.0, l1_ratio: float = 0.5,
                            first_row: int = 10, period: int = 5) -> DataFrame:
    """Per origin: robust STL of the prefix, last week's season reused for the origin,
    elastic net on rolling features of the seasonally adjusted series (rolling mean,
    lagged gaps, exponential mean) and the event flag from row ``first_row``, season
    added back."""
    rows = numbered(series.select("site_id", "date", F.col(value).alias("y"),
                                  F.coalesce(F.col("is_event"), F.lit(0)).cast("double").alias("is_event")), "y")

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        found, firsts = {}, _first_origins(series, start, block)
        coef = np.zeros((len(series), 1, ROLLING_FEATURES))
        for i, _, numbers, seasons in _seasons(series, firsts, [seasonal], period):
            y, event = (np.stack([series[at][c].to_numpy(float)[:i + 1] for at in numbers]) for c in ("y", "is_event"))
            before = coef[numbers]
            preds = _regression_forecasts(y - seasons, event, first_row, np.array([alpha]), np.array([l1_ratio]), before)
            coef[numbers] = before
            found |= {(at, i): pred for at, pred in zip(numbers, preds[:, 0] + seasons[:, -1])}
        return _origin_rows(series, firsts, found)

    return fit_together(deal_by_block(origin_blocks(rows, start, block)), work, PRED_SCHEMA, "block", "site_id", dealt=True)


#: Seasonal spans the STL-regression search chooses from.
STL_SEARCH_SPANS = (7, 13, 23)


def _van_der_corput(index: int, base: int) -> float:
    f, r = 1.0, 0.0
    while index > 0:
        f /= base
        r += f * (index % base)
        index //= base
    return r


def stl_regression_trials(trials: int = 100, log_alpha: tuple[float, float] = (-2.0, 2.0),
                          spans: tuple[int, ...] = STL_SEARCH_SPANS) -> list[tuple[int, float, float, int]]:
    """``(trial, alpha, l1_ratio, seasonal)``: ``ln(alpha)`` uniform on ``log_alpha``, the
    mix uniform on [0, 1] and the span drawn from ``spans``, as a three-dimensional
    Halton sequence (bases 2, 3, 5) so the space is covered evenly and reproducibly."""
    lo, hi = log_alpha
    return [(t, math.exp(lo + (hi - lo) * _van_der_corput(t + 1, 2)), _van_der_corput(t + 1, 3),
             spans[min(int(_van_der_corput(t + 1, 5) * len(spans)), len(spans) - 1)]) for t in range(trials)]


def tune_stl_regression(series: DataFrame, value: str = "filled_people", start: int = 150, block: int = 10,
                        trials: int = 100, log_alpha: tuple[float, float] = (-2.0, 2.0),
                        spans: tuple[int, ...] = STL_SEARCH_SPANS, first_row: int = 10,
                        period: int = 5) -> DataFrame:
    """Search penalty strength, mix and STL span of :func:`stl_regression_forecast` for
    the lowest walk-forward RMSE per site (origins ``i >= start``).

    A decomposition depends only on the span, so each origin runs one STL per span, and
    all trials with that span are solved together on the same design.
    """
    grid = stl_regression_trials(trials, log_alpha, spans)
    rows = numbered(series.select("site_id", "date", F.col(value).alias("y"),
                                  F.coalesce(F.col("is_event"), F.lit(0)).cast("double").alias("is_event")), "y")
    schema = _schema(("site_id", T.LongType()), ("trial", T.IntegerType()), ("n", T.LongType()),
                     ("sse", T.DoubleType()))
    by_span = {sp: [g for g in grid if g[3] == sp] for sp in spans}

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        firsts = _first_origins(series, start, block)
        sse, count = np.zeros((len(series), len(grid))), np.zeros((len(series), len(grid)), dtype=np.int64)
        coef = np.zeros((len(series), len(grid), ROLLING_FEATURES))
        for i, span, numbers, seasons in _seasons(series, firsts, [sp for sp in by_span if by_span[sp]], period):
            y, event = (np.stack([series[at][c].to_numpy(float)[:i + 1] for at in numbers]) for c in ("y", "is_event"))
            trial, alpha, l1_ratio, _ = map(np.array, zip(*by_span[span]))
            where = np.ix_(numbers, trial)
            before = coef[where]
            preds = _regression_forecasts(y - seasons, event, first_row, alpha, l1_ratio, before) + seasons[:, -1:]
            coef[where], good = before, np.isfinite(preds)
            sse[where] += np.where(good, (y[:, -1:] - preds) ** 2, 0.0)
            count[where] += good
        number, trial = np.nonzero(count)
        sites = np.array([one["site_id"].iloc[0] for one in series])
        return pd.DataFrame({"site_id": sites[number], "trial": trial.astype("int32"), "n": count[number, trial], "sse": sse[number, trial]})

    partial = fit_together(deal_by_block(origin_blocks(rows, start, block)), work, schema, "block", "site_id", dealt=True)
    params = F.array(*[F.struct(F.lit(t).alias("trial"), F.lit(a).alias("alpha"), F.lit(l).alias("l1_ratio"),
                                F.lit(sp).alias("seasonal")) for t, a, l, sp in grid])
    trial_params = series.sparkSession.range(1).select(F.inline(params))
    losses = (partial.groupBy("site_id", "trial")
              .agg(F.sum("n").alias("origins"), F.sqrt(F.sum("sse") / F.sum("n")).alias("loss")))
    rank = Window.partitionBy("site_id").orderBy(F.col("loss").asc_nulls_last(), "trial")
    return (losses.join(F.broadcast(trial_params), "trial")
            .select("site_id", "trial", "alpha", "l1_ratio", "seasonal", "origins", "loss")
            .withColumn("best", F.row_number().over(rank) == 1))


def stl_arima_forecast(series: DataFrame, value: str = "filled_people", start: int = 150, block: int = 10,
                       seasonal: int = 13, period: int = 5) -> DataFrame:
    """Per origin: robust STL of the prefix, ARIMA(1,1,0) with drift on the seasonally
    adjusted prefix, one step ahead, plus last week's season."""
    rows = numbered(series.select("site_id", "date", F.col(value).alias("y")), "y")

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        found, firsts, order = {}, _first_origins(series, start, block), ((1, 1, 0), (0, 0, 0, period))
        for i, _, numbers, seasons in _seasons(series, firsts, [seasonal], period):
            adjusted = [many_series.prepare(series[at]["y"].to_numpy(float)[:i] - season[:-1], None, *order) for at, season in zip(numbers, seasons)]
            fits = many_series.fit_sarimax(adjusted, [(lane, i) for lane in range(len(adjusted))], *order, horizon=1)
            found |= {(at, i): pred for at, pred in zip(numbers, fits.forecast[:, 0] + seasons[:, -1])}
        return _origin_rows(series, firsts, found)

    return fit_together(deal_by_block(origin_blocks(rows, start, block)), work, PRED_SCHEMA, "block", "site_id", dealt=True)


def flag_outliers(sarimax_fit: DataFrame, stl_parts: DataFrame, residual_below: float = -0.25,
                  weight_below: float = 0.2) -> DataFrame:
    """Days whose seasonal-model residual or robust decomposition weight is unusually low."""
    a = (sarimax_fit.filter(F.col("residual") < residual_below)
         .select("site_id", "date", F.lit("sarimax_residual").alias("source"), F.col("residual").alias("value")))
    b = (stl_parts.filter(F.col("weight") < weight_below)
         .select("site_id", "date", F.concat(F.lit("stl_weight_"), F.col("seasonal_span").cast("string")).alias("source"),
                 F.col("weight").alias("value")))
    return a.unionByName(b)
