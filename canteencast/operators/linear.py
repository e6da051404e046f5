"""Grouped linear models from sufficient statistics.

A fit is two steps: a Spark aggregation reduces each group's rows to its moments
(count, sums of features, of their products and of products with the label) with
partial aggregation before the shuffle, then a vectorised solver runs over the
small table of moments.  Rows never leave the JVM and no group is collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteencast.functions.linear_models import elastic_net_cd, least_norm_solve, ols_solve


def moments(df: DataFrame, keys: list[str], features: list[str], label: str) -> DataFrame:
    """Per group: ``n``, ``sx`` (p), ``sxx`` (p*p, row-major), ``sxy`` (p), ``sy``, ``syy``
    over rows where the label and all features are non-null."""
    cols = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    complete = y.isNotNull()
    for c in cols:
        complete = complete & c.isNotNull()
    rows = df.filter(complete)
    p = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(cols[i]).alias(f"_sx{i}") for i in range(p)]
    aggs += [F.sum(cols[i] * cols[j]).alias(f"_sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(cols[i] * y).alias(f"_sxy{i}") for i in range(p)]
    agg = rows.groupBy(*keys).agg(*aggs)
    sxx = [F.col(f"_sxx{min(i, j)}_{max(i, j)}") for i in range(p) for j in range(p)]
    return agg.select(*keys, "n", "sy", "syy",
                      F.array(*[F.col(f"_sx{i}") for i in range(p)]).alias("sx"),
                      F.array(*sxx).alias("sxx"),
                      F.array(*[F.col(f"_sxy{i}") for i in range(p)]).alias("sxy"))


def _centred(pdf: pd.DataFrame, p: int):
    n = pdf["n"].to_numpy(dtype=float)
    sx = np.stack(pdf["sx"].to_numpy()).astype(float).reshape(-1, p)
    sxx = np.stack(pdf["sxx"].to_numpy()).astype(float).reshape(-1, p, p)
    sxy = np.stack(pdf["sxy"].to_numpy()).astype(float).reshape(-1, p)
    mx = sx / n[:, None]
    my = pdf["sy"].to_numpy(dtype=float) / n
    cxx = sxx / n[:, None, None] - mx[:, :, None] * mx[:, None, :]
    cxy = sxy / n[:, None] - mx * my[:, None]
    cyy = pdf["syy"].to_numpy(dtype=float) / n - my * my
    return n, mx, my, cxx, cxy, cyy


def fit_elastic_net(mom: DataFrame, keys: list[str], p: int, alpha: Column | float,
                    l1_ratio: Column | float) -> DataFrame:
    """Elastic net per group (and per parameter row) from :func:`moments`.

    Returns the keys, ``alpha``, ``l1_ratio``, ``intercept``, ``coef`` (array of p) and
    ``objective``.  The intercept is not penalised.
    """
    src = mom.withColumns({"alpha": F.lit(alpha) if not isinstance(alpha, Column) else alpha,
                           "l1_ratio": F.lit(l1_ratio) if not isinstance(l1_ratio, Column) else l1_ratio})
    src = src.withColumns({"alpha": F.col("alpha").cast("double"), "l1_ratio": F.col("l1_ratio").cast("double")})
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields,
                           T.StructField("alpha", T.DoubleType()), T.StructField("l1_ratio", T.DoubleType()),
                           T.StructField("intercept", T.DoubleType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType())),
                           T.StructField("objective", T.DoubleType())])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            n, mx, my, cxx, cxy, cyy = _centred(pdf, p)
            a = pdf["alpha"].to_numpy(dtype=float)
            l1 = pdf["l1_ratio"].to_numpy(dtype=float)
            b = elastic_net_cd(cxx, cxy, a, l1)
            quad = 0.5 * (cyy - 2 * np.einsum("kj,kj->k", cxy, b) + np.einsum("kj,kjl,kl->k", b, cxx, b))
            obj = quad + a * l1 * np.abs(b).sum(1) + 0.5 * a * (1 - l1) * (b * b).sum(1)
            out = pdf[keys].copy()
            out["alpha"], out["l1_ratio"] = a, l1
            out["intercept"] = my - np.einsum("kj,kj->k", mx, b)
            out["coef"] = list(b)
            out["objective"] = obj
            yield out

    return src.select(*keys, "n", "sy", "syy", "sx", "sxx", "sxy", "alpha", "l1_ratio").mapInPandas(solve, schema)


def fit_ols(mom: DataFrame, keys: list[str], p: int, redundant: bool = False) -> DataFrame:
    """Ordinary least squares with an intercept per group from :func:`moments`.

    Returns keys, ``n``, ``intercept``, ``coef`` and ``rss``; NULL coefficients when the
    design is rank deficient.  With ``redundant`` such a design gets one of its best solutions,
    which all give the same fitted values.
    """
    key_fields = [f for f in mom.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("n", T.LongType()),
                           T.StructField("intercept", T.DoubleType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType())),
                           T.StructField("rss", T.DoubleType())])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            n, mx, my, cxx, cxy, cyy = _centred(pdf, p)
            if redundant:
                b, ok = least_norm_solve(cxx, cxy), np.ones(len(pdf), dtype=bool)
            else:
                b, ok = ols_solve(cxx * n[:, None, None], cxy * n[:, None])
            rss = n * (cyy - np.einsum("kj,kj->k", cxy, b))
            out = pdf[keys].copy()
            out["n"] = pdf["n"].astype("int64")
            out["intercept"] = np.where(ok, my - np.einsum("kj,kj->k", mx, np.nan_to_num(b)), np.nan)
            out["coef"] = [list(row) if good else None for row, good in zip(b, ok)]
            out["rss"] = np.where(ok, np.maximum(rss, 0.0), np.nan)
            yield out

    return mom.mapInPandas(solve, schema)


def predict(df: DataFrame, fits: DataFrame, keys: list[str], features: list[str], out: str = "pred") -> DataFrame:
    """``intercept + sum(coef_j * feature_j)`` after joining fits on ``keys``."""
    joined = df.join(fits.select(*keys, "intercept", "coef"), keys, "left")
    pred = F.col("intercept")
    for j, c in enumerate(features):
        pred = pred + F.col("coef")[j] * F.col(c)
    return joined.withColumn(out, pred).drop("intercept", "coef")


#: Trials solved together for one group: large enough to copy its moments rarely, small enough to spread.
_TRIALS_PER_TASK = 50


def search_elastic_net(train_mom: DataFrame, test_mom: DataFrame, keys: list[str], p: int,
                       grid: list[tuple[int, float, float]]) -> DataFrame:
    """Fit every ``(trial, alpha, l1_ratio)`` of the grid on each group's train moments and score it on the test moments.

    Returns the keys, ``trial``, ``alpha``, ``l1_ratio``, the test row count ``n`` and ``sse``.  A group without train or
    test rows has no result.
    """
    names = ["n", "sy", "syy", "sx", "sxx", "sxy"]
    test = test_mom.select(*keys, *[F.col(c).alias(f"t_{c}") for c in names])
    starts = F.array(*[F.lit(start) for start in range(0, len(grid), _TRIALS_PER_TASK)])
    groups = train_mom.join(test, keys).withColumn("first_trial", F.explode(starts))
    groups = groups.repartition(*keys, "first_trial")
    schema = T.StructType([*[f for f in groups.schema.fields if f.name in keys], T.StructField("trial", T.IntegerType()),
                           *[T.StructField(c, T.DoubleType()) for c in ("alpha", "l1_ratio")],
                           T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType())])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                group = batch.iloc[[i]]
                first = int(group["first_trial"].iloc[0])
                trial, alpha, l1_ratio = map(np.array, zip(*grid[first:first + _TRIALS_PER_TASK]))
                _, mx, my, cxx, cxy, _ = _centred(group, p)
                coef = elastic_net_cd(np.repeat(cxx, len(trial), 0), np.repeat(cxy, len(trial), 0), alpha, l1_ratio)
                test = group[[f"t_{c}" for c in names]].set_axis(names, axis=1)
                n, t_mx, t_my, t_cxx, t_cxy, t_cyy = _centred(test, p)
                # Mean squared error: variance of the residuals and the square of their mean.
                bias = t_my - my - coef @ (t_mx - mx)[0]
                spread = t_cyy - 2 * coef @ t_cxy[0] + np.einsum("kj,jl,kl->k", coef, t_cxx[0], coef)
                out = pd.DataFrame({key: [group[key].iloc[0]] * len(trial) for key in keys})
                yield out.assign(trial=trial.astype("int32"), alpha=alpha, l1_ratio=l1_ratio, n=int(n[0]),
                                 sse=np.maximum(n * (spread + bias ** 2), 0.0))

    return groups.mapInPandas(solve, schema)
