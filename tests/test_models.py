"""Fitted models checked against brute-force numpy versions and optimality conditions."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from canteencast.functions import stats, timeseries as ts
from canteencast.functions.linear_models import elastic_net_cd
from canteencast.operators import diagnostics as diag
from canteencast.operators import forecasting, regression
from canteencast.plans import diagnostics, features, training


@pytest.fixture(scope="module")
def train_rows(spark, data_dir):
    return training._train_only(spark, data_dir).cache()


@pytest.fixture(scope="module")
def targets(spark, data_dir):
    return features.fill_closed_days(spark, data_dir).toPandas().sort_values(["site_id", "date"])


def _features(pdf):
    """b = z-score of people_1130, b2 = z-score of b^2 (population deviations)."""
    p = pdf["people_1130"].to_numpy(float)
    b = (p - p.mean()) / p.std()
    bb = b * b
    return np.column_stack([b, (bb - bb.mean()) / bb.std()]), pdf["meals_sold"].to_numpy(float)


def _kkt_gap(x, y, intercept, coef, alpha, l1):
    n = len(y)
    r = y - intercept - x @ coef
    grad = -(x.T @ r) / n + alpha * (1 - l1) * coef
    gap = []
    for j in range(len(coef)):
        if abs(coef[j]) > 1e-10:
            gap.append(abs(grad[j] + alpha * l1 * np.sign(coef[j])))
        else:
            gap.append(max(abs(grad[j]) - alpha * l1, 0.0))
    return max(gap + [abs(r.mean())])


def test_elastic_net_meets_optimality_conditions(spark, data_dir):
    coefs = training.fit_elastic_net(spark, data_dir).toPandas()
    rows = training._train_only(spark, data_dir).toPandas()
    for site, grp in rows.groupby("site_id"):
        x, y = _features(grp)
        c = coefs[coefs.site_id == site].set_index("term")["coefficient"]
        gap = _kkt_gap(x, y, c["intercept"], np.array([c["b"], c["b2"]]), 1.0, 0.5)
        assert gap < 1e-6 * max(1.0, np.abs(y).mean())


def _py_elastic_net(x, y, alpha, l1, sweeps=20000):
    """Plain coordinate descent on centred data, one coordinate at a time."""
    xc, yc = x - x.mean(0), y - y.mean()
    n, p = x.shape
    b = np.zeros(p)
    for _ in range(sweeps):
        old = b.copy()
        for j in range(p):
            rho = xc[:, j] @ (yc - xc @ b + xc[:, j] * b[j]) / n
            b[j] = np.sign(rho) * max(abs(rho) - alpha * l1, 0) / (xc[:, j] @ xc[:, j] / n + alpha * (1 - l1))
        if np.max(np.abs(b - old)) < 1e-13:
            break
    return y.mean() - x.mean(0) @ b, b


def test_validation_matches_brute_force(spark, train_rows):
    splits = regression.holdout_splits(train_rows).toPandas()
    summary, _ = regression.validate_splits(train_rows, regression.holdout_splits(train_rows))
    got = summary.toPandas().set_index("site_id")
    rows = train_rows.toPandas()
    for site, grp in rows.groupby("site_id"):
        per = []
        for seed in range(10):
            roles = splits[(splits.site_id == site) & (splits.seed == seed)].set_index("date")["role"]
            g = grp.assign(role=grp["date"].map(roles))
            tr, te = g[g.role == "train"], g[g.role == "test"]
            if len(tr) < 2 or tr["people_1130"].std() == 0:
                continue
            p = tr["people_1130"].to_numpy(float)
            m1, s1 = p.mean(), p.std()
            bb = ((p - m1) / s1) ** 2
            m2, s2 = bb.mean(), bb.std()

            def feats(frame):
                b = (frame["people_1130"].to_numpy(float) - m1) / s1
                return np.column_stack([b, (b * b - m2) / s2])

            c0, c = _py_elastic_net(feats(tr), tr["meals_sold"].to_numpy(float), 1.0, 0.5)
            err_te = te["meals_sold"].to_numpy(float) - c0 - feats(te) @ c
            per.append(math.sqrt(np.mean(err_te ** 2)))
        if per:
            assert abs(got.loc[site, "test_rmse"] - np.mean(per)) < 1e-6 * max(1, np.mean(per))
            assert got.loc[site, "splits"] == len(per)


def test_tuning_is_close_to_a_dense_grid(spark, train_rows):
    trials = regression.tune(train_rows, regression.holdout_splits(train_rows), trials=300).toPandas()
    splits = regression.holdout_splits(train_rows).toPandas()
    rows = train_rows.toPandas()
    grid_a = np.exp(np.linspace(-3, 3, 41))
    grid_l = np.linspace(0, 1, 21)
    aa, ll = np.meshgrid(grid_a, grid_l)
    aa, ll = aa.ravel(), ll.ravel()
    for site, grp in rows.groupby("site_id"):
        losses = np.zeros(len(aa))
        count = 0
        for seed in range(10):
            roles = splits[(splits.site_id == site) & (splits.seed == seed)].set_index("date")["role"]
            g = grp.assign(role=grp["date"].map(roles))
            tr, te = g[g.role == "train"], g[g.role == "test"]
            if len(tr) < 2 or tr["people_1130"].std() == 0:
                continue
            p = tr["people_1130"].to_numpy(float)
            m1, s1 = p.mean(), p.std()
            bb = ((p - m1) / s1) ** 2
            m2, s2 = bb.mean(), bb.std()

            def feats(frame):
                b = (frame["people_1130"].to_numpy(float) - m1) / s1
                return np.column_stack([b, (b * b - m2) / s2])

            x, y = feats(tr), tr["meals_sold"].to_numpy(float)
            xc, yc = x - x.mean(0), y - y.mean()
            k = len(aa)
            b = elastic_net_cd(np.repeat((xc.T @ xc / len(y))[None], k, 0), np.repeat((xc.T @ yc / len(y))[None], k, 0),
                               aa, ll)
            c0 = y.mean() - b @ x.mean(0)
            pred = c0[:, None] + b @ feats(te).T
            losses += np.sqrt(((te["meals_sold"].to_numpy(float)[None, :] - pred) ** 2).mean(1))
            count += 1
        if not count:
            continue
        best = trials[(trials.site_id == site) & trials.best]["loss"].iloc[0]
        assert best <= 1.02 * (losses / count).min()
        assert trials[trials.site_id == site]["trial"].nunique() == 300


def test_holdout_split_sizes_and_stability(spark, train_rows):
    a = regression.holdout_splits(train_rows).toPandas()
    b = regression.holdout_splits(train_rows.repartition(7)).toPandas()
    key = ["seed", "site_id", "date"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    rows = train_rows.select("site_id", "date", "weekday").toPandas()
    merged = a.merge(rows, on=["site_id", "date"])
    for (_, _, _), grp in merged.groupby(["seed", "site_id", "weekday"]):
        assert (grp.role == "test").sum() == math.ceil(0.25 * len(grp))


def test_walk_forward_backtest_matches_lstsq(spark, data_dir):
    got = training.linear_backtest(spark, data_dir).toPandas()
    snaps = features.daily_snapshots(spark, data_dir).toPandas()
    snaps = snaps[(pd.to_datetime(snaps.date).dt.weekday < 5) & snaps.people_1130.notna() & snaps.meals_sold.notna()]
    for site, grp in snaps.sort_values("date").groupby("site_id"):
        p, y = grp.people_1130.to_numpy(float), grp.meals_sold.to_numpy(float)
        for i in range(150, len(p)):
            z = (p[:i] - p[:i].mean()) / p[:i].std()
            x = np.column_stack([np.ones(i), z, z * z])
            beta = np.linalg.lstsq(x, y[:i], rcond=None)[0]
            zi = (p[i] - p[:i].mean()) / p[:i].std()
            want = beta @ [1, zi, zi * zi]
            row = got[(got.site_id == site) & (got.date == grp.date.iloc[i])]
            assert abs(row.pred.iloc[0] - want) < 1e-6 * max(1, abs(want))


def test_pacf_solves_yule_walker(spark, data_dir):
    a = diagnostics.acf(spark, data_dir).toPandas()
    p = diagnostics.pacf(spark, data_dir).toPandas()
    for site, grp in a.groupby("site_id"):
        r = grp.sort_values("lag")["acf"].to_numpy()
        pp = p[p.site_id == site].sort_values("lag")["pacf"].to_numpy()
        for k in range(1, len(pp)):
            toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(toeplitz, r[1:k + 1])
            assert abs(phi[-1] - pp[k]) < 1e-8


def test_ljung_box_matches_numpy(spark, data_dir, targets):
    got = diagnostics.ljung_box(spark, data_dir).toPandas()
    for site, grp in targets.groupby("site_id"):
        lp = grp["log_people"].to_numpy(float)
        e = lp[5:] - lp[:-5]
        e = e[~np.isnan(e)]
        n, d = len(e), e - e.mean()
        r = np.array([np.sum(d[k:] * d[:n - k]) for k in range(6)]) / np.sum(d * d)
        for h in range(1, 6):
            lb = n * (n + 2) * np.sum(r[1:h + 1] ** 2 / (n - np.arange(1, h + 1)))
            row = got[(got.site_id == site) & (got.lag == h)].iloc[0]
            assert abs(row.lb_stat - lb) < 1e-8 * max(1, lb)
            assert abs(row.bp_stat - n * np.sum(r[1:h + 1] ** 2)) < 1e-8 * max(1, lb)
            if h == 2:
                assert abs(row.lb_pvalue - math.exp(-lb / 2)) < 1e-12


def test_chi_square_tail_odd_degrees():
    for dof in (1, 3, 5):
        for x in (0.5, 2.0, 7.5):
            grid = np.linspace(x, x + 200, 400001)
            dens = grid ** (dof / 2 - 1) * np.exp(-grid / 2) / (2 ** (dof / 2) * math.gamma(dof / 2))
            integral = float(np.sum((dens[1:] + dens[:-1]) / 2 * np.diff(grid)))
            assert abs(stats.chi2_sf(x, dof) - integral) < 1e-6


def test_adf_matches_numpy(spark, data_dir, targets):
    got = diagnostics.adf_test(spark, data_dir).toPandas().set_index("site_id")
    for site, grp in targets.groupby("site_id"):
        y = grp["log_people"].dropna().to_numpy(float)
        n = len(y)
        maxlag = int(12 * (n / 100) ** 0.25)
        dy = np.diff(y)

        def fit(p, t0):
            t = np.arange(t0, n)
            x = np.column_stack([np.ones(len(t)), y[t - 1]] + [dy[t - 1 - i] for i in range(1, p + 1)])
            beta = np.linalg.lstsq(x, dy[t - 1], rcond=None)[0]
            res = dy[t - 1] - x @ beta
            return x, beta, res

        aics = []
        for p in range(maxlag + 1):
            x, _, res = fit(p, maxlag + 1)
            aics.append(len(res) * math.log(res @ res / len(res)) + 2 * x.shape[1])
        p = int(np.argmin(aics))
        x, beta, res = fit(p, p + 1)
        se = math.sqrt(res @ res / (len(res) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])
        assert got.loc[site, "used_lag"] == p and got.loc[site, "nobs"] == len(res)
        assert abs(got.loc[site, "stat"] - beta[1] / se) < 1e-6


def test_autoregression_matches_lstsq(spark, data_dir, targets):
    got = diagnostics.autoregression(spark, data_dir).toPandas()
    for site, grp in targets.groupby("site_id"):
        lp = grp["log_people"].to_numpy(float)
        x = np.diff(lp)
        x = x[~np.isnan(x)]
        if len(x) - 5 < 7:
            assert (got.site_id == site).sum() == 0
            continue
        design = np.column_stack([np.ones(len(x) - 5)] + [x[5 - k:len(x) - k] for k in range(1, 6)])
        beta = np.linalg.lstsq(design, x[5:], rcond=None)[0]
        fitted = design @ beta
        mine = got[got.site_id == site].sort_values("date")["fitted"].to_numpy()
        assert np.allclose(mine, fitted, atol=1e-8)


def test_residual_qq_points(spark, data_dir):
    got = diagnostics.residual_qq(spark, data_dir).toPandas()
    for site, grp in got.groupby("site_id"):
        g = grp.sort_values("rank")
        e = g["residual"].to_numpy()
        n, m, s = len(e), e.mean(), e.std(ddof=1)
        assert np.all(np.diff(e) >= 0)
        assert np.allclose(g["z"], (e - m) / s)
        theo = [NormalDist().inv_cdf(i / (n + 1)) for i in range(1, n + 1)]
        assert np.allclose(g["theoretical"], theo) and np.allclose(g["line"], m + s * np.array(theo))
        assert g["bin"].min() == 1 and g["bin"].max() == 10


def test_stl_parts_add_up_and_recover_a_known_season():
    rng = np.random.default_rng(1)
    season = np.tile([3.0, 1.0, 0.0, -1.0, -3.0], 60)
    y = 50 + 0.01 * np.arange(300) + season + rng.normal(0, 0.2, 300)
    r = ts.stl(y, 5, 13, robust=True)
    assert np.allclose(r["trend"] + r["seasonal"] + r["remainder"], y)
    assert np.abs(r["seasonal"][100:200] - season[100:200]).max() < 0.3


def test_sarimax_recovers_parameters_and_does_not_leak():
    rng = np.random.default_rng(2)
    n = 400
    e = rng.normal(0, 0.1, n)
    u = np.zeros(n)
    for t in range(1, n):
        u[t] = 0.6 * u[t - 1] + e[t]
    x = (rng.random(n) < 0.15).astype(float)
    y = 3 + 0.4 * x + u
    fit = ts.fit_sarimax(y[:300], x[:300, None], (1, 0, 0), (0, 0, 0, 5))
    assert abs(fit.params["ar1"] - 0.6) < 0.1 and abs(fit.params["x0"] - 0.4) < 0.05
    # Forecasts from a prefix do not depend on later values.
    y2 = y.copy()
    y2[300:] += 10
    a = ts.forecast_sarimax(ts.fit_sarimax(y[:300], x[:300, None], (1, 0, 1), (0, 1, 1, 5)), x[300:305, None], 5)
    b = ts.forecast_sarimax(ts.fit_sarimax(y2[:300], x[:300, None], (1, 0, 1), (0, 1, 1, 5)), x[300:305, None], 5)
    assert np.allclose(a, b)


def test_holt_winters_tracks_a_seasonal_series():
    season = np.tile([5.0, 2.0, 0.0, -2.0, -5.0], 40)
    y = 100 + 0.1 * np.arange(200) + season
    r = ts.holt_winters(y, 5, "add", 5)
    want = 100 + 0.1 * np.arange(200, 205) + season[:5]
    assert np.abs(r["forecast"] - want).max() < 0.5


def test_present_values_renumber(spark):
    df = spark.createDataFrame([(1, pd.Timestamp("2022-03-07").date(), None), (1, pd.Timestamp("2022-03-08").date(), 2.0)],
                               "site_id long, date date, log_people double")
    assert [r["pos"] for r in diag.present_values(df).collect()] == [0]


def test_horizon_backtest_matches_a_direct_loop(spark):
    rng = np.random.default_rng(3)
    n, start, horizon = 45, 30, 3
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = 0.6 * y[t - 1] + rng.normal(0, 0.1)
    y += 4.0
    dates = pd.bdate_range("2022-01-03", periods=n).date
    series = spark.createDataFrame(pd.DataFrame({"site_id": 1, "date": dates, "log_people": y,
                                                 "filled_people": np.exp(y)}))
    got = forecasting.horizon_backtest(series, exog=[], start=start, horizon=horizon, block=4,
                                       order=(1, 0, 0), seasonal_order=(0, 0, 0, 5)).toPandas()
    assert len(got) == sum(min(horizon, n - i) for i in range(start, n))
    got = got.set_index(["origin_date", "step"]).sort_index()
    for i in range(start, n):
        steps = min(horizon, n - i)
        preds = ts.forecast_sarimax(ts.fit_sarimax(y[:i], None, (1, 0, 0), (0, 0, 0, 5)), None, steps)
        for k in range(1, steps + 1):
            row = got.loc[(dates[i], k)]
            assert row["date"] == dates[i + k - 1]
            assert abs(row["pred_log"] - preds[k - 1]) < 1e-6
            assert abs(row["actual_log"] - y[i + k - 1]) < 1e-12
            assert abs(row["naive"] - np.exp(y[i + k - 1 - 5])) < 1e-9


def test_same_day_tuning_scores_match_row_level_validation(spark, train_rows):
    splits = regression.holdout_splits(train_rows)
    trials = regression.tune(train_rows, splits, trials=3, log_alpha=(-5.0, 5.0), people="people_1000").toPandas()
    for _, t in trials.iterrows():
        summary, _ = regression.validate_splits(train_rows, splits, t["alpha"], t["l1_ratio"], people="people_1000")
        want = summary.toPandas().set_index("site_id")["test_rmse"]
        if want.notna().get(t["site_id"], False):
            assert abs(t["loss"] - want[t["site_id"]]) < 1e-6 * max(1.0, want[t["site_id"]])


def test_one_weekday_tuning_matches_brute_force(spark, data_dir):
    rows = regression.one_weekday_rows(features.daily_snapshots(spark, data_dir)).cache()
    got = regression.tune_one_weekday(rows, trials=3).toPandas().set_index(["site_id", "weekday", "trial"])
    splits = regression.holdout_splits(rows, seeds=[0]).toPandas()
    frame = rows.toPandas().merge(splits[["site_id", "date", "role"]], on=["site_id", "date"])
    names = regression.one_weekday_features()
    assert not got.empty
    for (site, weekday), grp in frame.groupby(["site_id", "weekday"]):
        tr, te = grp[grp.role == "train"], grp[grp.role == "test"]
        if tr.empty or te.empty:
            # Nothing to fit or nothing to score: such a group reports no trials.
            assert (site, weekday) not in got.droplevel("trial").index
            continue
        x_tr = tr[names].to_numpy(float)
        mean, sd = x_tr.mean(0), x_tr.std(0)
        sd[sd == 0] = 1.0
        for trial, alpha, l1 in regression.trial_grid(3, (-3.0, 2.0)):
            c0, c = _py_elastic_net((x_tr - mean) / sd, tr["people_1220"].to_numpy(float), alpha, l1)
            err = te["people_1220"].to_numpy(float) - c0 - ((te[names].to_numpy(float) - mean) / sd) @ c
            want = math.sqrt(np.mean(err ** 2))
            assert abs(got.loc[(site, weekday, trial), "loss"] - want) < 1e-5 * max(1.0, want)


def test_walk_forward_tuning_matches_refits_on_each_prefix(spark, data_dir):
    snaps = features.daily_snapshots(spark, data_dir)
    got = regression.tune_linear_backtest(snaps, trials=3).toPandas().set_index(["site_id", "trial"])
    frame = snaps.toPandas()
    frame = frame[(pd.to_datetime(frame["date"]).dt.weekday < 5) & frame["people_1130"].notna()
                  & frame["meals_sold"].notna()].sort_values(["site_id", "date"])
    assert not got.empty
    for site, grp in frame.groupby("site_id"):
        p, y = grp["people_1130"].to_numpy(float), grp["meals_sold"].to_numpy(float)
        if len(p) <= 150:
            assert site not in got.index.get_level_values("site_id")
            continue
        for trial, alpha, l1 in regression.trial_grid(3, (-2.0, 2.0)):
            err = []
            for i in range(150, len(p)):
                m, s = p[:i].mean(), p[:i].std()
                b = (p[:i] - m) / s
                m2, s2 = (b * b).mean(), (b * b).std()

                def feats(v):
                    z = (v - m) / s
                    return np.column_stack([z, (z * z - m2) / s2])

                c0, c = _py_elastic_net(feats(p[:i]), y[:i], alpha, l1)
                err.append(y[i] - c0 - (feats(p[i:i + 1]) @ c)[0])
            want = math.sqrt(np.mean(np.square(err)))
            assert abs(got.loc[(site, trial), "loss"] - want) < 1e-6 * max(1.0, want)
            assert got.loc[(site, trial), "origins"] == len(p) - 150


def test_stl_regression_search_matches_the_forecast_job(spark):
    rng = np.random.default_rng(11)
    n = 172
    dates = pd.bdate_range("2022-01-03", periods=n).date
    week = np.array([0.0, 6.0, 9.0, 7.0, -4.0])
    level = 120 + np.cumsum(rng.normal(0, 1.0, n))
    events = (rng.random(n) < 0.05).astype(int)
    y = level + week[np.arange(n) % 5] + 15 * events + rng.normal(0, 2.0, n)
    series = spark.createDataFrame(pd.DataFrame({"site_id": 1, "date": dates, "filled_people": y,
                                                 "is_event": events})).cache()
    got = forecasting.tune_stl_regression(series, trials=3, block=7).toPandas().set_index("trial")
    for trial, alpha, l1, span in forecasting.stl_regression_trials(3):
        preds = forecasting.stl_regression_forecast(series, seasonal=span, alpha=alpha, l1_ratio=l1,
                                                    block=7).toPandas()
        preds = preds[np.isfinite(preds["pred"])]
        want = math.sqrt(np.mean((preds["pred"] - preds["actual"]) ** 2))
        assert got.loc[trial, "origins"] == len(preds) == n - 150
        assert abs(got.loc[trial, "loss"] - want) < 1e-6 * max(1.0, want)
        assert got.loc[trial, "seasonal"] == span
