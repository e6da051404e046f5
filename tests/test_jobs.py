"""Values of jobs that combine others."""

import numpy as np

from canteencast.operators import regression
from canteencast.plans import features, occupancy, streams, training
from canteencast.plans.stages import stream_root


def _table(df, *columns):
    return df.select("site_id", "date", *columns).toPandas().set_index(["site_id", "date"]).sort_index()


def test_the_wide_feature_table_holds_the_values_of_its_parts(spark, data_dir):
    wide = features.build_daily_features(spark, data_dir).checkpoint()
    parts = [(features.past_weeks_mean(spark, data_dir), ["past_weeks_mean"]),
             (features.serving_features(spark, data_dir), ["log_people", "is_event", "is_holiday_adjacent"]),
             (occupancy.daily_snapshots(spark, data_dir), ["people_1000", "people_1130", "meals_sold", "drop_1220"])]
    for part, columns in parts:
        got = _table(wide, *columns)
        want = _table(part, *columns).reindex(got.index)
        assert len(got) > 100 and got.index.is_unique
        np.testing.assert_allclose(got.to_numpy(float), want.to_numpy(float), rtol=1e-9)


def test_coefficient_summary_lists_the_fits_in_seed_order(spark, data_dir):
    rows = training._train_only(spark, data_dir).checkpoint()
    _, fits = regression.validate_splits(rows, regression.holdout_splits(rows))
    want = {(row.site_id, row.seed): [row.intercept, *row.coef] for row in fits.collect()}
    got = training.coefficient_summary(spark, data_dir).collect()
    assert {row.term for row in got} == set(regression.TERMS)
    for row in got:
        values = [want[key][regression.TERMS.index(row.term)] for key in sorted(want) if key[0] == row.site_id]
        np.testing.assert_allclose(row["values"], values, rtol=1e-9)
        assert abs(row.mean_coefficient - np.mean(values)) < 1e-9 * max(1, abs(np.mean(values)))


def test_the_run_log_keeps_earlier_runs(spark, data_dir):
    first, second = (training.log_runs(spark, data_dir).toPandas() for _ in range(2))
    scores = training.validate_splits(spark, data_dir).toPandas().set_index("site_id")
    assert first["run_id"].nunique() == second["run_id"].nunique() == 1
    assert first["run_id"][0] != second["run_id"][0]
    for _, run in second.iterrows():
        metrics = dict(run["metrics"])
        np.testing.assert_allclose(np.array([metrics["test_rmse"]], float), [scores.loc[run["site_id"], "test_rmse"]], rtol=1e-9)


def test_a_stream_called_again_processes_nothing_new(spark, data_dir):
    def versions():
        root = stream_root(spark, data_dir, "head_counts")
        return set(spark.read.parquet(f"{root}/state").inputFiles())

    first, files = streams.head_count_stream(spark, data_dir).toPandas(), versions()
    again = streams.head_count_stream(spark, data_dir).toPandas()
    assert len(first) == len(again) > 0 and versions() == files
