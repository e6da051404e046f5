"""Jobs of the people-to-meals regression: training rows, features, fits, validation,
tuning, model storage and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators import agreement, days_ahead, model_store, regression, seasonal
from canteencast.operators.serving import group_of
from canteencast.plans import ingest
from canteencast.plans.features import date_flags, weekday_series
from canteencast.plans.occupancy import daily_snapshots, snapshots_stage
from canteencast.plans.stages import CALENDARS, SNAPSHOTS, folder, stage
from canteencast.session import run_dir, store_dir
from canteencast.sources import stored, tables
from canteencast.sources.calendars import with_calendar_flags

FEATURES = ["b", "b2"]
EXPERIMENT = "people_to_meals"


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = daily_snapshots(spark, data_dir)
    flagged = with_calendar_flags(snaps, ingest.calendar_by_date(spark, data_dir), flags=["is_event"])
    return regression.training_rows(flagged, tables.load(spark, data_dir, "calendar_days"))


def _train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training_rows(spark, data_dir).filter(F.col("split") == "train")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weekday rows with exceptional days removed, split at 2022-11-13."""
    return _training_rows(spark, data_dir).select("site_id", "date", "people_1130", "meals_sold", "split",
                                                  "test_week")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored counts, one-hot weekday and event flag of the training rows."""
    return regression.encode_features(_training_rows(spark, data_dir)).drop("split")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two monomials of the scaled counts, z-scored again on train rows."""
    return regression.polynomial_features(regression.encode_features(_training_rows(spark, data_dir))).drop("split")


def impute_median(spark: SparkSession, data_dir: str, cutoff: str = regression.TRAIN_CUTOFF) -> DataFrame:
    """Weekday snapshot counts with NULLs replaced by the site's training median."""
    rows = daily_snapshots(spark, data_dir).filter(C.is_weekday(F.col("date")))
    cols = ["people_1000", "people_1130"]
    train = F.col("date") <= F.lit(cutoff).cast("date")
    medians = rows.groupBy("site_id").agg(*[F.median(F.when(train, F.col(c).cast("double"))).alias(f"_m_{c}")
                                            for c in cols])
    return (rows.join(medians, "site_id", "left")
            .select("site_id", "date", *[F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")).alias(c)
                                         for c in cols]))


def meals_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's people-to-meals model (alpha 1, l1 ratio 0.5) with its scaler, fitted once and then loaded."""
    return stage(spark, data_dir, "models/people_to_meals", [*SNAPSHOTS, *CALENDARS],
                 lambda: regression.people_to_meals_model(_train_only(spark, data_dir)))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site elastic net (alpha 1, l1 ratio 0.5) of meals on the scaled 11:30 count and
    its square; the model is saved with its scaler, so that it can score later rows."""
    return meals_model(spark, data_dir).select(
        F.col("site_id"), F.inline(F.array(*[F.struct(F.lit(term).alias("term"), F.col(column).alias("coefficient"))
                                             for term, column in zip(regression.TERMS, ["intercept", "c_b", "c_b2"])])))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted meals for every training-set row with the saved per-site model."""
    scored = regression.predict_meals(_training_rows(spark, data_dir), meals_model(spark, data_dir), "people_1130", "pred")
    return scored.select("site_id", "date", "split", F.col("meals_sold").alias("actual"), "pred")


def head_count_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How manual head counts and sensor occupancy at 11:30 agree at each site; a ratio far from 1 means different scales."""
    return agreement.head_count_agreement(ingest.latest_head_counts(spark, data_dir), daily_snapshots(spark, data_dir))


def meals_from_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meals that the saved model of each site expects for every manual head count, once it is on the sensors' scale."""
    scaled = agreement.on_sensor_scale(ingest.latest_head_counts(spark, data_dir), head_count_agreement(spark, data_dir))
    meals = regression.predict_meals(scaled, meals_model(spark, data_dir), "sensor_people", "meals")
    path = f"{snapshots_stage(spark, data_dir)}/meals_from_head_counts"
    stored.write_changed(meals, path, group_of())
    table = stored.read(spark, path)
    return meals if table is None else table


def holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stratified 75/25 holdout splits of each site's train rows."""
    return regression.holdout_splits(_train_only(spark, data_dir))


def validate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-averaged test and train errors of the people-to-meals model per site."""
    train = _train_only(spark, data_dir)
    summary, _ = regression.validate_splits(train, regression.holdout_splits(train))
    return summary


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coefficient's mean and per-seed values over the ten holdout fits."""
    train = _train_only(spark, data_dir)
    _, fits = regression.validate_splits(train, regression.holdout_splits(train))
    return regression.coefficient_summary(fits)


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the searches keep their best model, for :func:`model_store.load_model`."""
    return folder(spark, data_dir, "models/people_to_meals_tuned", [*SNAPSHOTS, *CALENDARS])


def tune_people_to_meals(spark: SparkSession, data_dir: str, trials: int = 300) -> DataFrame:
    """Search penalty strength and mix per site (300 trials); every trial is appended to
    the run log and the best is refitted on all train rows and saved."""
    train = _train_only(spark, data_dir)
    result = regression.tune(train, regression.holdout_splits(train), trials).checkpoint()
    run_id = model_store.new_run_id()
    model_store.append_runs(
        model_store.run_records(result.withColumn("trial_d", F.col("trial").cast("double")), run_id,
                                f"{EXPERIMENT}_tuning", ["loss"], ["trial_d", "alpha", "l1_ratio"], FEATURES),
        store_dir(spark, "runs"))
    best = result.filter("best").select("site_id", "alpha", "l1_ratio")
    model_store.save_model(regression.people_to_meals_model(train, params=best), tuned_model_path(spark, data_dir))
    return result


def tune_same_day_meals(spark: SparkSession, data_dir: str, trials: int = 500) -> DataFrame:
    """Same-day meals model: meals from the 10:00 count of the same day (degree two),
    penalty strength searched over ln(alpha) in [-5, 5] and the mix over [0, 1] with
    500 trials, each scored by the mean test RMSE over the ten holdout splits."""
    train = _train_only(spark, data_dir)
    return regression.tune(train, regression.holdout_splits(train), trials, (-5.0, 5.0), people="people_1000")


def tune_one_weekday(spark: SparkSession, data_dir: str, trials: int = 1000) -> DataFrame:
    """One-weekday model: the 12:20 count from the 10:00 count and the 12:20 counts and
    drops 1-7, 14 and 21 calendar days earlier, one elastic net per site and weekday,
    ln(alpha) searched over [-3, 2] and the mix over [0, 1] with 1000 trials, each
    scored by the test RMSE of one seeded 75/25 split."""
    return regression.tune_one_weekday(regression.one_weekday_rows(daily_snapshots(spark, data_dir)), trials)


def _days_ahead_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday snapshots with the seasonal average, the filled log count and the calendar flags; ``train`` marks complete
    rows up to the cutoff outside holidays."""
    based = seasonal.with_base(weekday_series(spark, data_dir)).checkpoint()
    targets = seasonal.fill_closed_days(based).select("site_id", "date", "log_people")
    holidays = tables.load(spark, data_dir, "calendar_days").where("kind = 'holiday'").select(F.col("day").alias("date"), F.lit(True).alias("off"))
    complete = F.lit(True)
    for column in regression.SNAPSHOT_VALUES:
        complete = complete & F.col(column).isNotNull()
    train = complete & F.col("off").isNull() & (F.col("date") <= F.lit(regression.TRAIN_CUTOFF).cast("date"))
    return (daily_snapshots(spark, data_dir).where(C.is_weekday(F.col("date")))
            .join(based.select("site_id", "date", "base"), ["site_id", "date"]).join(targets, ["site_id", "date"])
            .join(date_flags(spark, data_dir).select("site_id", "date", "weekday", *days_ahead.FLAGS), ["site_id", "date"])
            .join(F.broadcast(holidays.distinct()), "date", "left")
            .select("site_id", "date", "weekday", "people_1130", "base", C.safe_log(F.col("base")).alias("log_base"), "log_people",
                    *days_ahead.FLAGS, train.alias("train")))


def _train_days_ahead(spark: SparkSession, data_dir: str, name: str, level: str, label: str, products: bool, trials: int) -> DataFrame:
    """Search, refit and save the best model of each site, predict every weekday with it, and record the run."""
    rows, logs = _days_ahead_rows(spark, data_dir).checkpoint(), label.startswith("log_")
    # The search leaves out rows without a level or label, so the fit sees the same rows.
    train = rows.where("train").dropna(subset=[level, label])
    result = days_ahead.tune(train, level, label, products, logs, trials).checkpoint()
    best, path = result.where("best"), f"{snapshots_stage(spark, data_dir)}/{name}"
    model_store.save_model(days_ahead.fit(train, best.select("site_id", "alpha", "l1_ratio"), level, label, products), f"{path}/model")
    model = model_store.load_model(spark, f"{path}/model")
    if model is not None:
        stored.write_changed(days_ahead.predict(rows, model, level, products), f"{path}/predictions", group_of())
        features = days_ahead.feature_names(level, products)
        report = best.join(model.select("site_id", "intercept", *[F.col("coef")[i].alias(f"coef_{i}") for i in range(len(features))]), "site_id")
        model_store.append_runs(
            model_store.run_records(report, model_store.new_run_id(), name, ["loss", *(["people_rmse"] if logs else [])],
                                    ["alpha", "l1_ratio", "intercept", *[f"coef_{i}" for i in range(len(features))]], features),
            store_dir(spark, "runs"))
    return result


def tune_days_ahead(spark: SparkSession, data_dir: str, trials: int = 150) -> DataFrame:
    """Head count days ahead from the seasonal average, calendar flags and all their products: 150
    trials over ln(alpha) in [-2, 2], each scored by the mean test RMSE of ten holdout splits.  The best is saved and used."""
    return _train_days_ahead(spark, data_dir, "days_ahead", "base", "people_1130", True, trials).drop("people_rmse")


def tune_days_ahead_log(spark: SparkSession, data_dir: str, trials: int = 150) -> DataFrame:
    """The days-ahead model on the log scale, closed days filled, without products; errors of logs and of head counts."""
    return _train_days_ahead(spark, data_dir, "days_ahead_log", "log_base", "log_people", False, trials)


def fit_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised 12:20-on-10:00 regression per site and weekday."""
    return regression.fit_by_weekday(daily_snapshots(spark, data_dir))


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward people-to-meals OLS from row 150."""
    return regression.linear_backtest(daily_snapshots(spark, data_dir))


def tune_linear_backtest(spark: SparkSession, data_dir: str, trials: int = 150) -> DataFrame:
    """Walk-forward penalty search of the people-to-meals model: ln(alpha) over [-2, 2]
    and the mix over [0, 1] with 150 trials, each scored by the RMSE of one-step
    predictions from row 150 on, every origin refitted on the rows before it."""
    return regression.tune_linear_backtest(daily_snapshots(spark, data_dir), trials=trials)


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one validation run per site (metrics, parameters, features) in the
    append-only run log and return this run's records."""
    train = _train_only(spark, data_dir)
    summary, _ = regression.validate_splits(train, regression.holdout_splits(train))
    run_id = model_store.new_run_id()
    records = model_store.run_records(summary.withColumns({"alpha": F.lit(1.0), "l1_ratio": F.lit(0.5)}),
                                      run_id, EXPERIMENT, ["test_rmse", "test_mae", "train_rmse", "train_mae"],
                                      ["alpha", "l1_ratio"], FEATURES)
    path = store_dir(spark, "runs")
    model_store.append_runs(records, path)
    return spark.read.parquet(path).filter(F.col("run_id") == run_id)


def people_to_meals_training(spark: SparkSession, data_dir: str, trials: int = 300) -> DataFrame:
    """The whole training job per site: clean and cut, ten splits, tuning, report, refit
    and save.  Returns one row per site with the chosen parameters, validation errors
    and final coefficients."""
    train = _train_only(spark, data_dir).checkpoint()
    splits = regression.holdout_splits(train)
    tuned = regression.tune(train, splits, trials).checkpoint()
    best = tuned.filter("best").select("site_id", "alpha", "l1_ratio", "loss")
    path = tuned_model_path(spark, data_dir)
    model_store.save_model(regression.people_to_meals_model(train, params=best), path)
    model = model_store.load_model(spark, path)
    run_id = model_store.new_run_id()
    report = best.join(model.select("site_id", "intercept", F.col("c_b").alias("coef_b"),
                                    F.col("c_b2").alias("coef_b2")), "site_id")
    model_store.append_runs(model_store.run_records(report, run_id, EXPERIMENT, ["loss"],
                                                    ["alpha", "l1_ratio", "intercept", "coef_b", "coef_b2"],
                                                    FEATURES), store_dir(spark, "runs"))
    return report


def fit_random_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 5) -> DataFrame:
    """Tree-ensemble alternative (MLlib random forest, distributed training) for meals
    from the 10:00 and 11:30 counts, weekday and event flag, trained on the train rows
    of all sites with each site's mean meals and mean count on train rows as features;
    returns the predictions of all rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    if not (50 <= trees <= 400 and 2 <= depth <= 8):
        raise ValueError("trees must be in 50..400 and depth in 2..8")
    rows = _training_rows(spark, data_dir)
    sites = (rows.filter(F.col("split") == "train").groupBy("site_id")
             .agg(F.avg("meals_sold").alias("site_meals"), F.avg("people_1130").alias("site_people")))
    # A site without train rows has no level of its own: 0.
    rows = rows.join(sites, "site_id", "left").na.fill(0.0, ["site_meals", "site_people"])
    stages = [VectorAssembler(inputCols=["people_1000", "people_1130", "weekday", "is_event", "site_meals", "site_people"],
                              outputCol="features"),
              RandomForestRegressor(featuresCol="features", labelCol="meals_sold", numTrees=trees,
                                    maxDepth=depth, seed=42)]
    model = Pipeline(stages=stages).fit(rows.filter(F.col("split") == "train"))
    model.save(f"{run_dir(spark, 'models')}/{EXPERIMENT}_forest")
    return (model.transform(rows)
            .select("site_id", "date", "split", F.col("meals_sold").alias("actual"),
                    F.col("prediction").alias("pred")))
