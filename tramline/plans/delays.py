"""Runnable delay queries over a data directory.

The directory holds the feed tables plus ``delay_observations.parquet`` and
``delay_scenarios.parquet``. The training set and fitted models are kept per
session and input directory, so the queries that share one model (scores,
metrics, rankings, importances) train it once per process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import materialize
from tramline.operators import delays as dl
from tramline.operators import model as ml
from tramline.operators.timetable import call_features, distinct_calls
from tramline.session import new_output_dir
from tramline.sources.feed import input_version, read_table

_CACHE: dict[tuple, object] = {}
INPUTS = ("stop_times", "trips", "routes", "delay_observations")


def _key(spark: SparkSession, kind: str, data_dir: str, *parts) -> tuple:
    return (kind, input_version(spark, data_dir, *INPUTS), *parts)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready rows, persisted once per session and directory."""
    key = _key(spark, "training", data_dir)
    if key not in _CACHE:
        st, trips, routes, obs = (read_table(spark, data_dir, t) for t in INPUTS)
        path = new_output_dir(spark, "delay-training-set")
        dl.delay_training_set(st, trips, routes, obs).write.parquet(path)
        _CACHE[key] = spark.read.parquet(path)
    return _CACHE[key]


def fitted_model(spark: SparkSession, data_dir: str, model_type: str = "random_forest",
                 seed: int = 42) -> ml.DelayModel:
    """The delay model trained on the training split, saved with its encoders and scaler."""
    key = _key(spark, "model", data_dir, model_type, seed)
    if key not in _CACHE:
        train = ml.with_split(training_set(spark, data_dir), seed).where("split = 'train'")
        model = ml.fit_delay_model(train, model_type, seed)
        model.save(new_output_dir(spark, f"delay-model-{model_type}"))
        _CACHE[key] = model
    return _CACHE[key]


def delay_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delays joined to stop-event features, complete rows only."""
    return training_set(spark, data_dir)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median, maximum and minimum delay."""
    return dl.delay_summary(training_set(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Delays in equal-width bins."""
    return dl.delay_histogram(training_set(spark, data_dir), bins)


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per hour."""
    return dl.delay_by_hour(training_set(spark, data_dir))


def delay_by_route_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number delay summary per route type."""
    return dl.delay_by_route_type(training_set(spark, data_dir))


def approximate_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of delay per route type."""
    return dl.approximate_delay_quantiles(training_set(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train or test assignment of every training row."""
    return ml.train_test_split(training_set(spark, data_dir), seed)


def _train_rows(spark, data_dir, seed=42):
    return ml.with_split(training_set(spark, data_dir), seed).where("split = 'train'")


def _test_rows(spark, data_dir, seed=42):
    return ml.with_split(training_set(spark, data_dir), seed).where("split = 'test'")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the text features over training rows."""
    return ml.encode_categories(_train_rows(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over training rows."""
    return ml.scale_features(_train_rows(spark, data_dir))


def delay_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for the test rows."""
    model = fitted_model(spark, data_dir, "random_forest")
    return model.predict_many(_test_rows(spark, data_dir)).select("obs_id", "prediction")


def delay_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions for the test rows."""
    model = fitted_model(spark, data_dir, "gradient_boosting")
    return model.predict_many(_test_rows(spark, data_dir)).select("obs_id", "prediction")


def regression_metrics(spark: SparkSession, data_dir: str,
                       model_type: str = "random_forest") -> DataFrame:
    """MAE, RMSE and R squared on the train and test rows."""
    model = fitted_model(spark, data_dir, model_type)
    rows = ml.with_split(training_set(spark, data_dir))
    return ml.regression_metrics(model.predict_many(rows))


def cross_validation(spark: SparkSession, data_dir: str,
                     model_type: str = "random_forest") -> DataFrame:
    """Five-fold cross-validated MAE."""
    key = _key(spark, "cv", data_dir, model_type)
    if key not in _CACHE:
        _CACHE[key] = ml.cross_validation(spark, training_set(spark, data_dir), model_type)
    return _CACHE[key]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature in the fitted forest."""
    return ml.feature_importance(spark, fitted_model(spark, data_dir))


def score_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay for every scenario row."""
    return ml.score_delays(fitted_model(spark, data_dir),
                           read_table(spark, data_dir, "delay_scenarios"))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions beside their labels."""
    return ml.predicted_vs_actual(fitted_model(spark, data_dir), _test_rows(spark, data_dir))


def route_delay_ranking(spark: SparkSession, data_dir: str, hour: int = 8,
                        weather_condition: int = 0) -> DataFrame:
    """Every route's predicted delay at ``hour``, worst first."""
    return ml.route_delay_ranking(fitted_model(spark, data_dir),
                                  read_table(spark, data_dir, "routes"), hour, weather_condition)


def delay_status_summary(spark: SparkSession, data_dir: str, hour: int = 8) -> DataFrame:
    """Mean predicted delay and high-delay route count at ``hour``."""
    return ml.delay_status_summary(route_delay_ranking(spark, data_dir, hour))


def delay_model_training(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Whole delay job: training set, forest on 80 percent, hold-out and CV error.

    Writes the training set, the model (with encoders and scaler) and the
    feature importances under ``output_dir`` and returns one row per metric.
    """
    out = output_dir or new_output_dir(spark, "delay-model-training")
    training = training_set(spark, data_dir)
    training.write.mode("overwrite").parquet(f"{out}/training_set")
    model = fitted_model(spark, data_dir)
    model.save(f"{out}/model")
    ml.feature_importance(spark, model).write.mode("overwrite").parquet(
        f"{out}/feature_importance")
    metrics = ml.regression_metrics(model.predict_many(ml.with_split(training))).collect()
    cv = cross_validation(spark, data_dir).first()
    # The metric table has eight rows, assembled from two small aggregates.
    values = []
    for r in sorted(metrics, key=lambda r: r.split != "train"):
        values += [(f"{r.split}_mae", r.mae), (f"{r.split}_rmse", r.rmse), (f"{r.split}_r2", r.r2)]
    values += [("cv_mae", cv.cv_mae), ("cv_mae_std", cv.cv_mae_std)]
    result = spark.createDataFrame(values, "metric string, value double")
    result.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select("metric", F.col("value").cast("double"))


def stop_delay_hotspots(spark: SparkSession, data_dir: str, min_observations: int = 20,
                        k: int | None = 20) -> DataFrame:
    """The k stops with the highest mean observed delay among those observed often enough."""
    st, obs, stops = (read_table(spark, data_dir, t)
                      for t in ("stop_times", "delay_observations", "stops"))
    return dl.stop_delay_hotspots(st, obs, stops, min_observations, k)


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delay of every route at every hour of day."""
    st, trips, obs = (read_table(spark, data_dir, t)
                      for t in ("stop_times", "trips", "delay_observations"))
    return dl.route_delay_profile(st, trips, obs)


def timetable_delay_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None, weather_condition: int = 0,
                            output_dir: str | None = None) -> DataFrame:
    """Publish a predicted delay for every call of the timetable, by a saved model.

    With ``model_dir`` nothing is trained: the model saved there is loaded, and
    a missing one raises. Without it, the model is trained and saved first, and
    then read back like any other. Writes the table ``predictions``.
    """
    out = output_dir or new_output_dir(spark, "timetable-delays")
    if model_dir is None:
        model_dir = f"{out}/model"
        fitted_model(spark, data_dir).save(model_dir)
    model = ml.DelayModel.load(model_dir)
    stop_times, trips, routes = (read_table(spark, data_dir, t) for t in ("stop_times", "trips", "routes"))
    calls = call_features(distinct_calls(stop_times.select("trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time")),
                          trips, routes).drop("arrival_time", "departure_time", "arrival_seconds", "departure_seconds")
    calls = materialize(spark, calls, "timetable-calls")
    ml.timetable_delays(model, calls, weather_condition).write.mode("overwrite").parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def delay_model_selection(spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings: dict) -> DataFrame:
    """Choose between both delay regressors and the mean by cross-validation, and save the best one.

    All candidates share the folds, which lie in the training rows; the test
    rows only measure them afterwards. Writes the selected model, with its
    codes and scaling, to ``model`` and the report to ``candidates``.
    ``settings`` may give parameters by model type.
    """
    out = output_dir or new_output_dir(spark, "delay-model-selection")
    train, test = _train_rows(spark, data_dir), _test_rows(spark, data_dir)
    report = []
    for rank, (name, error, deviation) in enumerate(ml.ranked_candidates(spark, train, **settings), 1):
        model = ml.fit_delay_model(train, name, **settings[name]) if name in settings else fitted_model(spark, data_dir, name)
        if rank == 1:
            model.save(f"{out}/model")
        measured = ml.regression_metrics(model.predict_many(test)).first()
        report.append((rank, name, error, deviation, *((measured.mae, measured.rmse, measured.r2) if measured else (None,) * 3), rank == 1))
    # One row per candidate.
    spark.createDataFrame(report, "rank int, model_type string, cv_mae double, cv_mae_std double, test_mae double, "
                          "test_rmse double, test_r2 double, selected boolean").write.mode("overwrite").parquet(f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates")
